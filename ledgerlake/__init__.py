"""ledgerlake: portfolio and trade-ledger analytics on Spark.

Trades are replayed into positions at moving-average cost, positions are
marked to market, and every report (profit and loss, concentration risk,
rankings, volume, compliance alerts, integrity checks, legacy migration)
is a DataFrame-to-DataFrame operator that runs for all accounts at once.

Layout:

* ``sources``    typed table reads, JDBC reads, SQL dump reading and writing
* ``functions``  column expressions shared by operators (money, text, codes)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      jobs of ``(spark, root)`` that read tables and compose operators
* ``streaming``  Structured Streaming jobs over the trade ledger
"""

__version__ = "0.1.0"
