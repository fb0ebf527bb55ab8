"""Text comparison the way the source database compares.

The source database compares text ignoring case and accents but not
spaces. Spark's ``UNICODE_CI_AI`` collation does exactly that, so keys are
collated where they are compared, grouped or sorted, while stored values
keep their own spelling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CI_AI = "UNICODE_CI_AI"


def ci_ai(column: str | Column) -> Column:
    """The column under case- and accent-insensitive comparison."""
    col = F.col(column) if isinstance(column, str) else column
    return F.collate(col, CI_AI)


def trim_edges(column: str | Column) -> Column:
    """Strip white space at both ends (any Unicode white space)."""
    col = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
