"""Streams over landed files equal the batch jobs, across restarts and re-sent files."""

from __future__ import annotations

import random
import time
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T
from ledgerlake.schemas import SCHEMAS
from ledgerlake.session import new_work_dir
from ledgerlake.streaming import ledger as L
from ledgerlake.streaming import positions as SP

D = Decimal


def made_up_ledger(spark, n=600, seed=7):
    # Made-up trades over a few portfolios and assets, with repeats and skips.
    rnd = random.Random(seed)
    rows = []
    for tx in range(1, n + 1):
        typ = rnd.choice([1, 1, 2, 2, 3]) if tx % 50 else 1
        q = D(rnd.randint(-1, 400)).scaleb(-1)
        rows.append((tx, None, rnd.randint(1, 4), rnd.randint(1, 5), typ, q,
                     D(rnd.randint(0, 50_000)).scaleb(-2),
                     None if tx % 97 == 0 else datetime(2025, 1, 1 + tx % 28)))
    return spark.createDataFrame(rows, SCHEMAS["trade_ledger"])


def land(df, dest, bounds):
    for lo, hi in bounds:
        df.where((F.col("transaction_id") >= lo) & (F.col("transaction_id") < hi)) \
            .coalesce(1).write.mode("append").parquet(dest)
        time.sleep(0.05)


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_results_are_empty_before_the_first_batch(spark):
    from ledgerlake.streaming.requests import pending_queue

    nothing = new_work_dir(spark, "test_nothing")
    for read in (SP.latest_positions, SP.latest_values, L.stored_ledger, L.alerts, L.daily_volume, pending_queue):
        assert read(spark, nothing).count() == 0


def test_a_retried_ingest_batch_finds_what_it_already_stored(spark):
    led, store = made_up_ledger(spark, n=100, seed=5), new_work_dir(spark, "test_retry")
    first = L.store_new_rows(led.where("transaction_id < 40"), 0, store)   # the attempt stopped after some rows
    assert first.count() == 39
    assert L.store_new_rows(led, 0, store).count() == 100 and L.stored_ledger(spark, store).count() == 100
    assert L.store_new_rows(led, 1, store).count() == 0


def test_months_of_a_store_are_read_in_one_scan(spark):
    led, store = made_up_ledger(spark, n=100, seed=5), new_work_dir(spark, "test_months")
    led = led.withColumn("transaction_date", F.expr("transaction_date + make_ym_interval(0, int(transaction_id % 3))"))
    schema, months = SCHEMAS["trade_ledger"], [date(2025, 1, 1), date(2025, 3, 1), date(2031, 1, 1), None]
    assert L.read_months(spark, store, schema, months).count() == 0   # nothing is stored yet
    L.store_new_rows(led, 0, store)
    assert L.read_months(spark, store, schema, []).count() == L.read_months(spark, store, schema, months[2:3]).count() == 0
    found = L.read_months(spark, store, schema, months)
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert rows_of(found, ["transaction_id"]) == rows_of(led.where("month(transaction_date) <> 2 or transaction_date is null"), ["transaction_id"])


def test_trades_without_an_id_are_stored_once_in_each_batch(spark):
    led, store = made_up_ledger(spark, n=20), new_work_dir(spark, "test_no_id")
    led = led.withColumn("transaction_id", F.when(F.col("transaction_id") > 5, F.col("transaction_id")))
    assert [L.store_new_rows(led, number, store).count() for number in (0, 1)] == [16, 1]


def test_ingest_stores_each_transaction_once(spark):
    led = made_up_ledger(spark, n=300, seed=11)
    led = led.unionByName(led.where("transaction_id % 10 = 0"))   # repeated rows
    work = new_work_dir(spark, "test_ingest")
    land(led, f"{work}/in", [(0, 100), (100, 200)])
    L.run_ingest(spark, f"{work}/in", f"{work}/store", f"{work}/ckpt")
    land(led, f"{work}/in", [(100, 200), (200, 301)])   # one range arrives twice
    L.run_ingest(spark, f"{work}/in", f"{work}/store", f"{work}/ckpt")
    stored = L.stored_ledger(spark, f"{work}/store")
    assert stored.count() == 300 and stored.columns == L.LEDGER_COLUMNS
    assert rows_of(stored, L.LEDGER_COLUMNS) == rows_of(led.dropDuplicates(["transaction_id"]),
                                                        L.LEDGER_COLUMNS)


def test_request_queue_applies_decisions_that_arrive_first(spark):
    from ledgerlake.streaming import requests as RQ

    # Made-up users, requests and decisions.
    users = spark.createDataFrame([(1, "admin", "a@x", "h", 1, None), (2, "bob", "b@x", "h", 2, None)],
                                  SCHEMAS["users"])
    t0 = datetime(2025, 12, 20)
    req = [(1, 2, 10, 1, 1, D("5"), D("1.00"), 1, t0, None), (2, 2, 10, 1, 1, D("5"), D("1.00"), 1, t0, None),
           (3, 2, 10, 1, 2, D("5"), D("1.00"), 1, t0, None), (4, 2, 10, 1, 1, D("5"), D("1.00"), 2, t0, t0),
           (5, 2, 10, 1, 1, D("0"), D("1.00"), 1, t0, None)]
    dec = [(1, 1, 1, "approve", t0), (2, 2, 2, "approve", t0), (3, 3, 1, "reject", t0),
           (4, 5, 1, "approve", t0), (5, 1, 1, "reject", t0)]
    requests = spark.createDataFrame(req, SCHEMAS["trade_requests"])
    decisions = spark.createDataFrame(dec, SCHEMAS["request_decisions"])
    work = new_work_dir(spark, "test_queue")

    def run():
        RQ.run_request_queue(spark, f"{work}/req", f"{work}/dec", users, f"{work}/sink", f"{work}/ckpt")

    requests.where("request_id <> 3").coalesce(1).write.mode("append").parquet(f"{work}/req")
    decisions.where("seq <= 3").coalesce(1).write.mode("append").parquet(f"{work}/dec")
    run()
    time.sleep(0.05)
    requests.where("request_id = 3").coalesce(1).write.mode("append").parquet(f"{work}/req")
    decisions.where("seq > 3").coalesce(1).write.mode("append").parquet(f"{work}/dec")
    run()
    queue = {r.request_id for r in RQ.pending_queue(spark, f"{work}/sink").collect()}
    assert queue == {2, 5}


def test_request_queue_equals_a_plain_loop_and_runs_without_a_function_per_request(spark):
    from ledgerlake.sources.keyed import KeyedTable
    from ledgerlake.streaming import requests as RQ

    # Made-up users, and requests and decisions in random order over three batches.
    draw, t0 = random.Random(3), datetime(2025, 12, 20)
    users = spark.createDataFrame([(1, "admin", "a@x", "h", 1, None), (2, "bob", "b@x", "h", 2, None)], SCHEMAS["users"])
    events = [(n, 2, 10, 1, 1, D(draw.choice((0, 5))), D(1), t0, draw.choice((1, 1, 1, 2)), None, None, None) for n in range(60)]
    events += [(draw.randrange(70), *[None] * 8, seq, draw.choice((1, 1, 2)), draw.choice(("approve", "reject", None))) for seq in range(90)]
    draw.shuffle(events)
    schema = T.StructType([*(RQ._STATE[name] for name in ("request_id", *RQ._REQUEST)), T.StructField("seq", T.LongType()),
                           T.StructField("admin_id", T.LongType()), T.StructField("action", T.StringType())])
    folder = new_work_dir(spark, "test_queue")
    queue, status, quantity, waiting = KeyedTable(spark, folder, RQ._STATE, ["request_id"]), {}, {}, {}
    for number in range(3):
        batch = events[50 * number : 50 * number + 50]
        updates = RQ.queue_updates(spark.createDataFrame(batch, schema), users, queue)
        assert "Pandas" not in updates._jdf.queryExecution().toString()
        queue.put(updates, number)
        for event in batch:
            if event[9] is None:
                status[event[0]], quantity[event[0]] = event[8], event[5]
            elif event[10] == 1:
                waiting.setdefault(event[0], []).append((event[9], event[11]))
        for request in status:
            for _, action in sorted(waiting.pop(request, []), key=lambda decision: decision[0]):
                if status[request] == 1 and (action != "approve" or quantity[request] > 0):
                    status[request] = 2 if action == "approve" else 3
    assert {r.request_id for r in RQ.pending_queue(spark, folder).collect()} == {n for n, now in status.items() if now == 1}
