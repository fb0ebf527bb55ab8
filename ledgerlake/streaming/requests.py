"""The pending-approval queue kept from a stream of requests and a stream
of decisions.

The state of every request is a row of a keyed table. A micro-batch reads
the rows its requests and decisions name and writes them anew, all of them
in one join, so its cost grows with its own rows. A decision may arrive
before its request; the earliest approval and the earliest rejection are
kept until the request arrives, then the earlier of them applies. Decisions
by non-administrators, on requests no longer pending, or approving a
non-positive quantity leave the request as it is. Position checks for
overselling belong to settlement, which runs on the settled batch; the queue
only tracks each request's workflow state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import ADMIN_ROLE, APPROVED, PENDING, REJECTED, SCHEMAS
from ledgerlake.sources.keyed import KeyedTable

_REQUEST = ["user_id", "portfolio_id", "asset_id", "type_id", "quantity", "requested_price", "created_at", "status_id"]
_STATE = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("known", T.BooleanType()),
    *(T.StructField(name, SCHEMAS["trade_requests"][name].dataType) for name in _REQUEST),   # null before the request arrives
    T.StructField("approval", T.LongType()), T.StructField("rejection", T.LongType())])   # seq of decisions that wait


def queue_updates(events: DataFrame, users: DataFrame, state: KeyedTable) -> DataFrame:
    """The new state of every request that ``events``, requests and decisions together, name."""
    admins = users.where(F.col("role_id") == ADMIN_ROLE).select(F.col("user_id").alias("admin_id"), F.lit(True).alias("by_admin"))
    approves = F.coalesce(F.col("action") == "approve", F.lit(False))
    arrived = (events.join(admins.distinct(), "admin_id", "left").groupBy("request_id").agg(
        F.min(F.when(F.col("seq").isNull(), F.struct(*_REQUEST))).alias("new"),
        F.min(F.when(F.col("by_admin") & approves, F.col("seq"))).alias("new_approval"),
        F.min(F.when(F.col("by_admin") & ~approves, F.col("seq"))).alias("new_rejection")))
    before = state.read(arrived.select("request_id"))
    both = arrived.join(before, "request_id", "left").select(
        "request_id", (F.col("new").isNotNull() | F.coalesce("known", F.lit(False))).alias("known"),
        *(F.when(F.col("known"), F.col(name)).otherwise(F.col(f"new.{name}")).alias(name) for name in _REQUEST),
        F.least("approval", "new_approval").alias("approval"), F.least("rejection", "new_rejection").alias("rejection"))
    approval, rejection = F.when(F.col("quantity") > 0, F.col("approval")), F.col("rejection")
    decided = F.when(approval.isNotNull() & (rejection.isNull() | (approval < rejection)), APPROVED).when(rejection.isNotNull(), REJECTED)
    status = F.when(F.col("status_id") == PENDING, F.coalesce(decided, F.col("status_id"))).otherwise(F.col("status_id"))
    waits = {name: F.when(~F.col("known"), F.col(name)) for name in ("approval", "rejection")}
    return both.withColumns({"status_id": status, **waits})


def run_request_queue(spark: SparkSession, requests_dir: str, decisions_dir: str,
                      users: DataFrame, sink: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Run both streams over all available files; each batch updates the queue once."""
    requests, decisions = (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
                           for name, folder in (("trade_requests", requests_dir), ("request_decisions", decisions_dir)))
    events = requests.select("request_id", *_REQUEST).unionByName(
        decisions.select("request_id", "seq", "admin_id", "action"), allowMissingColumns=True)
    queue = KeyedTable(spark, sink, _STATE, ["request_id"])
    query = (events.writeStream.foreachBatch(lambda batch, batch_id: queue.put(queue_updates(batch, users, queue), batch_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def pending_queue(spark: SparkSession, sink: str) -> DataFrame:
    """Requests whose latest state is pending."""
    return (KeyedTable(spark, sink, _STATE, ["request_id"]).read().where(F.col("known") & (F.col("status_id") == PENDING))
            .select("request_id", *_REQUEST))
