"""Streaming alerts on locations whose fetches keep failing.

Replies arrive in any order and as late as they like, so a new one can join
two outages, split one or lengthen it. The stream therefore keeps what such
changes need: the outcome of every reply, a few numbers each, written once
for each micro-batch under its id. A batch that runs again after a failure
rewrites its own folder, so no outcome is lost or counted twice. Outages are
read off these outcomes, without decoding any body again.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrollup.operators.validate import classify
from wxrollup.plans.sql import CLASSIFIED_REPLIES_CTE
from wxrollup.sources import scratch
from wxrollup.streaming.sources import reply_table_stream

#: Failures in a row that make an outage: one try and two retries.
MIN_FAILURES = 3

_OUTCOME = "location_id bigint, response_id bigint, fetched_at timestamp, failed boolean"


def record_outcomes(replies: DataFrame, outcomes: str, checkpoint: str) -> None:
    """Adds the outcome of every newly arrived reply to ``outcomes``, then stops when caught up."""
    found = classify(replies.select("response_id", "location_id", "status", "body", "fetched_at")).select(
        "location_id", "response_id", "fetched_at", F.col("reason").isNotNull().alias("failed"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{outcomes}/batch_id={batch_id}")

    q = (found.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def outages(outcomes: DataFrame, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Every unbroken run of at least ``min_failures`` failed replies of a location, with the recovery that ended it.

    A run is named by the number of accepted replies before it, and the reply
    that ends it has the same number. They are counted within each day first
    and then over days, so a location that is polled all the time is never
    gathered in one task. Replies archived twice count once.
    """
    day = F.to_date("fetched_at").alias("day")
    keys = ["location_id", "day", "fetched_at", "response_id", "failed"]
    distinct = outcomes.select(*outcomes.columns, day).repartition("location_id", "day").dropDuplicates(keys).select(*keys)
    accepted = (~F.col("failed")).cast("bigint")
    before = Window.partitionBy("location_id", "day").orderBy("fetched_at", "response_id").rowsBetween(Window.unboundedPreceding, -1)
    counted = distinct.withColumn("within", F.coalesce(F.sum(accepted).over(before), F.lit(0)))
    # A day shrinks to one row for each run in it before days are put together.
    parts = counted.groupBy("location_id", "day", "within").agg(
        F.min(F.when(F.col("failed"), F.struct("fetched_at", "response_id"))).alias("first"),
        F.count(F.when(F.col("failed"), 1)).alias("n"), F.max(F.when(~F.col("failed"), F.col("fetched_at"))).alias("recovered_at"))
    days = parts.groupBy("location_id", "day").agg(F.count("recovered_at").alias("accepted"))
    earlier = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select("location_id", "day", F.coalesce(F.sum("accepted").over(earlier), F.lit(0)).alias("offset"))
    runs = parts.join(offsets, ["location_id", "day"]).groupBy("location_id", (F.col("offset") + F.col("within")).alias("run")).agg(
        F.min("first").alias("first"), F.sum("n").alias("n_failures"), F.max("recovered_at").alias("recovered_at"))
    return runs.where(F.col("n_failures") >= min_failures).select(
        "location_id", F.col("first.response_id").alias("first_response_id"), F.col("first.fetched_at").alias("started_at"),
        "n_failures", "recovered_at")


def current_outages(spark: SparkSession, recorded: str, min_failures: int = MIN_FAILURES) -> DataFrame:
    """The outages in all outcomes recorded so far."""
    return outages(spark.read.schema(_OUTCOME).parquet(recorded), min_failures)


def outage_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None, min_failures: int = MIN_FAILURES) -> DataFrame:
    """Streams the reply table into the outcome log and returns one alert for each outage."""
    base = out_dir or scratch.run_dir(spark, "outages")
    record_outcomes(reply_table_stream(spark, data_dir), f"{base}/outcomes", f"{base}/checkpoint")
    return current_outages(spark, f"{base}/outcomes", min_failures)


OUTAGE_ALERTS_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + f""",
numbered AS (SELECT *, coalesce(count(*) FILTER (WHERE reason IS NULL) OVER (
               PARTITION BY location_id ORDER BY fetched_at, response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run
             FROM classified)
SELECT location_id, arg_min(response_id, (fetched_at, response_id)) FILTER (WHERE reason IS NOT NULL) AS first_response_id,
       min(fetched_at) FILTER (WHERE reason IS NOT NULL) AS started_at, count(*) FILTER (WHERE reason IS NOT NULL) AS n_failures,
       max(fetched_at) FILTER (WHERE reason IS NULL) AS recovered_at
FROM numbered GROUP BY location_id, run HAVING count(*) FILTER (WHERE reason IS NOT NULL) >= {MIN_FAILURES}"""
