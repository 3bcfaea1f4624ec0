"""Streaming clean-up of the reply archive and the streaming daily-summary upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup import schemas
from wxrollup.operators.choose import DAY_KEYS, chosen, latest_per_key
from wxrollup.operators.summary import STATS, metrics_from_stats, with_city, with_document_stats
from wxrollup.operators.validate import classify
from wxrollup.plans.daily import DAILY_SUMMARY_SQL
from wxrollup.schemas import METRICS
from wxrollup.sources import scratch, tables
from wxrollup.streaming.sources import reply_table_stream

_REPLY_COLUMNS = [f.name for f in schemas.API_RESPONSES.fields]


def dedup_replies(replies: DataFrame, out: str, checkpoint: str) -> None:
    """Passes each reply on exactly once, dropping replayed copies.

    The ids already seen live in the streaming state (checkpointed, so they
    survive a restart) and the Parquet file sink commits each batch once.
    """
    q = (replies.select(*_REPLY_COLUMNS).dropDuplicates(["response_id"])
         .writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def archive_dedup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the reply table through the de-duplicator and returns what it passed on."""
    base = out_dir or scratch.run_dir(spark, "archive_dedup")
    dedup_replies(reply_table_stream(spark, data_dir), f"{base}/replies", f"{base}/checkpoint")
    return spark.read.schema(schemas.API_RESPONSES).parquet(f"{base}/replies")


def upsert_daily(replies: DataFrame, changes: str, checkpoint: str) -> None:
    """Keeps the latest accepted reply's statistics per location-day.

    The streaming aggregate holds, per key, the greatest (fetched_at,
    response_id) accepted reply seen so far; in update mode each batch emits
    only the keys it changed, and they are written to ``changes`` under
    their batch id (a replayed batch overwrites its own folder). A key's
    current row is its row from the latest batch that touched it.
    """
    c = with_document_stats(classify(replies.select("response_id", "location_id", "obs_date", "status",
                                                    "body", "fetched_at")))
    latest = chosen(c, STATS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{changes}/batch_id={batch_id}")

    q = (latest.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_daily(spark: SparkSession, changes: str, locations: DataFrame) -> DataFrame:
    """The keyed daily summary table, merged on read: for each location-day the
    row of the latest batch that changed it, with the city."""
    log = spark.read.parquet(changes)
    current = latest_per_key(log, ["response_id", "fetched_at"] + STATS, keys=DAY_KEYS,
                             order=("batch_id",))
    daily = current.select(*DAY_KEYS, *metrics_from_stats())
    return with_city(daily, locations).select("location_id", "city", "obs_date", *METRICS)


def report_upsert_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streams the reply table into the keyed daily summary and returns the table."""
    base = out_dir or scratch.run_dir(spark, "report_upsert")
    upsert_daily(reply_table_stream(spark, data_dir), f"{base}/changes", f"{base}/checkpoint")
    return current_daily(spark, f"{base}/changes", tables.locations(spark, data_dir))


ARCHIVE_DEDUP_STREAM_SQL = """
SELECT DISTINCT ON (response_id) response_id, location_id, obs_date, status, body, error, fetched_at
FROM api_responses"""

REPORT_UPSERT_STREAM_SQL = DAILY_SUMMARY_SQL
