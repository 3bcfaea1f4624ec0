"""Scheduled incremental load of landed files into the history table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.operators.summary import format_report, metrics_from_stats, with_city, with_document_stats
from wxrollup.operators.validate import MISSING_CITY, MISSING_DATE, decode_body
from wxrollup.schemas import REPORT_COLUMNS
from wxrollup.sources.history import KEY, append_history, ensure_table
from wxrollup.sources.landing import is_landed_document, landed_day, landed_location


def landing_rows(landings: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report rows (with ``path`` and ``landed_at``) of valid landed files, and the rejects.

    Every landing counts as an event; files whose name is not a landed
    document (``.tmp``, markers) are ignored.
    """
    files = landings.where(is_landed_document(F.col("path"))).select(
        "path", "landed_at", landed_location(F.col("path")).alias("location_id"),
        landed_day(F.col("path")).alias("obs_date"), "content")
    d = decode_body(files, body="content")
    # A name such as weather_date-2024-02-30.json has the form of a day and isn't one.
    reason = F.coalesce("body_reason", F.when(F.col("obs_date").isNull(), F.lit(MISSING_DATE)))
    invalid = d.where(reason.isNotNull()).select("path", "landed_at", reason.alias("reason"))
    ok = with_document_stats(d.where(reason.isNull()))
    daily = with_city(ok.select("path", "landed_at", "location_id", "obs_date", *metrics_from_stats()),
                      locations)
    report = format_report(daily, keep=("path", "landed_at"))
    no_city = report.where(F.col("City").isNull()).select(
        "path", "landed_at", F.lit(MISSING_CITY).alias("reason"))
    return report.where(F.col("City").isNotNull()), invalid.unionByName(no_city)


def incremental_load(spark: SparkSession, landings: DataFrame, locations: DataFrame, history_table: str,
                     checkpoint: str, rejects_dir: str) -> None:
    """Processes newly landed files into the history, then stops when caught up.

    ``landings`` is a stream of (path, content, landed_at) in arrival
    order. For each micro-batch, valid files become report rows; per
    (Date, City) the earliest landing of the batch is kept and appended
    only when the key is not yet in the history, so across batches the
    earliest-landed valid file wins and a replayed batch appends nothing
    twice. Rejects (invalid files, rows without a city) go to
    ``rejects_dir/batch_id=<n>``. The table is refreshed at the end so
    readers in this session see the new rows.
    """
    ensure_table(spark, history_table)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows, rejects = landing_rows(batch, locations)
        rejects.write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
        first = rows.groupBy(*KEY).agg(
            F.min(F.struct("landed_at", "path", *REPORT_COLUMNS[2:])).alias("f"))
        new = first.select(*KEY, *[F.col(f"f.{c}").alias(c) for c in REPORT_COLUMNS[2:]])
        append_history(spark, new, history_table, skip_existing=True)

    q = (landings.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    spark.catalog.refreshTable(history_table)
