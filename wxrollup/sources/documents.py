"""The document store: one chosen document per location-day, with its series
and per-document statistics, as Parquet partitioned by obs_date.

Decoding reply bodies is the costly step of every report. The store keeps
its result so that reports read typed columns instead: a daily summary from
the store needs no JSON decoding and no shuffle (each day folder already
holds one row per location). A refresh rewrites only the days that
received new replies since the last refresh, reading only those days of the
archive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.operators.choose import chosen
from wxrollup.operators.summary import STATS, with_document_stats
from wxrollup.operators.validate import classify

STORE_COLUMNS = ["location_id", "response_id", "fetched_at", "temperature_2m", "precipitation", *STATS]


def write_store(replies: DataFrame, path: str) -> None:
    """Chooses the document of every location-day present in ``replies`` and
    writes those days to the store, replacing them (other days stay)."""
    c = with_document_stats(classify(replies.select("response_id", "location_id", "obs_date", "status",
                                                    "body", "fetched_at")))
    docs = chosen(c, ["temperature_2m", "precipitation", *STATS])
    (docs.select(*STORE_COLUMNS, "obs_date")
     .repartitionByRange("obs_date", "location_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("obs_date").parquet(path))


def refresh_store(archive: DataFrame, path: str, since) -> None:
    """Rewrites the store's days that have replies fetched after ``since``.

    The changed days are a small set (at most one row per calendar day), so
    they are broadcast into a semi join; on an archive partitioned by
    obs_date that join also prunes the archive's day folders at run time.
    All replies of a changed day are read again, so the choice sees late
    and early replies alike.
    """
    changed = archive.where(F.col("fetched_at") > F.lit(since)).select("obs_date").distinct()
    write_store(archive.join(F.broadcast(changed), "obs_date", "left_semi"), path)


def read_store(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """The stored documents, optionally only the days in [start, end] (folder pruning)."""
    df = spark.read.option("basePath", path).parquet(path)
    if start is not None:
        df = df.where(F.col("obs_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("obs_date") <= F.lit(end))
    return df.select("location_id", "obs_date", *STORE_COLUMNS[1:])
