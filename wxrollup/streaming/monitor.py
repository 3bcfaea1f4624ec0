"""Streaming views of fetch health: hourly outcome counts and polling sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.operators.validate import BAD_STATUS, classify
from wxrollup.plans.sql import CLASSIFIED_REPLIES_CTE
from wxrollup.sources import scratch
from wxrollup.streaming.sources import reply_table_stream

WINDOW = "1 hour"
SESSION_GAP = "30 minutes"


def _outcomes(replies: DataFrame) -> DataFrame:
    c = classify(replies.select("response_id", "location_id", "obs_date", "status", "body", "fetched_at"))
    return c.select("response_id", "location_id", "fetched_at", "status",
                    F.col("reason").isNull().alias("ok"),
                    (F.col("reason") == BAD_STATUS).alias("bad_status"))


def _run_complete(df: DataFrame, out: str, checkpoint: str) -> None:
    """Runs an aggregate in complete mode until caught up, rewriting ``out``
    with the full result after each batch (idempotent on replay)."""
    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    q = (df.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def health_windows(replies: DataFrame) -> DataFrame:
    """Streaming aggregate: outcomes of distinct replies per tumbling hour of fetched_at.

    Replayed copies are dropped by response_id with state kept in the
    checkpoint; there is no watermark, so a reply counts in its window
    however late it arrives.
    """
    o = _outcomes(replies).dropDuplicates(["response_id"])
    status_ok = F.coalesce(F.col("status") == 200, F.lit(False))
    g = o.groupBy(F.window("fetched_at", WINDOW).alias("w")).agg(
        F.count("*").alias("n_fetches"),
        F.count(F.when(F.col("ok"), 1)).alias("n_ok"),
        F.count(F.when(F.col("status").isNotNull() & (F.col("status") != 200), 1)).alias("n_http_error"),
        F.count(F.when(F.col("status").isNull(), 1)).alias("n_no_reply"),
        F.count(F.when(status_ok & ~F.col("ok"), 1)).alias("n_bad_body"))
    return g.select(F.col("w.start").alias("window_start"), "n_fetches", "n_ok", "n_http_error",
                    "n_no_reply", "n_bad_body")


def fetch_health_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the hourly fetch-health monitor over the reply table and returns its result."""
    base = out_dir or scratch.run_dir(spark, "fetch_health")
    _run_complete(health_windows(reply_table_stream(spark, data_dir)), f"{base}/windows", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/windows")


def polling_sessions(replies: DataFrame) -> DataFrame:
    """Streaming aggregate: each location's fetches grouped into sessions that a
    quiet gap of more than 30 minutes separates (distinct replies only)."""
    o = _outcomes(replies).dropDuplicates(["response_id"])
    g = o.groupBy("location_id", F.session_window("fetched_at", SESSION_GAP).alias("s")).agg(
        F.count("*").alias("n_fetches"), F.count(F.when(F.col("ok"), 1)).alias("n_accepted"))
    return g.select("location_id", F.col("s.start").alias("session_start"),
                    F.col("s.end").alias("session_end"), "n_fetches", "n_accepted")


def fetch_sessions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the polling-session view over the reply table and returns its result."""
    base = out_dir or scratch.run_dir(spark, "fetch_sessions")
    # Each task merges its own fetches first, so a location polled all day sends sessions, not fetches.
    merge = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
    before = spark.conf.get(merge, None)
    spark.conf.set(merge, "true")
    try:
        _run_complete(polling_sessions(reply_table_stream(spark, data_dir)), f"{base}/sessions", f"{base}/checkpoint")
    finally:
        spark.conf.unset(merge) if before is None else spark.conf.set(merge, before)
    return spark.read.parquet(f"{base}/sessions")




FETCH_HEALTH_WINDOWS_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + """
SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS window_start, count(*) AS n_fetches,
       count(*) FILTER (WHERE reason IS NULL) AS n_ok,
       count(*) FILTER (WHERE status IS NOT NULL AND status <> 200) AS n_http_error,
       count(*) FILTER (WHERE status IS NULL) AS n_no_reply,
       count(*) FILTER (WHERE status = 200 AND reason IS NOT NULL) AS n_bad_body
FROM classified GROUP BY 1"""

FETCH_SESSIONS_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + """,
gaps AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL
                          OR fetched_at - lag(fetched_at) OVER w > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS new_session
         FROM classified WINDOW w AS (PARTITION BY location_id ORDER BY fetched_at)),
numbered AS (SELECT *, sum(new_session) OVER (PARTITION BY location_id ORDER BY fetched_at, new_session DESC
                                              ROWS UNBOUNDED PRECEDING) AS s FROM gaps)
SELECT location_id, min(fetched_at) AS session_start, max(fetched_at) + INTERVAL 30 MINUTES AS session_end,
       count(*) AS n_fetches, count(*) FILTER (WHERE reason IS NULL) AS n_accepted
FROM numbered GROUP BY location_id, s"""
