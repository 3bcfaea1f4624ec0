"""Runs of consecutive calendar days and ranked top-k.

Both work on daily rows (one per location-day), whose groups per location
are bounded by the calendar, not by the number of fetches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(d: Column) -> Column:
    """Days since 1970-01-01, for calendar arithmetic in windows."""
    return F.unix_date(d)


def consecutive_runs(days: DataFrame, key: str = "location_id", date: str = "obs_date",
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Groups qualifying days into maximal runs of consecutive calendar days.

    ``days`` holds only the qualifying rows. Returns one row per run with
    ``start_date``, ``end_date``, ``n_days`` and, for each column in
    ``carry``, its maximum over the run (``max_<col>``).

    Day number minus row number is constant inside a run (gaps and
    islands). The window and the following aggregate share the
    partitioning on ``key``, so there is one shuffle.
    """
    w = Window.partitionBy(key).orderBy(date)
    tagged = days.withColumn("__run", day_number(F.col(date)) - F.row_number().over(w))
    aggs = [F.min(date).alias("start_date"), F.max(date).alias("end_date"),
            F.count("*").cast("int").alias("n_days")]
    aggs += [F.max(c).alias(f"max_{c}") for c in carry]
    return tagged.groupBy(key, "__run").agg(*aggs).drop("__run")


def rank_within(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """Rows whose rank by ``value`` (descending) within ``key`` is at most ``k``;
    rank is 1 plus the number of rows with a strictly greater value, so ties
    at the cut are all kept."""
    w = Window.partitionBy(key).orderBy(F.col(value).desc())
    ranked = df.where(F.col(value).isNotNull()).withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k)


def global_top_k(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows ranked at most ``k`` by ``value`` (descending) over the whole frame,
    ties at the cut kept, with ``rank`` = 1 + number of strictly greater values.

    No step gathers the whole frame in one task: the k largest rows come from
    a per-partition top-k merge (``limit`` after ``orderBy``); the rank of
    each distinct value among those (at most k values) is computed on that
    bounded set, and the rows are selected with an equi-join against it.
    """
    rows = df.where(F.col(value).isNotNull())
    top = rows.select(value).orderBy(F.col(value).desc()).limit(k)
    counts = top.groupBy(value).agg(F.count("*").alias("__n"))             # <= k rows
    w = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(value, (F.coalesce(F.sum("__n").over(w), F.lit(0)) + 1)
                          .cast("int").alias("rank"))
    return rows.join(F.broadcast(ranks), value, "inner")
