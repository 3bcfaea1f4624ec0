"""The five daily metrics and their text report.

Per document, the statistics are computed straight from its arrays with
higher-order functions, in the stage that decodes the body: no explode and
no regrouping. Sums are kept in whole millionths so that every mean is
exact and rounded once (see :mod:`wxrollup.functions.numeric`).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxrollup.functions.numeric import SUM_TYPE, WHOLE, micros, ratio_rounded, round_exact, small_micros
from wxrollup.functions.text import (
    PRECIPITATION_UNIT, TEMPERATURE_UNIT, report_date, with_unit,
)
from wxrollup.schemas import METRICS

#: Per-document statistics carried from the decode stage to the choice.
STATS = ["t_max", "t_min", "t_sum", "t_n", "p_sum", "p_n", "n_t", "n_p"]


def series_sum(arr: Column) -> Column:
    """Sum of the non-null elements, in millionths (0 for none).

    Series of ordinary readings are added as longs; only those that hold a
    reading beyond WHOLE take the slower way over decimals.
    """
    zero, none = F.lit(0).cast("long"), F.lit(0).cast(SUM_TYPE)
    ordinary = F.greatest(F.abs(F.array_max(arr)), F.abs(F.array_min(arr))) < WHOLE
    short = F.aggregate(arr, zero, lambda acc, x: acc + F.coalesce(small_micros(x), zero))
    long = F.aggregate(arr, none, lambda acc, x: (acc + F.when(x.isNull(), none).otherwise(micros(x))).cast(SUM_TYPE))
    return F.when(F.coalesce(ordinary, F.lit(True)), short.cast(SUM_TYPE)).otherwise(long)


def series_count(arr: Column) -> Column:
    """Number of non-null elements."""
    return F.aggregate(arr, F.lit(0), lambda acc, x: acc + F.when(x.isNull(), 0).otherwise(1))


def with_document_stats(df: DataFrame, t: str = "temperature_2m", p: str = "precipitation") -> DataFrame:
    """Adds :data:`STATS` computed from the two series columns."""
    tc, pc = F.col(t), F.col(p)
    return df.select(
        "*",
        F.array_max(tc).alias("t_max"),
        F.array_min(tc).alias("t_min"),
        series_sum(tc).alias("t_sum"),
        series_count(tc).alias("t_n"),
        series_sum(pc).alias("p_sum"),
        series_count(pc).alias("p_n"),
        F.size(tc).alias("n_t"),
        F.size(pc).alias("n_p"),
    )


def metrics_from_stats() -> list[Column]:
    """The five rounded metrics, as columns named as in the report."""
    return [
        round_exact(F.col("t_max")).alias("Max_temperature"),
        round_exact(F.col("t_min")).alias("Min_temperature"),
        ratio_rounded(F.col("t_sum"), F.col("t_n")).alias("Avg_temperature"),
        F.when(F.col("p_n") > 0, ratio_rounded(F.col("p_sum"), F.lit(1))).alias("Total_precipitation"),
        ratio_rounded(F.col("p_sum"), F.col("p_n")).alias("Avg_precipitation"),
    ]


def with_city(daily: DataFrame, locations: DataFrame) -> DataFrame:
    """Adds ``city`` from the registry (null for unknown locations).

    location_id is unique in the registry, so rows are never multiplied. The
    registry is one row per location; Spark broadcasts it only when its
    measured size is under the broadcast threshold and otherwise shuffles.
    """
    reg = locations.select("location_id", "city")
    return daily.join(reg, "location_id", "left")


def format_report(daily: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed daily rows -> the seven report strings (``Date``, ``City``, metrics with units).

    ``keep`` names columns of ``daily`` to carry in front of them.
    """
    units = {
        "Max_temperature": TEMPERATURE_UNIT, "Min_temperature": TEMPERATURE_UNIT,
        "Avg_temperature": TEMPERATURE_UNIT, "Total_precipitation": PRECIPITATION_UNIT,
        "Avg_precipitation": PRECIPITATION_UNIT,
    }
    cols = [report_date(F.col("obs_date")).alias("Date"), F.col("city").alias("City")]
    cols += [with_unit(F.col(m), units[m]).alias(m) for m in METRICS]
    return daily.select(*keep, *cols)
