"""From the reply archive to chosen documents, readings and daily rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxrollup.operators.choose import DAY_KEYS, chosen
from wxrollup.operators.summary import STATS, metrics_from_stats, with_city, with_document_stats
from wxrollup.operators.validate import classify

#: The reply columns the daily path reads (``error`` is never needed).
REPLY_COLUMNS = ["response_id", "location_id", "obs_date", "status", "body", "fetched_at"]


def chosen_documents(responses: DataFrame, with_time: bool = False) -> DataFrame:
    """One row per location-day with an accepted reply: the chosen reply's
    ``response_id``, ``fetched_at`` and its series (``time_json`` too when
    ``with_time``)."""
    c = classify(responses.select(*REPLY_COLUMNS), with_time=with_time)
    payload = ["temperature_2m", "precipitation"] + (["time_json"] if with_time else [])
    return chosen(c, payload)


def chosen_stats(responses: DataFrame) -> DataFrame:
    """Like :func:`chosen_documents`, but carrying only the per-document
    statistics: the arrays are reduced in the decode stage, so the shuffle
    that picks the latest reply moves a few numbers per reply."""
    c = with_document_stats(classify(responses.select(*REPLY_COLUMNS)))
    return chosen(c, STATS)


def daily_from_stats(stats: DataFrame) -> DataFrame:
    """The five rounded metrics per location-day from :func:`chosen_stats`."""
    return stats.select(*DAY_KEYS, "response_id", "fetched_at", *metrics_from_stats())


def daily_summary(responses: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """Typed daily summary: one row per location-day with a chosen document.

    Columns: location_id, city, obs_date and the five metrics (doubles,
    rounded once to 2 places, halves away from zero; null without values).
    """
    daily = daily_from_stats(chosen_stats(responses))
    if locations is not None:
        daily = with_city(daily, locations)
    else:
        daily = daily.withColumn("city", F.lit(None).cast("string"))
    return daily


def readings(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array position of each document.

    The shorter series is padded with nulls; a document whose two series are
    both empty gives one row with null ``pos`` and values. ``keep`` names
    extra document columns to carry along.
    """
    zipped = F.arrays_zip(F.col("temperature_2m").alias("t"), F.col("precipitation").alias("p"))
    exploded = documents.select(*DAY_KEYS, *keep, F.posexplode_outer(zipped).alias("pos", "r"))
    return exploded.select(*DAY_KEYS, *keep, "pos",
                           F.col("r.t").alias("temperature_2m"),
                           F.col("r.p").alias("precipitation"))
