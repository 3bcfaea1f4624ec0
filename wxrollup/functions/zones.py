"""Time-zone validity and local calendar days.

A location's time zone is valid when it is exactly a name of the IANA
time-zone database, or ``UTC``. The names form a small, fixed set (about 600
entries), so checking a zone is a broadcast join against that set rather than
a Python call per row.
"""

import re
import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


#: Entries of the time-zone files that are not location zones.
NOT_ZONES = {"localtime", "Factory"}

#: Names that the JVM doesn't know, with another name of the same zone.
SAME_ZONES = {"ROC": "Asia/Taipei"}


def zone_names() -> list[str]:
    """Every IANA zone name known to this Python, plus ``UTC``."""
    names = set(zoneinfo.available_timezones()) - NOT_ZONES
    if not names:
        raise RuntimeError("this machine has no time-zone files, so no location's zone could be checked")
    names.add("UTC")
    return sorted(names)


def _jvm_resolvable(spark: SparkSession, names: list[str]) -> list[str]:
    """The names that the JVM's time-zone rules can also resolve (Spark converts
    with those rules; a name it cannot resolve would fail the conversion)."""
    zone_id = spark.sparkContext._jvm.java.time.ZoneId
    known = set(zone_id.getAvailableZoneIds()) | set(zone_id.SHORT_IDS.keySet())
    offset = re.compile(r"^(GMT|UTC|UT)([+-]\d{1,2})?$")
    return [n for n in names if n in known or n in SAME_ZONES or offset.match(n)]


def zone_table(spark: SparkSession, column: str = "timezone") -> DataFrame:
    """The valid zone names as a one-column DataFrame, small enough to broadcast."""
    return spark.createDataFrame([(z,) for z in _jvm_resolvable(spark, zone_names())], f"{column} string")


def with_zone_validity(df: DataFrame, column: str = "timezone", flag: str = "zone_ok") -> DataFrame:
    """Adds boolean ``flag``: whether ``column`` is a valid zone name (exact match).

    The zone set has a fixed size bound, so it is broadcast; ``df`` keeps its
    partitioning and is never shuffled.
    """
    spark = df.sparkSession
    zones = zone_table(spark, "__zone").withColumn(flag, F.lit(True))
    joined = df.join(F.broadcast(zones), df[column] == zones["__zone"], "left")
    return joined.drop("__zone").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


MICROS_PER_DAY = 86_400_000_000


def local_date(instant: Column, zone: Column) -> Column:
    """The calendar date of an instant in ``zone``, whatever the session time zone.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    moment; the day number is then taken from the shifted epoch value.
    ``zone`` must already be known to be valid (see :func:`with_zone_validity`).
    """
    shifted = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def local_time(instant: Column, zone: Column) -> Column:
    """The wall-clock time (without a zone) of an instant in ``zone``, whatever the session time zone."""
    shifted = F.unix_micros(F.from_utc_timestamp(instant, zone))
    since = F.make_dt_interval(secs=(shifted.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)"))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since


def checked_zone(zone: str = "timezone", flag: str = "zone_ok") -> Column:
    """The zone when valid, else ``UTC``: safe to pass to zone conversions,
    which fail on unknown names even in rows a later ``when`` discards.

    Compute with it before filtering on ``flag``: after such a filter the
    optimizer may fold the guard away and push derived predicates below
    the validity join.
    """
    name = F.col(zone)
    for alias, same in SAME_ZONES.items():
        name = F.when(F.col(zone) == alias, F.lit(same)).otherwise(name)
    return F.when(F.col(flag), name).otherwise(F.lit("UTC"))
