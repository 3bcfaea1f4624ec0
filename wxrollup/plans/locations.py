"""The location registry: validation, local days, request plans and the scheduled run."""

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wxrollup.functions.urls import DEFAULT_BASE_URL, request_url
from wxrollup.functions.zones import MICROS_PER_DAY, checked_zone, local_date, with_zone_validity, zone_names
from wxrollup.operators.choose import DAY_KEYS
from wxrollup.operators.documents import daily_summary
from wxrollup.operators.summary import format_report
from wxrollup.operators.validate import MISSING_CITY, classify
from wxrollup.plans.sql import CLASSIFIED_REPLIES_CTE, DAILY_CTE
from wxrollup.sources import scratch, tables

AS_OF = dt.datetime(2024, 6, 1, 6, 0, tzinfo=dt.timezone.utc)
REQUEST_START = dt.date(2024, 1, 1)
REQUEST_END = dt.date(2024, 1, 7)
BACKFILL_START = dt.date(2024, 1, 1)
BACKFILL_END = dt.date(2024, 12, 31)

BAD_COORDINATES = "bad_coordinates"
BAD_TIMEZONE = "bad_timezone"


def _valid_zone_sql(column: str) -> str:
    names = ", ".join("'" + z.replace("'", "''") + "'" for z in zone_names())
    return f"({column} IN ({names}))"


def _ts_literal(t: dt.datetime) -> str:
    return t.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def coordinates_ok() -> Column:
    lat, lon = F.col("latitude"), F.col("longitude")
    return F.coalesce(lat.between(-90, 90) & lon.between(-180, 180), F.lit(False))


def requestable(locations: DataFrame) -> DataFrame:
    """Locations that can be requested: valid coordinates and a valid zone."""
    return with_zone_validity(locations.where(coordinates_ok())).where(F.col("zone_ok")).drop("zone_ok")


# --------------------------------------------------------------------------- previous_day

def local_days(locations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each location's local date at ``as_of`` and the day before (null for an invalid zone)."""
    locs = with_zone_validity(locations.select("location_id", "timezone"))
    today = F.when(F.col("zone_ok"), local_date(F.lit(as_of), checked_zone()))
    return locs.select("location_id", "timezone", today.alias("local_date"),
                       F.date_sub(today, 1).alias("previous_day"))


def previous_day(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each location's local date at ``as_of`` and the day before (null for an invalid zone)."""
    return local_days(tables.locations(spark, data_dir), as_of)


PREVIOUS_DAY_SQL = f"""
SELECT location_id, timezone,
       CASE WHEN {_valid_zone_sql('timezone')} THEN CAST(timezone(timezone, TIMESTAMPTZ '{_ts_literal(AS_OF)}+00') AS DATE) END AS local_date,
       CASE WHEN {_valid_zone_sql('timezone')} THEN CAST(timezone(timezone, TIMESTAMPTZ '{_ts_literal(AS_OF)}+00') AS DATE) - 1 END AS previous_day
FROM locations"""


# --------------------------------------------------------------------------- location_validation

def validate_locations(locations: DataFrame) -> DataFrame:
    """Adds ``reasons`` (sorted rules broken) and ``valid`` to each location."""
    city_blank = F.col("city").isNull() | F.col("city").rlike(r"(?U)^\s*$")
    v = with_zone_validity(locations)
    reasons = F.array_sort(F.filter(F.array(
        F.when(city_blank, F.lit(MISSING_CITY)),
        F.when(~coordinates_ok(), F.lit(BAD_COORDINATES)),
        F.when(~F.col("zone_ok"), F.lit(BAD_TIMEZONE))), lambda r: r.isNotNull()))
    return v.withColumn("reasons", reasons).drop("zone_ok").withColumn("valid", F.size("reasons") == 0)


def location_validation(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validates the registry; invalid entries are written to a quarantine table.

    Returns one row per location: location_id, valid, reasons.
    """
    v = validate_locations(tables.locations(spark, data_dir))
    target = quarantine_dir or scratch.run_dir(spark, "quarantine")
    v.where(~F.col("valid")).write.mode("overwrite").parquet(target)
    return v.select("location_id", "valid", "reasons")


LOCATION_VALIDATION_SQL = f"""
SELECT location_id, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT location_id, list_sort(list_filter([
      CASE WHEN city IS NULL OR regexp_full_match(city, '\\s*') THEN 'missing_city' END,
      CASE WHEN NOT coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false) THEN 'bad_coordinates' END,
      CASE WHEN timezone IS NULL OR NOT {_valid_zone_sql('timezone')} THEN 'bad_timezone' END], lambda x: x IS NOT NULL)) AS r
  FROM locations)"""


# --------------------------------------------------------------------------- city_label_conflicts

@F.pandas_udf(StringType())
def city_label(city: pd.Series) -> pd.Series:
    """City label for matching: outer white space removed, NFC-normalised, lower-cased."""
    s = city.str.strip().str.normalize("NFC").str.lower()
    return s.where(s.str.len() > 0, None)


def city_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """City labels held by two or more locations (they would merge in the report)."""
    return label_conflicts(tables.locations(spark, data_dir))


def label_conflicts(locations: DataFrame) -> DataFrame:
    """City labels held by two or more locations, with their ids ascending."""
    locs = locations.select("location_id", city_label(F.col("city")).alias("label"))
    g = locs.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count("*").alias("n_locations"), F.array_sort(F.collect_list("location_id")).alias("location_ids"))
    return g.where(F.col("n_locations") >= 2)


CITY_LABEL_CONFLICTS_SQL = r"""
SELECT label, count(*) AS n_locations, list_sort(list(location_id)) AS location_ids FROM (
  SELECT location_id, lower(nfc_normalize(regexp_replace(city, '^\s+|\s+$', '', 'g'))) AS label FROM locations)
WHERE label IS NOT NULL AND label <> '' GROUP BY label HAVING count(*) >= 2"""


# --------------------------------------------------------------------------- request_table

def plan_requests(locations: DataFrame, start: dt.date, end: dt.date, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request per requestable location and day of [start, end]."""
    days = requestable(locations).select(
        "location_id", "latitude", "longitude", "timezone",
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("obs_date"))
    return days.select("location_id", "obs_date", request_url(
        base, F.col("latitude"), F.col("longitude"), F.col("obs_date"), F.col("timezone")).alias("url"))


def plan_previous_day(locations: DataFrame, as_of: dt.datetime, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """One request per requestable location, for its local yesterday at ``as_of``."""
    days = local_days(locations, as_of).select("location_id", F.col("previous_day").alias("obs_date"))
    return requestable(locations).join(days, "location_id").select("location_id", "obs_date", request_url(
        base, F.col("latitude"), F.col("longitude"), F.col("obs_date"), F.col("timezone")).alias("url"))


def request_table(spark: SparkSession, data_dir: str, start: dt.date = REQUEST_START,
                  end: dt.date = REQUEST_END, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Request URL for every valid location and every day of a range."""
    return plan_requests(tables.locations(spark, data_dir), start, end, base)


def _url_sql(base: str) -> str:
    return (f"'{base}?latitude=' || CAST(latitude AS VARCHAR) || '&longitude=' || CAST(longitude AS VARCHAR)"
            f" || '&hourly=temperature_2m,precipitation&start_date=' || strftime(d, '%Y-%m-%d')"
            f" || '&end_date=' || strftime(d, '%Y-%m-%d') || '&timezone=' || timezone")


def _requestable_sql() -> str:
    return (f"latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
            f"AND {_valid_zone_sql('timezone')}")


REQUEST_TABLE_SQL = f"""
SELECT location_id, d AS obs_date, {_url_sql(DEFAULT_BASE_URL)} AS url
FROM (SELECT *, CAST(unnest(generate_series(DATE '{REQUEST_START}', DATE '{REQUEST_END}', INTERVAL 1 DAY)) AS DATE) AS d
      FROM locations WHERE {_requestable_sql()})"""


# --------------------------------------------------------------------------- refetch_requests

def refetch_requests(spark: SparkSession, data_dir: str, start: dt.date = BACKFILL_START,
                     end: dt.date = BACKFILL_END, base: str = DEFAULT_BASE_URL) -> DataFrame:
    """Request URLs for every day a valid location still lacks a usable reply.

    The replies are reduced to one set of covered days per location; the
    missing days are the calendar minus that set, joined to the requestable
    registry for the URL parts.
    """
    from wxrollup.plans.quality import accepted_days_per_location
    r = tables.responses(spark, data_dir).where(F.col("obs_date").between(F.lit(start), F.lit(end)))
    have = accepted_days_per_location(classify(r), start, end)
    missing = have.select("location_id", F.explode(
        F.array_except(F.sequence(F.lit(start), F.lit(end)), F.col("days"))).alias("obs_date"))
    locs = requestable(tables.locations(spark, data_dir)).select("location_id", "latitude", "longitude", "timezone")
    j = missing.join(locs, "location_id")
    return j.select("location_id", "obs_date", request_url(
        base, F.col("latitude"), F.col("longitude"), F.col("obs_date"), F.col("timezone")).alias("url"))


REFETCH_REQUESTS_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + f""",
have AS (SELECT DISTINCT location_id, obs_date FROM classified
         WHERE reason IS NULL AND obs_date BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'),
req AS (SELECT location_id, d AS obs_date, {_url_sql(DEFAULT_BASE_URL)} AS url
        FROM (SELECT *, CAST(unnest(generate_series(DATE '{BACKFILL_START}', DATE '{BACKFILL_END}', INTERVAL 1 DAY)) AS DATE) AS d
              FROM locations WHERE {_requestable_sql()}
                AND location_id IN (SELECT location_id FROM have)))
SELECT * FROM req ANTI JOIN have USING (location_id, obs_date)"""


# --------------------------------------------------------------------------- request_day_mismatch

def day_mismatches(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Accepted replies whose day is not the location's local yesterday at fetch time."""
    c = classify(responses).where(F.col("reason").isNull())
    c = c.select("response_id", "location_id", "obs_date", "fetched_at").dropDuplicates(["response_id"])
    zones = with_zone_validity(locations.select("location_id", "timezone"))
    j = c.join(zones, "location_id")
    fld = local_date(F.col("fetched_at"), checked_zone())
    out = j.select("response_id", "location_id", "obs_date", "zone_ok", fld.alias("fetched_local_date"))
    out = out.where(F.col("zone_ok")).drop("zone_ok")
    off = F.datediff(F.col("obs_date"), F.date_sub(F.col("fetched_local_date"), 1))
    return out.withColumn("days_off", off).where(F.col("days_off") != 0)


def request_day_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable replies whose requested day is not the location's local yesterday at
    fetch time: backfills (negative ``days_off``) and the midnight time-zone slip."""
    return day_mismatches(tables.responses(spark, data_dir), tables.locations(spark, data_dir))


REQUEST_DAY_MISMATCH_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + f""",
j AS (SELECT c.response_id, c.location_id, c.obs_date,
             CAST(timezone(l.timezone, c.fetched_at) AS DATE) AS fetched_local_date
      FROM classified c JOIN locations l USING (location_id)
      WHERE c.reason IS NULL AND {_valid_zone_sql('l.timezone')})
SELECT *, CAST(date_diff('day', fetched_local_date - 1, obs_date) AS INTEGER) AS days_off
FROM j WHERE obs_date <> fetched_local_date - 1"""


# --------------------------------------------------------------------------- previous_day_run

def previous_day_run(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The scheduled run at ``as_of``: each location's local yesterday, from the
    replies that had arrived by then, as report rows.

    Local yesterday lies within two days of as_of's UTC date in every zone,
    so that literal day range is pushed into the reply scan before the join
    with each location's own target day.
    """
    locs = with_zone_validity(tables.locations(spark, data_dir).select("location_id", "timezone"))
    target = F.when(F.col("zone_ok"), F.date_sub(local_date(F.lit(as_of), checked_zone()), 1))
    targets = locs.select("location_id", target.alias("obs_date"))
    utc_day = as_of.astimezone(dt.timezone.utc).date()
    r = tables.responses(spark, data_dir).where(
        (F.col("fetched_at") <= F.lit(as_of))
        & F.col("obs_date").between(F.lit(utc_day - dt.timedelta(days=2)), F.lit(utc_day + dt.timedelta(days=1))))
    r = r.join(targets, DAY_KEYS, "left_semi")
    return format_report(daily_summary(r, tables.locations(spark, data_dir)))


PREVIOUS_DAY_RUN_SQL = "WITH " + DAILY_CTE.replace(
    "FROM api_responses",
    f"""FROM api_responses
  WHERE fetched_at <= TIMESTAMPTZ '{_ts_literal(AS_OF)}+00'""", 1) + f""",
t AS (SELECT location_id, CAST(timezone(timezone, TIMESTAMPTZ '{_ts_literal(AS_OF)}+00') AS DATE) - 1 AS obs_date, city
      FROM locations WHERE {_valid_zone_sql('timezone')})
SELECT strftime(d.obs_date, '%d-%m-%Y') AS "Date", t.city AS "City",
       CAST(Max_temperature AS VARCHAR) || '°C' AS Max_temperature, CAST(Min_temperature AS VARCHAR) || '°C' AS Min_temperature,
       CAST(Avg_temperature AS VARCHAR) || '°C' AS Avg_temperature, CAST(Total_precipitation AS VARCHAR) || 'mm' AS Total_precipitation,
       CAST(Avg_precipitation AS VARCHAR) || 'mm' AS Avg_precipitation
FROM daily d JOIN t USING (location_id, obs_date)"""


# --------------------------------------------------------------------------- fetch_delay_percentiles

DELAY_ACCURACY = 10_000


def local_day_end(day: Column, zone: Column) -> Column:
    """The instant the local calendar day ``day`` ends in ``zone`` (its next local midnight)."""
    midnight_as_utc = F.timestamp_micros((F.unix_date(F.date_add(day, 1)).cast("long")) * MICROS_PER_DAY)
    return F.to_utc_timestamp(midnight_as_utc, zone)


def fetch_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the end of the local day usable replies arrive, per
    location and month: approximate 50th, 90th and 99th percentiles of the
    delay in hours (negative for replies fetched before the day was over).

    Sizes the wait of the scheduled daily run. Distinct accepted replies of
    locations with a valid time zone; ``percentile_approx`` keeps a bounded
    sketch per group and merges partial sketches across tasks.
    """
    c = classify(tables.responses(spark, data_dir))
    ok = c.select("response_id", "location_id", "obs_date", "fetched_at",
                  F.col("reason").isNull().alias("ok")).dropDuplicates(["response_id"])
    zones = with_zone_validity(tables.locations(spark, data_dir).select("location_id", "timezone"))
    j = ok.join(zones, "location_id").select(
        "location_id", "obs_date", "fetched_at", "ok", "zone_ok",
        local_day_end(F.col("obs_date"), checked_zone()).alias("day_end"))
    j = j.where(F.col("ok") & F.col("zone_ok"))
    delay = (F.unix_micros("fetched_at") - F.unix_micros("day_end")) / F.lit(3_600_000_000.0)
    g = j.groupBy("location_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.count("*").alias("n_replies"),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], DELAY_ACCURACY).alias("q"))
    return g.select("location_id", "month", "n_replies", F.col("q")[0].alias("p50_delay_hours"),
                    F.col("q")[1].alias("p90_delay_hours"), F.col("q")[2].alias("p99_delay_hours"))
