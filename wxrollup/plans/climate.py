"""Climate reports built on the daily summary and the hourly readings.

All of them start from the chosen document per location-day. Daily rows
are one per location-day, so windows partitioned by location are bounded
by the calendar (a few hundred rows per location and year) however often a
location is fetched.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrollup.functions.numeric import from_micros, micros, ratio_rounded, round_exact
from wxrollup.operators.choose import DAY_KEYS
from wxrollup.operators.documents import (
    chosen_documents, chosen_stats, daily_summary,
)
from wxrollup.operators.readings import readings_with_time
from wxrollup.operators.runs import consecutive_runs, day_number, global_top_k, rank_within
from wxrollup.plans.sql import CHOSEN_DOCUMENTS_CTE, DAILY_CTE, micros as sql_micros, rounded
from wxrollup.sources import scratch, tables

HEAT_THRESHOLD = 35.0
HEAT_MIN_DAYS = 3
DEGREE_DAY_BASE = 18.0
PIVOT_YEAR = 2024


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_summary(tables.responses(spark, data_dir))


def _month(d: Column) -> Column:
    return F.trunc(d, "month")


def mean_exact(x: Column) -> Column:
    """Aggregate: mean of the non-null doubles, exact, rounded to 2 places."""
    return ratio_rounded(F.sum(micros(x)), F.count(x))


def sum_rounded(x: Column) -> Column:
    """Aggregate: sum of the non-null doubles, exact, rounded to 2 places; null without values."""
    return F.when(F.count(x) > 0, ratio_rounded(F.sum(micros(x)), F.lit(1)))


def sum_exact(x: Column) -> Column:
    """Aggregate: exact sum of the non-null doubles; null without values."""
    return F.when(F.count(x) > 0, from_micros(F.sum(micros(x))))


# --------------------------------------------------------------------------- monthly_summary

def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location and month, from all hourly readings of its chosen documents.

    Uses the per-document statistics (max, min, sums and counts in
    millionths), so no reading is exploded or shuffled.
    """
    s = chosen_stats(tables.responses(spark, data_dir))
    return s.groupBy("location_id", _month(F.col("obs_date")).alias("month")).agg(
        round_exact(F.max("t_max")).alias("max_temperature"),
        round_exact(F.min("t_min")).alias("min_temperature"),
        ratio_rounded(F.sum("t_sum"), F.sum("t_n")).alias("avg_temperature"),
        F.when(F.sum("p_n") > 0, ratio_rounded(F.sum("p_sum"), F.lit(1))).alias("total_precipitation"),
        F.count("*").alias("n_days"),
        F.count(F.when((F.col("p_n") > 0) & (F.col("p_sum") > 0), 1)).alias("wet_days"),
    )


MONTHLY_SUMMARY_SQL = "WITH " + DAILY_CTE + f""",
months AS (
  SELECT location_id, date_trunc('month', obs_date)::DATE AS month,
         max(hi) AS hi, min(lo) AS lo, sum(ts) AS ts, sum(tn) AS tn, sum(ps) AS ps, sum(pn) AS pn,
         count(*) AS n_days, count(*) FILTER (WHERE pn > 0 AND ps > 0) AS wet_days
  FROM daily_raw GROUP BY 1, 2
)
SELECT location_id, month, {rounded(sql_micros('hi'), '1')} AS max_temperature,
       {rounded(sql_micros('lo'), '1')} AS min_temperature, {rounded('ts', 'tn')} AS avg_temperature,
       {rounded('ps', 'CASE WHEN pn > 0 THEN 1 END')} AS total_precipitation, n_days, wet_days
FROM months"""


# --------------------------------------------------------------------------- rolling_7day_mean

def rolling_7day_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean of the daily mean temperature."""
    d = _daily(spark, data_dir)
    w = Window.partitionBy("location_id").orderBy(day_number(F.col("obs_date"))).rangeBetween(-6, 0)
    a = F.col("Avg_temperature")
    n = F.count(a).over(w)
    return d.select("location_id", "obs_date", n.cast("int").alias("window_days"),
                    ratio_rounded(F.sum(micros(a)).over(w), n).alias("rolling_avg_temperature"))


ROLLING_7DAY_MEAN_SQL = "WITH " + DAILY_CTE + f""",
w AS (
  SELECT location_id, obs_date,
         count(Avg_temperature) OVER win AS n, sum({sql_micros('Avg_temperature')}) OVER win AS s
  FROM daily
  WINDOW win AS (PARTITION BY location_id ORDER BY obs_date
                 RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT location_id, obs_date, CAST(n AS INTEGER) AS window_days, {rounded('s', 'n')} AS rolling_avg_temperature
FROM w"""


# --------------------------------------------------------------------------- hottest_days_top10

def hottest_days_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's ten hottest days by daily maximum (ties at the cut kept)."""
    d = _daily(spark, data_dir).select("location_id", "obs_date", "Max_temperature")
    return rank_within(d, "location_id", "Max_temperature", 10)


HOTTEST_DAYS_TOP10_SQL = "WITH " + DAILY_CTE + """
SELECT * FROM (
  SELECT location_id, obs_date, Max_temperature,
         CAST(rank() OVER (PARTITION BY location_id ORDER BY Max_temperature DESC) AS INTEGER) AS rank
  FROM daily WHERE Max_temperature IS NOT NULL
) WHERE rank <= 10"""


# --------------------------------------------------------------------------- wettest_locations_top10

def wettest_locations_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten locations with the largest exact precipitation total (ties kept).

    The per-location totals (one row per location) are checkpointed, since
    the top-k reads them twice.
    """
    d = _daily(spark, data_dir)
    totals = scratch.materialize(
        d.groupBy("location_id").agg(sum_exact(F.col("Total_precipitation")).alias("total_precipitation")))
    top = global_top_k(totals, "total_precipitation", 10)
    city = tables.locations(spark, data_dir).select("location_id", "city")
    return top.join(city, "location_id", "left").select("location_id", "city", "total_precipitation", "rank")


WETTEST_LOCATIONS_TOP10_SQL = "WITH " + DAILY_CTE + f""",
totals AS (
  SELECT location_id, sum({sql_micros('Total_precipitation')}) / 1000000.0 AS total_precipitation
  FROM daily WHERE Total_precipitation IS NOT NULL GROUP BY location_id
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY total_precipitation DESC) AS INTEGER) AS rank FROM totals)
SELECT r.location_id, l.city, CAST(r.total_precipitation AS DOUBLE) AS total_precipitation, r.rank
FROM ranked r LEFT JOIN locations l USING (location_id) WHERE rank <= 10"""


# --------------------------------------------------------------------------- longest_dry_spell

def longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each location's longest run of consecutive dry days (earliest on ties)."""
    d = _daily(spark, data_dir).where(F.col("Total_precipitation") == 0)
    runs = consecutive_runs(d)
    best = runs.groupBy("location_id").agg(
        F.max(F.struct("n_days", (-day_number(F.col("start_date"))).alias("neg"),
                       "start_date", "end_date")).alias("b"))
    return best.select("location_id", "b.start_date", "b.end_date", "b.n_days")


def _runs_sql(where: str) -> str:
    return f"""
q AS (SELECT location_id, obs_date, Max_temperature,
             date_diff('day', DATE '1970-01-01', obs_date)
               - row_number() OVER (PARTITION BY location_id ORDER BY obs_date) AS grp
      FROM daily WHERE {where}),
runs AS (SELECT location_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
                CAST(count(*) AS INTEGER) AS n_days, max(Max_temperature) AS peak_temperature
         FROM q GROUP BY location_id, grp)"""


LONGEST_DRY_SPELL_SQL = "WITH " + DAILY_CTE + "," + _runs_sql("Total_precipitation = 0") + """
SELECT location_id, start_date, end_date, n_days FROM runs
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY n_days DESC, start_date) = 1"""


# --------------------------------------------------------------------------- heat_wave_runs

def heat_wave_runs(spark: SparkSession, data_dir: str, threshold: float = HEAT_THRESHOLD,
                   min_days: int = HEAT_MIN_DAYS) -> DataFrame:
    """Maximal runs of at least ``min_days`` consecutive days with maximum >= ``threshold``."""
    d = _daily(spark, data_dir).where(F.col("Max_temperature") >= threshold)
    runs = consecutive_runs(d, carry=("Max_temperature",))
    return runs.where(F.col("n_days") >= min_days).select(
        "location_id", "start_date", "end_date", "n_days",
        F.col("max_Max_temperature").alias("peak_temperature"))


HEAT_WAVE_RUNS_SQL = "WITH " + DAILY_CTE + "," + _runs_sql(f"Max_temperature >= {HEAT_THRESHOLD}") + f"""
SELECT location_id, start_date, end_date, n_days, peak_temperature FROM runs WHERE n_days >= {HEAT_MIN_DAYS}"""


# --------------------------------------------------------------------------- diurnal_profile

def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature by local hour of day per location."""
    r = readings_with_time(chosen_documents(tables.responses(spark, data_dir), with_time=True))
    r = r.where(F.col("reading_time").isNotNull() & F.col("temperature_2m").isNotNull())
    return r.groupBy("location_id", F.hour("reading_time").alias("hour")).agg(
        F.count("*").alias("n_readings"),
        mean_exact(F.col("temperature_2m")).alias("avg_temperature"))


DIURNAL_PROFILE_SQL = "WITH " + CHOSEN_DOCUMENTS_CTE + f""",
timed AS (
  SELECT location_id, temperature_2m,
         try_strptime(json_extract_string(time_j, '$[' || pos || ']'), '%Y-%m-%dT%H:%M') AS reading_time
  FROM readings
)
SELECT location_id, CAST(hour(reading_time) AS INTEGER) AS hour, count(*) AS n_readings,
       {rounded(f"sum({sql_micros('temperature_2m')})", 'count(*)')} AS avg_temperature
FROM timed WHERE reading_time IS NOT NULL AND temperature_2m IS NOT NULL GROUP BY 1, 2"""


# --------------------------------------------------------------------------- day_over_day_change

def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the daily mean from the previous calendar day (null when that day is absent)."""
    d = _daily(spark, data_dir)
    w = Window.partitionBy("location_id").orderBy("obs_date")
    prev_day = F.lag("obs_date").over(w)
    prev_avg = F.lag("Avg_temperature").over(w)
    a = F.col("Avg_temperature")
    change = F.when(prev_day == F.date_sub(F.col("obs_date"), 1),
                    from_micros(micros(a) - micros(prev_avg)))
    return d.select("location_id", "obs_date", a, change.alias("change"))


DAY_OVER_DAY_CHANGE_SQL = "WITH " + DAILY_CTE + f"""
SELECT d.location_id, d.obs_date, d.Avg_temperature,
       ({sql_micros('d.Avg_temperature')} - {sql_micros('p.Avg_temperature')}) / 1000000.0 AS change
FROM daily d LEFT JOIN daily p ON p.location_id = d.location_id AND p.obs_date = d.obs_date - 1"""


# --------------------------------------------------------------------------- temperature_anomaly

def temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's mean minus the location's exact mean over all its days, rounded."""
    d = _daily(spark, data_dir)
    a = F.col("Avg_temperature")
    w = Window.partitionBy("location_id")
    total, n = F.sum(micros(a)).over(w), F.count(a).over(w)
    anomaly = F.when(a.isNotNull(), ratio_rounded(micros(a) * n - total, n))
    return d.select("location_id", "obs_date", anomaly.alias("anomaly"))


TEMPERATURE_ANOMALY_SQL = "WITH " + DAILY_CTE + f""",
m AS (SELECT location_id, sum({sql_micros('Avg_temperature')}) AS s, count(Avg_temperature) AS n
      FROM daily GROUP BY location_id)
SELECT d.location_id, d.obs_date,
       CASE WHEN d.Avg_temperature IS NOT NULL
            THEN {rounded(f"({sql_micros('d.Avg_temperature')} * m.n - m.s)", 'm.n')} END AS anomaly
FROM daily d JOIN m USING (location_id)"""


# --------------------------------------------------------------------------- wet_hours

def wet_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen document: wet hours, first and last wet position, heaviest hour.

    Computed from the precipitation array in place (no explode, no shuffle
    after the choice).
    """
    docs = chosen_documents(tables.responses(spark, data_dir))
    p = F.col("precipitation")
    wet = F.filter(F.transform(p, lambda x, i: F.when(x > 0, i)), lambda i: i.isNotNull())
    return docs.select(*DAY_KEYS, F.size(wet).cast("int").alias("n_wet"),
                       F.array_min(wet).alias("first_wet_pos"), F.array_max(wet).alias("last_wet_pos"),
                       F.array_max(p).alias("max_hourly_precipitation"))


WET_HOURS_SQL = "WITH " + CHOSEN_DOCUMENTS_CTE + """
SELECT location_id, obs_date, CAST(count(*) FILTER (WHERE precipitation > 0) AS INTEGER) AS n_wet,
       CAST(min(pos) FILTER (WHERE precipitation > 0) AS INTEGER) AS first_wet_pos,
       CAST(max(pos) FILTER (WHERE precipitation > 0) AS INTEGER) AS last_wet_pos,
       max(precipitation) AS max_hourly_precipitation
FROM readings GROUP BY location_id, obs_date"""


# --------------------------------------------------------------------------- daily_extremes_across_locations

def daily_extremes_across_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the hottest and the coldest location (ties to the smaller id)."""
    d = _daily(spark, data_dir)
    hi, lo = F.col("Max_temperature"), F.col("Min_temperature")
    hot = F.max(F.when(hi.isNotNull(), F.struct(hi.alias("v"), (-F.col("location_id")).alias("neg_id"))))
    cold = F.min(F.when(lo.isNotNull(), F.struct(lo.alias("v"), F.col("location_id").alias("id"))))
    g = d.where(hi.isNotNull() | lo.isNotNull()).groupBy("obs_date").agg(hot.alias("h"), cold.alias("c"))
    return g.select("obs_date", (-F.col("h.neg_id")).alias("hottest_location_id"),
                    F.col("h.v").alias("hottest_value"), F.col("c.id").alias("coldest_location_id"),
                    F.col("c.v").alias("coldest_value"))


DAILY_EXTREMES_ACROSS_LOCATIONS_SQL = "WITH " + DAILY_CTE + """
SELECT obs_date,
       arg_max(location_id, (Max_temperature, -location_id)) FILTER (WHERE Max_temperature IS NOT NULL) AS hottest_location_id,
       max(Max_temperature) AS hottest_value,
       arg_min(location_id, (Min_temperature, location_id)) FILTER (WHERE Min_temperature IS NOT NULL) AS coldest_location_id,
       min(Min_temperature) AS coldest_value
FROM daily WHERE Max_temperature IS NOT NULL OR Min_temperature IS NOT NULL GROUP BY obs_date"""


# --------------------------------------------------------------------------- timezone_rollup

def timezone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by (time zone, month), subtotals per zone and a grand total."""
    d = _daily(spark, data_dir)
    zones = tables.locations(spark, data_dir).select("location_id", "timezone")
    d = d.join(zones, "location_id", "left").withColumn("month", _month(F.col("obs_date")))
    g = d.rollup("timezone", "month").agg(
        F.grouping_id().alias("__gid"),
        F.count("*").alias("n_location_days"),
        mean_exact(F.col("Avg_temperature")).alias("avg_temperature"),
        sum_rounded(F.col("Total_precipitation")).alias("total_precipitation"))
    level = (F.when(F.col("__gid") == 0, F.lit("timezone_month"))
             .when(F.col("__gid") == 1, F.lit("timezone")).otherwise(F.lit("all")))
    return g.select(level.alias("level"), "timezone", "month", "n_location_days",
                    "avg_temperature", "total_precipitation")


TIMEZONE_ROLLUP_SQL = "WITH " + DAILY_CTE + f""",
z AS (SELECT d.*, l.timezone, date_trunc('month', d.obs_date)::DATE AS month
      FROM daily d LEFT JOIN locations l USING (location_id))
SELECT CASE grouping(timezone, month) WHEN 0 THEN 'timezone_month' WHEN 1 THEN 'timezone' ELSE 'all' END AS level,
       timezone, month, count(*) AS n_location_days,
       {rounded(f"sum({sql_micros('Avg_temperature')})", 'count(Avg_temperature)')} AS avg_temperature,
       {rounded(f"sum({sql_micros('Total_precipitation')})", 'CASE WHEN count(Total_precipitation) > 0 THEN 1 END')} AS total_precipitation
FROM z GROUP BY ROLLUP (timezone, month)"""


# --------------------------------------------------------------------------- latitude_band_summary

def latitude_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate per ten-degree latitude band (locations with a latitude in [-90, 90])."""
    d = _daily(spark, data_dir)
    lat = F.col("latitude")
    locs = (tables.locations(spark, data_dir).where(lat.between(-90, 90))
            .select("location_id", (F.floor(lat / 10) * 10).cast("int").alias("band")))
    j = d.join(locs, "location_id", "inner")
    return j.groupBy("band").agg(
        F.countDistinct("location_id").alias("n_locations"),
        F.count("*").alias("n_location_days"),
        mean_exact(F.col("Avg_temperature")).alias("avg_temperature"),
        mean_exact(F.col("Total_precipitation")).alias("avg_total_precipitation"))


LATITUDE_BAND_SUMMARY_SQL = "WITH " + DAILY_CTE + f""",
b AS (SELECT d.*, CAST(floor(l.latitude / 10) * 10 AS INTEGER) AS band
      FROM daily d JOIN locations l USING (location_id) WHERE l.latitude BETWEEN -90 AND 90)
SELECT band, count(DISTINCT location_id) AS n_locations, count(*) AS n_location_days,
       {rounded(f"sum({sql_micros('Avg_temperature')})", 'count(Avg_temperature)')} AS avg_temperature,
       {rounded(f"sum({sql_micros('Total_precipitation')})", 'count(Total_precipitation)')} AS avg_total_precipitation
FROM b GROUP BY band"""


# --------------------------------------------------------------------------- monthly_precip_pivot

def monthly_precip_pivot(spark: SparkSession, data_dir: str, year: int = PIVOT_YEAR) -> DataFrame:
    """One row per location: twelve monthly exact precipitation totals of ``year``.

    The twelve months are given to ``pivot``, so no job is run to find them
    and the pivot is a single conditional aggregate.
    """
    d = _daily(spark, data_dir).where(
        F.col("obs_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))
    d = d.withColumn("m", F.month("obs_date"))
    p = d.groupBy("location_id").pivot("m", list(range(1, 13))).agg(
        sum_exact(F.col("Total_precipitation")))
    return p.select("location_id", *[F.col(str(m)).alias(f"m{m:02d}") for m in range(1, 13)])


MONTHLY_PRECIP_PIVOT_SQL = "WITH " + DAILY_CTE + """
SELECT location_id, """ + ", ".join(
    f"CASE WHEN count(Total_precipitation) FILTER (WHERE month(obs_date) = {m}) > 0 THEN "
    f"CAST(sum({sql_micros('Total_precipitation')}) FILTER (WHERE month(obs_date) = {m}) AS DOUBLE) / 1000000 "
    f"END AS m{m:02d}" for m in range(1, 13)) + f"""
FROM daily WHERE year(obs_date) = {PIVOT_YEAR} GROUP BY location_id"""


# --------------------------------------------------------------------------- degree_days_monthly

def degree_days_monthly(spark: SparkSession, data_dir: str, base: float = DEGREE_DAY_BASE) -> DataFrame:
    """Heating and cooling degree days per location and month, exact sums."""
    d = _daily(spark, data_dir).where(F.col("Avg_temperature").isNotNull())
    a, b = micros(F.col("Avg_temperature")), micros(F.lit(base))
    heat, cool = F.greatest(b - a, F.lit(0)), F.greatest(a - b, F.lit(0))
    return d.groupBy("location_id", _month(F.col("obs_date")).alias("month")).agg(
        F.count("*").alias("n_days"),
        from_micros(F.sum(heat)).alias("heating_degree_days"),
        from_micros(F.sum(cool)).alias("cooling_degree_days"))


DEGREE_DAYS_MONTHLY_SQL = "WITH " + DAILY_CTE + f"""
SELECT location_id, date_trunc('month', obs_date)::DATE AS month, count(*) AS n_days,
       CAST(sum(greatest({sql_micros(str(DEGREE_DAY_BASE))} - {sql_micros('Avg_temperature')}, 0)) AS DOUBLE) / 1000000 AS heating_degree_days,
       CAST(sum(greatest({sql_micros('Avg_temperature')} - {sql_micros(str(DEGREE_DAY_BASE))}, 0)) AS DOUBLE) / 1000000 AS cooling_degree_days
FROM daily WHERE Avg_temperature IS NOT NULL GROUP BY 1, 2"""

