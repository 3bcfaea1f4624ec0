"""Data-quality and fetch-health reports over the reply archive."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.functions.numeric import from_micros, micros, ratio_rounded
from wxrollup.functions.zones import MICROS_PER_DAY
from wxrollup.operators.choose import DAY_KEYS, chosen, distinct_replies
from wxrollup.operators.documents import chosen_documents, readings
from wxrollup.operators.summary import metrics_from_stats, with_document_stats
from wxrollup.operators.validate import classify, series_length
from wxrollup.plans.sql import CHOSEN_DOCUMENTS_CTE, CLASSIFIED_REPLIES_CTE, DAILY_CTE
from wxrollup.plans.sql import micros as sql_micros, rounded
from wxrollup.schemas import METRICS
from wxrollup.sources import scratch, tables

RANGE_START = dt.date(2024, 1, 1)
RANGE_END = dt.date(2024, 12, 31)
SELECT_START = dt.date(2024, 3, 1)
SELECT_END = dt.date(2024, 3, 31)
LATE_THRESHOLD_HOURS = 24.0
HOURS_PER_DAY = 24


def _classified(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    return classify(tables.responses(spark, data_dir), with_time=with_time)


# --------------------------------------------------------------------------- coverage_by_day

def coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: locations fetched, with a usable reply, and with a complete chosen document."""
    c = with_document_stats(_classified(spark, data_dir))
    full = ((F.col("n_t") == HOURS_PER_DAY) & (F.col("n_p") == HOURS_PER_DAY)
            & (F.col("t_n") == HOURS_PER_DAY) & (F.col("p_n") == HOURS_PER_DAY))
    ok = F.col("reason").isNull()
    per_day = c.groupBy(*DAY_KEYS).agg(
        F.max(ok).alias("any_ok"),
        F.max(F.when(ok, F.struct("fetched_at", "response_id", full.alias("complete")))).alias("ch"))
    return per_day.groupBy("obs_date").agg(
        F.count("*").alias("n_fetched"),
        F.count(F.when(F.col("any_ok"), 1)).alias("n_accepted"),
        F.count(F.when(F.col("ch.complete"), 1)).alias("n_complete"))


COVERAGE_BY_DAY_SQL = "WITH " + CHOSEN_DOCUMENTS_CTE + """,
fetched AS (SELECT obs_date, count(DISTINCT location_id) AS n_fetched,
                   count(DISTINCT location_id) FILTER (WHERE reason IS NULL) AS n_accepted
            FROM classified GROUP BY obs_date),
complete AS (SELECT obs_date, count(*) AS n_complete FROM docs
             WHERE len(t) = 24 AND len(p) = 24 AND list_count(t) = 24 AND list_count(p) = 24
             GROUP BY obs_date)
SELECT f.obs_date, n_fetched, n_accepted, coalesce(n_complete, 0) AS n_complete
FROM fetched f LEFT JOIN complete USING (obs_date)"""


# --------------------------------------------------------------------------- reading_completeness

def reading_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen document: array lengths, non-null counts and whether it is a full day."""
    docs = chosen_documents(tables.responses(spark, data_dir), with_time=True)
    t, p = F.col("temperature_2m"), F.col("precipitation")
    nn_t = F.size(F.filter(t, lambda x: x.isNotNull()))
    nn_p = F.size(F.filter(p, lambda x: x.isNotNull()))
    out = docs.select(*DAY_KEYS, series_length(F.col("time_json")).alias("n_time"),
                      F.size(t).alias("n_temperature"), F.size(p).alias("n_precipitation"),
                      nn_t.alias("nonnull_temperature"), nn_p.alias("nonnull_precipitation"))
    full = ((F.col("n_temperature") == HOURS_PER_DAY) & (F.col("n_precipitation") == HOURS_PER_DAY)
            & (F.col("nonnull_temperature") == HOURS_PER_DAY)
            & (F.col("nonnull_precipitation") == HOURS_PER_DAY))
    return out.withColumn("complete", full)


READING_COMPLETENESS_SQL = "WITH " + CHOSEN_DOCUMENTS_CTE + """
SELECT location_id, obs_date, CAST(json_array_length(time_j) AS INTEGER) AS n_time,
       CAST(len(t) AS INTEGER) AS n_temperature, CAST(len(p) AS INTEGER) AS n_precipitation,
       CAST(list_count(t) AS INTEGER) AS nonnull_temperature, CAST(list_count(p) AS INTEGER) AS nonnull_precipitation,
       len(t) = 24 AND len(p) = 24 AND list_count(t) = 24 AND list_count(p) = 24 AS complete
FROM docs"""


# --------------------------------------------------------------------------- missing_days

def accepted_days_per_location(c: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per location with an accepted reply in [start, end]: the set of those days.

    A set holds at most one entry per calendar day of the range, however
    often the location was fetched; partial aggregation removes repeats
    before the shuffle.
    """
    in_range = c.where(F.col("obs_date").between(F.lit(start), F.lit(end)))
    g = in_range.groupBy("location_id").agg(
        F.collect_set(F.when(F.col("reason").isNull(), F.col("obs_date"))).alias("days"))
    return g.where(F.size("days") > 0)


def missing_days(spark: SparkSession, data_dir: str, start: dt.date = RANGE_START,
                 end: dt.date = RANGE_END) -> DataFrame:
    """Days in [start, end] without a usable reply, for locations that have one in the range.

    One keyed aggregate (the set of covered days per location) and the
    calendar difference per location with ``array_except``; no join.
    """
    have = accepted_days_per_location(_classified(spark, data_dir), start, end)
    missing = F.array_except(F.sequence(F.lit(start), F.lit(end)), F.col("days"))
    return have.select("location_id", F.explode(missing).alias("obs_date"))


MISSING_DAYS_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + f""",
have AS (SELECT DISTINCT location_id, obs_date FROM classified
         WHERE reason IS NULL AND obs_date BETWEEN DATE '{RANGE_START}' AND DATE '{RANGE_END}'),
cal AS (SELECT l.location_id, CAST(d AS DATE) AS obs_date
        FROM (SELECT DISTINCT location_id FROM have) l,
             unnest(generate_series(DATE '{RANGE_START}', DATE '{RANGE_END}', INTERVAL 1 DAY)) AS g(d))
SELECT * FROM cal ANTI JOIN have USING (location_id, obs_date)"""


# --------------------------------------------------------------------------- late_arrivals

def late_hours() -> "F.Column":
    """Hours from 00:00 UTC of the day after obs_date to fetched_at (negative when early)."""
    due = (F.unix_date("obs_date").cast("long") + 1) * MICROS_PER_DAY
    return (F.unix_micros("fetched_at") - due) / F.lit(3_600_000_000.0)


def late_arrivals(spark: SparkSession, data_dir: str,
                  threshold_hours: float = LATE_THRESHOLD_HOURS) -> DataFrame:
    """Usable replies that arrived more than ``threshold_hours`` after their day."""
    c = _classified(spark, data_dir).where(F.col("reason").isNull())
    out = c.select("response_id", "location_id", "obs_date", "fetched_at", late_hours().alias("late_hours"))
    return distinct_replies(out.where(F.col("late_hours") > threshold_hours), out.columns)


LATE_ARRIVALS_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + f""",
l AS (SELECT response_id, location_id, obs_date, fetched_at,
             (epoch_us(fetched_at) - (date_diff('day', DATE '1970-01-01', obs_date) + 1) * 86400000000) / 3600000000.0 AS late_hours
      FROM classified WHERE reason IS NULL)
SELECT * FROM l WHERE late_hours > {LATE_THRESHOLD_HOURS}"""


# --------------------------------------------------------------------------- fetch_error_rates

def fetch_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure rate of fetches per location and month."""
    c = _classified(spark, data_dir)
    d = distinct_replies(c.select("response_id", "location_id", "obs_date",
                                  F.col("reason").isNotNull().alias("failed")),
                         ["location_id", "obs_date", "failed"])
    g = d.groupBy("location_id", F.trunc("obs_date", "month").alias("month")).agg(
        F.count("*").alias("n_fetches"), F.count(F.when(F.col("failed"), 1)).alias("n_failed"))
    return g.withColumn("failure_rate", F.col("n_failed") / F.col("n_fetches"))


FETCH_ERROR_RATES_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + """
SELECT location_id, date_trunc('month', obs_date)::DATE AS month, count(*) AS n_fetches,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_failed,
       count(*) FILTER (WHERE reason IS NOT NULL) / count(*) AS failure_rate
FROM classified GROUP BY 1, 2"""


# --------------------------------------------------------------------------- retry_outcomes

def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attempts before the first usable reply and how the last attempt ended.

    Two keyed aggregates and one equi-join, no per-group window: a location
    polled all day can hold a large share of the replies of one key, and
    partial aggregation plus adaptive skew-join splitting keep that key off
    a single task. The de-duplicated outcomes and the per-key aggregate are
    each read twice, so they are checkpointed once rather than recomputed
    from the raw replies.
    """
    c = _classified(spark, data_dir)
    d = scratch.materialize(distinct_replies(c.select("response_id", *DAY_KEYS, "fetched_at", "reason"),
                                             [*DAY_KEYS, "fetched_at", "reason"]))
    ok = F.col("reason").isNull()
    per_key = scratch.materialize(d.groupBy(*DAY_KEYS).agg(
        F.count("*").alias("n"),
        F.min(F.when(ok, F.struct("fetched_at", "response_id"))).alias("first_ok"),
        F.max(F.struct("fetched_at", "response_id", "reason")).alias("last")))
    firsts = per_key.where(F.col("first_ok").isNotNull()).select(*DAY_KEYS, "first_ok")
    before = (d.join(firsts, DAY_KEYS)
              .where(F.struct("fetched_at", "response_id") < F.col("first_ok"))
              .groupBy(*DAY_KEYS).agg(F.count("*").alias("n_before")))
    out = per_key.join(before, DAY_KEYS, "left")
    failures = F.when(F.col("first_ok").isNull(), F.col("n")).otherwise(F.coalesce("n_before", F.lit(0)))
    return out.select(*DAY_KEYS, failures.cast("long").alias("failures_before"),
                      F.col("first_ok").isNotNull().alias("succeeded"),
                      F.col("last.reason").alias("last_reason"))


RETRY_OUTCOMES_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + """,
o AS (SELECT *, row_number() OVER (PARTITION BY location_id, obs_date ORDER BY fetched_at, response_id) AS k
      FROM classified),
f AS (SELECT location_id, obs_date, min(k) FILTER (WHERE reason IS NULL) AS first_ok, count(*) AS n,
             arg_max_null(reason, k) AS last_reason
      FROM o GROUP BY location_id, obs_date)
SELECT location_id, obs_date, CAST(coalesce(first_ok - 1, n) AS BIGINT) AS failures_before,
       first_ok IS NOT NULL AS succeeded, last_reason
FROM f"""


# --------------------------------------------------------------------------- data_freshness

def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location: last fetch, last usable day and number of days with a usable reply."""
    c = _classified(spark, data_dir)
    ok_day = F.when(F.col("reason").isNull(), F.col("obs_date"))
    return c.groupBy("location_id").agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max(ok_day).alias("last_accepted_day"),
        F.countDistinct(ok_day).alias("n_days_accepted"))


DATA_FRESHNESS_SQL = "WITH " + CLASSIFIED_REPLIES_CTE + """
SELECT location_id, max(fetched_at) AS last_fetched_at,
       max(obs_date) FILTER (WHERE reason IS NULL) AS last_accepted_day,
       count(DISTINCT obs_date) FILTER (WHERE reason IS NULL) AS n_days_accepted
FROM classified GROUP BY location_id"""


# --------------------------------------------------------------------------- reading_range_check

TEMPERATURE_RANGE = (-90.0, 60.0)
PRECIPITATION_RANGE = (0.0, 400.0)


def reading_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading and broken plausibility rule."""
    r = readings(chosen_documents(tables.responses(spark, data_dir)))
    t, p = F.col("temperature_2m"), F.col("precipitation")
    rules = F.array(
        F.when((t < TEMPERATURE_RANGE[0]) | (t > TEMPERATURE_RANGE[1]), F.lit("temperature_range")),
        F.when((p < PRECIPITATION_RANGE[0]) | (p > PRECIPITATION_RANGE[1]), F.lit("precipitation_range")))
    broken = r.where((t < TEMPERATURE_RANGE[0]) | (t > TEMPERATURE_RANGE[1])
                     | (p < PRECIPITATION_RANGE[0]) | (p > PRECIPITATION_RANGE[1]))
    out = broken.select(*DAY_KEYS, "pos", F.explode(rules).alias("rule"), t, p)
    return out.where(F.col("rule").isNotNull())


READING_RANGE_CHECK_SQL = "WITH " + CHOSEN_DOCUMENTS_CTE + f"""
SELECT location_id, obs_date, CAST(pos AS INTEGER) AS pos, 'temperature_range' AS rule, temperature_2m, precipitation
FROM readings WHERE temperature_2m < {TEMPERATURE_RANGE[0]} OR temperature_2m > {TEMPERATURE_RANGE[1]}
UNION ALL
SELECT location_id, obs_date, CAST(pos AS INTEGER), 'precipitation_range', temperature_2m, precipitation
FROM readings WHERE precipitation < {PRECIPITATION_RANGE[0]} OR precipitation > {PRECIPITATION_RANGE[1]}"""


# --------------------------------------------------------------------------- hourly_gap_fill

def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interior null temperatures filled by straight-line interpolation, rounded to 1 place.

    Each document's array is cut into stretches, from one known value to
    before the next, and then into positions. A position so comes with the
    values on both sides, and readings are never sorted or gathered.
    """
    known = F.filter(F.transform("temperature_2m", lambda t, i: F.struct(i.alias("i"), t.alias("t"))), lambda k: k["t"].isNotNull())
    d = chosen_documents(tables.responses(spark, data_dir)).select(
        *DAY_KEYS, F.greatest(F.size("temperature_2m"), F.size("precipitation")).alias("n"), known.alias("known"))
    none = F.array(F.lit(None).cast("struct<i:int,t:double>"))
    ends = F.arrays_zip(F.concat(none, "known").alias("a"), F.concat("known", none).alias("b"))
    s = d.select(*DAY_KEYS, "n", F.explode(ends).alias("s")).select(
        *DAY_KEYS, "n", "s.a", "s.b", F.coalesce("s.a.i", F.lit(0)).alias("first"), (F.coalesce("s.b.i", "n") - 1).alias("last"))
    positions = F.when(F.col("last") >= F.col("first"), F.sequence("first", "last"))
    # A document without any position still gives a row.
    r = (s.where((F.col("last") >= F.col("first")) | (F.col("n") == 0))
         .select(*DAY_KEYS, "a", "b", F.explode_outer(positions).alias("pos")))
    own = F.col("pos") == F.col("a.i")
    gap = F.col("a").isNotNull() & F.col("b").isNotNull() & ~own
    span = (F.col("b.i") - F.col("a.i")).cast("long")
    va, vb = micros(F.col("a.t")), micros(F.col("b.t"))
    filled = ratio_rounded(va * span + (vb - va) * (F.col("pos") - F.col("a.i")).cast("long"), span, places=1)
    return r.select(*DAY_KEYS, "pos", F.when(gap, filled).when(own, F.col("a.t")).alias("temperature_2m"), gap.alias("filled"))


HOURLY_GAP_FILL_SQL = "WITH " + CHOSEN_DOCUMENTS_CTE + f""",
k AS (
  SELECT location_id, obs_date, pos, temperature_2m,
         last_value(CASE WHEN temperature_2m IS NOT NULL THEN pos END IGNORE NULLS) OVER
           (PARTITION BY location_id, obs_date ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ia,
         first_value(CASE WHEN temperature_2m IS NOT NULL THEN pos END IGNORE NULLS) OVER
           (PARTITION BY location_id, obs_date ORDER BY pos ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ib
  FROM readings
),
v AS (
  SELECT k.*, {sql_micros('ra.temperature_2m')} AS va, {sql_micros('rb.temperature_2m')} AS vb
  FROM k LEFT JOIN readings ra ON ra.location_id = k.location_id AND ra.obs_date = k.obs_date AND ra.pos = k.ia
         LEFT JOIN readings rb ON rb.location_id = k.location_id AND rb.obs_date = k.obs_date AND rb.pos = k.ib
)
SELECT location_id, obs_date, CAST(pos AS INTEGER) AS pos,
       CASE WHEN temperature_2m IS NULL AND ia IS NOT NULL AND ib IS NOT NULL
            THEN {rounded('(va * (ib - ia) + (vb - va) * (pos - ia))', '(ib - ia)', 1)}
            ELSE temperature_2m END AS temperature_2m,
       temperature_2m IS NULL AND ia IS NOT NULL AND ib IS NOT NULL AS filled
FROM v"""


# --------------------------------------------------------------------------- approximations

QUANTILE_ACCURACY = 10_000


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly temperature per location.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches across tasks; its rank error is at most n / accuracy.
    """
    r = readings(chosen_documents(tables.responses(spark, data_dir))).where(
        F.col("temperature_2m").isNotNull())
    q = F.percentile_approx("temperature_2m", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    g = r.groupBy("location_id").agg(F.count("*").alias("n_readings"), q.alias("q"))
    return g.select("location_id", "n_readings", F.col("q")[0].alias("p10"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate count of distinct locations with a usable reply per day (HyperLogLog++)."""
    c = _classified(spark, data_dir).where(F.col("reason").isNull())
    return c.groupBy("obs_date").agg(
        F.approx_count_distinct("location_id", 0.01).alias("n_locations"))


# --------------------------------------------------------------------------- forecast_revisions

def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the summary changed from the first usable reply to the chosen one.

    The five metrics are computed per reply in the decode stage. Copies are
    removed by response_id on small rows, then one keyed aggregate keeps the
    count and the earliest and latest accepted reply per location-day.
    Acceptance is applied inside the aggregates, so no filter is pushed
    below the decoder.
    """
    c = with_document_stats(_classified(spark, data_dir))
    ok = F.col("reason").isNull()
    c = c.select(*DAY_KEYS, "fetched_at", "response_id", ok.alias("ok"), *metrics_from_stats())
    d = distinct_replies(c, c.columns)
    m = F.when(F.col("ok"), F.struct("fetched_at", "response_id", *METRICS))
    g = d.groupBy(*DAY_KEYS).agg(F.count(F.when(F.col("ok"), 1)).alias("n_accepted"),
                                 F.min(m).alias("f"), F.max(m).alias("l"))
    g = g.where(F.col("n_accepted") >= 2)

    def change(name: str):
        a, b = F.col(f"l.{name}"), F.col(f"f.{name}")
        return from_micros(micros(a) - micros(b))

    changed = F.lit(False)
    for name in METRICS:
        changed = changed | ~F.col(f"l.{name}").eqNullSafe(F.col(f"f.{name}"))
    return g.select(*DAY_KEYS, "n_accepted",
                    change("Avg_temperature").alias("avg_temperature_change"),
                    change("Total_precipitation").alias("total_precipitation_change"),
                    changed.alias("changed"))


def _per_reply_daily_sql() -> str:
    body = DAILY_CTE.replace(
        "QUALIFY row_number() OVER (PARTITION BY location_id, obs_date\n"
        "                             ORDER BY fetched_at DESC, response_id DESC) = 1", "")
    body = body.replace("FROM readings GROUP BY location_id, obs_date",
                        "FROM readings GROUP BY location_id, obs_date, response_id")
    body = body.replace("SELECT location_id, obs_date,\n         max(temperature_2m)",
                        "SELECT location_id, obs_date, response_id,\n         max(temperature_2m)")
    body = body.replace("daily AS (\n  SELECT location_id, obs_date,",
                        "daily AS (\n  SELECT location_id, obs_date, response_id,")
    return body


FORECAST_REVISIONS_SQL = "WITH " + _per_reply_daily_sql() + f""",
ranked AS (
  SELECT d.*, c.fetched_at,
         row_number() OVER (PARTITION BY d.location_id, d.obs_date ORDER BY c.fetched_at, d.response_id) AS first_k,
         row_number() OVER (PARTITION BY d.location_id, d.obs_date ORDER BY c.fetched_at DESC, d.response_id DESC) AS last_k,
         count(*) OVER (PARTITION BY d.location_id, d.obs_date) AS n_accepted
  FROM daily d JOIN classified c USING (response_id)
)
SELECT l.location_id, l.obs_date, l.n_accepted,
       ({sql_micros('l.Avg_temperature')} - {sql_micros('f.Avg_temperature')}) / 1000000.0 AS avg_temperature_change,
       ({sql_micros('l.Total_precipitation')} - {sql_micros('f.Total_precipitation')}) / 1000000.0 AS total_precipitation_change,
       (l.Max_temperature IS DISTINCT FROM f.Max_temperature OR l.Min_temperature IS DISTINCT FROM f.Min_temperature
        OR l.Avg_temperature IS DISTINCT FROM f.Avg_temperature OR l.Total_precipitation IS DISTINCT FROM f.Total_precipitation
        OR l.Avg_precipitation IS DISTINCT FROM f.Avg_precipitation) AS changed
FROM ranked l JOIN ranked f ON l.location_id = f.location_id AND l.obs_date = f.obs_date AND f.first_k = 1
WHERE l.last_k = 1 AND l.n_accepted >= 2"""


# --------------------------------------------------------------------------- date_range_documents

def date_range_documents(spark: SparkSession, data_dir: str, start: dt.date = SELECT_START,
                         end: dt.date = SELECT_END) -> DataFrame:
    """The chosen reply of every location-day in [start, end].

    The range filter is on a scan column, so it reaches the Parquet reader
    (row groups outside the range are skipped) before any body is decoded.
    """
    r = tables.responses(spark, data_dir).where(F.col("obs_date").between(F.lit(start), F.lit(end)))
    c = classify(r)
    return chosen(c, []).select(*DAY_KEYS, "response_id")


DATE_RANGE_DOCUMENTS_SQL = "WITH " + CHOSEN_DOCUMENTS_CTE + f"""
SELECT location_id, obs_date, response_id FROM docs
WHERE obs_date BETWEEN DATE '{SELECT_START}' AND DATE '{SELECT_END}'"""

