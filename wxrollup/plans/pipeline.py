"""The extract-transform-load jobs that feed the history table.

Each stage writes its output and the next stage reads it back: raw replies
are archived once and everything downstream replays them, so a lost
executor or a retried task never re-reads a moving source, and the lineage
of each stage is short. Each body is decoded once.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.functions.urls import DEFAULT_BASE_URL
from wxrollup.operators.choose import DAY_KEYS, chosen
from wxrollup.operators.summary import format_report, metrics_from_stats, with_city, with_document_stats
from wxrollup.operators.validate import classify
from wxrollup.plans.locations import _requestable_sql, _ts_literal, _url_sql, plan_previous_day
from wxrollup.plans.sql import CLASSIFY_CTE
from wxrollup.sources import tables
from wxrollup.sources.archive import read_archive, write_archive
from wxrollup.sources.csv_reports import export_csv, scan_export_lines
from wxrollup.sources.fetch import Sender, fetch, from_log, over_http
from wxrollup.sources.history import append_history, split_loads
from wxrollup.sources.landing import read_landing, write_landing
from wxrollup.sources.scratch import materialize, run_dir

#: The logged run that is repeated by default, and the address that it asked.
LOGGED_AS_OF = dt.datetime(2024, 12, 31, tzinfo=dt.timezone.utc)
LOGGED_BASE_URL = "https://api.weather.example/v1/forecast"

_SERIES = ["temperature_2m", "precipitation"]


def fetch_with_retries(spark: SparkSession, data_dir: str, as_of: dt.datetime = LOGGED_AS_OF, base: str = LOGGED_BASE_URL,
                       retries: int = 2, wait: float = 2.0, archive_dir: str | None = None) -> DataFrame:
    """Every attempt to fetch each location's local yesterday, answered from the call log.

    Shows what a retry rule would have met on a past day: which requests came
    through, after how many attempts, and which never did.
    """
    requests = plan_previous_day(tables.locations(spark, data_dir), as_of, base)
    made = fetch(requests, from_log(tables.api_calls(spark, data_dir)), archive_dir or run_dir(spark, "attempts"), retries, wait)
    return classify(made).select("location_id", "obs_date", "url", "attempt", "call_id", "status", "body",
                                 F.col("reason").isNull().alias("accepted"))


#: Attempts that the call log answers; the n-th is made if the ones before could pass.
LOGGED_ATTEMPTS_CTE = f"""
zones AS (SELECT *, CAST(timezone(timezone, TIMESTAMPTZ '{_ts_literal(LOGGED_AS_OF)}+00') AS DATE) - 1 AS d
          FROM locations WHERE {_requestable_sql()}),
calls AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY requested_at, call_id) AS attempt
          FROM (SELECT DISTINCT ON (call_id) * FROM api_calls)),
replies AS (SELECT r.location_id, r.d AS obs_date, r.url, r.attempt, c.call_id, c.status, c.body,
                   c.status IS NULL OR c.status = 429 OR c.status BETWEEN 500 AND 599
                     OR (c.status = 200 AND NOT coalesce(json_valid(c.body), false)) AS again
            FROM (SELECT *, {_url_sql(LOGGED_BASE_URL)} AS url, unnest([1, 2, 3]) AS attempt FROM zones) r
            LEFT JOIN calls c ON c.url = r.url AND c.attempt = r.attempt),{CLASSIFY_CTE},
attempts AS (SELECT *, reason IS NULL AS accepted FROM classified
             QUALIFY coalesce(bool_and(again) OVER (PARTITION BY location_id ORDER BY attempt
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))"""

FETCH_WITH_RETRIES_SQL = "WITH " + LOGGED_ATTEMPTS_CTE + """
SELECT location_id, obs_date, url, attempt, call_id, status, body, accepted FROM attempts"""


def _load(spark: SparkSession, documents: DataFrame, refused: DataFrame, locations: DataFrame, history_table: str,
          out_dir: str, skip_existing: bool, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Lands documents, reports them, exports the report and appends it to the history; returns the history.

    What was ``refused`` before (location_id, obs_date and reason at least)
    and the report rows without a city go to ``rejects/``.
    """
    refused.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    write_landing(documents, f"{out_dir}/landing")
    landed = with_document_stats(read_landing(spark, f"{out_dir}/landing", start, end))
    report = materialize(format_report(with_city(landed.select(*DAY_KEYS, *metrics_from_stats()), locations), keep=tuple(DAY_KEYS)))
    export_csv(report, f"{out_dir}/report")
    loads, without_city = split_loads(report)
    rejects = without_city.select(*DAY_KEYS, "reason")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in refused.schema if f.name not in rejects.columns]
    rejects.select("*", *missing).select(*refused.columns).write.mode("append").parquet(f"{out_dir}/rejects")
    append_history(spark, loads, history_table, skip_existing=skip_existing)
    return spark.table(history_table)


def run_batch(spark: SparkSession, responses: DataFrame, locations: DataFrame, history_table: str,
              out_dir: str, start: dt.date, end: dt.date, skip_existing: bool = False) -> DataFrame:
    """Extract, transform and load for the days [start, end].

    1. archive the range's replies by obs_date, bodies verbatim (``archive/``);
    2. validate them; rejects with their reason go to ``rejects/``;
    3. land each location-day's chosen document by obs_date (``landing/``;
       a rerun replaces those days);
    4. report from the landed documents and export CSV (``report/``);
    5. append to the history, one load per location-day: rows without a
       city are rejected (``missing_city``) and the rest are appended.

    Returns the history table.
    """
    in_range = F.col("obs_date").between(F.lit(start), F.lit(end))
    write_archive(responses.where(in_range), f"{out_dir}/archive")
    archived = read_archive(spark, f"{out_dir}/archive").where(in_range)
    outcomes = materialize(classify(archived).select("response_id", *DAY_KEYS, "fetched_at", "reason", *_SERIES))
    refused = outcomes.where(F.col("reason").isNotNull()).select("response_id", *DAY_KEYS, "reason")
    return _load(spark, chosen(outcomes, _SERIES), refused, locations, history_table, out_dir, skip_existing, start, end)


def run_previous_day(spark: SparkSession, locations: DataFrame, history_table: str, out_dir: str, as_of: dt.datetime,
                     send: Sender | None = None, base: str = DEFAULT_BASE_URL, retries: int = 2, wait: float = 2.0,
                     skip_existing: bool = False) -> DataFrame:
    """The scheduled run: fetches each location's local yesterday at ``as_of`` and loads it.

    ``out_dir`` belongs to the run and keeps every attempt (``archive/``), the
    requests without a usable reply and the rows without a city
    (``rejects/``), the accepted documents (``landing/``) and the exported
    report (``report/``). A rerun adds its attempts and replaces the rest.
    Returns the history table.
    """
    made = fetch(plan_previous_day(locations, as_of, base), send or over_http(), f"{out_dir}/archive", retries, wait)
    outcomes = materialize(classify(made).select(*DAY_KEYS, "attempt", "call_id", "reason", *_SERIES))
    # Only the last attempt of a request can have been accepted.
    last = outcomes.groupBy(*DAY_KEYS).agg(F.max_by(F.struct("call_id", "reason", *_SERIES), "attempt").alias("r")).select(*DAY_KEYS, "r.*")
    refused = last.where(F.col("reason").isNotNull()).select(*DAY_KEYS, "call_id", "reason")
    return _load(spark, last.where(F.col("reason").isNull()), refused, locations, history_table, out_dir, skip_existing)


def load_exports(spark: SparkSession, lines: DataFrame, history_table: str, out_dir: str) -> DataFrame:
    """Loads report CSV export folders into the history, one folder per load.

    A folder without part files, with a part file whose header is not the
    seven columns in order, or with a record lacking Date or City, loads
    nothing and is listed in ``failures/`` with its reason; every other
    folder's records are appended as text, unchanged. Returns the history.
    """
    records, failures = scan_export_lines(lines, require_keys=True)
    failures.write.mode("overwrite").parquet(f"{out_dir}/failures")
    append_history(spark, records.drop("export_dir"), history_table)
    return spark.table(history_table)
