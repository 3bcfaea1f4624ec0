import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from builders import body, locations
from wxrollup.operators.validate import classify
from wxrollup.plans.locations import plan_requests
from wxrollup.plans.pipeline import run_previous_day
from wxrollup.sources.fetch import fetch, from_log, over_http
from wxrollup import schemas

def test_fetch_archive_and_classify(spark):
    # Replies made up for the test, keyed by the requested day. The transport
    # is defined here so that it is shipped to the executors by value.
    canned = {
        "2024-01-01": (200, body([20.0, 22.0], [0.0, 0.4]), None),
        "2024-01-02": (204, "", None),
        "2024-01-03": (429, '{"error": true, "reason": "Too many requests"}', "HTTP Error 429"),
        "2024-01-04": (500, "<html>oops</html>", "HTTP Error 500"),
        "2024-01-05": (None, None, "timed out"),
        "2024-01-06": (200, "<html>maintenance</html>", None),
        "2024-01-07": (200, '{"hourly": null}', None),
    }

    def fake_transport(url, timeout):
        return canned[url.split("start_date=")[1][:10]]

    locs = locations(spark, [(1, "Mumbai", 19.07, 72.88, "Asia/Kolkata"),
                             (2, "Nowhere", 95.0, 0.0, "UTC")])          # not requestable
    reqs = plan_requests(locs, dt.date(2024, 1, 1), dt.date(2024, 1, 7))
    assert reqs.count() == 7
    url = reqs.where(F.col("obs_date") == dt.date(2024, 1, 1)).first().url
    assert url == ("https://api.open-meteo.com/v1/forecast?latitude=19.07&longitude=72.88"
                   "&hourly=temperature_2m,precipitation&start_date=2024-01-01&end_date=2024-01-01"
                   "&timezone=Asia/Kolkata")
    archive = os.path.join(tempfile.mkdtemp(prefix="wxrollup-fetch-"), "archive")
    replies = fetch(reqs, over_http(fake_transport, partitions=2), archive, wait=0.0)
    got = {r.obs_date.day: r.reason for r in classify(replies).collect()}
    assert got == {1: None, 2: "bad_status", 3: "bad_status", 4: "bad_status", 5: "bad_status",
                   6: "malformed_json", 7: "missing_series"}
    attempts = {r.obs_date.day: r["count"] for r in replies.groupBy("obs_date").count().collect()}
    assert attempts == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 3, 7: 1}        # only failures that may pass are repeated


def test_scheduled_run_loads_yesterday_once(spark):
    good = body([20.0, 22.0], [0.0, 0.4])            # made up for the test

    def fake_transport(url, timeout):
        return 200, good, None

    locs = locations(spark, [(1, "Mumbai", 19.07, 72.88, "Asia/Kolkata"), (2, "Apia", -13.8, -171.8, "Pacific/Apia"),
                             (3, "Honolulu", 21.3, -157.9, "Pacific/Honolulu")])
    as_of = dt.datetime(2024, 6, 1, 6, 0, tzinfo=dt.timezone.utc)
    table = f"scheduled_{os.getpid()}"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    try:
        for _ in range(2):                           # the second run finds its days loaded
            out = tempfile.mkdtemp(prefix="wxrollup-scheduled-")
            history = run_previous_day(spark, locs, table, out, as_of, over_http(fake_transport), skip_existing=True)
            got = {(r.City, r.Date, r.Avg_temperature) for r in history.collect()}
            assert history.count() == 3
            assert got == {("Mumbai", "31-05-2024", "21.0°C"), ("Apia", "31-05-2024", "21.0°C"), ("Honolulu", "30-05-2024", "21.0°C")}
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


def test_attempts_follow_the_call_log_and_are_sent_once(spark):
    at = lambda minute: dt.datetime(2024, 6, 2, 0, minute, tzinfo=dt.timezone.utc)
    good = body([1.0], [0.0])                        # the log is made up for the test
    calls = [(12, "u", at(3), at(3), 200, good, None), (11, "u", at(1), None, None, None, "timed out"), (11, "u", at(1), None, None, None, "timed out"),
             (10, "u", at(1), at(1), 503, "", None), (20, "v", at(1), at(1), 200, good + "]", None), (30, "x", at(0), at(0), 404, "", None)]
    day = dt.date(2024, 6, 1)
    requests = spark.createDataFrame([(1, day, "u"), (2, day, "u"), (3, day, "v"), (4, day, "w"), (5, day, "x")], "location_id long, obs_date date, url string")
    log, archive = from_log(spark.createDataFrame(calls, schemas.API_CALLS)), tempfile.mkdtemp(prefix="wxrollup-log-") + "/archive"
    rounds = []

    def send(pending, attempt):
        rounds.append((attempt, sorted(r.location_id for r in pending.collect())))
        return log(pending, attempt)

    for _ in range(2):                               # a second run makes attempts of its own
        made = fetch(requests, send, archive, retries=2, wait=0.0)
        got = sorted((r.location_id, r.attempt, r.call_id) for r in made.collect())
        assert got == [(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10), (2, 2, 11), (2, 3, 12), (3, 1, 20), (3, 2, None), (3, 3, None),
                       (4, 1, None), (4, 2, None), (4, 3, None), (5, 1, 30)]
    assert rounds == [(1, [1, 2, 3, 4, 5]), (2, [1, 2, 3, 4]), (3, [1, 2, 3, 4])] * 2
    assert spark.read.parquet(archive).count() == 2 * len(got)


def test_scheduled_run_keeps_what_it_refuses(spark):
    good = body([20.0], [0.4])                       # made up for the test

    def transport(url, timeout):
        return (500, "", None) if "latitude=2.0" in url else (200, good, None)

    locs = locations(spark, [(1, "A", 1.0, 1.0, "UTC"), (2, "B", 2.0, 1.0, "UTC"), (3, None, 3.0, 1.0, "UTC"), (4, "D", 99.0, 1.0, "UTC")])
    as_of = dt.datetime(2024, 6, 2, tzinfo=dt.timezone.utc)
    table, out = f"refusing_{os.getpid()}", tempfile.mkdtemp(prefix="wxrollup-refusing-")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    try:
        for n in (1, 2):                             # without skip_existing a rerun appends again
            history = run_previous_day(spark, locs, table, out, as_of, over_http(transport), wait=0.0)
            assert [tuple(r)[:3] for r in history.collect()] == [("01-06-2024", "A", "20.0°C")] * n
            rejects = {(r.location_id, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect()}
            assert rejects == {(2, "bad_status"), (3, "missing_city")}
            assert spark.read.json(f"{out}/landing").count() == 2
            assert spark.read.parquet(f"{out}/archive").count() == 5 * n
            assert spark.read.option("header", True).csv(f"{out}/report").count() == 2
        assert run_previous_day(spark, locs, table, out, as_of, over_http(transport), wait=0.0, skip_existing=True).count() == 2
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
