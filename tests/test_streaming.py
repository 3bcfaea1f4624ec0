import datetime as dt
import os
import tempfile
import uuid

import pytest

from builders import UTC, body, locations, reply, responses
from wxrollup import schemas
from wxrollup.operators.documents import daily_summary
from wxrollup.streaming.archive import archive_dedup_stream, current_daily, dedup_replies, report_upsert_stream, upsert_daily
from wxrollup.streaming.history import incremental_load
from wxrollup.streaming.monitor import fetch_health_windows, fetch_sessions, health_windows, polling_sessions, _run_complete
from wxrollup.streaming.outages import outage_alerts
from wxrollup.streaming.sources import landed_stream, reply_stream

DAY = dt.date(2024, 1, 1)


def at(h, m=0):
    return dt.datetime(2024, 1, 2, h, m, tzinfo=UTC)


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="wxrollup-stream-"), uuid.uuid4().hex)


def arrive(spark, where, name, rows, schema=schemas.API_RESPONSES):
    """Writes one arrival file of replies or landings made up for the tests."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(where, "in", name))


def test_dedup_survives_restart(spark):
    base = folder()
    first = [reply(1, 1, DAY, body([1.0], [0.0])), reply(1, 1, DAY, body([1.0], [0.0])),
             reply(2, 1, DAY, "", status=500)]
    second = [reply(2, 1, DAY, "", status=500), reply(3, 2, DAY, body([2.0], [0.0]))]
    arrive(spark, base, "a", first)
    dedup_replies(reply_stream(spark, f"{base}/in", "*.parquet"), f"{base}/out", f"{base}/ck")
    arrive(spark, base, "b", second)
    dedup_replies(reply_stream(spark, f"{base}/in", "*.parquet"), f"{base}/out", f"{base}/ck")
    dedup_replies(reply_stream(spark, f"{base}/in", "*.parquet"), f"{base}/out", f"{base}/ck")
    ids = sorted(r.response_id for r in spark.read.parquet(f"{base}/out").collect())
    assert ids == [1, 2, 3]


def test_health_windows_restart_counts_once(spark):
    base = folder()
    arrive(spark, base, "a", [reply(1, 1, DAY, body([1.0], [0.0]), fetched_at=at(0, 5)),
                              reply(2, 1, DAY, "", status=None, fetched_at=at(0, 50))])
    _run_complete(health_windows(reply_stream(spark, f"{base}/in", "*.parquet")), f"{base}/out", f"{base}/ck")
    # a late copy of reply 2, a late reply for the first hour and a bad body in the second
    arrive(spark, base, "b", [reply(2, 1, DAY, "", status=None, fetched_at=at(0, 50)),
                              reply(4, 1, DAY, body([1.0], [0.0]), status=429, fetched_at=at(0, 59)),
                              reply(3, 2, DAY, "{oops", fetched_at=at(1, 0))])
    _run_complete(health_windows(reply_stream(spark, f"{base}/in", "*.parquet")), f"{base}/out", f"{base}/ck")
    got = {r.window_start.hour: tuple(r)[1:] for r in spark.read.parquet(f"{base}/out").collect()}
    assert got == {0: (3, 1, 1, 1, 0), 1: (1, 0, 0, 0, 1)}


def test_sessions_split_on_gaps_over_30_minutes(spark):
    base = folder()
    arrive(spark, base, "a", [reply(1, 1, DAY, body([1.0], [0.0]), fetched_at=at(0, 0)),
                              reply(2, 1, DAY, "", status=500, fetched_at=at(0, 30)),
                              reply(3, 1, DAY, body([1.0], [0.0]), fetched_at=at(1, 1)),
                              reply(4, 2, DAY, body([1.0], [0.0]), fetched_at=at(0, 10))])
    _run_complete(polling_sessions(reply_stream(spark, f"{base}/in", "*.parquet")), f"{base}/out", f"{base}/ck")
    got = sorted((r.location_id, r.session_start, r.session_end, r.n_fetches, r.n_accepted)
                 for r in spark.read.parquet(f"{base}/out").collect())
    assert got == [(1, at(0, 0).replace(tzinfo=None), at(1, 0).replace(tzinfo=None), 2, 1),
                   (1, at(1, 1).replace(tzinfo=None), at(1, 31).replace(tzinfo=None), 1, 1),
                   (2, at(0, 10).replace(tzinfo=None), at(0, 40).replace(tzinfo=None), 1, 1)]


def test_upsert_stream_equals_batch_summary(spark):
    base = folder()
    later = [reply(2, 1, DAY, body([5.0], [1.0]), fetched_at=at(5)),
             reply(5, 2, DAY, body([7.0, None], [0.25, 0.5]), fetched_at=at(1))]
    earlier = [reply(1, 1, DAY, body([1.0], [0.0]), fetched_at=at(1)),
               reply(3, 1, DAY, body([9.0], None), fetched_at=at(9)),        # rejected: never wins
               reply(2, 1, DAY, body([5.0], [1.0]), fetched_at=at(5))]       # replayed copy
    arrive(spark, base, "a", later)
    upsert_daily(reply_stream(spark, f"{base}/in", "*.parquet"), f"{base}/changes", f"{base}/ck")
    arrive(spark, base, "b", earlier)
    upsert_daily(reply_stream(spark, f"{base}/in", "*.parquet"), f"{base}/changes", f"{base}/ck")
    locs = spark.createDataFrame([(1, "A", 0.0, 0.0, "UTC")], schemas.LOCATIONS)
    got = current_daily(spark, f"{base}/changes", locs).collect()
    want = daily_summary(responses(spark, later + earlier), locs).select(*current_daily(
        spark, f"{base}/changes", locs).columns).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)


def test_incremental_load_runs(spark):
    base = folder()
    table = f"wx_inc.h_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS wx_inc LOCATION '{folder()}'")
    locs = spark.createDataFrame([(7, "Mumbai", 19.07, 72.88, "Asia/Kolkata")], schemas.LOCATIONS)

    def landing(day, t, when, content=None):
        path = f"landing/location_id=7/weather_date-{day}.json"
        return (path, content if content is not None else body(t, [0.0]), when)

    def run():
        incremental_load(spark, landed_stream(spark, f"{base}/in", "*.parquet", 1), locs, table,
                         f"{base}/ck", f"{base}/rejects")
        return spark.table(table).count()

    arrive(spark, base, "001", [landing("2024-01-01", [20.0], at(1)),
                                ("landing/location_id=7/weather_date-2024-01-01.json.tmp", "", at(1))],
           schemas.LANDED_FILES)
    assert run() == 1
    arrive(spark, base, "002", [landing("2024-01-02", [21.0], at(2)),
                                landing("2024-01-01", [99.0], at(3)),          # later re-landing: key exists
                                landing("2024-01-03", None, at(3), "")],       # zero-byte file: rejected
           schemas.LANDED_FILES)
    assert run() == 2
    assert run() == 2
    rows = {r.Date: r.Max_temperature for r in spark.table(table).collect()}
    assert rows == {"01-01-2024": "20.0°C", "02-01-2024": "21.0°C"}
    reasons = {r.reason for r in spark.read.parquet(f"{base}/rejects").collect()}
    assert reasons == {"malformed_json"}




def test_incremental_load_from_json_files_on_disk(spark):
    base = folder()
    landing = os.path.join(base, "landing", "location_id=7")
    os.makedirs(landing)
    table = f"wx_inc.f_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS wx_inc LOCATION '{folder()}'")
    locs = spark.createDataFrame([(7, "Mumbai", 19.07, 72.88, "Asia/Kolkata")], schemas.LOCATIONS)
    from wxrollup.streaming.sources import landing_files_stream

    def land(day, t):
        # A landed reply file made up for the test, indented over several lines.
        with open(os.path.join(landing, f"weather_date-{day}.json"), "w") as fh:
            fh.write('{\n  "hourly": {\n    "temperature_2m": %s,\n    "precipitation": [0.0]\n  }\n}\n' % t)

    def run():
        incremental_load(spark, landing_files_stream(spark, os.path.join(base, "landing")), locs, table,
                         f"{base}/ck", f"{base}/rejects")
        return sorted((r.Date, r.Max_temperature) for r in spark.table(table).collect())

    land("2024-01-01", "[20.0, 21.5]")
    assert run() == [("01-01-2024", "21.5°C")]
    land("2024-01-02", "[19.0]")
    assert run() == [("01-01-2024", "21.5°C"), ("02-01-2024", "19.0°C")]
    assert run() == [("01-01-2024", "21.5°C"), ("02-01-2024", "19.0°C")]


@pytest.mark.parametrize("query, rows", [
    (fetch_health_windows, 4),
    (fetch_sessions, 4),
    (outage_alerts, 1),
    (report_upsert_stream, 1),
    (archive_dedup_stream, 4),
])
def test_table_of_part_files_is_streamed_whole(spark, query, rows):
    data_dir = folder()
    replies = [reply(i, 1, DAY, "", status=500, fetched_at=at(2 * i)) for i in range(3)]
    replies.append(reply(3, 1, DAY, body([1.0], [0.0]), fetched_at=at(9)))
    responses(spark, replies).repartition(2).write.parquet(f"{data_dir}/api_responses.parquet")
    locations(spark, [(1, "A", 0.0, 0.0, "UTC")]).write.parquet(f"{data_dir}/locations.parquet")
    assert query(spark, data_dir).count() == rows
