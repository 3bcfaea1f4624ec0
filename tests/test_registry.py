import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import body, locations, reply, responses
from wxrollup.operators.validate import classify, series_length
from wxrollup.plans.locations import label_conflicts, local_days, plan_requests, validate_locations

UTC = dt.timezone.utc


def test_local_midnight_in_kolkata(spark):
    locs = locations(spark, [(1, "Mumbai", 19.07, 72.88, "Asia/Kolkata"), (2, "X", 0.0, 0.0, "asia/kolkata"),
                             (3, "Y", 0.0, 0.0, None), (4, "Z", 0.0, 0.0, "GMT+5"), (5, "T", 0.0, 0.0, "Asia/Tokyo")])
    before = {r.location_id: r for r in local_days(locs, dt.datetime(2024, 1, 1, 18, 29, tzinfo=UTC)).collect()}
    after = {r.location_id: r for r in local_days(locs, dt.datetime(2024, 1, 1, 18, 30, tzinfo=UTC)).collect()}
    assert before[1].previous_day == dt.date(2023, 12, 31)
    assert after[1].previous_day == dt.date(2024, 1, 1)
    assert all(before[i].local_date is None for i in (2, 3, 4))
    tokyo = {r.location_id: r for r in local_days(locs, dt.datetime(2024, 1, 1, 15, 0, tzinfo=UTC)).collect()}[5]
    assert (tokyo.local_date, tokyo.previous_day) == (dt.date(2024, 1, 2), dt.date(2024, 1, 1))


def test_request_url_numbers_print_shortest(spark):
    locs = locations(spark, [(1, "A", 19.07, -0.5, "UTC"), (2, "B", 12.0, 179.9, "Europe/Berlin"),
                             (3, "C", None, 1.0, "UTC"), (4, "D", 1.0, 181.0, "UTC"), (5, "E", 1.0, 1.0, "Europe/Berln")])
    got = {r.location_id: r.url for r in plan_requests(locs, dt.date(2024, 3, 5), dt.date(2024, 3, 5), "http://x/f").collect()}
    assert got == {
        1: "http://x/f?latitude=19.07&longitude=-0.5&hourly=temperature_2m,precipitation"
           "&start_date=2024-03-05&end_date=2024-03-05&timezone=UTC",
        2: "http://x/f?latitude=12.0&longitude=179.9&hourly=temperature_2m,precipitation"
           "&start_date=2024-03-05&end_date=2024-03-05&timezone=Europe/Berlin",
    }


def test_location_rules(spark):
    # Registry rows made up for the test.
    locs = locations(spark, [(1, "Ok", 1.0, 1.0, "UTC"), (2, "  \t", 91.0, 1.0, "UTC"),
                             (3, None, 1.0, None, " UTC"), (4, "Fine", -90.0, 180.0, "Pacific/Auckland")])
    got = {r.location_id: (r.valid, r.reasons) for r in validate_locations(locs).collect()}
    assert got == {1: (True, []), 2: (False, ["bad_coordinates", "missing_city"]),
                   3: (False, ["bad_coordinates", "bad_timezone", "missing_city"]), 4: (True, [])}


def test_city_labels_merge_case_space_and_normal_form(spark):
    # City labels made up for the test; "Nordhaven" appears composed and decomposed.
    locs = locations(spark, [(1, "Nordhaven", 0.0, 0.0, "UTC"), (2, " NORDHAVEN ", 0.0, 0.0, "UTC"),
                             (3, "nordhaven", 0.0, 0.0, "UTC"), (4, "Uliskñor", 0.0, 0.0, "UTC"),
                             (5, "Uliskñor", 0.0, 0.0, "UTC"), (6, "  ", 0.0, 0.0, "UTC"),
                             (7, None, 0.0, 0.0, "UTC"), (8, "Solo", 0.0, 0.0, "UTC")])
    got = {r.label: r.location_ids for r in label_conflicts(locs).collect()}
    assert got == {"nordhaven": [1, 2, 3], "uliskñor": [4, 5]}


def test_time_lengths(spark):
    rows = [reply(1, 1, dt.date(2024, 1, 1), body([1.0], [0.0], time=["2024-01-01T00:00"])),
            reply(2, 1, dt.date(2024, 1, 1), body([1.0], [0.0])),
            reply(3, 1, dt.date(2024, 1, 1), '{"hourly": {"time": "2024", "temperature_2m": [], "precipitation": []}}')]
    c = classify(responses(spark, rows), with_time=True)
    got = {r.response_id: r.n for r in c.select("response_id", series_length(F.col("time_json")).alias("n")).collect()}
    assert got == {1: 1, 2: None, 3: None}


def test_request_day_mismatch_slip_and_backfill(spark):
    from wxrollup.plans.locations import day_mismatches
    locs = locations(spark, [(1, "Tokyo", 35.68, 139.69, "Asia/Tokyo")])
    day = dt.date(2024, 1, 1)
    rows = [reply(1, 1, day, body([1.0], [0.0]), fetched_at=dt.datetime(2024, 1, 1, 16, 0, tzinfo=UTC)),
            reply(2, 1, day, body([1.0], [0.0]), fetched_at=dt.datetime(2024, 1, 1, 14, 0, tzinfo=UTC)),
            reply(3, 1, day, body([1.0], [0.0]), fetched_at=dt.datetime(2024, 1, 10, 1, 0, tzinfo=UTC))]
    got = {r.response_id: (r.fetched_local_date, r.days_off) for r in day_mismatches(responses(spark, rows), locs).collect()}
    assert got == {2: (dt.date(2024, 1, 1), 1), 3: (dt.date(2024, 1, 10), -8)}
