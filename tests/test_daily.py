import datetime as dt

import pytest

from builders import body, locations, reply, responses
from wxrollup.operators.documents import chosen_documents, daily_summary, readings
from wxrollup.operators.summary import format_report
from wxrollup.operators.validate import classify

# Two days of hourly values made up for the tests; they reproduce the two
# published sample report rows, including the 0.425 tie in mean precipitation.
DAY_30_T = [27.3, 27.2, 27.1, 27.1, 27.0, 27.0, 27.0, 27.2, 27.5, 27.9, 28.3, 28.6,
            28.8, 29.0, 28.9, 28.7, 28.4, 28.1, 27.8, 27.7, 27.6, 27.5, 27.4, 27.4]
DAY_30_P = [0.0, 0.0, 0.1, 0.3, 0.6, 1.2, 0.8, 0.2, 0.0, 0.0, 0.0, 0.0,
            0.0, 0.1, 0.4, 1.5, 2.3, 1.4, 0.7, 0.3, 0.2, 0.1, 0.0, 0.0]
DAY_29_T = [28.1, 28.0, 27.9, 27.9, 27.8, 27.8, 27.8, 28.0, 28.3, 28.7, 29.1, 29.5,
            29.8, 30.1, 29.9, 29.6, 29.3, 28.9, 28.7, 28.5, 28.4, 28.4, 28.3, 28.3]
DAY_29_P = [0.0, 0.0, 0.0, 0.0, 0.1, 0.2, 0.1, 0.0, 0.0, 0.0, 0.0, 0.0,
            0.0, 0.0, 0.3, 0.9, 1.6, 1.2, 0.7, 0.4, 0.2, 0.1, 0.0, 0.0]
MUMBAI = (1, "Mumbai", 19.07, 72.88, "Asia/Kolkata")


def report_rows(spark, rows, locs=(MUMBAI,)):
    d = daily_summary(responses(spark, rows), locations(spark, list(locs)))
    return sorted(tuple(r) for r in format_report(d).collect())


def test_golden_rows(spark):
    rows = [reply(1, 1, dt.date(2025, 10, 30), body(DAY_30_T, DAY_30_P)),
            reply(2, 1, dt.date(2025, 10, 29), body(DAY_29_T, DAY_29_P))]
    assert report_rows(spark, rows) == sorted([
        ("30-10-2025", "Mumbai", "29.0°C", "27.0°C", "27.77°C", "10.2mm", "0.43mm"),
        ("29-10-2025", "Mumbai", "30.1°C", "27.8°C", "28.63°C", "5.8mm", "0.24mm"),
    ])


@pytest.mark.parametrize("t,p,expected", [
    ([21.5], [0.0], ("21.5°C", "21.5°C", "21.5°C", "0.0mm", "0.0mm")),
    ([20.0, None, 23.0], [None, 1.0, None], ("23.0°C", "20.0°C", "21.5°C", "1.0mm", "1.0mm")),
    ([10.0, 20.0, 30.0], [3.0], ("30.0°C", "10.0°C", "20.0°C", "3.0mm", "3.0mm")),
    ([], [], (None, None, None, None, None)),
    ([5.0, 6.0], [None, None], ("6.0°C", "5.0°C", "5.5°C", None, None)),
    ([-0.85, 0.0], [0.85, 0.0], ("0.0°C", "-0.85°C", "-0.43°C", "0.85mm", "0.43mm")),
    ([-0.001], [0.004], ("0.0°C", "0.0°C", "0.0°C", "0.0mm", "0.0mm")),
    ([29, 27], [0, 0], ("29.0°C", "27.0°C", "28.0°C", "0.0mm", "0.0mm")),
])
def test_value_edge_cases(spark, t, p, expected):
    rows = report_rows(spark, [reply(1, 1, dt.date(2024, 1, 1), body(t, p))])
    assert rows == [("01-01-2024", "Mumbai") + expected]


def test_latest_accepted_reply_wins(spark):
    day = dt.date(2024, 1, 1)

    def at(h):
        return dt.datetime(2024, 1, 2, h, tzinfo=dt.timezone.utc)

    rows = [
        reply(10, 1, day, body([1.0], [0.0]), fetched_at=at(1)),
        reply(11, 1, day, body([2.0], [0.0]), fetched_at=at(2)),
        reply(12, 1, day, body([3.0], [0.0]), fetched_at=at(2)),   # same instant, larger id
        reply(12, 1, day, body([3.0], [0.0]), fetched_at=at(2)),   # identical copy
        reply(13, 1, day, "<html>busy</html>", status=503, fetched_at=at(3)),
        reply(14, 1, day, body([9.0], None), fetched_at=at(4)),     # missing series
    ]
    docs = chosen_documents(responses(spark, rows)).collect()
    assert [(r.response_id, r.temperature_2m) for r in docs] == [(12, [3.0])]


# Reply bodies below are made up for the tests, including the broken ones.
@pytest.mark.parametrize("status,text,reason", [
    (200, body([1.0], [0.0]), None),
    (200, body([], []), None),
    (200, body([1, None], [0.5, None]), None),
    (204, "", "bad_status"),
    (None, None, "bad_status"),
    (429, '{"error": "rate limited"}', "bad_status"),
    (200, None, "malformed_json"),
    (200, "", "malformed_json"),
    (200, '{"hourly": {"temperature_2m": [1.0, 2', "malformed_json"),
    (200, "[1, 2]", "malformed_json"),
    (200, body([1.0], [0.0]) + "]", "malformed_json"),
    (200, body([1.0], [0.0]) + "\n] <html>", "malformed_json"),
    (200, body([1.0], [0.0]) + ']{"hourly": {}}', "malformed_json"),
    (200, body([1.0], [0.0]) + "}", "malformed_json"),
    (200, body([1.0], [0.0], extra=[{}]) + " \n", None),
    (200, '"text"', "malformed_json"),
    (200, body([1.0, "n/a"], [0.0]), "malformed_json"),
    (200, body(["27.5"], [0.0]), "malformed_json"),
    (200, body(["NaN"], [0.0]), "malformed_json"),
    (200, body([[1.0]], [0.0]), "malformed_json"),
    (200, body([1.0, "n/a"], None), "malformed_json"),
    (200, '{"daily": {}}', "missing_series"),
    (200, '{"hourly": null}', "missing_series"),
    (200, '{"hourly": "abc"}', "missing_series"),
    (200, '{"hourly": [1, 2]}', "missing_series"),
    (200, body([1.0], None), "missing_series"),
    (200, '{"hourly": {"temperature_2m": [1.0]}}', "missing_series"),
    (200, '{"hourly": {"temperature_2m": "abc", "precipitation": [0.0]}}', "missing_series"),
    (200, '{"hourly": {"temperature_2m": {"a": 1}, "precipitation": [0.0]}}', "missing_series"),
    (200, '{"Hourly": {"temperature_2m": [1.0], "precipitation": [0.0]}}', "missing_series"),
    (200, '{"hourly": {"Temperature_2m": [1.0], "precipitation": [0.0]}}', "missing_series"),
])
def test_reasons(spark, status, text, reason):
    rows = [reply(1, 1, dt.date(2024, 1, 1), text, status=status)]
    got = classify(responses(spark, rows)).select("reason").collect()
    assert [r.reason for r in got] == [reason]


def test_readings_pad_and_empty(spark):
    rows = [reply(1, 1, dt.date(2024, 1, 1), body([1.0, 2.0, 3.0], [0.5])),
            reply(2, 1, dt.date(2024, 1, 2), body([], []))]
    got = sorted((r.obs_date.day, r.pos, r.temperature_2m, r.precipitation)
                 for r in readings(chosen_documents(responses(spark, rows))).collect()
                 if r.pos is not None)
    assert got == [(1, 0, 1.0, 0.5), (1, 1, 2.0, None), (1, 2, 3.0, None)]
    empty = [r for r in readings(chosen_documents(responses(spark, rows))).collect() if r.obs_date.day == 2]
    assert [(r.pos, r.temperature_2m, r.precipitation) for r in empty] == [(None, None, None)]


def test_unknown_location_gives_null_city(spark):
    rows = report_rows(spark, [reply(1, 99, dt.date(2024, 1, 1), body([1.0], [0.0]))])
    assert rows[0][1] is None


def test_partitioning_does_not_change_results(spark):
    rows = [reply(i, i % 3, dt.date(2024, 1, 1 + i % 5), body([0.1 * i, -0.85, 0.05], [0.425, 0.0]))
            for i in range(60)]
    base = daily_summary(responses(spark, rows)).collect()
    shuffled = daily_summary(responses(spark, rows).repartition(7).orderBy("body")).collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, shuffled))
    for r in base:
        if r.Avg_temperature is not None:
            assert r.Min_temperature <= r.Avg_temperature <= r.Max_temperature
