"""Physical-plan properties the jobs rely on at scale."""

import re

from wxrollup.operators.documents import daily_summary
from wxrollup.plans import climate, quality
from wxrollup.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hash_exchanges(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", text))


def test_daily_summary_is_jvm_only_with_one_keyed_shuffle(spark, sf001):
    p = plan(daily_summary(tables.responses(spark, sf001)))
    assert not any(n in p for n in PYTHON_NODES)
    assert hash_exchanges(p) == 1
    assert p.count("from_json") == 1


def test_gap_fill_window_reuses_the_choice_partitioning(spark, sf001):
    p = plan(quality.hourly_gap_fill(spark, sf001))
    assert hash_exchanges(p) == 1


def test_gap_fill_gathers_no_readings(spark, sf001):
    assert "Window" not in plan(quality.hourly_gap_fill(spark, sf001))


def test_daily_windows_partition_by_location(spark, sf001):
    p = plan(climate.rolling_7day_mean(spark, sf001))
    assert "Window" in p and "SinglePartition" not in p


def test_wettest_top_k_never_moves_all_totals_to_one_task(spark, sf001):
    p = plan(climate.wettest_locations_top10(spark, sf001))
    assert "TakeOrderedAndProject" in p or "limit" in p.lower()


def test_hot_key_is_reduced_before_the_shuffle(spark):
    import datetime as dt
    from builders import body, reply, responses
    from wxrollup.operators.documents import chosen_stats
    day = dt.date(2024, 1, 1)
    # Replies made up for the test: one location-day polled 300 times (a third of
    # all rows), one reply archived 100 times, and 500 ordinary location-days.
    hot = [reply(i, 1, day, body([float(i % 40)], [0.0]),
                 fetched_at=dt.datetime(2024, 1, 2, i // 60, i % 60, tzinfo=dt.timezone.utc)) for i in range(300)]
    copies = [reply(10_000, 2, day, body([5.0], [1.0]))] * 100
    normal = [reply(20_000 + i, 3 + i, day, body([1.0], [0.0])) for i in range(500)]
    df = responses(spark, hot + copies + normal).repartition(8)
    s = chosen_stats(df)
    p = plan(s)
    exchange = p.index("Exchange hashpartitioning")
    assert "partial_max" in p[exchange:]          # the plan string lists children after parents
    got = {r.location_id: r.response_id for r in s.collect()}
    assert got[1] == 299 and got[2] == 10_000 and len(got) == 502
