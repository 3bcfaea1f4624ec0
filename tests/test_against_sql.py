"""Each report with a SQL restatement must equal it on the sf0.01 tables."""

import pytest

from compare import diff, duck
from wxrollup.plans.sql import CLASSIFIED_REPLIES_CTE
from wxrollup.plans import  locations, quality


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_fetch_delay_percentiles_against_exact_ranks(spark, con, sf001):
    """The approximate percentiles must be values whose rank is within 1% of the target."""
    got = {(r.location_id, r.month): r for r in locations.fetch_delay_percentiles(spark, sf001).collect()}
    names = ", ".join("'" + z.replace("'", "''") + "'" for z in __import__(
        "wxrollup.functions.zones", fromlist=["zone_names"]).zone_names())
    sql = "WITH " + CLASSIFIED_REPLIES_CTE + f"""
    SELECT c.location_id, date_trunc('month', c.obs_date)::DATE AS month,
           list_sort(list((epoch_us(c.fetched_at) - epoch_us(timezone(l.timezone, (c.obs_date + 1)::TIMESTAMP))) / 3600000000.0)) AS d
    FROM classified c JOIN locations l USING (location_id)
    WHERE c.reason IS NULL AND l.timezone IN ({names}) GROUP BY 1, 2"""
    want = con.execute(sql).fetchall()
    assert len(want) == len(got)
    for loc, month, delays in want:
        r = got[(loc, month)]
        n = len(delays)
        assert r.n_replies == n
        for q, v in ((0.5, r.p50_delay_hours), (0.9, r.p90_delay_hours), (0.99, r.p99_delay_hours)):
            ranks = [i + 1 for i, x in enumerate(delays) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n), (loc, month, q)


def test_approx_locations_per_day_within_five_percent(spark, con, sf001):
    got = {r.obs_date: r.n_locations for r in quality.approx_locations_per_day(spark, sf001).collect()}
    want = dict(con.execute("WITH " + CLASSIFIED_REPLIES_CTE + """
        SELECT obs_date, count(DISTINCT location_id) FROM classified WHERE reason IS NULL GROUP BY 1""").fetchall())
    assert set(got) == set(want)
    assert all(abs(got[d] - want[d]) <= 0.05 * want[d] for d in want)


def test_approx_temperature_quantiles_against_exact_ranks(spark, con, sf001):
    from wxrollup.plans.sql import CHOSEN_DOCUMENTS_CTE
    got = {r.location_id: r for r in quality.approx_temperature_quantiles(spark, sf001).collect()}
    want = con.execute("WITH " + CHOSEN_DOCUMENTS_CTE + """
        SELECT location_id, list_sort(list(temperature_2m)) FROM readings
        WHERE temperature_2m IS NOT NULL GROUP BY 1""").fetchall()
    assert len(want) == len(got)
    for loc, values in want:
        r, n = got[loc], len(values)
        assert r.n_readings == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)
