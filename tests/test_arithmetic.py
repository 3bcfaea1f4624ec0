import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from builders import body, reply, responses
from wxrollup.operators.documents import daily_summary


def _round(x: Decimal) -> float:
    return float(x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) + 0.0


def expected(values):
    xs = [Decimal(str(v)) for v in values if v is not None]
    if not xs:
        return None, None, None
    return _round(max(xs)), _round(min(xs)), _round(sum(xs) / len(xs))


def test_metrics_match_decimal_arithmetic(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for i in range(400):
        n = rng.randint(0, 30)
        # Values made up for the test: one to three decimals, both signs, some nulls,
        # and many near-ties so that rounding direction matters.
        t = [None if rng.random() < 0.1 else round(rng.uniform(-40, 45), rng.choice([1, 2, 3])) for _ in range(n)]
        p = [None if rng.random() < 0.1 else round(rng.choice([0.0, 0.0, rng.uniform(0, 9)]), 1) for _ in range(rng.randint(0, 30))]
        rows.append(reply(i, i, dt.date(2024, 1, 1), body(t, p)))
        hi, lo, mean = expected(t)
        ps = [Decimal(str(v)) for v in p if v is not None]
        total = _round(sum(ps)) if ps else None
        pmean = _round(sum(ps) / len(ps)) if ps else None
        want[i] = (hi, lo, mean, total, pmean)
    got = {r.location_id: (r.Max_temperature, r.Min_temperature, r.Avg_temperature,
                           r.Total_precipitation, r.Avg_precipitation)
           for r in daily_summary(responses(spark, rows)).collect()}
    assert got == want


def test_readings_far_beyond_all_others_stop_no_job(spark):
    # Broken sensors, made up for the test.
    series = {1: [1e15, 20.5, None], 2: [-1e15, 1e15, 0.01], 3: [1e300, 2.0], 4: [20.25, 20.26], 5: [8e24] * 3, 6: [999_999_999.99, 1e9]}
    rows = [reply(i, i, dt.date(2024, 1, 1), body(t, t)) for i, t in series.items()]
    df = responses(spark, rows)
    got = {r.location_id: (r.Max_temperature, r.Min_temperature, r.Avg_temperature, r.Total_precipitation) for r in daily_summary(df).collect()}
    assert got.pop(3) == (1e300, 2.0, None, None)
    for i in got:
        total = _round(sum(Decimal(str(v)) for v in series[i] if v is not None))
        assert got[i] == (*expected(series[i]), total)
