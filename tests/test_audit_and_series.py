"""Merged series, outages, neighbours and corrections on small rows made up here, against plain Python versions."""

import datetime as dt
import math
import os
import random
import tempfile
from decimal import Decimal

import pytest

from builders import UTC, body, locations, reply, responses
from test_streaming import arrive
from wxrollup import schemas
from wxrollup.plans.audit import compare_neighbours, growth
from wxrollup.streaming.outages import current_outages, record_outcomes
from wxrollup.streaming.sources import reply_stream

DAY = dt.date(2024, 1, 1)


def brute_outages(rows, least=3):
    out, distinct = [], {r[0]: r for r in rows}
    for place in {r[1] for r in rows}:
        run = []
        for r in [*sorted((r for r in distinct.values() if r[1] == place), key=lambda r: (r[6], r[0])), None]:
            if r and r[3] != 200:
                run.append(r)
                continue
            if len(run) >= least:
                out.append((place, run[0][0], run[0][6].replace(tzinfo=None), len(run), r and r[6].replace(tzinfo=None)))
            run = []
    return sorted(out)


def test_late_replies_join_and_split_outages_across_restarts(spark):
    r = random.Random(4)
    at = lambda: dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=r.randint(0, 120))
    rows = [reply(i, r.choice([1, 1, 1, 2, 3]), DAY, body([1.0], [0.0]), status=r.choice([200, 500, 500, 500]), fetched_at=at()) for i in range(240)]
    rows += rows[:30]
    r.shuffle(rows)
    base, seen = tempfile.mkdtemp(prefix="wxrollup-outages-"), []
    for part in range(3):                            # each part arrives late for the ones before
        new = rows[part::3]
        seen += new
        arrive(spark, base, f"part{part}", new)
        for _ in range(1 + part % 2):                # a restart without news changes nothing
            record_outcomes(reply_stream(spark, f"{base}/in", "*.parquet"), f"{base}/outcomes", f"{base}/checkpoint")
        got = sorted((o.location_id, o.first_response_id, o.started_at, o.n_failures, o.recovered_at)
                     for o in current_outages(spark, f"{base}/outcomes").collect())
        assert got == brute_outages(seen)


@pytest.mark.parametrize("radius", [250.0, 2000.0])
def test_neighbours_match_all_pairs_at_poles_and_date_line(spark, radius):
    r = random.Random(8)
    places = [(0.0, 179.9), (0.5, -179.8), (89.9, 10.0), (89.8, -170.0), (-89.0, 0.0), (-90.0, 77.0), (10.0, 10.0), (10.0, 10.0), (10.0, 12.0),
              (95.0, 0.0), (None, 1.0)] + [(r.uniform(-90, 90), r.uniform(-180, 180)) for _ in range(40)]
    values = {i: round(r.uniform(-30, 40), 2) if i % 9 else None for i in range(len(places))}
    daily = spark.createDataFrame([(i, DAY, v) for i, v in values.items()], "location_id long, obs_date date, Avg_temperature double")
    registry = locations(spark, [(i, "same", *p, "UTC") for i, p in enumerate(places)])

    def km(a, b):
        (x, o), (y, p) = (map(math.radians, s) for s in (a, b))
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((y - x) / 2) ** 2 + math.cos(x) * math.cos(y) * math.sin((p - o) / 2) ** 2)))

    want = {}
    valid = [i for i, p in enumerate(places) if p[0] is not None and abs(p[0]) <= 90 and values[i] is not None]
    for i in valid:
        near = [Decimal(str(values[k])) for k in valid if k != i and km(places[i], places[k]) <= radius]
        if near:
            cents = lambda x: float(x.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")) + 0.0
            mean = sum(near) / len(near)
            want[i] = (len(near), cents(mean), cents(Decimal(str(values[i])) - mean))
    got = {x.location_id: (x.n_neighbours, x.neighbour_mean, x.difference) for x in compare_neighbours(daily, registry, radius).collect()}
    assert got == want and len(want) > 5


def test_growth_counts_match_a_plain_scan(spark):
    r = random.Random(2)
    at = lambda load: dt.datetime(2024, 1, 1, load % 5, tzinfo=UTC)
    rows = [(n, at(n) + dt.timedelta(minutes=r.randint(0, 3)), r.choice(["01-01-2024", "02-01-2024", None]), r.choice(["A", "A ", None]),
             r.choice(["1.0°C", None]), None, None, None, None) for n in (r.randint(1, 12) for _ in range(150))]
    begun = {n: min(x[1] for x in rows if x[0] == n) for n in {x[0] for x in rows}}
    rank = {n: i for i, n in enumerate(sorted(begun, key=lambda n: (begun[n], n)))}
    want = set()
    for load, day in {(x[0], x[2]) for x in rows}:
        own, before = [x for x in rows if x[0] == load and x[2] == day], [x for x in rows if rank[x[0]] < rank[load] and x[2] == day]
        want.add((load, day, begun[load].replace(tzinfo=None), len(own), sum(x[3] in {y[3] for y in before} for x in own),
                  sum(x[2:] in {y[2:] for y in before} for x in own), len(own) + len(before)))
    assert set(map(tuple, growth(spark.createDataFrame(rows, schemas.HISTORY_LOADS)).collect())) == want
