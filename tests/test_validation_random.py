import datetime as dt
import json
import random

from builders import reply, responses
from wxrollup.operators.validate import classify

SEED = 5


def expected_reason(status, text):
    """The acceptance rule restated in plain Python."""
    if status != 200:
        return "bad_status"

    def reject_constant(_):
        raise ValueError("not JSON")

    try:
        doc = json.loads(text, parse_constant=reject_constant) if text else None
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    hourly = doc.get("hourly")

    def bad(series):
        return isinstance(series, list) and any(
            not (x is None or (isinstance(x, (int, float)) and not isinstance(x, bool))) for x in series)

    if isinstance(hourly, dict) and (bad(hourly.get("temperature_2m")) or bad(hourly.get("precipitation"))):
        return "malformed_json"
    if not (isinstance(hourly, dict) and isinstance(hourly.get("temperature_2m"), list)
            and isinstance(hourly.get("precipitation"), list)):
        return "missing_series"
    return None


def random_value(rng, depth=0):
    kinds = ["num", "int", "null", "str", "bool"] + (["list", "dict"] if depth < 2 else [])
    k = rng.choice(kinds)
    return {"num": lambda: round(rng.uniform(-50, 50), 1), "int": lambda: rng.randint(-5, 40),
            "null": lambda: None, "str": lambda: rng.choice(["n/a", "27.5", "", "x"]),
            "bool": lambda: rng.random() < 0.5,
            "list": lambda: [random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))],
            "dict": lambda: {"a": random_value(rng, depth + 1)}}[k]()


def random_series(rng):
    r = rng.random()
    if r < 0.6:
        return [round(rng.uniform(-30, 40), 1) if rng.random() < 0.9 else None for _ in range(rng.randint(0, 30))]
    if r < 0.8:
        return [round(rng.uniform(0, 5), 1) for _ in range(3)] + [random_value(rng)]
    return random_value(rng)


def random_body(rng):
    # Bodies made up for the test, including broken and oddly shaped ones.
    doc = {"latitude": 19.07, "generationtime_ms": 0.05}
    if rng.random() < 0.9:
        hourly = {}
        for name in ("time", "temperature_2m", "precipitation"):
            if rng.random() < 0.9:
                hourly[name] = random_series(rng) if name != "time" else ["2024-01-01T00:00"]
        doc["hourly"] = hourly if rng.random() < 0.92 else random_value(rng)
    text = json.dumps(doc, indent=rng.choice([None, 2]))
    r = rng.random()
    if r < 0.05:
        text = text[: rng.randint(0, len(text) - 1)]
    elif r < 0.08:
        text = json.dumps([doc])
    return text


def test_classifier_matches_the_plain_rule(spark):
    rng = random.Random(SEED)
    rows, want = [], {}
    for i in range(500):
        status = rng.choice([200] * 8 + [None, 429, 500])
        text = random_body(rng) if rng.random() < 0.97 else rng.choice([None, ""])
        rows.append(reply(i, 1, dt.date(2024, 1, 1), text, status=status))
        want[i] = expected_reason(status, text)
    got = {r.response_id: r.reason for r in classify(responses(spark, rows)).collect()}
    assert got == want
    assert len({v for v in want.values()}) == 4
