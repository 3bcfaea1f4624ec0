"""Small inputs built inside the tests."""

import datetime as dt
import json

from wxrollup import schemas

UTC = dt.timezone.utc


def body(t, p, time=None, **extra) -> str:
    """A reply body with the given hourly series (made up for the tests)."""
    hourly = {"temperature_2m": t, "precipitation": p}
    if time is not None:
        hourly["time"] = time
    doc = {"latitude": 19.07, "longitude": 72.88, "hourly": hourly}
    doc.update(extra)
    return json.dumps(doc)


def reply(response_id, location_id, day, text, status=200, fetched_at=None, error=None):
    fetched_at = fetched_at or dt.datetime.combine(day + dt.timedelta(days=1), dt.time(0, 5), UTC)
    return (response_id, location_id, day, status, text, error, fetched_at)


def responses(spark, rows):
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def locations(spark, rows):
    return spark.createDataFrame(rows, schemas.LOCATIONS)
