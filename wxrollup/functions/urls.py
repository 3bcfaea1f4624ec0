"""Forecast-API request URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxrollup.functions.text import iso_date

#: Public forecast endpoint used when no other is given.
DEFAULT_BASE_URL = "https://api.open-meteo.com/v1/forecast"
#: Hourly variables requested, in request order.
HOURLY_VARIABLES = "temperature_2m,precipitation"


def request_url(base: str, latitude: Column, longitude: Column, day: Column, timezone: Column) -> Column:
    """``base?latitude=..&longitude=..&hourly=..&start_date=<day>&end_date=<day>&timezone=..``.

    Coordinates print as the shortest text of their double; the zone is
    written as stored.
    """
    d = iso_date(day)
    return F.concat(
        F.lit(f"{base}?latitude="), latitude.cast("string"),
        F.lit("&longitude="), longitude.cast("string"),
        F.lit(f"&hourly={HOURLY_VARIABLES}&start_date="), d,
        F.lit("&end_date="), d,
        F.lit("&timezone="), timezone)


def query_parameter(url: Column, name: str) -> Column:
    """The percent-decoded value of a URL's first parameter ``name``; null when there is none.

    A plus sign stands for itself, as in the zone ``Etc/GMT+5``.
    """
    query = F.concat(F.lit("&"), F.regexp_extract(url, r"\?([^#]*)", 1))
    value = F.regexp_extract(query, f"&{name}=([^&]*)", 1)
    return F.when(query.contains(f"&{name}="), F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B"))))
