"""Text forms used by the report and history table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unit suffixes of the report columns, written straight after the number.
TEMPERATURE_UNIT = "°C"
PRECIPITATION_UNIT = "mm"

#: Day format of the report's Date column and of request URLs.
REPORT_DATE_FORMAT = "dd-MM-yyyy"
ISO_DATE_FORMAT = "yyyy-MM-dd"


def with_unit(x: Column, unit: str) -> Column:
    """A number printed as the shortest text of its double plus a unit, no space.

    ``29.0`` becomes ``29.0°C``; null stays null (``concat`` is null-strict).
    """
    return F.concat(x.cast("double").cast("string"), F.lit(unit))


def report_date(d: Column) -> Column:
    """A date as ``dd-MM-yyyy``."""
    return F.date_format(d, REPORT_DATE_FORMAT)


def iso_date(d: Column) -> Column:
    """A date as ``yyyy-MM-dd``."""
    return F.date_format(d, ISO_DATE_FORMAT)


def strip_unit(x: Column, unit: str) -> Column:
    """Inverse of :func:`with_unit`: the number before a trailing unit, as a double.

    Null when the text is null, does not end with the unit, or the rest is
    not a plain decimal number (``29°C`` gives 29.0).
    """
    body = F.when(x.endswith(unit), x.substr(F.lit(1), F.length(x) - len(unit)))
    number = F.when(body.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), body)
    return number.try_cast("double")
