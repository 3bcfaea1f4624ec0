"""Exact decimal arithmetic on measured values.

Readings arrive as JSON numbers with a few decimals and are held as doubles.
Adding doubles in a different order can move a mean across a rounding tie,
so every sum here is taken over whole millionths and every rounding is
done once, halves away from zero. The results do not depend on row order or
partitioning.

Sums are decimals of 38 digits, so a reading far beyond all others (a broken
sensor's 1e15) counts like any other. Readings from LARGEST on fit no exact
sum: totals and means over them are null, while the highest and lowest values
still show them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Readings are summed in millionths of their unit.
SCALE = 1_000_000

#: The type of sums, in millionths.
SUM_TYPE = "decimal(38,0)"

#: Readings below WHOLE fit a long in millionths, with room for sums of many.
WHOLE, LARGEST = 1e9, 1e25

def small_micros(x: Column) -> Column:
    """The decimal value of a double below WHOLE in millionths, as a long.

    Exact for values with at most six decimals, which covers every reading.
    """
    return F.round(x * F.lit(float(SCALE))).cast("long")


def micros(x: Column) -> Column:
    """The decimal value of a double in millionths; null from LARGEST on."""
    size = F.abs(x)
    large = F.when(size < LARGEST, (x.cast("decimal(38,6)") * SCALE).cast(SUM_TYPE))
    return F.when(size < WHOLE, small_micros(x).cast(SUM_TYPE)).otherwise(large)


def _short_ratio(total: Column, n: Column, places: int) -> Column:
    """``total / n`` for a long in millionths and a long above 0 (else null)."""
    step = SCALE // (10 ** places)                    # millionths per last place
    # floor((2|t| + s n) / (2 s n)), divided as integers: doubles lose places above 2**53
    q = F.call_function("div", F.abs(total) * 2 + n * step, F.when(n > 0, n) * (2 * step))
    return F.when(total < 0, -q).otherwise(q).cast("double") / float(10 ** places)


def ratio_rounded(total: Column, n: Column, places: int = 2) -> Column:
    """``total / n`` rounded to ``places`` decimals, halves away from zero.

    ``total`` is in millionths and ``n`` a positive count; null when
    ``n`` is null or 0. Divides whole numbers, so ties are exact, and
    a zero result is always ``0.0`` (never ``-0.0``). Only totals of 2**60
    millionths and more are divided as doubles, which hold few decimals there.
    """
    n = n.cast("long")
    short = F.when(F.abs(total) < (1 << 60), total).cast("long")
    long = F.round(from_micros(total) / F.when(n > 0, n), places)
    return F.coalesce(_short_ratio(short, n, places), long)


def round_exact(x: Column, places: int = 2) -> Column:
    """A double rounded to ``places`` decimals on its decimal value, halves away from zero."""
    return F.when(F.abs(x) < WHOLE, _short_ratio(small_micros(x), F.lit(1), places)).otherwise(F.round(x, places))


def from_micros(total: Column) -> Column:
    """A sum in millionths back to a double (exact up to the double's precision)."""
    return total.cast("double") / float(SCALE)
