"""Membership of hashes in a bounded table of bits, as column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a table; it takes this / 8 bytes in every task.
FILTER_BITS = 1 << 21


def bit_table(hashes: DataFrame, bits: int = FILTER_BITS) -> Column:
    """A constant array of 64-bit words with the bit of every hash in the only column of ``hashes`` set."""
    place = F.pmod(F.col(hashes.columns[0]), F.lit(bits))
    words = (hashes.select(place.alias("p")).groupBy(F.shiftright("p", 6).alias("k"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(p % 64 AS int)))").alias("w")).collect())
    table = ["0"] * (bits // 64)
    for row in words:                                        # at most bits / 64 rows
        table[row["k"]] = str(row["w"])
    return F.split(F.lit(",".join(table)), ",").cast("array<bigint>")


def holds(table: Column, value: Column, bits: int = FILTER_BITS) -> Column:
    """Whether the bit of ``value`` is set; always so for the hashes of the table, rarely for others."""
    place = F.pmod(value, F.lit(bits))
    return F.getbit(F.get(table, F.shiftright(place, 6).cast("int")), (place % 64).cast("int")) == 1
