"""I-Match fingerprints: hashes of the telling terms of a text, over several random lexicons.

Terms that stand in very many or very few documents say little or change
easily, so only those within a band of inverse document frequency count. The
lexicon of the band is cut into random subsets of different density. For each
subset the text's distinct terms in it, sorted, are hashed together: a part of
a fingerprint stays the same until a term of its subset comes or goes. Sparse
subsets tell how alike long texts are, dense ones short texts.

Everything here is DataFrame operations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxrollup.llm.filters import bit_table, holds

#: Shares of all documents that a term of the lexicon stands in. At most (distinct terms of a text) / LEAST_SHARE
#: terms can stand in that many, so the lexicon is bounded.
LEAST_SHARE, MOST_SHARE = 0.002, 0.05

#: A subset takes one in so many terms of the lexicon; SUBSETS disjoint subsets of each density.
DENSITIES = (16, 64, 256, 1024)
SUBSETS = 16


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once for each row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _terms(text: Column) -> Column:
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\n\x0B\f\r]+")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(documents: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> Column:
    """The terms within the band, counted over the texts of all ``documents``."""
    total = documents.count()
    counts = documents.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    return bit_table(counts.filter((F.col("count") >= max(2, least * total)) & (F.col("count") <= most * total)).select("term"))


def fingerprint(text: Column, terms: Column) -> Column:
    """A hash for every subset of the lexicon ``terms``, four hex digits each; ``....`` where a text has none of its terms.

    Null texts are empty. Equal texts have equal fingerprints. In a text without any term of the lexicon all terms count, and
    hashes of the whole text take the place of the sparsest subsets, so that only its copies have the same fingerprint.
    """
    def at_density(own: Column, k: int) -> Column:
        # Each density goes by bits of its own.
        part = lambda t: F.shiftrightunsigned(t, 22 + 10 * k).bitwiseAND(F.lit(DENSITIES[k] - 1))
        return _once(F.filter(own, lambda t: part(t) < SUBSETS), lambda some: F.transform(
            F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.xxhash64(F.filter(some, lambda t: part(t) == i))))

    last = len(DENSITIES) - 1
    whole = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.xxhash64(F.coalesce(text, F.lit("")), i))
    hashes = lambda own: F.concat(*(at_density(own["terms"], k) for k in range(last)),
                                  F.when(own["bare"], whole).otherwise(at_density(own["terms"], last)))
    chosen = lambda every: _once(F.filter(every, lambda t: holds(terms, t)), lambda some: F.struct(
        F.when(F.size(some) == 0, every).otherwise(some).alias("terms"), (F.size(some) == 0).alias("bare")))
    own = _once(F.array_sort(_terms(text)), chosen)
    nothing = F.xxhash64(F.array().cast("array<bigint>"))
    return F.array_join(F.transform(_once(own, hashes), lambda h: F.when(h == nothing, F.lit("....")).otherwise(
        F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFF))), 4, "0"))), "")


def likeness(one: Column, two: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 (equal): the best share of equal hashes among subsets of one density."""
    shares = []
    for k in range(len(DENSITIES)):
        at = [F.array(*(F.substring(c, 4 * (SUBSETS * k + i) + 1, 4) for i in range(SUBSETS))) for c in (one, two)]
        pairs = F.filter(F.arrays_zip(at[0].alias("a"), at[1].alias("b")), lambda p: (p["a"] != "....") | (p["b"] != "...."))
        equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
        shares.append(equal / F.greatest(F.size(pairs), F.lit(4)))
    return F.when(one == two, 1.0).otherwise(F.greatest(*shares)).cast("double")
