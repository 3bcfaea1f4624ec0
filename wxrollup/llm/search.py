"""Ranked lexical search: the documents that share most with each of a set of items.

Documents are reduced to the terms that any item has. Tasks build trees of
them: a document is the path of its terms, the most frequent first, so alike
documents share the beginnings of their paths. Every branch knows how often
each term occurs at most in one of its documents, and their least length
factor m. Together these bound the scores below it, so that the search for an
item goes down the most promising branch first and leaves out all that can't
reach the best documents found so far.

All documents are searched, and the result is exact.
"""

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrollup.llm import tables

#: Documents found for each item.
TOP = 10

#: Different terms of the items that are looked for in one pass over the documents; a single item may have more.
TERMS_A_PASS = 20_000

#: Cells of a tree's table of documents and terms (4 bytes each), and documents that a branch isn't divided below.
TREE_CELLS, LEAF = 1 << 23, 16

#: Levels of branches in a tree; what lies deeper is a flat list of leaves.
DEEPEST = 100

#: Terms are runs of letters and digits; all characters beyond ASCII count as letters.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z as a-z."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def part_scores(weights: np.ndarray, counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The scores of rows of term counts with length factors ``m``; they grow with the counts and shrink with m."""
    counts = counts.astype(np.int64)
    return (weights * ((1_000_000_000 * counts) // np.maximum(1000 * counts + 8 * m[:, None], 1))).sum(1)


class TermTree:
    """Documents as paths of terms; branches know the largest counts and the least m below them."""

    def __init__(self, rows: list[tuple[int | None, int, list[int], list[int]]], width: int):
        """``rows`` hold doc_id, m, terms (numbers below ``width``, the most frequent first) and their counts."""
        rows = sorted(rows, key=lambda r: r[2])
        self.ids, self.m = [r[0] for r in rows], np.array([r[1] for r in rows], np.int64)
        self.paths = [r[2] for r in rows]
        self.counts = np.zeros((len(rows), width), np.int32)
        sizes = [len(p) for p in self.paths]
        self.counts[np.repeat(np.arange(len(rows)), sizes), np.concatenate(self.paths)] = np.concatenate([r[3] for r in rows])
        self.root = self._branch(0, len(rows), 0, DEEPEST)

    def _branch(self, low: int, high: int, depth: int, levels: int) -> tuple:
        """The children of a range of documents that share ``depth`` terms: begins, ends, largest counts, least m and branches."""
        paths = self.paths
        while depth < len(paths[low]) and paths[low][depth:depth + 1] == paths[high - 1][depth:depth + 1]:
            depth += 1
        begins = [low]
        if levels and paths[low] != paths[high - 1]:
            cuts = [low, *(i for i in range(low + 1, high) if paths[i][depth:depth + 1] != paths[i - 1][depth:depth + 1]), high]
            for a, b in zip(cuts[1:-1], cuts[2:], strict=True):
                if b - begins[-1] > LEAF:                    # smaller neighbours share a child
                    begins.append(a)
        else:                                                # copies, or one long chain: any cut will do
            begins = list(range(low, high, LEAF))
        ends = [*begins[1:], high]
        below = [self._branch(a, b, depth, levels - 1) if b - a > LEAF else None for a, b in zip(begins, ends, strict=True)]
        at = np.array(begins) - low
        return begins, ends, np.maximum.reduceat(self.counts[low:high], at), np.minimum.reduceat(self.m[low:high], at), below

    def search(self, columns: np.ndarray, weights: np.ndarray, best: list[tuple], top: int) -> None:
        """Puts the documents with the highest scores for an item into the heap ``best``, which holds at most ``top``.

        Entries are score, -doc_id and doc_id, so that the least one goes
        first; documents without a doc_id come after all others.
        """
        def offer(low: int, high: int) -> None:
            found = part_scores(weights, self.counts[low:high, columns], self.m[low:high])
            for i in np.flatnonzero(found > 0).tolist():
                own = self.ids[low + i]
                entry = (int(found[i]), -math.inf if own is None else -own, own is None or own)
                if len(best) < top:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)

        def visit(branch: tuple) -> None:
            begins, ends, counts, m, below = branch
            bounds = part_scores(weights, counts[:, columns], m)
            for k in np.argsort(-bounds, kind="stable").tolist():
                if not bounds[k] or (len(best) == top and bounds[k] < best[0][0]):
                    break
                if below[k]:
                    visit(below[k])
                else:
                    offer(begins[k], ends[k])

        visit(self.root)


def _passes(items: DataFrame) -> Iterator[list[tuple]]:
    """The distinct items with their terms, as many at a time as TERMS_A_PASS allows."""
    block, seen = [], set()
    for row in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        own = Counter(terms(row["text"]))
        if block and len(seen | own.keys()) > TERMS_A_PASS:
            yield block
            block, seen = [], set()
        if own:
            block.append((row["item_id"], own))
            seen |= own.keys()
    if block:
        yield block


def _search(documents: DataFrame, items: list[tuple], top: int) -> DataFrame:
    spark = documents.sparkSession
    vocabulary = sorted(set().union(*(own for _, own in items)))
    numbers = spark.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})

    def restrict(batches):
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column("text"):
                own = terms(text.as_py())
                held = Counter(filter(numbers.value.__contains__, own))
                sizes.append(len(own))
                found.append([numbers.value[t] for t in held])
                counts.append(list(held.values()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "n", "terms", "counts"])

    rows = tables.stored(documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        restrict, "doc_id bigint, n bigint, terms array<int>, counts array<int>"), "restricted-terms")
    n_documents, n_terms = rows.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(rows.select(F.explode("terms").alias("t")).groupBy("t").count().collect())      # one row for each term of the items
    # The most frequent terms come first in a path and have the lowest numbers.
    order = sorted(holding, key=lambda t: (-holding[t], t))
    place = np.zeros(len(vocabulary), np.int64)
    place[order] = np.arange(len(order))
    known = {vocabulary[t]: (int(place[t]), weight(n_documents, holding[t])) for t in order}
    queries = []
    for item_id, own in items:
        held = [(*known[t], n) for t, n in own.items() if t in known]
        if held:
            columns, weights, times = np.array(held, np.int64).T
            queries.append((item_id, columns, weights * times))
    asked = spark.sparkContext.broadcast((place, queries))
    size, width = max(LEAF, TREE_CELLS // max(len(order), 1)), len(order)

    def find(batches):
        place, queries = asked.value
        best, held = [[] for _ in queries], []

        def close():
            tree = TermTree(held, width)
            for (_, columns, weights), own in zip(queries, best, strict=True):
                tree.search(columns, weights, own, top)
            held.clear()

        for batch in batches:
            for doc_id, n, own, counts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n", "terms", "counts")), strict=True):
                path = place[own]
                by_place = np.argsort(path)
                held.append((doc_id, 25 + 75 * n * n_documents // n_terms, path[by_place].tolist(), np.array(counts)[by_place].tolist()))
                if len(held) == size:
                    close()
        if held:
            close()
        found = [(q[0], None if e[1] == -math.inf else int(-e[1]), e[0]) for q, own in zip(queries, best, strict=True) for e in own]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], ["item_id", "doc_id", "score"])

    return rows.filter("size(terms) > 0").mapInArrow(find, "item_id bigint, doc_id bigint, score bigint")


def ranked(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: item_id, rank (from 1), doc_id, score.

    A document's score adds up, over the item's terms with repeats, the
    term's weight times its saturated count in the document; the more terms a
    document has beyond the average, the less a count says. Equal scores rank
    by doc_id, and documents without one come last. Repeated documents rank
    each; repeated items count once. Texts without terms, null ones too, find
    nothing and are not found; an empty table gives an empty result.
    """
    found = [_search(documents, block, top) for block in _passes(items)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that come nearest to each benchmark item."""
    return ranked(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
