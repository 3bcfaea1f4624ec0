"""Benchmark decontamination: documents that hold a benchmark item, a few edits allowed.

An item that occurs in a text with at most k edits, cut into k + 1 pieces,
has one piece in it without any edit. All pieces of all items are looked for
at once; around each hit, Myers' bit-parallel algorithm finds the least edit
distance between the item and any stretch of the text there.
"""

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.llm import tables

#: Edits allowed in an item, as a share of its length in normalised characters.
EDIT_SHARE = 0.05

#: Items with fewer normalised characters count only as exact copies between word boundaries.
MIN_EDITED_CHARS = 40

#: Items whose pieces are looked for in one pass over the documents.
ITEMS_A_PASS = 20_000

_FOUND = "doc_id bigint, item_id bigint, edits int, start bigint, end bigint"


def normalise(text: str | None) -> str:
    """``text`` in lower case with single spaces, and without spaces at its ends."""
    return " ".join((text or "").lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``item`` cut into edits + 1 pieces of nearly equal length, with their places."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def pattern_masks(item: str) -> dict[str, int]:
    """For each character, the places in ``item`` where it stands, as bits."""
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    return masks


def least_distance(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The least edit distance between an item and any stretch of ``text``, and where it first ends."""
    top, full = 1 << (length - 1), (1 << length) - 1
    plus, minus, distance = full, 0, length
    best = (length, 0)
    for i, c in enumerate(text):
        equal = masks.get(c, 0)
        across = equal | minus
        down = (((equal & plus) + plus) ^ plus) | equal
        up, low = minus | (full & ~(down | plus)), plus & down
        distance += bool(up & top) - bool(low & top)
        up, low = up << 1 & full, low << 1 & full            # a match may begin anywhere
        plus, minus = low | (full & ~(across | up)), up & across
        if distance < best[0]:
            best = (distance, i + 1)
    return best


def is_inside_word(text: str, at: int) -> bool:
    """Whether the characters before and at a place belong to one word; scripts without letter case don't part words."""
    return 0 < at < len(text) and all(c.isdigit() or c.lower() != c.upper() for c in text[at - 1:at + 1])


class Matcher:
    """Finds items, given as (item_id, text), in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE, min_edited: int = MIN_EDITED_CHARS):
        self.items, self.places, found = [], {}, {}
        for item_id, text in items:
            item = normalise(text)
            if not item:
                continue
            edits = int(len(item) * edit_share) if len(item) >= min_edited else 0
            for at, piece in pieces(item, edits):
                found.setdefault(piece, []).append((len(self.items), at))
            whole = len(item) < min_edited
            self.items.append((item_id, len(item), edits, None if whole else pattern_masks(item)))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """item_id, edits, start and end (about, in the normalised text) of each item in ``text``, at its best place."""
        if not self.items:
            return []
        plain, best, done = normalise(text), {}, set()
        for end, (size, places) in self.automaton.iter(plain):
            for number, at in places:
                item_id, length, edits, masks = self.items[number]
                if masks is None:
                    begin = end + 1 - size
                    if number not in best and not is_inside_word(plain, begin) and not is_inside_word(plain, end + 1):
                        best[number] = (0, begin, end + 1)
                    continue
                start = max(0, end + 1 - size - at - edits)
                if (number, start) in done or best.get(number, (1,))[0] == 0:
                    continue
                done.add((number, start))
                distance, where = least_distance(masks, length, plain[start:start + length + 3 * edits])
                if distance <= edits and distance < best.get(number, (edits + 1,))[0]:
                    best[number] = (distance, max(0, start + where - length), start + where)
        return [(self.items[n][0], *b) for n, b in best.items()]


def _passes(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The distinct items, ITEMS_A_PASS at a time, for every task to read."""
    block, spark = [], benchmark.sparkSession
    items = benchmark.filter(F.length("text") > 0).select("item_id", "text").distinct()
    for row in items.orderBy("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEMS_A_PASS:
            yield spark.sparkContext.broadcast(block)
            block = []
    yield spark.sparkContext.broadcast(block)


def contaminated(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                 min_edited: int = MIN_EDITED_CHARS) -> DataFrame:
    """The benchmark items found in documents: doc_id, item_id, edits, start, end.

    Texts are compared in lower case with single spaces; start and end are
    places in the text so written. Each item is reported once for a document,
    at the place with the fewest edits. Items under MIN_EDITED_CHARS characters
    are found only as they are and as whole words. Null and empty items match
    nothing, nor do null or empty texts. Repeated documents are reported each.

    Items are broadcast ITEMS_A_PASS at a time; a larger benchmark takes more
    passes over the documents, not more memory.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])

    def search(items):
        def run(batches):
            matcher = Matcher(items.value, edit_share, min_edited)
            for batch in batches:
                hits = [dict(zip(schema.names, (d, *hit), strict=True))
                        for d, t in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True) for hit in matcher.find(t)]
                yield pa.RecordBatch.from_pylist(hits, schema)
        return documents.select("doc_id", "text").mapInArrow(run, _FOUND)

    return reduce(DataFrame.union, map(search, _passes(benchmark)))


def without_benchmark(documents: DataFrame, benchmark: DataFrame, edit_share: float = EDIT_SHARE,
                      min_edited: int = MIN_EDITED_CHARS) -> DataFrame:
    """``documents``, with all their columns, less the rows whose text holds a benchmark item."""
    for items in _passes(benchmark):
        def clean(batches, items=items):
            matcher = Matcher(items.value, edit_share, min_edited)
            for batch in batches:
                yield batch.filter(pa.array([not matcher.find(t) for t in batch.column("text").to_pylist()], pa.bool_()))
        documents = documents.mapInArrow(clean, documents.schema)
    return documents


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the edits between them."""
    return contaminated(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
