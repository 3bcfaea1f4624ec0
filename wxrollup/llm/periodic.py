"""Periodic runs: stretches of a text in which the same few words come again and again.

A text is read word by word. Whenever a block of 1, 2, 4, ... words is complete,
a catcher waits for it to return within the next block: where it does, the
distance is the period of a square. The comparison then goes on with every
word that follows, and squares of one period that touch merge into a run.

The first two periods of a run, q words each, hold a whole block of at most q
and more than q / 2 words, which returns after q words; so no run is missed.
Hashes only say where to compare; words are compared as they are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wxrollup.llm.shingles import mix

#: A run has at least this many periods, and at least so many words.
MIN_PERIODS, MIN_WORDS = 4, 6

#: Words read at once; bounds the working memory beside the text itself.
PIECE = 1 << 20

_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)

RUN_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class RunCatcher:
    """Finds the periodic runs of a sequence of numbers while it grows."""

    def __init__(self):
        self.words = np.empty(0, np.int64)
        self._sums = np.zeros(1, np.uint64)          # hash of every beginning
        self._shift = np.ones(1, np.uint64)          # takes a hash back to the place 0
        self._power = np.uint64(1)
        self._next: dict[int, int] = {}              # for each size of blocks, the first place not yet compared
        self._closed: set[tuple[int, int, int]] = set()
        self._open: list[tuple[int, int]] = []       # start and period of runs that reach the last word

    def append(self, words: np.ndarray) -> None:
        """Reads more words."""
        before = len(self.words)
        self.words = np.concatenate([self.words, words])
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        powers[0] = self._power
        powers = np.cumprod(powers)
        self._power = powers[-1]
        hashes = np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * powers[:-1])
        self._sums = np.concatenate([self._sums, self._sums[-1] + hashes])
        steps = np.full(len(words), _INVERSE, np.uint64)
        self._shift = np.concatenate([self._shift, self._shift[-1] * np.cumprod(steps)])

        going, self._open = self._open, []
        for start, period in going:
            self._keep(start, before + self._alike(before, before - period), period)
        size = 1
        while MIN_PERIODS * size <= len(self.words):
            for first, last, period in self._returns(size):
                self._square(first, last, period)
            size *= 2

    def runs(self) -> list[tuple[int, int, int]]:
        """start, length and period of every run so far, by start and period."""
        ends = [*self._closed, *((start, len(self.words), period) for start, period in self._open)]
        return sorted((start, end - start, period) for start, end, period in ends if self._long(start, end, period))

    @staticmethod
    def _long(start: int, end: int, period: int) -> bool:
        return end - start >= max(MIN_WORDS, MIN_PERIODS * period)

    def _keep(self, start: int, end: int, period: int) -> None:
        if end == len(self.words):
            self._open.append((start, period))
        elif self._long(start, end, period):
            self._closed.add((start, end, period))

    def _alike(self, a: int, b: int) -> int:
        """How many words from ``a`` on equal those from ``b`` on; b is before a."""
        words, done, step = self.words, 0, 16
        while a + done < len(words):
            one = words[a + done:a + done + step]
            other = words[b + done:b + done + len(one)]
            differ = np.flatnonzero(one != other)
            if len(differ):
                return done + int(differ[0])
            done += len(one)
            step *= 2
        return done

    def _alike_before(self, a: int, b: int) -> int:
        """How many words before ``a`` equal those before ``b``; b is before a."""
        words, done, step = self.words, 0, 16
        while b - done > 0:
            size = min(step, b - done)
            differ = np.flatnonzero(words[a - done - size:a - done] != words[b - done - size:b - done])
            if len(differ):
                return done + size - 1 - int(differ[-1])
            done += size
            step *= 2
        return done

    def _hashes(self, places: np.ndarray, size: int) -> np.ndarray:
        return (self._sums[places + size] - self._sums[places]) * self._shift[places]

    def _returns(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Blocks that come again within the following block: the first and last of neighbours that do so at one distance, and it."""
        start, n = self._next.get(size, size), len(self.words)
        self._next[size] = max(start, n - size + 1)
        places = np.arange(start, n - size + 1)
        if not len(places):
            return
        first = start // size - 1
        blocks = self._hashes(np.arange(first, places[-1] // size) * size, size)
        places = places[self._hashes(places, size) == blocks[places // size - 1 - first]]
        places = self._outside_runs(places, size)
        if not len(places):
            return
        block, distance = places // size - 1, size + places % size
        order = np.lexsort([block, distance])
        block, distance = block[order], distance[order]
        cuts = np.flatnonzero((np.diff(distance) != 0) | (np.diff(block) != 1)) + 1
        begin, end = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(block)]]) - 1
        # A run has so many whole blocks that return, unless it still goes on.
        enough = block[end] - block[begin] + 1 >= ((MIN_PERIODS - 1) * distance[begin] - size + 1) // size
        enough |= (block[end] + 2) * size + distance[end] > n
        yield from zip(block[begin][enough].tolist(), block[end][enough].tolist(), distance[begin][enough].tolist(), strict=True)

    def _outside_runs(self, places: np.ndarray, size: int) -> np.ndarray:
        """Those of the places whose block doesn't return only because both lie in a run with a shorter period."""
        n = len(self.words)
        shorter = sorted([(s, e) for s, e, q in self._closed if q < size] + [(s, n) for s, q in self._open if q < size])
        if not shorter or not len(places):
            return places
        starts, ends = np.array(shorter).T
        reach = np.concatenate([[0], np.maximum.accumulate(ends)])
        return places[reach[np.searchsorted(starts, (places // size - 1) * size, "right")] < places + size]

    def _square(self, first: int, last: int, period: int) -> None:
        """Follows the words around blocks that return after ``period`` words, and keeps the run that they belong to."""
        size = 1 << (period.bit_length() - 1)
        at = first * size
        start = at - self._alike_before(at + period, at)
        end = at + period + self._alike(at + period, at)
        if (start, period) not in self._open:
            self._keep(start, end, period)


def runs_of(words: list[bytes]) -> list[tuple[int, int, int]]:
    """start, length and period of every periodic run of ``words``."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    catcher = RunCatcher()
    for at in range(0, len(words), PIECE):
        piece = words[at:at + PIECE]
        catcher.append(np.fromiter(map(numbers.__getitem__, piece), np.int64, len(piece)))
    return catcher.runs()


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with only the first period of each run left."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]


def periodic_runs(documents: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period, counted in words) and collapsed of every row of ``documents``.

    Words are what spaces and the control characters tab to carriage return
    part. A run is a stretch with a smallest period q that is at least
    MIN_PERIODS periods and MIN_WORDS words long and can't be made longer.
    ``collapsed`` holds the words, one space between them, less those that
    repeat a run's first period. Null and empty texts have no runs and an
    empty ``collapsed``; repeated rows are reported each; an empty table gives
    an empty result.
    """
    def run(batches):
        for batch in batches:
            found, left = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                runs = runs_of(words)
                found.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in runs])
                left.append(b" ".join(collapsed(words, runs)).decode("utf-8", "surrogatepass"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(_RUN)), pa.array(left, pa.string())],
                                             ["doc_id", "runs", "collapsed"])

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(run, f"doc_id bigint, runs {RUN_TYPE}, collapsed string")
