"""Word-shingle sets of texts as 64-bit hashes, computed on whole batches with numpy.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return; A-Z count as a-z. The set of a text holds the
distinct runs of five consecutive words; a text with one to four words has
its whole word sequence as the only element, and a text without words (or a
null) has the empty set.
"""

from collections.abc import Callable, Iterator

import numpy as np

SHINGLE_WORDS = 5

#: Bytes hashed at once; bounds the working memory at about forty times this.
CHUNK_BYTES = 1 << 19

_MULTIPLIER = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]          # A-Z as a-z
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)


def span_hashes(data: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes the bytes of ``data`` between given starts and ends.

    Equal bytes (A-Z as a-z) have equal hashes wherever they stand.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _powers(_BASE, len(raw)), out=sums[1:])
    shift = _powers(_INVERSE, len(raw) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's position of every word of ``data``.

    The hash of a word depends on its bytes only, not on where it stands.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    edge = np.flatnonzero(np.diff(_IS_SPACE[raw].astype(np.int8), prepend=1, append=1))
    starts, ends = edge[::2], edge[1::2]
    return span_hashes(data)(starts, ends), starts


def chunks(texts: list, most: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Runs of texts of about ``most`` bytes together, as UTF-8."""
    rows, size = [], 0
    for text in texts:
        rows.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(rows[-1])
        if size >= most:
            yield rows
            rows, size = [], 0
    if rows:
        yield rows


def shingle_sets(texts: list) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    out: list[np.ndarray] = []
    for rows in chunks(texts):
        hashes, starts = word_hashes(b"\n".join(rows))
        begin = np.concatenate([[0], np.cumsum([len(r) + 1 for r in rows])])
        first = np.searchsorted(starts, begin)
        runs = np.zeros(max(0, len(hashes) - SHINGLE_WORDS + 1), dtype=np.uint64)
        for k in range(SHINGLE_WORDS):
            runs = runs * np.uint64(_BASE) + hashes[k:k + len(runs)]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= SHINGLE_WORDS:
                out.append(np.unique(runs[a:b - SHINGLE_WORDS + 1]))
            elif b > a:
                place = np.arange(1, b - a + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER)
                out.append(mix(mix(hashes[a:b] + place).sum(keepdims=True)))
            else:
                out.append(np.empty(0, np.uint64))
    return out
