"""Toxicity of documents, seen through disguised spelling.

Words written with digits or signs for letters, with signs or spaces between
letters, or with letters drawn out are taken as the output of a noisy channel:
each sign stands for some letters or for none, and the likeliest path through
that lattice under a character model of the whole corpus is the restored word.
A linear model over the beginnings of words, learned from labelled documents,
then scores the text with its restored words.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.llm import tables
from wxrollup.llm.labels import held_out, training_rows
from wxrollup.llm.shingles import chunks, span_hashes

#: Labelled rows that a model is fitted on at most, and word beginnings that it weighs.
MOST_TRAINING_ROWS = 20_000
MOST_BEGINNINGS = 400
MOST_CANDIDATES = 100_000

FOLDS, HELD_OUT_FOLD = 5, 0

#: Texts whose words are held in memory together.
TEXTS_AT_ONCE = 200

#: Lengths, in bytes, of the beginnings of words that can be learned.
LENGTHS = (3, 4, 5, 6, 7, 8, 10)

#: Letters that a sign can stand for.
SIGNS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
         "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}

#: Log probabilities in the channel: a letter is written as it is, as a sign, once more, or a sign means nothing.
KEPT, REPLACED, REPEATED, UNREAD = -0.1, -1.0, -6.0, -12.0

#: Classes of bytes in the character model: 0 for what parts words, 1-26 letters, then bytes of non-ASCII letters.
N_CLASSES = 59
_CLASS = np.zeros(256, dtype=np.int64)
_CLASS[97:123] = np.arange(1, 27)
_CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 27 + np.arange(128) % 32

_SIGN = np.zeros(256, dtype=bool)
_SIGN[[ord(c) for c in SIGNS]] = True
_GAP = np.zeros(256, dtype=bool)
_GAP[list(b" .-_*")] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = True
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_SPACED = re.compile(rb"[a-z](?:[ .\-_*]+[a-z](?![a-z]))+")


def character_counts(documents: DataFrame) -> np.ndarray:
    """How often each three byte classes follow one another in all texts."""
    def count(batches):
        total = np.zeros(N_CLASSES ** 3, dtype=np.int64)
        for batch in batches:
            for rows in chunks(batch.column("text").to_pylist()):
                c = _CLASS[np.frombuffer(b"  ".join(rows), dtype=np.uint8)]
                total += np.bincount((c[:-2] * N_CLASSES + c[1:-1]) * N_CLASSES + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    counted = documents.select("text").mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
    found = counted.toPandas()                               # at most N_CLASSES ** 3 rows
    total = np.zeros(N_CLASSES ** 3)
    total[found["code"].to_numpy(dtype=np.int64)] = found["n"]
    return total.reshape((N_CLASSES,) * 3)


def character_model(counts: np.ndarray) -> np.ndarray:
    """The log probability of a class after two others, backed off to one and to none."""
    single = (counts.sum((0, 1)) + 1) / (counts.sum() + N_CLASSES)
    pair = counts.sum(0)
    pair = (pair + 5 * single) / (pair.sum(1, keepdims=True) + 5)
    return np.log((counts + 5 * pair) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest word behind ``token``, in lower-case a-z.

    States are the last two letters of the word so far. A letter stays or,
    after the same letter, goes; a sign becomes one of its letters or goes;
    any other character goes.
    """
    paths, before = {(0, 0): (0.0, "")}, ""
    for c in token:
        plain = "a" <= c <= "z"
        letters = c if plain else SIGNS.get(c, "")
        step: dict = {}
        for (a, b), (cost, word) in paths.items():
            ways = [(k := ord(x) - 96, cost + (KEPT if plain else REPLACED) + float(model[a, b, k]), word + x) for x in letters]
            next_states = [((b, k), s, w) for k, s, w in ways]
            if not plain or c == before:
                next_states.append(((a, b), cost + (REPEATED if plain else UNREAD if letters else KEPT), word))
            for state, s, w in next_states:
                if state not in step or s > step[state][0]:
                    step[state] = (s, w)
        paths, before = step, c
    return max(((cost + float(model[a, b, 0]), word) for (a, b), (cost, word) in paths.items()), default=(0, ""))[1]


def disguised(data: bytes) -> list[tuple[int, str]]:
    """Position and text of what may hide a word in lower-case ``data``."""
    raw = np.frombuffer(data + b"      ", dtype=np.uint8)
    letter, n = _LETTER[raw], len(data)
    sign = _SIGN[raw[:n]] & letter[1:n + 1]                                             # m0ron
    drawn = letter[:n] & (raw[:n] == raw[1:n + 1]) & (raw[:n] == raw[2:n + 2])            # moooron
    gap = _GAP[raw]
    spaced = letter[:n] & gap[1:n + 1] & letter[2:n + 2] & gap[3:n + 3] & letter[4:n + 4]   # m o r o n
    out = []
    blank = np.concatenate([[-1], np.flatnonzero(_BLANK[raw])])
    places = np.flatnonzero(sign | drawn)
    for k in np.unique(np.searchsorted(blank, places)):
        start, end = int(blank[k - 1]) + 1, int(blank[k])
        out.append((start, data[start:end].decode("utf-8", "replace").strip(".,;:!?'\"#%&*$()[]")))
    done = 0
    for p in np.flatnonzero(spaced & ~np.concatenate([[False], letter[:n - 1]]) if n else []):
        if p >= done and (found := _SPACED.match(data, int(p))):
            done = found.end()
            out.append((int(p), re.sub(r"[^a-z]", "", found[0].decode())))
    return out


def beginnings(texts: list, model: np.ndarray, known: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the beginnings of all words, restored ones too; the text of each; the words of each text.

    ``known`` keeps restored tokens between calls.
    """
    codes, owners, words, first = [], [], [], 0
    for rows in chunks([(t or "").lower() for t in texts]):
        data = b"\n".join(rows)
        begin = np.concatenate([[0], np.cumsum([len(r) + 1 for r in rows])])
        extra, extra_of = [], []
        for at, token in disguised(data):
            if token not in known:
                if len(known) > 50_000:
                    known.clear()
                known[token] = restore(token, model).encode()
            extra.append(known[token])
            extra_of.append(int(np.searchsorted(begin, at, side="right")) - 1)
        tail = b"\n".join(extra)
        owner_of_extra = np.concatenate([[0], np.cumsum([len(r) + 1 for r in extra])])
        whole = data + b"\n" + tail
        parts = _CLASS[np.frombuffer(whole, dtype=np.uint8)] == 0
        edge = np.flatnonzero(np.diff(parts.astype(np.int8), prepend=1, append=1))
        starts, ends = edge[::2], edge[1::2]
        owner = np.searchsorted(begin, starts, side="right") - 1
        late = starts > len(data)
        if late.any():
            owner[late] = np.array(extra_of)[np.searchsorted(owner_of_extra, starts[late] - len(data) - 1, side="right") - 1]
        hashes = span_hashes(whole)
        for k in LENGTHS:
            long = ends - starts >= k
            codes.append(hashes(starts[long], starts[long] + k))
            owners.append(owner[long] + first)
        words.append(np.bincount(owner, minlength=len(rows))[:len(rows)])
        first += len(rows)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    return join(codes, np.uint64), join(owners, np.int64), join(words, np.int64)


class Detector:
    """A character model, the hashes of weighed beginnings and their weights."""

    def __init__(self, model: np.ndarray, codes: np.ndarray, weights: np.ndarray, bias: float):
        self.model, self.codes, self.weights, self.bias = model, codes, weights, bias

    def features(self, texts: list, known: dict) -> np.ndarray:
        """How often each weighed beginning occurs in each text, dampened."""
        parts = [self._features(texts[at:at + TEXTS_AT_ONCE], known) for at in range(0, len(texts), TEXTS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros((0, len(self.codes)), dtype=np.float32)

    def _features(self, texts: list, known: dict) -> np.ndarray:
        codes, owners, _ = beginnings(texts, self.model, known)
        x = np.zeros((len(texts), len(self.codes)), dtype=np.float32)
        if len(self.codes):
            hint = np.zeros(1 << 16, dtype=bool)
            hint[(self.codes & np.uint64(0xFFFF)).astype(np.int64)] = True
            some = hint[(codes & np.uint64(0xFFFF)).astype(np.int64)]
            codes, owners = codes[some], owners[some]
            place = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            hit = self.codes[place] == codes
            np.add.at(x, (owners[hit], place[hit]), 1)
        return np.log1p(x)

    def score(self, texts: list, known: dict) -> np.ndarray:
        """The probability that each text is toxic."""
        return 1 / (1 + np.exp(-(self.features(texts, known).astype(float) @ self.weights + self.bias)))


def _evidence(positive: np.ndarray, negative: np.ndarray, n: int, m: int) -> np.ndarray:
    """Log-likelihood ratio of a beginning being commoner in n toxic than in m other texts; 0 if it isn't."""
    share = (positive + negative) / max(n + m, 1)
    part = lambda k, size: (k * np.log(np.maximum(k, 1e-9) / np.maximum(size * share, 1e-9))
                            + (size - k) * np.log(np.maximum(size - k, 1e-9) / np.maximum(size * (1 - share), 1e-9)))
    return np.where(positive * m > negative * n, 2 * (part(positive, n) + part(negative, m)), 0)


def _weigh(x: np.ndarray, y: np.ndarray, steps: int = 30, shrink: float = 0.2) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method with an L2 penalty."""
    width = x.shape[1] + 1
    w, penalty = np.zeros(width), np.full(width, shrink)
    penalty[-1] = 1e-3
    for _ in range(steps):
        curve, slope = np.diag(penalty), -penalty * w
        for at in range(0, len(x), 1000):                    # a block at a time, to keep the copies small
            z = np.column_stack([x[at:at + 1000].astype(float), np.ones(len(x[at:at + 1000]))])
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            curve = curve + (z * (p * (1 - p))[:, None]).T @ z
            slope = slope + z.T @ (y[at:at + 1000] - p)
        change = np.linalg.solve(curve, slope)
        w += change
        if np.abs(change).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def train(rows: DataFrame, counts: np.ndarray) -> Detector:
    """Learns from a bounded DataFrame of text and y (1 for toxic).

    Without toxic rows, or without others, every text gets the smoothed
    share of toxic rows as its score.
    """
    model = character_model(counts)

    def distinct(batch, only=None):
        codes, owners, _ = beginnings(batch.column("text").to_pylist(), model, {})
        if only is not None:
            place = np.minimum(np.searchsorted(only, codes), len(only) - 1)
            some = only[place] == codes
            codes, owners = codes[some], owners[some]
        pairs = np.unique(np.rec.fromarrays([owners, codes])) if len(codes) else np.rec.fromarrays([owners, codes])
        return pairs["f0"], pairs["f1"]

    def some(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                yield batch.slice(at, TEXTS_AT_ONCE)

    def common(batches):
        for batch in some(batches):
            codes, n = np.unique(distinct(batch)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(n)], ["code", "n"])

    sizes = {r["y"]: r["count"] for r in rows.groupBy("y").count().collect()}
    n, m = sizes.get(1, 0), sizes.get(0, 0)
    prior = float(np.log((n + 1) / (m + 1)))
    if not n or not m:
        return Detector(model, np.empty(0, np.uint64), np.empty(0), prior)
    candidates = (rows.filter("y = 1").select("text").mapInArrow(common, "code bigint, n bigint").groupBy("code")
                  .agg(F.sum("n").alias("n")).filter(F.col("n") >= 2).orderBy(F.desc("n"), "code").limit(MOST_CANDIDATES).toPandas())
    only = np.sort(candidates["code"].to_numpy(dtype=np.int64).view(np.uint64))
    if not len(only):
        return Detector(model, only, np.empty(0), prior)

    def by_label(batches):
        for batch in some(batches):
            owners, codes = distinct(batch, only)
            y = batch.column("y").to_numpy()[owners]
            found, place = np.unique(codes, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(place, y, len(found)).astype(np.int64)),
                                              pa.array(np.bincount(place, 1 - y, len(found)).astype(np.int64))], ["code", "p", "q"])

    seen = (rows.mapInArrow(by_label, "code bigint, p bigint, q bigint").groupBy("code")
            .agg(F.sum("p").alias("p"), F.sum("q").alias("q")).toPandas().sort_values("code"))
    evidence = _evidence(*(seen[c].to_numpy(dtype=float) for c in ("p", "q")), n, m)
    best = np.argsort(-evidence, kind="stable")[:MOST_BEGINNINGS]
    best = best[evidence[best] > 6]
    blank = Detector(model, np.sort(seen["code"].to_numpy(dtype=np.int64)[best].view(np.uint64)), np.empty(0), prior)

    def features(batches):
        for batch in batches:
            x = blank.features(batch.column("text").to_pylist(), {})
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), batch.column("y")], ["x", "y"])

    got = rows.mapInArrow(features, "x binary, y int").toPandas().sort_values(["x", "y"])
    x = np.frombuffer(b"".join(got["x"]), dtype=np.float32).reshape(len(got), -1)
    return Detector(model, blank.codes, *_weigh(x, got["y"].to_numpy(dtype=float)))


def score(documents: DataFrame, detector: Detector) -> DataFrame:
    """doc_id and score (the probability that it is toxic) of every document.

    Null and empty texts hold no words and get the score of a text without
    any sign of toxicity. Repeated rows are scored alike, each on its own.
    """
    def scores(batches):
        known: dict = {}
        for batch in batches:
            found = detector.score(batch.column("text").to_pylist(), known)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double")


def without_toxic(documents: DataFrame, detector: Detector, most: float = 0.5) -> DataFrame:
    """``documents``, with all their columns, less the rows whose text scores ``most`` or more."""
    def clean(batches):
        known: dict = {}
        for batch in batches:
            yield batch.filter(pa.array(detector.score(batch.column("text").to_pylist(), known) < most, pa.bool_()))

    return documents.mapInArrow(clean, documents.schema)


def learn(documents: DataFrame, labels: DataFrame) -> Detector:
    """A detector with a character model of ``documents``, fitted on their labels outside the held-out fold."""
    rows = training_rows(documents, labels, "toxic", FOLDS, HELD_OUT_FOLD, MOST_TRAINING_ROWS)
    return train(tables.stored(rows, "toxicity-training"), character_counts(documents))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for toxicity with a model learned from ``labels``.

    doc_id, held_out (the model never saw the document's label), score and
    predicted (1 from a score of one half).
    """
    documents = tables.read(spark, data_dir, "documents")
    return score(documents, learn(documents, tables.read(spark, data_dir, "labels"))).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
