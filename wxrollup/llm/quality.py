"""Quality of documents: histogram gradient-boosted trees over statistics of their texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.llm import tables
from wxrollup.llm.labels import held_out, training_rows
from wxrollup.llm.shingles import chunks, word_hashes

#: Labelled rows that a model is fitted on at most.
MOST_TRAINING_ROWS = 20_000

FOLDS, HELD_OUT_FOLD = 3, 1

#: Kinds of bytes whose shares are statistics.
_KINDS = ["other", "lower", "upper", "digit", "space", "line end", "stop", "symbol", "bar", "non-ASCII"]
_KIND = np.zeros(256, dtype=np.int64)
for _kind, _bytes in (("lower", range(97, 123)), ("upper", range(65, 91)), ("digit", range(48, 58)), ("space", b" \t"),
                      ("line end", b"\n\r"), ("stop", b".,;:?'\""), ("symbol", b"!#$%&*+=@^~"), ("bar", b"|/\\<>{}[]_"),
                      ("non-ASCII", range(128, 256))):
    _KIND[list(_bytes)] = _KINDS.index(_kind)

STATISTICS = ["log bytes", "log words", "bytes a word", "distinct words", "words like the one before",
              "words like the one before last", "words a line", *_KINDS]


def statistics(texts: list) -> np.ndarray:
    """A row of STATISTICS for each text; an empty or null text has zeros."""
    out = []
    for rows in chunks(texts):
        sizes = np.array([len(r) + 1 for r in rows])
        begin = np.concatenate([[0], np.cumsum(sizes)])
        raw = np.frombuffer(b"\n".join(rows) + b"\n", dtype=np.uint8)
        n, k = len(rows), len(_KINDS)
        text_of = np.repeat(np.arange(n), sizes)
        kinds = np.bincount(text_of * k + _KIND[raw], minlength=n * k).reshape(n, k).astype(float)
        kinds[:, _KINDS.index("line end")] -= 1             # the one that joins the texts
        words, starts = word_hashes(raw.tobytes())
        owner = np.searchsorted(begin, starts, side="right") - 1
        count = np.bincount(owner, minlength=n)
        some = np.maximum(count, 1)
        distinct = np.unique((words << np.uint64(22)) | owner.astype(np.uint64))
        distinct = np.bincount((distinct & np.uint64((1 << 22) - 1)).astype(np.int64), minlength=n)
        same = [np.bincount(owner[d:][(words[d:] == words[:-d]) & (owner[d:] == owner[:-d])], minlength=n) for d in (1, 2)]
        size = np.maximum(sizes - 1, 1)
        lines = kinds[:, _KINDS.index("line end")] + 1
        out.append(np.column_stack([np.log1p(sizes - 1), np.log1p(count), (sizes - 1) / some, distinct / some, same[0] / some,
                                    same[1] / some, count / lines, kinds / size[:, None]]))
    return np.concatenate(out) if out else np.empty((0, len(STATISTICS)))


class Trees:
    """Boosted trees of one depth, flattened: node i of a tree has the children 2i+1 and 2i+2."""

    def __init__(self, features: np.ndarray, cuts: np.ndarray, leaves: np.ndarray, base: float):
        self.features, self.cuts, self.leaves, self.base = features, cuts, leaves, base

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while len(x) and node[0] < len(features):
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15,
        smooth: float = 2.0) -> Trees:
    """Boosts trees on the logistic loss, splitting on histograms of binned values.

    With no rows, or one label only, the trees are empty and every text
    gets the (smoothed) share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner, f = 2 ** depth - 1, x.shape[1]
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(f)]
    binned = np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)])
    margin, all_features, all_cuts, all_leaves = np.full(len(y), base), [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        features, cuts = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            place = (node - first)[:, None] * (f * bins) + np.arange(f) * bins + binned
            g, h = (np.bincount(place.ravel(), np.repeat(v, f), width * f * bins).reshape(width, f, bins) for v in (gradient, weight))
            left_g, left_h = g.cumsum(2), h.cumsum(2)
            right_g, right_h = left_g[..., -1:] - left_g, left_h[..., -1:] - left_h
            gain = left_g ** 2 / (left_h + smooth) + right_g ** 2 / (right_h + smooth)
            gain[(left_h < 1) | (right_h < 1)] = -1
            best = gain.reshape(width, -1).argmax(1)
            split = np.full(inner, bins)
            for k in range(width):
                j, b = divmod(int(best[k]), bins)
                if gain[k, j, b] > 0 and b < len(edges[j]):
                    features[first + k], cuts[first + k], split[first + k] = j, edges[j][b], b
            node = 2 * node + 1 + (binned[np.arange(len(y)), features[node]] > split[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smooth)
        margin += leaves[leaf]
        all_features.append(features)
        all_cuts.append(cuts)
        all_leaves.append(leaves)
    return Trees(np.array(all_features), np.array(all_cuts), np.array(all_leaves), base)


def train(rows: DataFrame, **options) -> Trees:
    """Fits trees on a bounded DataFrame of text and y (0 or 1)."""
    def measure(batches):
        for batch in batches:
            stats = statistics(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(stats), pa.list_(pa.float64())), batch.column("y")], ["x", "y"])

    got = rows.mapInArrow(measure, "x array<double>, y int").toPandas()
    x = np.array(got["x"].tolist()).reshape(len(got), len(STATISTICS))
    order = np.lexsort([*x.T, got["y"].to_numpy()])          # the same model whatever order the rows come in
    return fit(x[order], got["y"].to_numpy(dtype=float)[order], **options)


def score(documents: DataFrame, model: Trees) -> DataFrame:
    """doc_id and score (the probability of label 1) of every document.

    Null and empty texts are scored by their statistics, which are zeros.
    Repeated rows are scored alike, each on its own.
    """
    def scores(batches):
        for batch in batches:
            found = model.score(statistics(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document for quality with a model learned from ``labels``.

    doc_id, held_out (the model never saw the document's label), score and
    predicted (1 from a score of one half).
    """
    documents = tables.read(spark, data_dir, "documents")
    rows = training_rows(documents, tables.read(spark, data_dir, "labels"), "quality", FOLDS, HELD_OUT_FOLD, MOST_TRAINING_ROWS)
    return score(documents, train(rows)).select(
        "doc_id", held_out(F.col("doc_id"), FOLDS, HELD_OUT_FOLD).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
