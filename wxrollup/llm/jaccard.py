"""Near-duplicate documents: every pair whose word-shingle sets have a Jaccard similarity of 0.8 or more.

The join is exact. Sets with that similarity share one of their first
shingles in any common order, so each set is routed by those (rare shingles
first). Where sets meet, an R-tree over count vectors finds the partners of
each: shingles are hashed into groups, a set is the point of its group
counts, and the coordinate minima of two points, summed, bound the overlap of
their sets. Large sets fill all groups alike, so their bound is taken again over
more groups. Pairs that survive the bound are verified on the sets themselves.

Only connections matter to the result, so pairs that are already connected
are not verified again, and equal sets take part once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxrollup.llm import tables
from wxrollup.llm.components import components
from wxrollup.llm.shingles import mix, shingle_sets

#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80

#: Shingles known to be common are routed by last. The list only sets an order, so its size never changes a result.
MOST_COMMON = 500_000
COMMON_DOCUMENTS = 50

#: Groups of the count vectors, points in a leaf of the tree, and shingles and sets that one task compares at once.
GROUPS = 256
LEAF = 16
MEETING_SHINGLES, MEETING_SETS = 1 << 20, 1 << 16

#: Sets with more shingles a group than this get vectors of more groups.
GROUP_SHINGLES = 8

#: Points that are compared with one at a time.
_POINTS_AT_ONCE = 1 << 12

#: Bits of the filter for the sets that meet any other: 8 MB.
FILTER_BITS = 1 << 26

_BATCH_HASHES = 1 << 21


def _some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of batches, some hundred at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield batch.slice(at, 500)


def _i64(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def set_id(shingles: np.ndarray) -> np.uint64:
    """A 64-bit hash of a whole set; 0 for the empty one."""
    return mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True))[0] if len(shingles) else np.uint64(0)


def common_shingles(texts: DataFrame) -> np.ndarray:
    """The shingles that stand in most texts, sorted by hash; at most MOST_COMMON.

    Tasks send only shingles that they meet more than once.
    """
    def count(batches):
        held, size = [], 0
        def send():
            found, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.empty(0, np.uint64),) * 2
            return pa.RecordBatch.from_arrays([_i64(found[n > 1]), pa.array(n[n > 1].astype(np.int64))], ["shingle", "n"])
        for texts in _some(batches):
            for s in shingle_sets(texts.column("text").to_pylist()):
                held.append(s)
                size += len(s)
                if size > _BATCH_HASHES:
                    yield send()
                    held, size = [], 0
        yield send()

    counts = texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.filter(F.col("n") >= COMMON_DOCUMENTS).orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).select("shingle").toPandas()
    return np.sort(rows["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def route(shingles: np.ndarray, common: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The first shingles of a sorted set, common ones last: a linked set has one of them among its own first."""
    n = len(shingles)
    need = n - -(-n * percent // 100) + 1
    if len(common):
        place = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        usual = common[place] == shingles
        if usual[:need].any():
            shingles = np.concatenate([shingles[~usual], shingles[usual]])
    return shingles[:need]


class CountTree:
    """A packed R-tree over count vectors: boxes of LEAF points, boxes of LEAF boxes, up to one root level."""

    def __init__(self, points: np.ndarray):
        self.order = np.lexsort([*points.T[:4], points.sum(1)])
        self.points, self.levels = points[self.order], []
        low = high = self.points
        while len(low) > LEAF:
            cuts = np.arange(0, len(low), LEAF)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            self.levels.append((low.sum(1), high))

    def partners(self, point: np.ndarray, percent: int = PERCENT) -> np.ndarray:
        """The indexes of all points whose sets can be linked with the set of ``point``."""
        size, at = int(point.sum()), None
        for least, high in reversed(self.levels):
            boxes = np.arange(len(high)) if at is None else at[at < len(high)]
            # overlap <= summed minima, and the union is at least size + least - overlap
            overlap = np.minimum(high[boxes], point).sum(1)
            boxes = boxes[(100 + percent) * overlap >= percent * (size + least[boxes])]
            at = (boxes[:, None] * LEAF + np.arange(LEAF)).ravel()
        at = np.arange(len(self.points)) if at is None else at[at < len(self.points)]
        found = [np.empty(0, np.int64)]
        for k in range(0, len(at), _POINTS_AT_ONCE):
            some = at[k:k + _POINTS_AT_ONCE]
            near = self.points[some]
            found.append(some[(100 + percent) * np.minimum(near, point).sum(1) >= percent * (size + near.sum(1))])
        return self.order[np.concatenate(found)]


def count_vector(shingles: np.ndarray, groups: int = GROUPS) -> np.ndarray:
    """How many shingles fall into each group."""
    return np.bincount((shingles >> np.uint64(40)).astype(np.int64) % groups, minlength=groups)


def fine_vector(shingles: np.ndarray) -> np.ndarray:
    """A count vector over GROUPS, doubled until a group has at most GROUP_SHINGLES on average."""
    groups = GROUPS
    while len(shingles) > groups * GROUP_SHINGLES:
        groups *= 2
    return count_vector(shingles, groups)


def folded(vector: np.ndarray, groups: int) -> np.ndarray:
    """The count vector of the same set over fewer groups."""
    return vector if len(vector) == groups else np.minimum(vector.reshape(-1, groups).sum(0), 0xFFFF).astype(np.uint16)


def pack_vector(vector: np.ndarray) -> np.ndarray:
    """A count vector as 16-bit counts, four to a 64-bit integer; larger counts are lowered alike for all."""
    return np.minimum(vector, 0xFFFF).astype(np.uint16).view(np.int64)


def link(ids: list[int], sets: list[np.ndarray], labels: list[int], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that connect all linked sets among ``sets``, as pairs of ids; sets with equal labels are connected already."""
    first: dict[int, int] = {}
    root = np.array([first.setdefault(label, i) for i, label in enumerate(labels)])
    points = np.array([count_vector(s) for s in sets], dtype=np.int32 if max(map(len, sets)) > 0xFFFF else np.uint16)
    tree, out = CountTree(points), []
    for i, own in enumerate(sets):
        near = tree.partners(points[i], percent)
        near = near[(near < i) & (root[near] != root[i])]
        near = near[np.argsort(-np.minimum(points[near], points[i]).sum(1), kind="stable")]
        while len(near):
            j, near = near[0], near[1:]
            both = len(np.intersect1d(own, sets[j], assume_unique=True))
            if 100 * both >= percent * (len(own) + len(sets[j]) - both):
                root[root == root[j]] = root[i]
                near = near[root[near] != root[i]]
                out.append((ids[i], ids[j]))
    return out


def _close(vector: np.ndarray, others: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """Which of ``others`` leave room for a link with ``vector``, over the most groups that all of them have."""
    groups = min(len(vector), *map(len, others))
    own, near = folded(vector, groups), np.array([folded(v, groups) for v in others])
    return (100 + percent) * np.minimum(near, own).sum(1) >= percent * (int(own.sum()) + near.sum(1))


def near_points(ids: list[int], vectors: list[np.ndarray], labels: list[int]) -> list[tuple[int, int]]:
    """Those of ``ids`` whose count vectors leave room for a link with one of another label, paired with themselves.

    Such a pair has at most one end in the largest group of equal labels, so only the others look for partners.
    """
    vectors = [v.view(np.uint16) for v in vectors]
    points, tree = np.array([folded(v, GROUPS) for v in vectors]), None
    _, groups, sizes = np.unique(np.array(labels), return_inverse=True, return_counts=True)
    near = np.zeros(len(ids), dtype=bool)
    for i in np.flatnonzero(groups != sizes.argmax()).tolist():
        tree = tree or CountTree(points)
        found = tree.partners(points[i])
        found = found[groups[found] != groups[i]]
        found = found[~near[found]] if near[i] else found
        if len(vectors[i]) > GROUPS and len(found):
            found = found[_close(vectors[i], [vectors[j] for j in found.tolist()])]
        near[found] = True
        near[i] |= len(found) > 0
    return [(ids[i], ids[i]) for i in np.flatnonzero(near).tolist()]


def _meet(rows: DataFrame, column: str, work: Callable) -> DataFrame:
    """The pairs that ``work`` returns for the sets, arrays in ``column`` and labels of each (home, part), as home, part, a, b."""
    def run(batches):
        key, held = (0, 0), {}

        def close():
            found = work(list(held), *map(list, zip(*held.values(), strict=True))) if len(held) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([k] * len(found), pa.int64()) for k in key]
                                              + [pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["home", "part", "a", "b"])

        for batch in batches:
            values = batch.column("value")
            offsets, flat = values.offsets.to_numpy(), values.values.to_numpy().view(np.uint64)
            columns = [batch.column(c).to_pylist() for c in ("home", "part", "set", "label")]
            for i, (home, part, own, label) in enumerate(zip(*columns, strict=True)):
                if (home, part) != key:
                    if len(held) > 1:
                        yield close()
                    key, held = (home, part), {}
                held[own] = (flat[offsets[i]:offsets[i + 1]].copy(), label)
        if len(held) > 1:
            yield close()

    ordered = rows.repartition("home", "part").sortWithinPartitions("home", "part")
    return ordered.select("home", F.col("part").cast("bigint").alias("part"), "set", F.col(column).alias("value"), "label").mapInArrow(
        run, "home bigint, part bigint, a bigint, b bigint")


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, set_id and component_id (the smallest doc_id in its group) of every document.

    Documents are in a group when links connect them. Texts without words,
    null ones too, are alone. Repeated rows are copies. Where no document of
    a group has a doc_id, component_id is null.
    """
    spark, texts = documents.sparkSession, documents.select("doc_id", "text")
    common = spark.sparkContext.broadcast(common_shingles(texts))

    def routes(batches):
        for batch in _some(batches):
            keys, owners, seen = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], set()
            for s in shingle_sets(batch.column("text").to_pylist()):
                own = set_id(s)
                if len(s) and own not in seen:
                    seen.add(own)
                    keys.append(route(s, common.value, percent))
                    owners.append(np.full(len(keys[-1]), own))
            keys, owners = np.concatenate(keys), np.concatenate(owners)
            for at in range(0, len(keys), 1 << 18):
                yield pa.RecordBatch.from_arrays([_i64(keys[at:at + (1 << 18)]), _i64(owners[at:at + (1 << 18)])], ["key", "set"])

    # The smallest set behind a key is the home where all its sets meet.
    homes = (texts.mapInArrow(routes, "key bigint, set bigint")
             .withColumn("home", F.expr("min(set) OVER (PARTITION BY key)"))
             .filter("home != set").select("home", "set").distinct())
    homes = tables.stored(homes, "homes")
    members = homes.union(homes.select("home", F.col("home").alias("set")).distinct())

    wanted = _filter(members)

    def points(batches):
        seen = set()
        for ids, found, own, hit in _selected(batches, "doc_id", wanted.value):
            send = [pack_vector(fine_vector(s)) if h and len(s) and (k not in seen and not seen.add(k)) else None
                    for s, h, k in zip(found, hit, own.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([ids, pa.array(own), pa.array([len(s) for s in found], pa.int64()),
                                              pa.array(send, pa.list_(pa.int64()))], ["doc_id", "set", "n", "vector"])

    rows = tables.stored(texts.mapInArrow(points, "doc_id bigint, set bigint, n bigint, vector array<bigint>"), "sets")
    vectors = rows.filter("vector IS NOT NULL").groupBy("set").agg(F.first("vector").alias("vector"), F.first("n").alias("n"))
    links = _all_links(members, tables.stored(vectors, "points"), texts)
    groups = components(links)

    lowest = rows.groupBy("set").agg(F.min("doc_id").alias("lowest"))
    joined = lowest.join(groups.withColumnRenamed("node", "set"), "set")
    merged = joined.join(joined.groupBy("component").agg(F.min("lowest").alias("component_id")), "component").select("set", "component_id")
    alone = lowest.join(merged, "set", "left_anti").select("set", F.col("lowest").alias("component_id"))
    # Texts without words share the empty set and are not linked: they keep keys of their own.
    full, empty = rows.filter("n > 0"), rows.filter("n = 0")
    out = full.select("doc_id", F.col("n").alias("n_shingles"), "set").join(merged.union(alone), "set")
    return (out.select("doc_id", "n_shingles", F.col("set").alias("set_id"), "component_id")
            .union(empty.select("doc_id", "n", "set", "doc_id")))


def _filter(sets: DataFrame) -> Broadcast:
    """A bit table of fixed size that tells tasks which sets to send; the few others it lets through meet none."""
    bit = F.pmod(F.col("set"), F.lit(FILTER_BITS))
    blocks = (sets.select("set").distinct().groupBy(F.shiftright(bit, 15).alias("k"))
              .agg(F.bitmap_construct_agg(bit % (1 << 15)).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in blocks:
        bits[row["k"] << 12:(row["k"] + 1) << 12] = np.frombuffer(row["bits"], dtype=np.uint8)
    return sets.sparkSession.sparkContext.broadcast(bits)


def _selected(batches: Iterator[pa.RecordBatch], column: str, bits: np.ndarray) -> Iterator[tuple]:
    """For some rows at a time: a column, the shingle sets of the texts, their ids and whether a bit table has them."""
    for batch in _some(batches):
        found = shingle_sets(batch.column("text").to_pylist())
        own = np.array([set_id(s) for s in found], dtype=np.uint64).view(np.int64)
        place = own % FILTER_BITS
        yield batch.column(column), found, own, bits[place >> 3] >> (place & 7).astype(np.uint8) & 1


def _bodies(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """set and shingles of the given sets, read from the texts again."""
    wanted = _filter(sets)

    def run(batches):
        seen = set()
        for _, found, own, hit in _selected(batches, "text", wanted.value):
            send = [(k, s.view(np.int64)) for s, h, k in zip(found, hit, own.tolist(), strict=True)
                    if h and len(s) and (k not in seen and not seen.add(k))]
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in send], pa.int64()), pa.array([x for _, x in send], pa.list_(pa.int64()))],
                                             ["set", "shingles"])

    return (texts.select("text").mapInArrow(run, "set bigint, shingles array<bigint>").join(sets.distinct(), "set", "left_semi")
            .groupBy("set").agg(F.first("shingles").alias("shingles")))


def _of_like_size(members: DataFrame, vectors: DataFrame) -> DataFrame:
    """home, set and n of the ``members`` that meet a set of a size that allows a link; the others have no partner there."""
    by_size = Window.partitionBy("home").orderBy("n")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    fits = (100 * smaller >= PERCENT * F.col("n")) | (100 * F.col("n") >= PERCENT * larger)
    return members.join(vectors.select("set", "n"), "set").withColumn("fits", fits).filter("fits").select("home", "set", "n")


def _links_near(near: DataFrame, vectors: DataFrame, bodies: DataFrame) -> DataFrame:
    """Links that connect all linked sets among those of each home and part in ``near``.

    Alike sets share many homes. Each set first goes to one of them, which
    settles all pairs there. Then sets go only to homes where they have a
    possible partner that they did not meet and are not connected with.
    """
    lowest = tables.stored(near.groupBy("set").agg(F.min(F.struct("home", "part")).alias("at")), "first-homes")
    first = tables.stored(_meet(lowest.select("at.*", "set", F.col("set").alias("label")).join(bodies, "set"), "shingles", link)
                          .select("a", "b"), "first-links")
    labelled = (near.drop("label").join(components(first).withColumnRenamed("node", "set"), "set", "left")
                .join(lowest.select("set", F.xxhash64("at").alias("met")), "set")
                .select("home", "part", "set", "met", F.coalesce("component", "set").alias("label")))
    apart = (labelled.groupBy("home", "part").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("met", "label")))
             .filter("min_met != max_met AND min_label != max_label").select("home", "part"))
    rest = tables.stored(labelled.join(apart, ["home", "part"], "left_semi"), "apart")
    unmet = rest.select("home", "part", "set", F.col("met").alias("label")).join(vectors.select("set", "vector"), "set")
    some = _meet(unmet, "vector", near_points).select("home", "part", F.col("a").alias("set"))
    rest = tables.stored(rest.join(some, ["home", "part", "set"], "left_semi").drop("met"), "unsettled")
    return first.union(_meet(rest.join(bodies, "set"), "shingles", link).select("a", "b"))


def _all_links(members: DataFrame, vectors: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect all linked sets meeting at any home.

    A home with more shingles than MEETING_SHINGLES, or more sets than MEETING_SETS, is split into parts. What
    its parts can't settle is settled afterwards: the sets outside the home's
    largest group meet every part again.
    """
    members = tables.stored(_of_like_size(members, vectors), "members")
    sizes = (members.groupBy("home").agg(
        F.sum("n").alias("total"), F.max("n").alias("longest"), F.count("*").alias("sets"))
             .select("home", F.ceil(F.greatest(F.col("total") / F.greatest(F.lit(MEETING_SHINGLES), 8 * F.col("longest")),
                                               F.col("sets") / MEETING_SETS)).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    # The home itself goes to every part and so connects them.
    parts = F.when(F.col("set") == F.col("home"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(part))
    placed = members.drop("n").join(sizes, "home").withColumn("part", F.explode(parts)).withColumn("label", F.col("set"))
    # Count vectors go first; only sets with a possible partner follow.
    near = tables.stored(_meet(placed.join(vectors.select("set", "vector"), "set"), "vector", near_points)
                         .select("home", "part", F.col("a").alias("set"), F.col("a").alias("label")), "near-points")
    split = placed.filter("parts > 1")
    bodies = tables.stored(_bodies(texts, near.select("set").union(split.select("set"))), "bodies")
    first = tables.stored(_links_near(near, vectors, bodies), "near-links")
    large = tables.stored(split.select("home", "set", "parts").distinct(), "large-homes")
    if not large.limit(1).count():
        return first
    labelled = large.join(components(first).withColumnRenamed("node", "set"), "set", "left").withColumn("label", F.coalesce("component", "set"))
    counts = labelled.groupBy("home", "label").count()
    main = counts.groupBy("home").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    labelled = labelled.join(main, "home")
    asking = (labelled.filter("label != main")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    # Sets that ask are dealt into blocks too, so that no meeting outgrows a task.
    blocks = asking.groupBy("home").agg(F.ceil(F.countDistinct("set") / 1000).cast("int").alias("blocks"))
    ask = asking.join(blocks, "home").withColumn("block", F.pmod(F.xxhash64("set", F.lit(1)), F.col("blocks")))
    told = labelled.join(blocks, "home").withColumn("part", part).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    again = (ask.select("home", "part", "block", "set", "label").union(told.select("home", "part", "block", "set", "label")).distinct()
             .withColumn("part", F.col("part") * F.lit(1 << 16) + F.col("block")))
    again = tables.stored(again, "again")
    close = (_meet(again.join(vectors.select("set", "vector"), "set"), "vector", near_points)
             .select("home", "part", F.col("a").alias("set")))
    return first.union(_meet(again.join(close, ["home", "part", "set"]).join(bodies, "set"), "shingles", link).select("a", "b"))


def without_near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``documents``, with all their columns, less all but one row of each near-duplicate group.

    Texts without words are in no group; of equal rows among them one stays.
    """
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates(documents.select(row.alias("doc_id"), "text"), percent)
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return documents.withColumn("_row", row).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(tables.read(spark, data_dir, "documents"))
