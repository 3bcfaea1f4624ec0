"""Exact deduplication: documents with equal texts form a group, and the one with the largest doc_id stays.

Texts are combined in three stages, each comparing whole texts and not only
their digests. Every task first combines the copies that it reads itself. What
is left meets by digest and salt, so that a text found by all tasks is spread
over many groups, and the winners of the salts meet by digest. However many
copies a text has, no stage gathers more than a few rows of it for each task.

Everything here is DataFrame operations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.llm import tables

#: Parts that the copies of a text are dealt into before their winners meet.
SALTS = 256

#: Groups with more than 1 / LARGE of all rows are at most LARGE; their rows are not shuffled.
LARGE = 10_000


def sha256(text: Column) -> Column:
    """The SHA-256 of a text in UTF-8, as lower-case hex digits."""
    return F.sha2(text, 256)


def _texts(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), digest(text).alias("digest"))


def distinct_texts(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """digest, text, keep_id (the largest doc_id) and group_size of every different text; a null text is an empty one."""
    salted = _texts(documents, digest).withColumn("salt", F.spark_partition_id() % SALTS)
    winners = (salted.groupBy("digest", "salt", "text")
               .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return winners.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))


def copies(documents: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """doc_id, keep_id, group_size, kept and digest of every row of ``documents``.

    keep_id is the largest doc_id among the rows with the same text and
    group_size their number; kept tells whether the row has that doc_id. Rows
    that repeat a document with its doc_id are marked alike. keep_id is null
    in groups without any doc_id, and their rows are kept. Null texts are
    empty ones. An empty table gives an empty result.

    Rows find their group by the digest, which is exact where the comparison
    of whole texts found a single text for it. If different texts share a
    digest, their rows find their groups by the text itself.
    """
    groups = distinct_texts(documents, digest)
    found = tables.stored(groups.select("digest", "keep_id", "group_size"), "text-groups")
    shared = found.groupBy("digest").count().filter("count > 1").select("digest")
    rows = _texts(documents, digest)
    if shared.isEmpty():
        return _marked(rows.drop("text"), found, ["digest"])
    shared = tables.stored(shared, "shared-digests")
    apart = _marked(rows.join(shared, "digest", "left_semi"), groups.join(shared, "digest", "left_semi"), ["digest", "text"])
    return _marked(rows.drop("text").join(shared, "digest", "left_anti"), found.join(shared, "digest", "left_anti"), ["digest"]).union(apart)


def _marked(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with what ``groups`` tells about them.

    Single rows are their own group and need no partner. Rows of the few
    largest groups meet them in place; all others meet by key, where no group
    has more than a small share of the rows.
    """
    several = groups.filter("group_size > 1")
    least = (groups.agg(F.sum("group_size")).first()[0] or 0) / LARGE
    large = F.broadcast(several.filter(F.col("group_size") > least))
    small = several.filter(F.col("group_size") <= least)
    found = rows.join(large, keys).unionByName(rows.join(large, keys, "left_anti").join(small, keys, "left"), allowMissingColumns=True)
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")


def without_copies(documents: DataFrame) -> DataFrame:
    """``documents``, with all their columns, less all but one row of each group of equal texts."""
    text = F.coalesce("text", F.lit(""))
    whole = documents.select(F.struct(F.col("doc_id"), text, F.struct("*")).alias("row"), F.col("doc_id").alias("id"), sha256(text).alias("digest"))
    kept = copies(documents).filter("kept").select(F.col("doc_id").alias("id"), "digest").distinct()
    met = whole.join(kept, whole["id"].eqNullSafe(kept["id"]) & (whole["digest"] == kept["digest"]), "left_semi")
    return met.groupBy("id", "digest").agg(F.first("row")["col3"].alias("row")).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    found = copies(tables.read(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
