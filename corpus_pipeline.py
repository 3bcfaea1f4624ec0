"""From raw documents to packed training sequences, in stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps of docs,
with the columns of ``documents``; the last returns where every piece of the
remaining documents stands in the training sequences. ``run`` stores each
stage's result as Parquet before the next reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup.llm import decontaminate, jaccard, lines, packing, tables, toxicity


def toxicity_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the toxicity detector scores one half or more."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, tables.read(spark, data_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes repeated lines out of texts, and documents out that consist of them."""
    left = lines.without_repeated_lines(docs)
    bare = (F.col("removed_lines") > 0) & (F.trim(F.translate("text", "\n", " ")) == "")
    size = F.when(F.col("removed_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return left.filter(~F.coalesce(bare, F.lit(False))).withColumn("n_chars", size).select(*docs.columns)


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard.without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontaminate.without_benchmark(docs, tables.read(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack_table(docs)


STAGES = [
    ("toxicity", toxicity_filter),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_filter),
    ("benchmark decontamination", decontamination),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the last one's result."""
    docs = tables.read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = tables.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
