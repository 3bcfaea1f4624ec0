"""Labelled rows for the learned operators, with part of them held out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from; null ids don't."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int, fold: int, most: int) -> DataFrame:
    """text and y of labelled documents outside the held-out fold.

    At most ``most`` labels are taken, in an order that depends on a hash of
    doc_id only; that bounds what is broadcast and what a model is fitted on.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .filter(~held_out(F.col("doc_id"), folds, fold))
              .select("doc_id", F.col(label).cast("int").alias("y"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(most))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")
