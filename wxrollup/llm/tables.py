"""Reading the corpus tables and storing intermediate ones."""

from pyspark.sql import DataFrame, SparkSession

from wxrollup.sources.scratch import run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the session's shared folder and read again.

    The rows then survive the loss of any executor, and every later branch
    reads the same ones. The files belong to the run: they may go when its
    results have been written.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
