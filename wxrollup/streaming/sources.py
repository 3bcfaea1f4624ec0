"""Streaming readers of the reply archive and landed files."""

from pyspark.sql import DataFrame, SparkSession

from wxrollup import schemas


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``folder`` whose names match ``file_glob``, as a stream.

    New files appearing in the folder are picked up by later runs; each
    file is read once (the source records what it has read in the
    checkpoint).
    """
    reader = (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def reply_stream(spark: SparkSession, folder: str, file_glob: str = "api_responses*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Reply archive files (schema of ``api_responses``) as a stream."""
    return table_stream(spark, folder, file_glob, schemas.API_RESPONSES, max_files_per_trigger)


def reply_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``api_responses`` table of ``data_dir`` as a stream, whether it is one file or a folder of part files."""
    return (spark.readStream.schema(schemas.API_RESPONSES).option("recursiveFileLookup", "true")
            .parquet(f"{data_dir}/api_responses*.parquet"))


def landed_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing records (path, content, landed_at) as a stream."""
    return table_stream(spark, folder, file_glob, schemas.LANDED_FILES, max_files_per_trigger)


def landing_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Raw landed JSON files under ``folder`` as a stream of (path, content, landed_at).

    Each file is read whole (``wholetext``); ``landed_at`` is the file's
    modification time and ``path`` is relative from ``landing/`` on.
    """
    from pyspark.sql import functions as F
    df = (spark.readStream.format("text").option("wholetext", True)
          .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json").load(folder))
    return df.select(F.regexp_extract(F.col("_metadata.file_path"), r"(landing/.*)$", 1).alias("path"),
                     F.col("value").alias("content"),
                     F.col("_metadata.file_modification_time").alias("landed_at"))
