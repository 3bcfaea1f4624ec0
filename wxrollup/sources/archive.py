"""The raw reply archive: every reply, body verbatim, partitioned by obs_date.

The archive keeps exactly what was received, so any report can be replayed
from it. Writes replace only the dates they contain (dynamic partition
overwrite), so re-archiving a day never touches other days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxrollup import schemas

PARTITION = "obs_date"

def write_archive(responses: DataFrame, path: str) -> None:
    """Writes replies under ``path/obs_date=<day>/`` as Parquet, replacing those days.

    Rows are dealt by day. Where adaptive execution is on, days with many
    replies are split over as many tasks as their size asks for, and small
    ones share a task, so files keep one size at any scale.
    """
    (responses.select(*[f.name for f in schemas.API_RESPONSES.fields])
     .hint("rebalance", F.col(PARTITION))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back with the declared reply schema.

    ``obs_date`` comes from the folder names, so a filter on it prunes
    whole folders before any file is opened.
    """
    cols = [f.name for f in schemas.API_RESPONSES.fields]
    return spark.read.schema(schemas.API_RESPONSES).option("basePath", path).parquet(path).select(*cols)
