"""Where jobs put the files they write for themselves.

Jobs that land, archive or export data write under the session's shared
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is a
distributed file system every executor sees. Only when the session names no
such folder and runs on this machine alone (as in tests) is a local one created
and set; on a cluster that is an error, since executors could not share it.
"""

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder if unset in a local session."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wxrollup-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of job ``name`` (not yet created)."""
    return f"{shared_dir(spark)}/wxrollup/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Computes ``df`` once and cuts its lineage (a reliable checkpoint in the
    shared checkpoint folder), for intermediate results read by more than
    one branch of a plan: the branches then read the stored rows instead
    of each recomputing them from the raw replies."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
