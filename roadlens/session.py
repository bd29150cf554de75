"""Where jobs that write intermediate or output tables put them.

On a cluster, ``spark.checkpoint.dir`` names a shared, fault-tolerant folder
(HDFS, S3, ...), and every job that needs a scratch or output folder derives
it from there.  Only a local-mode session that names none, as in tests, gets
a fresh local folder registered as its checkpoint directory; a cluster
session without one is an error, since a folder on one machine is not
visible to the executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only when
    the session has none."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write")
        root = tempfile.mkdtemp(prefix="roadlens-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder path for one run of a named job, unique per call, under the
    checkpoint root.  Nothing is created until a job writes to it."""
    return f"{checkpoint_root(spark)}/roadlens/{name}/{uuid.uuid4().hex}"
