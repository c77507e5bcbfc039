"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins from real sizes
# (turning small shuffled sides into broadcasts and splitting skewed partitions), and
# timestamps are read and written without any zone shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options above on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables, checkpoints and their published tables under it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path and spark.sparkContext.master.partition("[")[0] == "local":
        # one machine runs everything, so a folder of its own is shared by all
        path = tempfile.mkdtemp(prefix="martkit-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/martkit-runs/{job}-{uuid.uuid4().hex}"
