"""Session settings and the shared work folder.

Jobs that store tables, checkpoints or models write under the folder that the
cluster names in ``spark.checkpoint.dir``: shared storage that survives the
loss of an executor. A local session without that setting gets a fresh
temporary folder, which is only acceptable on one machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Adaptive execution settings that the joins and aggregations rely on: runtime
# broadcast of small join sides (by measured size), skewed-partition splitting
# for hot keys, and partition coalescing. Applied only where the session has
# no value of its own.
ADAPTIVE_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the adaptive-execution defaults without overriding explicit settings."""
    for key, value in ADAPTIVE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext).

    On a local session without one, a new temporary folder becomes the
    context's checkpoint folder. A cluster session without it is an error: a
    machine-local folder would be lost with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="atelier-"))
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/atelier/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage that Spark reads."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder in the shared work folder and read it back.

    Multi-pass operators call this on the input they read several times: the
    plan runs once, later passes read the stored rows, and the lineage is cut
    on storage that survives the loss of an executor.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
