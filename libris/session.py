"""Session helpers: recommended settings and the shared scratch folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are tuned for. AQE re-plans joins at runtime from
#: measured shuffle sizes (broadcast only below the threshold) and splits
#: skewed shuffle partitions, which matters for the one very popular book.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "libris",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh private folder, so a cluster job
    never falls back to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="libris-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def results_path(spark: SparkSession, name: str) -> str:
    """The folder under the checkpoint root where all runs of a job leave their results."""
    return os.path.join(checkpoint_root(spark), "results", name)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and continue from the stored copy.

    Used for intermediates that several later steps read: it cuts their lineage (a lost
    executor re-reads the stored rows instead of recomputing the upstream joins), keeps plans
    small, and lets the optimizer see the true size. The copies are deleted when the process
    ends.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    if not _TEMPORARY:
        atexit.register(_delete_temporary, df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration())
    _TEMPORARY.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(stored: DataFrame) -> None:
    """Delete a table from :func:`materialize` that no later step reads."""
    folder = stored.inputFiles()[0].rsplit("/", 2)[1]
    path = next(path for path in _TEMPORARY if os.path.basename(path) == folder)
    _TEMPORARY.remove(path)
    _delete(path, stored.sparkSession._jvm, stored.sparkSession._jsc.hadoopConfiguration())


#: Stored intermediates of this process, each in a folder of its own.
_TEMPORARY: list[str] = []


def _delete_temporary(jvm, hadoop_conf) -> None:
    """Delete the stored intermediates; the JVM outlives the session until the process ends."""
    while _TEMPORARY:
        _delete(_TEMPORARY.pop(), jvm, hadoop_conf)


def _delete(folder: str, jvm, hadoop_conf) -> None:
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(hadoop_conf).delete(path, True)
