"""Session helpers: building a session for command-line runs and locating shared storage.

Jobs that write tables or cut lineage need a folder every executor can reach. On a cluster that
folder is the one named by ``spark.checkpoint.dir``; the helpers here read it from the session and
only create a folder of their own when the session runs in local mode without one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tessera", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Returns a session with adaptive execution on and the UI off.

    ``master`` and ``shuffle_partitions`` are only set when given, so a cluster's own settings win.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Uses the session's checkpoint directory (``spark.checkpoint.dir`` or one set on the context).
    In local mode without one, a private folder is created and registered; on a cluster the
    setting is required, because a machine-local folder would not be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = configured or tempfile.mkdtemp(prefix="tessera-ckpt-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def written_down(df: DataFrame, label: str) -> DataFrame:
    """``df`` as read back from a fresh folder.

    Its plan runs once, and Spark knows its size before it plans a join: a small table is broadcast, so that
    the large side is not shuffled."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
