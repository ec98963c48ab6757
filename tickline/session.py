"""Session helpers: a ready-made session for local runs, and the shared work folder.

Jobs that checkpoint streams or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared storage (HDFS, S3, ...) on a cluster, so that a lost executor or a
restarted driver still finds it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    app_name: str = "tickline",
    rocksdb_state: bool = False,
) -> SparkSession:
    """A local-mode session with adaptive execution on, the UI off and UTC as session zone.

    ``rocksdb_state`` keeps streaming state in RocksDB instead of the JVM heap,
    for windowed statistics whose state grows with the history.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if rocksdb_state:
        builder = builder.config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir``. When that is unset and the
    session runs in local mode, a fresh folder is made and registered as the
    checkpoint folder; on a cluster an unset folder is an error, since a
    machine-local folder would not survive the loss of that machine.
    """
    conf = spark.sparkContext.getConf()
    folder = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        folder = tempfile.mkdtemp(prefix="tickline-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of job ``name``."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
