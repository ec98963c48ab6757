"""Streaming sinks: console, Parquet append, per-trigger snapshots and per-batch update logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from tickline.session import run_dir
from tickline.sources.versions import VersionWriter, read_newest

#: Snapshots of a running stream that stay readable.
KEPT_SNAPSHOTS = 24


def require_own_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse a new checkpoint for an ``output`` folder that an earlier stream has written.

    Batch numbers would start at 0 again, and batches of numbers already there
    would be skipped or would replace the earlier ones.
    """
    if not path_exists(spark, f"{checkpoint}/metadata") and path_exists(spark, output):
        raise ValueError(f"{output} was written from another checkpoint than {checkpoint}: go on from that one, or write to a new folder")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file, or a folder with files, at ``path``."""
    try:
        return bool(spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").head(1))
    except AnalysisException:
        return False


def start(writer, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a stream writer with a checkpoint folder and an optional trigger."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def console_sink(stream: DataFrame, mode: str = "complete", checkpoint: str | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Print the whole result after every trigger, with cells untruncated.

    Without a ``checkpoint`` a new one is made under the shared work folder.
    """
    writer = (
        stream.writeStream.outputMode(mode)
        .format("console")
        .option("truncate", "false")
        .option("numRows", str(2**31 - 1))
    )
    if checkpoint is None:
        checkpoint = f"{run_dir(stream.sparkSession, 'console')}/checkpoint"
    return start(writer, checkpoint, trigger)


def parquet_append_sink(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        partition_by: tuple = ()) -> StreamingQuery:
    """Append micro-batches to a Parquet table. The file sink commits each
    batch through its metadata log, so a restart neither loses nor repeats rows."""
    require_own_checkpoint(stream.sparkSession, path, checkpoint)
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start(writer, checkpoint, trigger)


def snapshot_sink(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  keep: int = KEPT_SNAPSHOTS) -> StreamingQuery:
    """Publish each trigger's complete result as a new version of the table at ``path``.

    Readers see whole results only; :func:`latest_snapshot` reads the newest.
    A retried batch changes nothing. The newest ``keep`` versions of a run stay.
    """
    writer = VersionWriter(stream.sparkSession, path, keep)

    def record(batch: DataFrame, batch_id: int) -> None:
        writer.publish(batch.write.parquet, batch_id)

    require_own_checkpoint(stream.sparkSession, path, checkpoint)
    return start(stream.writeStream.outputMode("complete").foreachBatch(record), checkpoint, trigger)


def latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest snapshot written by :func:`snapshot_sink` (empty when there is none)."""
    return read_newest(spark, path, schema)


def update_log_sink(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Record each trigger's updated rows under ``path/batch_id=<n>``.

    A retried batch replaces its own folder, so the log holds every batch
    once; :func:`latest_updates` folds it into the current result.
    """

    def record(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    require_own_checkpoint(stream.sparkSession, path, checkpoint)
    return start(stream.writeStream.outputMode("update").foreachBatch(record), checkpoint, trigger)


def latest_updates(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """The newest recorded version of each key in an update log with rows of ``schema``."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    log = spark.read.parquet(path)
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("row"))
    return latest.select(*[F.col(c) if c in keys else F.col("row")[c].alias(c) for c in schema.fieldNames()])


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
