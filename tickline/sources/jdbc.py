"""SQL tables over JDBC: the tick history and the report table.

Reads can be split over ``timestamp`` so that a large history is scanned by
many tasks at once; writes append micro-batches or replace the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import DoubleType, FloatType


def nan_as_null(df: DataFrame) -> DataFrame:
    """``df`` with NaN in floating-point columns replaced by null.

    Databases such as MySQL and Derby have no NaN and refuse the whole insert
    of a row holding one. Storing null instead changes the statistics (a NaN
    price makes the mean NaN, a null one is skipped), so writers only do it
    when asked.
    """
    cols = [
        F.when(F.isnan(F.col(f.name)), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read ``table``. With a partition column and bounds, the read is split
    into ``num_partitions`` ranges; the bounds only set the strides and rows
    outside them are still read. Filters on plain columns reach the database."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None,
                   nan_to_null: bool = False) -> None:
    """Replace ``table`` with ``df``; an empty result leaves an existing, empty table."""
    df = nan_as_null(df) if nan_to_null else df
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                nan_to_null: bool = False) -> None:
    """Append the rows of ``df`` to ``table``, creating it when missing."""
    df = nan_as_null(df) if nan_to_null else df
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).mode("append")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_append_stream(
    stream: DataFrame,
    url: str,
    table: str,
    checkpoint: str,
    properties: dict | None = None,
    trigger: dict | None = None,
    nan_to_null: bool = False,
) -> StreamingQuery:
    """Append every micro-batch of ``stream`` to ``table``.

    Delivery is at least once: a batch retried after a failure may be
    inserted twice, and rows are never deduplicated on the way. See
    :func:`nan_as_null` for ``nan_to_null``.
    """

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        jdbc_append(batch, url, table, properties, nan_to_null)

    writer: DataStreamWriter = (
        stream.writeStream.outputMode("append").foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
