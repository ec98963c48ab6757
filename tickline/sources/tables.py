"""Parquet tables: batch and streaming reads with explicit schemas.

A table is either one Parquet file ``<root>/<name>.parquet`` or a folder of
Parquet files of that name. Streams need a folder, so a single-file table is
streamed from its parent folder with a file-name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickline.schemas import ASSET_RESPONSES, LIST_RESPONSES, SPOT_RESPONSES

# Streams read files however old they are; by default Spark skips those a week older than the newest.
ANY_AGE = "36500d"
# Schemas of the captured responses, by kind of request.
RESPONSE_SCHEMAS = {"asset": ASSET_RESPONSES, "list": LIST_RESPONSES, "spot": SPOT_RESPONSES}


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Batch read of table ``name``; filters and column choices reach the Parquet scan."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def is_single_file(spark: SparkSession, path: str, schema: StructType) -> bool:
    """True when the table at ``path`` is one Parquet file rather than a folder.

    The file listing of a batch read with a given schema answers it without
    reading any data.
    """
    files = spark.read.schema(schema).parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").rsplit("/", 1)[-1])


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of table ``name``: new files become new micro-batches.

    A table kept as a folder is streamed from that folder; a single-file
    table from its parent folder, keeping only files of its name.
    """
    path = table_path(root, name)
    if not is_single_file(spark, path, schema):
        return stream_folder(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(root)


def stream_folder(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every Parquet file in ``folder``."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def response_scan(spark: SparkSession, path: str, kind: str = "asset", streaming: bool = False,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured responses of one ``kind`` (``asset``, ``list`` or ``spot``) from
    a Parquet file or folder, read with their fixed schema, as a batch or as a
    stream of new files (a stream needs a folder)."""
    schema = RESPONSE_SCHEMAS[kind]
    if streaming:
        return stream_folder(spark, path, schema, max_files_per_trigger)
    return spark.read.schema(schema).parquet(path)
