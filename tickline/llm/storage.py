"""Intermediate tables in the shared work folder, which outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.session import run_dir


#: Column that tells rows apart, whatever their ids.
ROW_KEY = "_row"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared work folder and read back.

    It cuts the lineage: what follows reads the files, and a lost executor
    costs only the tasks it was running.
    """
    spark = df.sparkSession
    folder = run_dir(spark, name)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def with_row_key(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row in ROW_KEY, stored so that it stays the same."""
    return stored(df.withColumn(ROW_KEY, F.monotonically_increasing_id()), "keyed-rows")
