"""A clean copy of the tick history: seconds corrected, repeats removed, unusable rows set aside, one folder per UTC day."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickline.functions.time import utc_day_of_ms
from tickline.operators.quality import SECONDS_TIMESTAMP_LIMIT
from tickline.operators.stats import latest_time, time_range
from tickline.schemas import ARCHIVE_COLUMNS, ARCHIVE_TICK
from tickline.sources.versions import VersionWriter, newest_version, read_newest

#: From this number on, up to SECONDS_TIMESTAMP_LIMIT, a timestamp is taken for epoch seconds (since 1973).
LEAST_SECONDS = 100_000_000
#: The last millisecond of the year 9999, the last that every reader of dates knows.
LAST_MS = 253_402_300_799_999
CLEAN_TICK = StructType([*ARCHIVE_TICK.fields, StructField("day", DateType())])
#: Files that a day's rows are dealt to; more for histories with very large days.
FILES_PER_DAY = 4


def corrected_time(timestamp: Column) -> Column:
    """Epoch seconds as milliseconds; other values as they are."""
    return F.when(timestamp.between(LEAST_SECONDS, SECONDS_TIMESTAMP_LIMIT - 1), timestamp * 1000).otherwise(timestamp)


def unusable_reason(ticks_id: Column, timestamp: Column) -> Column:
    """Why a row cannot be in the clean history, after its time is corrected; null when it can."""
    return (F.when(ticks_id.isNull(), F.lit("missing_id")).when(timestamp.isNull(), F.lit("missing_timestamp"))
            .when(~timestamp.between(SECONDS_TIMESTAMP_LIMIT, LAST_MS), F.lit("impossible_timestamp")))


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Every distinct usable row once, with its UTC ``day``. Copies are dropped before the shuffle, too."""
    rows = ticks.withColumn("timestamp", corrected_time(F.col("timestamp")))
    usable = rows.where(unusable_reason(F.col("id"), F.col("timestamp")).isNull())
    return usable.select(*ARCHIVE_COLUMNS).dropDuplicates().withColumn("day", utc_day_of_ms(F.col("timestamp")))


def unusable_ticks(ticks: DataFrame) -> DataFrame:
    """Every other row as stored, with the ``reason``."""
    reason = unusable_reason(F.col("id"), corrected_time(F.col("timestamp")))
    return ticks.select(*ARCHIVE_COLUMNS, reason.alias("reason")).where("reason is not null")


def write_clean_history(ticks: DataFrame, target: str, files_per_day: int = FILES_PER_DAY) -> None:
    """Make the clean form of ``ticks`` the newest version of the table at ``target``, with its ``quarantine`` beside the ``history``."""
    def write(folder: str) -> None:
        part = F.pmod(F.xxhash64(*ARCHIVE_COLUMNS), F.lit(files_per_day))
        laid_out = clean_ticks(ticks).repartition("day", part).sortWithinPartitions("day", "timestamp")
        laid_out.write.partitionBy("day").parquet(f"{folder}/history")
        unusable_ticks(ticks).write.parquet(f"{folder}/quarantine")

    VersionWriter(ticks.sparkSession, target).publish(write)


def read_clean_history(spark: SparkSession, target: str) -> DataFrame:
    """The newest clean history at ``target``; a filter on ``day`` opens the folders of those days only."""
    if newest_version(spark, target) is None:
        raise ValueError(f"there is no clean history at {target}")
    return read_newest(spark, target, CLEAN_TICK, "history")


def clean_time_range(clean: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    """Rows of a clean history from ``start_ms`` to ``end_ms``, both included, read from the days in range only."""
    start, end = (min(max(int(ms), 0), LAST_MS) for ms in (start_ms, end_ms))
    days = [date.fromordinal(date(1970, 1, 1).toordinal() + ms // 86_400_000) for ms in (start, end)]
    return time_range(clean.where(F.col("day").between(*days)), start_ms, end_ms)


def latest_clean_time(clean: DataFrame) -> int | None:
    """The greatest timestamp of a clean history, read from its last day only."""
    days = [found[1] for found in (re.search(r"/day=(\d{4}-\d\d-\d\d)/", name) for name in clean.inputFiles()) if found]
    return latest_time(clean.where(F.col("day") == F.lit(max(days)).cast("date"))) if days else None
