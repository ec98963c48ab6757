"""Versioned tables: whole versions only, the newest first, and merges by log position that read intervals alone."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tickline.sources.versions import MARKERS, VersionWriter, committed_versions, read_newest, replace_table
from tickline.streaming.archive import INTERVALS, joined_intervals, merge_positions, offset_runs

SCHEMA = "a long"


def values(spark, path):
    return sorted(row.a for row in read_newest(spark, path, SCHEMA).collect())


def test_readers_see_whole_versions_only(spark, tmp_path):
    path = str(tmp_path / "t")
    assert values(spark, path) == []
    replace_table(spark.createDataFrame([(1,), (2,)], SCHEMA), path)
    replace_table(spark.createDataFrame([(3,)], SCHEMA), path)
    assert values(spark, path) == [3]

    def fails(folder):
        spark.createDataFrame([(9,)], SCHEMA).write.parquet(folder)
        raise OSError("made up: the job ends before its version is complete")

    with pytest.raises(OSError, match="made up"):
        VersionWriter(spark, path).publish(fails)
    assert values(spark, path) == [3]
    replace_table(spark.createDataFrame([], SCHEMA), path)
    assert values(spark, path) == []


def test_a_number_is_published_once_and_own_old_versions_go(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.createDataFrame([(0,)], SCHEMA), path)
    writer = VersionWriter(spark, path, keep=2)
    for number in (1, 2, 2, 3, 4):
        writer.publish(spark.createDataFrame([(number * 10,)], SCHEMA).write.parquet, number)
    assert sorted(committed_versions(spark, path)) == [0, 3, 4]
    assert len([name for name in os.listdir(path) if name.startswith("version-")]) == 3
    assert values(spark, path) == [40]
    newest = [name for name in os.listdir(f"{path}/{MARKERS}") if name.startswith("4-")]
    writer.publish(spark.createDataFrame([(99,)], SCHEMA).write.parquet, 4)
    assert values(spark, path) == [40] and newest


def test_runs_and_intervals(spark):
    positions = spark.createDataFrame([("a", 0, k) for k in (1, 2, 3, 3, 7, 2**20 - 1, 2**20, 2**20 + 1)] + [("b", 1, 5)],
                                      "topic string, partition int, offset long")
    runs = offset_runs(positions)
    known = spark.createDataFrame([("a", 0, 4, 6), ("b", 0, 6, 9)], INTERVALS)
    found = sorted(map(tuple, joined_intervals(runs.union(known)).collect()))
    assert found == [("a", 0, 1, 7), ("a", 0, 2**20 - 1, 2**20 + 1), ("b", 0, 6, 9), ("b", 1, 5, 5)]


def test_merge_after_a_failure_adds_only_what_is_missing(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.range(100).select(F.lit("a").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.rand().alias("x"))
    merge_positions(rows.where("offset < 40"), table)
    # Made up: the second merge wrote some of its rows and then failed.
    rows.where("offset between 40 and 59").write.parquet(f"{table}/merge=1")
    merge_positions(rows.where("offset between 20 and 79"), table)
    merge_positions(rows.where("offset >= 30"), table)
    stored = spark.read.parquet(table)
    assert sorted(row.offset for row in stored.collect()) == list(range(100))
    assert [tuple(row) for row in read_newest(spark, f"{table}/_intervals", INTERVALS).collect()] == [("a", 0, 0, 99)]
