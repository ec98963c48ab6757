"""A stream that starts again neither skips nor replaces what it wrote before."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tickline.functions.time import event_time
from tickline.operators.decode import decode_ticks
from tickline.schemas import FEED_LOG
from tickline.sources.tables import stream_folder
from tickline.streaming.archive import start_archive
from tickline.streaming.runner import AVAILABLE_NOW, run_to_end


def messages(spark, *values):
    """Made-up log messages."""
    return spark.createDataFrame([("a", 0, k, None, 0, None, v.encode()) for k, v in enumerate(values)], FEED_LOG)


def test_archive_goes_on_from_its_checkpoint_and_reads_old_files(spark, tmp_path):
    log, table = str(tmp_path / "log"), str(tmp_path / "table")

    def run(checkpoint):
        run_to_end(start_archive(stream_folder(spark, log, FEED_LOG), table, str(tmp_path / checkpoint), AVAILABLE_NOW))
        return spark.read.parquet(table).count()

    messages(spark, '{"id":"a"}').coalesce(1).write.parquet(log)
    assert run("checkpoint") == 1
    before = set(os.listdir(log))
    messages(spark, '{"id":"b"}').coalesce(1).write.mode("append").parquet(log)
    old = time.time() - 8 * 86400
    for name in set(os.listdir(log)) - before:
        os.utime(os.path.join(log, name), (old, old))
    assert run("checkpoint") == 2
    with pytest.raises(ValueError, match="another checkpoint"):
        run("new")
    assert spark.read.parquet(table).count() == 2


@pytest.mark.parametrize("text", ['{"id":"a"}}', '{"id":"a"},{"id":"b"}', '{"id":"a"} x }', "{'id':'a'}"])
def test_text_that_is_nearly_an_object_is_not_decoded(spark, text):
    """The texts are deliberately corrupted for the test."""
    assert decode_ticks(messages(spark, text)).first()["id"] is None


def test_times_out_of_range_are_null(spark):
    times = spark.createDataFrame([(1745000000000,), (1745000000000000000,)], "t long").select(event_time(F.col("t")).alias("e"))
    assert [row.e is None for row in times.collect()] == [False, True]
