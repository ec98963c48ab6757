"""The replayed window statistics against the same rules in plain Python, however the log is cut into files."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
import time

import plain_python as pp
import pytest
from compare import rows_equal

from tickline.schemas import FEED_LOG
from tickline.sources.tables import stream_folder
from tickline.streaming import replay
from tickline.streaming.runner import AVAILABLE_NOW, run_to_end

HOUR, MINUTE = 3_600_000, 60_000
T0 = 1745193600000


def made_up_log(seed, count=400):
    """Messages of nine hours with late ticks, fast clocks, times in seconds and values that are no ticks."""
    draw = random.Random(seed)
    rows = []
    for k in range(count):
        logged = T0 + draw.randrange(9 * HOUR)
        event = logged - draw.choice([0, 0, 0, 1000, 3 * MINUTE, 90 * MINUTE, 4 * HOUR, -MINUTE, -5 * HOUR])
        event = draw.choice([event] * 12 + [event // 1000, 2**63 - 1, -(2**63), 9223372036854775, None])
        value = {"timestamp": event, "priceUsd": draw.choice([1.5, 2.0, None, 7.25]), "volumeUsd24Hr": draw.choice([10.0, None])}
        text = draw.choice([json.dumps(value)] * 15 + ["oops", '{"timestamp": %d, "priceUsd": NaN}' % logged])
        rows.append((draw.choice(["alpha", "beta"]), 0, k, dt.datetime.fromtimestamp(logged / 1000, dt.timezone.utc), 0, None, text.encode()))
    return sorted(rows, key=lambda row: row[3])


def expected_replay(rows):
    """Window statistics, late and impossible ticks, with one turn per hour of log time."""
    hours = {}
    for row in rows:
        hours.setdefault(int(row[3].timestamp() * 1000) // HOUR, []).append(row)
    watermarks, greatest = [None, None], None
    kept, late, aside = {}, [], []
    for hour in sorted(hours):
        watermark = watermarks[-2]
        for topic, partition, offset, logged, _, _, value in hours[hour]:
            tick = pp.decode_object(value)
            event = pp.typed_field(tick, "timestamp", "long")
            if event is None:
                continue
            if not 10**11 <= event <= 9223372036854775 or event - int(logged.timestamp() * 1000) > 2 * MINUTE:
                aside.append((topic, partition, offset, event))
                continue
            window = event // (2 * MINUTE) * 2 * MINUTE
            if watermark is not None and window + 2 * MINUTE <= watermark:
                late.append((topic, partition, offset, event))
            else:
                kept.setdefault((topic, window), []).append((pp.typed_field(tick, "priceUsd", "double"), pp.typed_field(tick, "volumeUsd24Hr", "double")))
            greatest = event if greatest is None else max(greatest, event)
        watermarks.append(None if greatest is None else greatest - 2 * MINUTE)
    stats = []
    for (topic, window), ticks in kept.items():
        prices, volumes = ([tick[k] for tick in ticks if tick[k] is not None] for k in (0, 1))
        bad = any(map(math.isnan, prices))
        stats.append((topic, dt.datetime.fromtimestamp(window / 1000, dt.timezone.utc), dt.datetime.fromtimestamp(window / 1000 + 120, dt.timezone.utc),
                      sum(prices) / len(prices) if prices else None, sum(volumes) if volumes else None,
                      math.nan if bad else max(prices, default=None)))
    return stats, sorted(late), sorted(aside)


def utc(row):
    return tuple(v.replace(tzinfo=dt.timezone.utc) if isinstance(v, dt.datetime) else v for v in row)


@pytest.mark.parametrize("files", [1, 5])
def test_replay_equals_hour_by_hour_reading(spark, tmp_path, files):
    rows = made_up_log(7)
    log, folder = str(tmp_path / "log"), str(tmp_path / "replay")
    size = -(-len(rows) // files)
    for at in range(0, len(rows), size):
        spark.createDataFrame(rows[at:at + size], FEED_LOG).coalesce(1).write.mode("append").parquet(log)
        time.sleep(1.1 if files > 1 else 0)
        if at == size:  # a stop in between changes nothing
            run_to_end(replay.start_replay(stream_folder(spark, log, FEED_LOG, 1), folder, trigger=AVAILABLE_NOW))
    run_to_end(replay.start_replay(stream_folder(spark, log, FEED_LOG, 1), folder, trigger=AVAILABLE_NOW))
    stats, late, aside = expected_replay(rows)
    assert late and aside
    rows_equal([utc(row) for row in replay.replayed_stats(spark, folder).collect()], stats)
    assert sorted(map(tuple, replay.read_replayed(spark, folder, "late", replay.LATE).drop("batch").collect())) == late
    found = replay.read_replayed(spark, folder, "set_aside", replay.SET_ASIDE).drop("batch", "reason").collect()
    assert sorted(map(tuple, found)) == aside
    newest = max(replay.committed_versions(spark, f"{folder}/batches").items())[1]
    assert spark.read.parquet(f"{newest}/open_windows").count() < len(stats) / 2
