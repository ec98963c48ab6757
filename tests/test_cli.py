"""The command-line jobs, run in-process against the smallest tables."""

from __future__ import annotations

import json
import tempfile

import pytest

from tickline.operators import stats
from tickline.plans import cli, history, responses
from tickline.sources.versions import read_newest
from tickline.streaming.replay import replayed_stats


def test_ingest_writes_log_and_quarantine(spark, smoke_folder):
    out = tempfile.mkdtemp(prefix="cli-ingest-")
    cli.main(["ingest", "--responses", f"{smoke_folder}/asset_responses.parquet", "--log", f"{out}/log",
              "--quarantine", f"{out}/q"])
    assert spark.read.parquet(f"{out}/log").count() == responses.ingest_asset_responses(spark, smoke_folder).count()
    assert spark.read.parquet(f"{out}/q").count() == responses.rejected_asset_responses(spark, smoke_folder).count()


def test_trailing_report_and_dedup(spark, smoke_folder):
    out = tempfile.mkdtemp(prefix="cli-report-")
    ticks = history.history(spark, smoke_folder)
    as_of = history.default_as_of(ticks)
    cli.main(["trailing-report", "--source", f"{smoke_folder}/tick_archive.parquet", "--target", f"{out}/r",
              "--as-of", str(as_of), "--lookback-ms", "86400000"])
    expected = history.trailing_report_24h(spark, smoke_folder)
    assert read_newest(spark, f"{out}/r", expected.schema).count() == expected.count() > 0
    cli.main(["trailing-report", "--source", f"{smoke_folder}/tick_archive.parquet", "--target", f"{out}/r", "--as-of", "0"])
    assert read_newest(spark, f"{out}/r", expected.schema).count() == 0
    cli.main(["dedup-archive", "--source", f"{smoke_folder}/tick_archive.parquet", "--target", f"{out}/d"])
    assert spark.read.parquet(f"{out}/d").agg({"copies": "sum"}).first()[0] == ticks.count()


def test_stream_archive_runs_to_end(spark, smoke_folder):
    out = tempfile.mkdtemp(prefix="cli-archive-")
    import shutil

    log = tempfile.mkdtemp(prefix="cli-log-")
    shutil.copy(f"{smoke_folder}/feed_log.parquet", f"{log}/feed_log.parquet")
    cli.main(["archive", "--log", log, "--table", f"{out}/t", "--checkpoint", f"{out}/c", "--available-now"])
    expected = spark.read.parquet(f"{smoke_folder}/feed_log.parquet").where("topic NOT IN ('topic1','topic2','topic3')")
    assert spark.read.parquet(f"{out}/t").count() == expected.count()
    cli.main(["corrupt-messages", "--log", log, "--target", f"{out}/bad"])
    assert set(spark.read.parquet(f"{out}/bad").columns) >= {"topic", "partition", "offset", "value", "reason"}


def test_stream_commands_run_to_end(spark, smoke_folder):
    import shutil

    from tickline.plans import lists

    out = tempfile.mkdtemp(prefix="cli-streams-")
    folders = {}
    for table in ("asset_responses", "list_responses", "feed_log"):
        folders[table] = tempfile.mkdtemp(prefix="input-", dir=out)
        shutil.copy(f"{smoke_folder}/{table}.parquet", folders[table])
    cli.main(["ingest-stream", "--responses", folders["asset_responses"], "--log", f"{out}/log",
              "--quarantine", f"{out}/q", "--checkpoint", f"{out}/c1", "--available-now"])
    assert spark.read.parquet(f"{out}/log").count() == responses.ingest_asset_responses(spark, smoke_folder).count()
    cli.main(["split-feed-stream", "--responses", folders["list_responses"], "--log", f"{out}/split",
              "--quarantine", f"{out}/q2", "--checkpoint", f"{out}/c2", "--available-now"])
    assert spark.read.parquet(f"{out}/split").count() == lists.split_feed(spark, smoke_folder).count()
    cli.main(["live-stats", "--log", folders["feed_log"], "--table", f"{out}/live", "--mode", "update",
              "--available-now"])
    assert spark.read.parquet(f"{out}/live/updates").count() > 0
    cli.main(["replay-stats", "--log", folders["feed_log"], "--table", f"{out}/replay", "--available-now"])
    assert replayed_stats(spark, f"{out}/replay").count() > 0


def test_trailing_report_over_jdbc(spark, smoke_folder):
    import json
    import uuid

    from tickline.sources.jdbc import jdbc_append, jdbc_scan

    url = f"jdbc:derby:memory:cli{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    ticks = history.history(spark, smoke_folder).select("timestamp", "id", "priceUsd", "volumeUsd24Hr")
    # Derby has no NaN; the rare NaN price is left out of the database copy
    jdbc_append(ticks.where("id IS NOT NULL AND NOT isnan(priceUsd)"), url, "crypto_assets", props)
    as_of = history.default_as_of(ticks)
    cli.main(["trailing-report", "--jdbc-url", url, "--jdbc-properties", json.dumps(props), "--source", "crypto_assets",
              "--target", "price_analysis_results", "--as-of", str(as_of), "--lookback-ms", "86400000",
              "--partitions", "4"])
    got = jdbc_scan(spark, url, "price_analysis_results", props).count()
    kept = ticks.where("id IS NOT NULL AND NOT isnan(priceUsd)")
    want = stats.trailing_report(kept, as_of, 86_400_000).count()
    assert got == want > 0


def test_legacy_archive_over_jdbc(spark, smoke_folder):
    import uuid

    from tickline.sources.jdbc import jdbc_scan

    out = tempfile.mkdtemp(prefix="cli-legacy-")
    spark.read.parquet(f"{smoke_folder}/feed_log.parquet").write.parquet(f"{out}/log")
    url = f"jdbc:derby:memory:legacy{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    cli.main(["archive", "--legacy", "--log", f"{out}/log", "--table", "crypto_assets_legacy", "--jdbc-url", url, "--jdbc-properties",
              json.dumps(props), "--checkpoint", f"{out}/c", "--available-now"])
    stored = jdbc_scan(spark, url, "crypto_assets_legacy", props)
    sent = spark.read.parquet(f"{out}/log").where("topic = 'topic1'")
    assert stored.count() == sent.count() > 0
    assert stored.where("price_usd is not null and asset_id is not null").count() > 0


@pytest.mark.parametrize("options", [
    "ingest-stream --responses r --quarantine q",
    "ingest --responses r --quarantine q --log l --bootstrap b",
    "ingest --responses r --quarantine q --bootstrap b",
    "archive --log l --table t --by-position --jdbc-url u",
    "live-stats",
])
def test_options_without_effect_are_refused(options):
    with pytest.raises(SystemExit):
        cli.main(options.split())


def test_live_stats_of_chosen_topics(spark, smoke_folder):
    out, log = tempfile.mkdtemp(prefix="cli-live-"), tempfile.mkdtemp(prefix="cli-log-")
    messages = spark.read.parquet(f"{smoke_folder}/feed_log.parquet")
    messages.write.mode("append").parquet(log)
    topic = messages.where("topic NOT LIKE 'topic_'").groupBy("topic").count().orderBy("count", "topic").tail(1)[0].topic
    cli.main(["live-stats", "--log", log, "--topics", topic, "--table", f"{out}/t", "--checkpoint", f"{out}/c", "--available-now"])
    assert {r.topic for r in read_newest(spark, f"{out}/t/table", "topic string").collect()} == {topic}


def test_kafka_options_reach_the_source(monkeypatch):
    seen = []

    class Opened(Exception):
        """Ends the job where it would connect."""

    def source(_, servers, topics=None, pattern=None, options=None):
        seen.append((servers, topics, pattern, options))
        raise Opened

    monkeypatch.setattr(cli, "kafka_source", source)
    with pytest.raises(Opened):
        cli.main(["live-stats", "--bootstrap", "b:9092", "--topics", "x,y", "--kafka-options", '{"maxOffsetsPerTrigger": "1000"}'])
    with pytest.raises(Opened):
        cli.main(["archive", "--bootstrap", "b:9092", "--table", "t"])
    assert seen == [("b:9092", ["x", "y"], None, {"maxOffsetsPerTrigger": "1000"}), ("b:9092", None, cli.TICK_TOPIC_PATTERN, None)]
