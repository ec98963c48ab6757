"""Sources and sinks: topic selection, the Kafka subscription pattern, published logs."""

from __future__ import annotations

import re
import tempfile

from tickline.sources.log import TICK_TOPIC_PATTERN, read_published, topic_sink, topic_source
from tickline.sources.tables import read_table, table_path


def test_tick_topic_pattern_excludes_only_the_split_feed():
    pattern = re.compile(TICK_TOPIC_PATTERN)
    for topic in ("wexvel-pay", "topic", "topic4", "topic10", "my-topic1", "Topic1"):
        assert pattern.match(topic), topic
    for topic in ("topic1", "topic2", "topic3"):
        assert not pattern.match(topic), topic


def test_topic_filters_reach_the_scan(spark, smoke_folder):
    log = topic_source(spark, smoke_folder, topics=["topic1"], streaming=False)
    assert {r.topic for r in log.select("topic").distinct().collect()} <= {"topic1"}
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "In(topic, [topic1])" in plan or "EqualTo(topic,topic1)" in plan
    ticks = topic_source(spark, smoke_folder, tick_topics_only=True, streaming=False)
    assert not {r.topic for r in ticks.select("topic").distinct().collect()} & {"topic1", "topic2", "topic3"}


def test_published_log_reads_back_by_topic(spark, smoke_folder):
    out = tempfile.mkdtemp(prefix="published-")
    log = read_table(spark, smoke_folder, "feed_log").select("topic", "value")
    topic_sink(log, f"{out}/log")
    back = read_published(spark, f"{out}/log", topics=["topic2"])
    assert back.count() == log.where("topic = 'topic2'").count()
    assert table_path(smoke_folder + "/", "feed_log").endswith("/feed_log.parquet")
