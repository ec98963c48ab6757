"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import pytest

from tickline.plans import feed, history, lists, responses, spot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trailing_range_is_pushed_to_the_scan(spark, smoke_folder):
    plan = _plan(history.trailing_report(spark, smoke_folder, as_of=1745000000000))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp,1744999100000)" in plan
    assert "ReadSchema: struct<timestamp:bigint,id:string,volumeUsd24Hr:double,priceUsd:double>" in plan


def test_topic_filter_is_pushed_to_the_scan(spark, smoke_folder):
    plan = _plan(feed.feed_corrupt_messages(spark, smoke_folder))
    assert "PushedFilters:" in plan and "Not(In(topic, [topic1,topic2,topic3]))" in plan


@pytest.mark.parametrize("job", [
    responses.ingest_asset_responses, responses.rejected_asset_responses, lists.split_feed,
    spot.spot_payloads, feed.archive_feed_reconciliation, history.tick_gaps, history.archive_quality_report,
])
def test_no_python_in_plans(spark, smoke_folder, job):
    plan = _plan(job(spark, smoke_folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_body_parsed_once_per_row(spark, smoke_folder):
    plan = responses.rejected_asset_responses(spark, smoke_folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(concat([") <= 2


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_statistics_combine_before_the_shuffle(spark, smoke_folder):
    plan = _executed(history.asset_stats_history(spark, smoke_folder))
    assert "partial_avg(priceUsd" in plan and "partial_max(priceUsd" in plan and "partial_sum(volumeUsd24Hr" in plan


def test_gap_order_reads_aggregated_buckets(spark, smoke_folder):
    plan = _executed(history.tick_gaps(spark, smoke_folder))
    window_at = plan.index("Window [")
    assert "HashAggregate(keys=[id" in plan[window_at:], "the ordered pass must sit above the bucket aggregate"


def test_reconciliation_needs_no_join(spark, smoke_folder):
    plan = _executed(feed.archive_feed_reconciliation(spark, smoke_folder))
    assert "Join" not in plan and "Union" in plan
