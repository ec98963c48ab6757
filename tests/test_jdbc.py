"""JDBC connectors against an in-memory Derby database inside the test process."""

from __future__ import annotations

import uuid

from tickline.operators import stats
from tickline.schemas import ARCHIVE_TICK
from tickline.sources.jdbc import jdbc_append, jdbc_overwrite, jdbc_scan

T0 = 1704067200000
DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _url():
    return f"jdbc:derby:memory:ticks{uuid.uuid4().hex[:8]};create=true"


def _ticks(spark, rows):
    # made-up ticks for the test: (timestamp, id, price, volume), other fields fixed or null
    full = [(t, i, "1", "S", "N", None, None, None, v, p, None, None, None) for t, i, p, v in rows]
    return spark.createDataFrame(full, ARCHIVE_TICK)


def test_trailing_report_through_jdbc(spark):
    url = _url()
    rows = [(T0 - 900_001, "a", 1.0, 1.0), (T0 - 900_000, "a", 10.0, 100.0), (T0, "a", 20.0, 100.0),
            (T0, "a", None, 100.0), (T0 + 1, "a", 99.0, 1.0), (None, "a", 5.0, 5.0), (T0, "b", 3.0, 1.0)]
    jdbc_append(_ticks(spark, rows), url, "crypto_assets", DRIVER)
    history = jdbc_scan(spark, url, "crypto_assets", DRIVER, partition_column="timestamp",
                        lower_bound=T0 - 900_000, upper_bound=T0, num_partitions=3)
    assert history.rdd.getNumPartitions() == 3
    report = stats.trailing_report(history, T0, 900_000)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "timestamp" in plan
    jdbc_overwrite(report, url, "price_analysis_results", DRIVER)
    got = {r.id: tuple(r)[1:] for r in jdbc_scan(spark, url, "price_analysis_results", DRIVER).collect()}
    assert got == {"a": (15.0, 20.0, 300.0), "b": (3.0, 3.0, 1.0)}


def test_report_table_exists_empty_when_nothing_in_range(spark):
    url = _url()
    jdbc_append(_ticks(spark, [(T0, "a", 1.0, 1.0)]), url, "crypto_assets", DRIVER)
    report = stats.trailing_report(jdbc_scan(spark, url, "crypto_assets", DRIVER), T0 - 10 * 900_000, 900_000)
    jdbc_overwrite(report, url, "price_analysis_results", DRIVER)
    assert jdbc_scan(spark, url, "price_analysis_results", DRIVER).count() == 0


def test_nan_needs_nan_to_null(spark):
    import pytest

    url = _url()
    df = _ticks(spark, [(T0, "a", float("nan"), 1.0), (T0, "a", 2.0, 1.0)])
    with pytest.raises(Exception):
        jdbc_append(df, url, "crypto_assets", DRIVER)
    jdbc_append(df, url, "crypto_assets_nulls", DRIVER, nan_to_null=True)
    prices = sorted((r.priceUsd is None, r.priceUsd) for r in jdbc_scan(spark, url, "crypto_assets_nulls", DRIVER).collect())
    assert prices == [(False, 2.0), (True, None)]
