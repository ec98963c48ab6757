"""The as-of price check against plain Python, and what a clean history reads, keeps and replaces."""

from __future__ import annotations

import datetime as dt
import io
import random
from contextlib import redirect_stdout

from compare import rows_equal

from tickline.operators import clean
from tickline.operators.asof import spot_price_check
from tickline.operators.stats import trailing_report
from tickline.plans import cli
from tickline.schemas import ARCHIVE_TICK
from tickline.sources.versions import read_newest

T0 = 1745193600000
HOUR = 3_600_000


def made_up_ticks(seed, count):
    """A third of all ticks carry one symbol; times repeat, and some lie days apart."""
    draw = random.Random(seed)
    rows = []
    for _ in range(count):
        asset, symbol = draw.choice([("hot", "H")] * 3 + [("hot2", "H"), ("b", "B"), ("c", "c"), (None, "H"), ("d", None), ("b", "H")])
        at = draw.choice([T0 + draw.randrange(3 * HOUR) // 1000 * 1000, T0 + draw.choice([0, 90 * HOUR]) + draw.randrange(10) * 1000, None, T0 // 1000, 2**63 - 1])
        price = draw.choice([1.0, 2.5, 3.0, 0.0, -1.0, None, float("nan"), float("inf")])
        rows.append((at, asset, None, symbol, None, *[None] * 4, price, None, None, None))
    return rows


def test_price_check_equals_a_search_of_all_ticks(spark):
    draw = random.Random(5)
    ticks = made_up_ticks(1, 600)
    quotes = [(k, 0, dt.datetime.fromtimestamp((T0 + draw.randrange(-HOUR, 100 * HOUR) // 1000 * 1000) / 1000, dt.timezone.utc) +
               dt.timedelta(microseconds=draw.choice([0, 999])), draw.choice(["H", "B", "c", "C", "none"]), 2.0) for k in range(150)]
    quotes += [(900, k, dt.datetime.fromtimestamp(T0 / 1000, dt.timezone.utc), "H", 4.0) for k in range(2)]
    expected = []
    for request, line, fetched, base, amount in quotes:
        at = int(fetched.timestamp() * 1000)
        for asset in ("hot", "hot2", "b", "c"):
            found = [(t[0], t[9]) for t in ticks if t[1] == asset and t[3] == base and t[0] is not None and 10**11 <= t[0] <= at
                     and t[9] is not None and 0 < t[9] < float("inf")]
            if found:
                expected.append((request, line, asset, base, amount, *max(found), (amount - max(found)[1]) / max(found)[1] * 100))
    asked = spark.createDataFrame(quotes, "request_id long, line_no int, fetched_at timestamp, base string, amount double")
    found = spot_price_check(asked, spark.createDataFrame(ticks, ARCHIVE_TICK)).collect()
    assert len(expected) > 100
    rows_equal(map(tuple, found), expected)


def plan_of(df):
    text = io.StringIO()
    with redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_clean_history_keeps_quarantines_and_replaces(spark, tmp_path):
    target, rows = str(tmp_path / "clean"), made_up_ticks(2, 400)
    ticks = spark.createDataFrame(rows, ARCHIVE_TICK)
    clean.write_clean_history(ticks, target)
    kept = clean.read_clean_history(spark, target)
    aside = read_newest(spark, target, "timestamp long, id string, reason string", "quarantine")
    assert {row.reason for row in aside.select("reason").distinct().collect()} == {"missing_id", "missing_timestamp", "impossible_timestamp"}
    assert aside.count() == sum(row[0] is None or row[1] is None or row[0] == 2**63 - 1 for row in rows)
    # Seconds become milliseconds, which makes some rows equal to others.
    fixed = {(row[0] * 1000 if row[0] == T0 // 1000 else row[0], row[1], row[3], str(row[9])) for row in rows if row[0] and row[1] and row[0] != 2**63 - 1}
    assert kept.count() == len(fixed)
    before = sorted(map(repr, kept.collect()))
    clean.write_clean_history(kept, target)
    assert sorted(map(repr, clean.read_clean_history(spark, target).collect())) == before


def test_reports_read_only_the_days_in_range(spark, tmp_path):
    target = str(tmp_path / "clean")
    ticks = spark.createDataFrame(made_up_ticks(3, 400), ARCHIVE_TICK)
    ticks.write.parquet(str(tmp_path / "history"))
    cli.main(["clean-history", "--source", str(tmp_path / "history"), "--target", target])
    history = clean.read_clean_history(spark, target)
    as_of = clean.latest_clean_time(history)
    assert as_of == history.agg({"timestamp": "max"}).first()[0]
    found = clean.clean_time_range(history, as_of - HOUR, as_of)
    assert "PartitionFilters: [isnotnull(day" in plan_of(found)
    assert "2025-04-24" in plan_of(found) and "2025-04-21" not in plan_of(found)
    report = trailing_report(history, as_of, HOUR)
    cli.main(["trailing-report", "--by-day", "--source", target, "--target", str(tmp_path / "r"), "--as-of", str(as_of), "--lookback-ms", str(HOUR)])
    rows_equal([tuple(r) for r in read_newest(spark, str(tmp_path / "r"), report.schema).collect()], [tuple(r) for r in report.collect()])
    assert clean.clean_time_range(history, -(2**63), 2**63 - 1).count() == history.count()
