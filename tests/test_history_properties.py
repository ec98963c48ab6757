"""History reports without an exact SQL statement: brute-force and property checks."""

from __future__ import annotations

import math
import random

from tickline.operators import quality, stats
from tickline.plans import history
from tickline.schemas import ARCHIVE_COLUMNS, ARCHIVE_TICK


def _key(v):
    if isinstance(v, float) and math.isnan(v):
        return (2, 0.0)
    return (0, 0) if v is None else (1, v)


def test_latest_snapshot_is_a_row_with_the_greatest_time(spark, folder):
    rows = history.history(spark, folder).collect()
    best: dict = {}
    for r in rows:
        if r.id is None or r.timestamp is None:
            continue
        if r.id not in best or r.timestamp > best[r.id]:
            best[r.id] = r.timestamp
    candidates = {(r.id, tuple(_key(v) for v in r)) for r in rows if r.id in best and r.timestamp == best[r.id]}
    got = history.latest_asset_snapshot(spark, folder).collect()
    assert sorted(r.id for r in got) == sorted(best)
    for r in got:
        assert (r.id, tuple(_key(v) for v in r)) in candidates


def test_quantiles_within_rank_error(spark, folder):
    groups: dict = {}
    for r in history.history(spark, folder).collect():
        p = r.priceUsd
        if r.id is None or r.timestamp is None or p is None or math.isnan(p):
            continue
        groups.setdefault((r.id, r.timestamp // 86_400_000), []).append(p)
    got = history.approx_price_quantiles_by_day(spark, folder).collect()
    assert len(got) == len(groups)
    for r in got:
        import datetime as dt

        prices = sorted(groups[(r.id, (r.day - dt.date(1970, 1, 1)).days)])
        n = len(prices)
        assert r.prices == n
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, r.p50_price), (0.95, r.p95_price)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert ranks and any(abs(k - q * n) <= slack for k in ranks), (q, n, ranks)


def _brute_gaps(rows, gap):
    by_id: dict = {}
    for t, i in rows:
        if t is not None and i is not None:
            by_id.setdefault(i, set()).add(t)
    out = set()
    for i, ts in by_id.items():
        s = sorted(ts)
        out |= {(i, a, b, b - a) for a, b in zip(s, s[1:]) if b - a > gap}
    return out


def test_gaps_match_brute_force_on_random_times(spark):
    # made-up tick times for the test, many on exact multiples of the gap
    rng = random.Random(7)
    gap = 900_000
    rows = []
    for _ in range(3000):
        base = rng.choice([0, 10**12, -5 * gap])
        t = base + rng.choice([rng.randrange(0, 40 * gap), rng.randrange(0, 40) * gap, rng.randrange(0, 40) * gap + 1])
        rows.append((t, rng.choice(["a", "b", "c", None])))
    rows += [(None, "a"), (gap * 3, "a"), (gap * 3, "a")]
    df = spark.createDataFrame([(t, i) for t, i in rows], "timestamp long, id string")
    got = {tuple(r) for r in quality.tick_gaps(df, gap).collect()}
    assert got == _brute_gaps(rows, gap)


def test_results_do_not_depend_on_partitioning(spark, folder):
    base = history.history(spark, folder)
    for make in (lambda d: d.repartition(1), lambda d: d.repartition(13, "id"), lambda d: d.repartition(5)):
        a = sorted(stats.asset_stats(base).collect(), key=lambda r: str(r.id))
        b = sorted(stats.asset_stats(make(base)).collect(), key=lambda r: str(r.id))
        assert [r.id for r in a] == [r.id for r in b]
        for x, y in zip(a, b):
            assert x.max_price == y.max_price or (x.max_price != x.max_price and y.max_price != y.max_price)
        assert sorted(map(tuple, quality.tick_gaps(base).collect())) == \
            sorted(map(tuple, quality.tick_gaps(make(base)).collect()))


def test_dedup_copies_sum_to_rows(spark, folder):
    base = history.history(spark, folder)
    copies = quality.copies(base)
    assert copies.agg({"copies": "sum"}).first()[0] == base.count()
    assert copies.select(*ARCHIVE_COLUMNS).distinct().count() == copies.count()
    assert ARCHIVE_TICK.fieldNames() == list(ARCHIVE_COLUMNS)
