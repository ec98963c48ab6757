"""Vector codes against the same rules in plain Python, over small tables."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from tickline.llm.vector_codes import embedding_codes, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def expected_codes(rows, parts, entries, rounds, scale=4096):
    """Plain sums of squares over every part and entry."""
    kept = [(i, [math.floor(x * scale) for x in v], label) for i, v, label in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda row: row[:2])
    width = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    books = [[cut(v, p) for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(piece, book):
        return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            held = {}
            for _, v, _ in kept:
                held.setdefault(nearest(cut(v, p), book)[1], []).append(cut(v, p))
            books[p] = [[sum(c) // len(held[k]) for c in zip(*held[k])] if k in held else entry for k, entry in enumerate(book)]
    found = []
    for i, v, label in kept:
        best = [nearest(cut(v, p), book) for p, book in enumerate(books)]
        found.append((i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label))
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, code, error, sum(e for _, _, e, other in found if other == label), digest) for i, code, error, label in found)


def grid_rows(seed, count, length):
    """Coarse components, so that equal distances and repeated vectors are common."""
    draw = random.Random(seed)
    return [(i, [draw.randint(-3, 3) / 8 for _ in range(length)], draw.choice([None, 1, 2])) for i in range(count)]


@pytest.mark.parametrize(("length", "parts", "entries"), [(6, 2, 4), (5, 1, 3), (16, 8, 16), (8, 8, 5)])
def test_codes_equal_plain_sums(spark, length, parts, entries):
    odd = [(900, None, 1), (901, [], 1), (902, [None] * length, 1), (903, [math.nan] * length, 1),
           (904, [math.inf] * length, 1), (3, [0.25] * length, 2), (3, [0.25] * length, 2)]
    rows = grid_rows(length, 60, length) + odd
    table = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    found = vector_codes(table, parts=parts, entries=entries, rounds=3).collect()
    assert sorted(map(tuple, found)) == expected_codes(rows, parts, entries, 3)


def test_fewer_vectors_than_entries_and_none(spark):
    rows = [(7, [0.5, -0.5], None), (8, [0.1, 0.2], None)]
    table = spark.createDataFrame([(*row, "") for row in rows], SCHEMA)
    assert sorted(map(tuple, vector_codes(table, parts=2).collect())) == expected_codes(rows, 2, 16, 6)
    assert vector_codes(table.where("vec_id < 0")).count() == 0


def test_length_must_fit_parts(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes(spark.createDataFrame([(1, [0.5] * 3, 1, "")], SCHEMA), parts=2)


def test_codes_of_the_embeddings_table(spark, tmp_path):
    rows = grid_rows(5, 80, 16)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, embedding_codes(spark, str(tmp_path)).collect())) == expected_codes(rows, 8, 16, 6)
