"""Components of similar shingle sets against a comparison of every pair, over small tables."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from tickline.llm.shingle_join import document_shingle_components, signatures

SCHEMA = "doc_id long, text string, node long, key string"


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected_components(rows):
    """Compares every two texts and follows the links."""
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            root[top(i)] = top(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        lowest[top(i)] = min(doc_id, lowest.get(top(i), doc_id))
    return sorted((doc_id, len(found), lowest[top(i)]) for i, ((doc_id, _), found) in enumerate(zip(rows, sets)))


def edited_texts(seed):
    """Made-up texts of many lengths with chains of edits, so that many pairs lie close to the bound on either side."""
    draw = random.Random(seed)
    texts = [None, "", " \t\n", "one", "One", "two words", "two  words", "ÄRGER", "ärger", "a b c d", "a b c d e", "x\x1cy z w"]
    common = [f"c{i}" for i in range(60)]
    for length in (5, 8, 13, 20, 40, 90, 200, 700):
        for _ in range(3):
            words = [f"w{draw.randrange(3000)}" for _ in range(length)]
            for _ in range(8):
                texts.append(" ".join(words))
                words = list(words)
                for _ in range(draw.randint(0, 1 + length // 50)):
                    words[draw.randrange(len(words))] = f"w{draw.randrange(3000)}"
                if draw.random() < 0.3:
                    words = words[:len(words) - length // 12]
    # Passages that many texts share link nothing on their own.
    texts += [" ".join(common + [f"u{i}-{k}" for k in range(40)]) for i in range(12)]
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_all_pairs(spark, tmp_path, seed):
    texts = edited_texts(seed)
    ids = random.Random(seed).sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    rows += rows[:3] + rows[40:42]
    table = spark.createDataFrame([(*row, 5, "clash") for row in rows], SCHEMA)
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, document_shingle_components(spark, str(tmp_path)).collect()))
    expected = expected_components(rows)
    assert found == expected
    assert len({component for _, _, component in expected}) < len(expected) - 50


def test_similar_sets_always_share_a_signature():
    draw = np.random.default_rng(3)
    for size in [*range(1, 60), 100, 333, 1000, 5000]:
        for _ in range(5):
            some = draw.integers(0, 2**63, size).astype(np.uint64)
            # The most elements that may differ: some missing, some new.
            missing = draw.integers(0, size * 15 // 100 + 1)
            new = max(0, (100 * (size - missing) - 85 * size) // 85)
            other = np.concatenate([some[missing:], draw.integers(0, 2**63, new).astype(np.uint64)])
            assert 100 * (size - missing) >= 85 * (size + new)
            a, b = signatures([np.unique(some), np.unique(other)], 85)
            assert np.intersect1d(a, b).size


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert document_shingle_components(spark, str(tmp_path)).count() == 0
