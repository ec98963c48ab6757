"""The audit of filters against every order played through in plain Python, over small tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from tickline.llm.filter_audit import filter_interactions

DOCS = "doc_id long, text string, lang string, source string, part int"
LABELS = "doc_id long, quality int, toxic int, good string"
# Made up for the test: each fails other filters.
TEXTS = [None, "", "word " * 60, "Loud WORDS HERE", "a # b", "x y " + " ".join(map(str, range(60))),
         " ".join(map(str, range(50))), " ".join(map(str, range(49))), "CAPITALS | " * 30, "é" * 19 + "A", "é" * 20 + "A",
         "w\x0bw\x0cw\x1cw " + " ".join(map(str, range(47)))]


def failures(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, fails in (
        ("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
        ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search(r"[#$%&*|]", text))) if fails)


def expected_interactions(docs, labels):
    """Plays every order through, document by document."""
    lowest = {}
    for i, text, *_ in docs:
        if i is not None:
            lowest[text or ""] = min(i, lowest.get(text or "", i))
    good, toxic = ({i for i, *row in labels if i is not None and row[k] == 1} for k in (0, 1))
    parts = defaultdict(list)
    for i, text, _, source, _ in docs:
        copy = i is not None and i > lowest[text or ""]
        parts[source or ""].append((i, failures(text or "") + "E" * copy))
    rows, first = {}, defaultdict(int)
    for part, held in parts.items():
        for order in permutations("ABCDE"):
            left, gone = held, []
            for step, name in enumerate(order, 1):
                removed = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                first[part, name] += len(removed)
                rows[part, "".join(order), step] = (
                    len(left), len(removed), sum(name in row[1] for row in gone), sum(row[1] == name for row in held),
                    sum(row[0] in good for row in removed), sum(row[0] in toxic for row in removed))
                gone += removed
    return sorted((*key, *row, first[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def write_tables(spark, folder, docs, labels, files):
    """``docs`` in ``files`` files, in the given order."""
    for at in range(files):
        spark.createDataFrame(docs[at::files], DOCS).coalesce(1).write.mode("append").parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("files", [1, 4])
def test_interactions_equal_orders_played_through(spark, tmp_path, files):
    draw = random.Random(files)
    ids = [*draw.sample(range(2**62, 2**62 + 500), 120), None, None, None]
    # Smaller ids come in later files, so that earlier counts have to be taken back.
    docs = [(i, draw.choice(TEXTS), "en", draw.choice([None, "", "web", "books"]), 7) for i in ids]
    docs.sort(key=lambda row: -(row[0] or 0))
    docs += docs[:4]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None]), "clash") for i in ids[:60]]
    labels += [(labels[0][0], 1, 1, "again"), (None, 1, 1, "no document")]
    write_tables(spark, tmp_path, docs, labels, files)
    found = filter_interactions(spark, str(tmp_path), files_per_batch=1).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    assert sorted(map(tuple, found.collect())) == expected_interactions(docs, labels)


def test_no_documents_give_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], 1)
    assert filter_interactions(spark, str(tmp_path)).count() == 0
