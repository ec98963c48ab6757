"""Graded text quality by ordinal regression with one set of weights and ordered thresholds.

The chance that a text is graded above ``k`` is a logistic curve of one score
less the ``k``-th threshold. The score is linear in the hashed letter grams of
the text, so that unknown words count by how they are written. From the
chances follow the expected grade and the tail probability used for selection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.words import mixed, small_batches
from tickline.sources.tables import read_table

BUCKETS, GRAM = 2048, 3
MAX_WORDS = 500_000


def hashed_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every gram of the words with a space before and after, and the place of its word."""
    codes = np.frombuffer("".join(f" {word} " for word in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter((len(word) + 2 for word in words), np.int64, len(words))
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    gram = sum(np.roll(codes, -k) << np.uint64(21 * k) for k in range(GRAM))
    inside = left >= GRAM
    return (mixed(gram[inside]) % np.uint64(BUCKETS)).astype(np.int64), np.repeat(np.arange(len(words)), sizes)[inside]


def gram_shares(text: str | None) -> np.ndarray:
    """Share of each bucket among the grams of a text; zeros without words."""
    words = (text or "").split()
    counts = np.zeros(BUCKETS)
    for at in range(0, len(words), 100_000):
        counts += np.bincount(hashed_grams(words[at:at + 100_000])[0], minlength=BUCKETS)
    return (counts / max(1, counts.sum())).astype("<f4")


def fit_ordinal(x: np.ndarray, grades: np.ndarray, steps: int = 200, rate: float = 0.1, ridge: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds that maximise the likelihood of ``grades`` (0 to K - 1), by Adam."""
    levels = int(grades.max())
    scale = 1 / (x.std(0) + np.float32(1e-4))
    x = x * scale  # stays in single precision
    above = np.array([np.clip((grades > k).mean(), 1e-3, 1 - 1e-3) for k in range(levels)])
    start = np.log((1 - above) / above)
    # The first threshold, then the logarithms of the steps up to the next ones, keep the order.
    values = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second = np.zeros_like(values), np.zeros_like(values)
    n, width = len(x), x.shape[1]
    for step in range(1, steps + 1):
        weights, gaps = values[:width], np.exp(values[width + 1:])
        thresholds = values[width] + np.concatenate([[0], np.cumsum(gaps)])
        over = 1 / (1 + np.exp(np.clip(thresholds[None] - (x @ weights.astype(x.dtype))[:, None], -30, 30)))  # chance of a grade above k
        edges = np.column_stack([np.ones(n), over, np.zeros(n)])
        slopes = edges * (1 - edges)
        rows = np.arange(n)
        chance = np.maximum(edges[rows, grades] - edges[rows, grades + 1], 1e-9)
        by_score = -(slopes[rows, grades] - slopes[rows, grades + 1]) / chance / n
        by_threshold = np.zeros((n, levels + 2))
        by_threshold[rows, grades] += slopes[rows, grades] / chance / n
        by_threshold[rows, grades + 1] -= slopes[rows, grades + 1] / chance / n
        each = by_threshold[:, 1:-1].sum(0)
        slope = np.concatenate([x.T @ by_score.astype(x.dtype) + ridge * weights, [each.sum()], np.cumsum(each[::-1])[::-1][1:] * gaps])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        values -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return values[:width] * scale, values[width] + np.concatenate([[0], np.cumsum(np.exp(values[width + 1:]))])


def quality_grades(docs: DataFrame, ratings: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   grade_col: str = "quality", good: int | None = None, max_fit_rows: int = 6000,
                   carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``expected_grade`` and ``tail_probability`` (of grade ``good`` or better) of every whole text.

    ``good`` is the highest grade unless given. The regression is fitted on at
    most ``max_fit_rows`` rated documents, chosen by a hash of their id; null
    ratings do not count. A null or empty text has no grams and gets what the
    thresholds alone say. Repeated rows are graded each. With ratings of one
    grade only, every text gets that grade and a tail probability of 1 or 0;
    without any rating both are null. The columns ``carried`` are kept.
    """
    # A text that is carried too is sent to the tasks once.
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *(c for c in carried if c != text_col))
    sources = {"doc_id": "doc_id"} | {c: "text" if c == text_col else c for c in carried}
    rated = ratings.where(F.col(grade_col).isNotNull() & F.col(id_col).isNotNull())
    rated = rated.select(F.col(id_col).alias("doc_id"), F.col(grade_col).cast("long").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "grade").limit(max_fit_rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            shares = [gram_shares(text).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(shares, pa.binary()), batch.column(1)], ["shares", "grade"])

    # The chosen rows are at most max_fit_rows, whatever the size of the tables.
    sample = texts.join(F.broadcast(chosen), "doc_id").select("text", "grade").mapInArrow(describe, "shares binary, grade long").collect()
    grades = sorted({row.grade for row in sample})
    if len(grades) < 2:
        only = grades[0] if grades else None
        tail = None if only is None else float(good is None or only >= good)
        return texts.select(*(F.col(source).alias(c) for c, source in sources.items()), F.lit(only).cast("double").alias("expected_grade"), F.lit(tail).cast("double").alias("tail_probability"))
    x = np.frombuffer(b"".join(row.shares for row in sample), "<f4").reshape(len(sample), BUCKETS)
    weights, thresholds = fit_ordinal(x, np.searchsorted(grades, [row.grade for row in sample]))
    tail_from = max(1, int(np.searchsorted(grades, grades[-1] if good is None else good)))
    tail_from = min(tail_from, len(thresholds))
    values = np.array(grades, float)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, complex] = {}  # of each word: the sum of its grams' weights, and their number
        for batch in small_batches(batches):
            scores = []
            rows = [(text or "").split() for text in batch.column("text").to_pylist()]
            new = set().union(*rows).difference(known)
            if len(known) + len(new) > MAX_WORDS:
                known.clear()
                new = set().union(*rows)
            if new:
                words = list(new)
                grams, owner = hashed_grams(words)
                sums = np.bincount(owner, weights[grams], len(words)) + 1j * np.bincount(owner, minlength=len(words))
                known.update(zip(words, sums.tolist(), strict=True))
            for words in rows:
                total = sum(map(known.__getitem__, words), 0j)
                scores.append(total.real / max(1.0, total.imag))
            over = 1 / (1 + np.exp(np.clip(thresholds[None] - np.array(scores).reshape(-1, 1), -30, 30)))
            expected = values[0] + over @ np.diff(values)
            yield pa.record_batch([*map(batch.column, sources.values()), pa.array(expected), pa.array(over[:, tail_from - 1])],
                                  [*sources, "expected_grade", "tail_probability"])

    kinds = ", ".join(f"`{c}` {texts.schema[source].dataType.simpleString()}" for c, source in sources.items())
    return texts.mapInArrow(grade, f"{kinds}, expected_grade double, tail_probability double")


def document_quality(spark: SparkSession, root: str, least: float = 0.5) -> DataFrame:
    """Expected grade of every document, and whether it is selected as good text."""
    graded = quality_grades(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return graded.withColumn("selected", F.col("tail_probability") >= least)


def without_poor(docs: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose chance of the highest grade is at least ``least``, with their columns; each row is judged by its own text."""
    # Other names for the columns, longer than any in docs, so that none clashes with those of the grades.
    spare = "_" * (1 + max(map(len, docs.columns)))
    names = {c: c if c == "text" else f"{spare}{k}" for k, c in enumerate(docs.columns)}
    carried = docs.withColumns({new: F.col(f"`{c}`") for c, new in names.items()})
    kept = quality_grades(carried, ratings, carried=tuple(names.values())).where(F.coalesce("tail_probability", F.lit(1.0)) >= least)
    return kept.select(*(F.col(new).alias(c) for c, new in names.items()))
