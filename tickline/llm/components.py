"""Connected components of links between documents: trees within each task, then stars across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.llm.storage import stored

#: Links that a task joins at a time, which bounds its memory.
CHUNK = 1_000_000


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links that reaches a smaller one, and the smallest that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while (root[one] != root[other]).any():
        low, high = np.minimum(root[one], root[other]), np.maximum(root[one], root[other])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    return nodes[below], nodes[root[below]]


def joined_within_tasks(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``) with those that one task holds replaced by a link from each node to the smallest it reaches."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def trees() -> pa.RecordBatch:
            return pa.record_batch(list(map(pa.array, smallest_reached(*np.concatenate(held, axis=1)))), ["a", "b"])

        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns]))
            size += batch.num_rows
            if size >= CHUNK:
                yield trees()
                held, size = [], 0
        if held:
            yield trees()

    return links.select("a", "b").mapInArrow(join, "a long, b long")


def all_stars(links: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, which has none itself."""
    ups = links.select(F.col("a").alias("node"), F.col("b").alias("up")).union(links.select("b", "b"))
    return ups.groupBy("node").agg(F.min("up").alias("low"), F.max("up").alias("high")).where("low != high").isEmpty()


def components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``, whose ends are longs.

    Each task first joins the links it holds. Then each turn hangs all larger
    neighbours of a node on its smallest neighbour, then all smaller ones,
    which halves the length of chains, and tasks join what they hold again.
    It ends when every component is a star. A node with very many links is
    summed up before the shuffle, and its links are joined like any skewed
    key. Null ends do not count.
    """
    larger, smaller = F.greatest(one, other), F.least(one, other)
    edges = links.where(F.col(one) != F.col(other)).select(larger.alias("a"), smaller.alias("b"))
    edges = stored(joined_within_tasks(stored(joined_within_tasks(edges), "links")), "links")
    while not all_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(least.select("a", F.col("m").alias("b"))), "links")
        edges = stored(joined_within_tasks(edges), "links")
    edges = edges.distinct()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
