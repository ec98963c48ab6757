"""Exact search for the vectors of highest inner product, by Voronoi cells.

Data and queries are grouped by the nearest of some pivots. A cell's summary
(its pivot and radius) bounds the score that any of its vectors can reach with a
query, and the pivots themselves, being vectors of the table, bound from below
what the query's last result must score. Neighbouring cells make up blocks of
data and groups of queries. A block is copied only to the groups that hold a
query whose bound it reaches, and each pair of them is searched on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.storage import stored
from tickline.llm.words import mixed
from tickline.sources.tables import read_table

#: About as many vectors are in a block, and queries in a group.
BLOCK = 8192
#: Least and greatest number of pivots; between them it is the square root of the number of vectors.
PIVOTS = 128, 4096
_EXACT = 2.0 ** 53


def as_matrix(column, width: int) -> np.ndarray:
    """Lists of integers as rows of one matrix, short ones filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def scores_of(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer rows; by floating-point arithmetic where that is exact."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, queries.shape[1])
    if most < _EXACT:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


def best_rows(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Query and row numbers of the ``k`` highest scores of each query, ties to the smaller id, without its own id."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(ids[None, :] == own[:, None], lowest, scores)
    if scores.shape[1] > k:
        edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
        query, row = np.nonzero((scores >= edge[:, None]) & (scores > lowest))
    else:
        query, row = np.nonzero(scores > lowest)
    order = np.lexsort((ids[row], -scores[query, row], query))
    query, row = query[order], row[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    return query[nth < k], row[nth < k]


def in_line(points: np.ndarray) -> np.ndarray:
    """Points in order along the direction in which they differ most, so that neighbours tend to be near."""
    if not points.size:
        return np.arange(len(points))
    shifted = points - points.mean(0)
    return np.argsort(shifted @ np.linalg.eigh(shifted.T @ shifted)[1][:, -1], kind="stable")


def dealt(ids: np.ndarray, cell: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """Block of each row when cells of these ``sizes`` lie in a line that is cut every ``most`` rows.

    Small neighbours share a block, and a large cell fills several.
    """
    starts = np.cumsum(sizes) - sizes
    return (starts[cell] + (mixed(ids) % sizes[cell].astype(np.uint64)).astype(np.int64)) // most


def nearest_by_product(vectors: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
                       pivots: int | None = None, most: int = BLOCK) -> DataFrame:
    """The ``k`` rows of highest inner product for every row where ``is_query`` holds.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id, and fewer rows give fewer results. Vectors are arrays of
    whole numbers; scores must fit 64 bits. A row with a null id, a null vector
    or a null component takes no part. A shorter vector counts as filled up
    with zeros. Rows that carry the query's id are never its results; a row
    repeated with its id counts once. ``pivots`` vectors, chosen by a hash, are
    the cells' centres; they decide the speed, not the result. Unless given,
    their number grows with the data within the bounds PIVOTS. ``most`` is the
    size of blocks and groups.
    """
    numbers = F.col(vector_col).cast("array<long>")
    whole = F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(numbers, lambda x: x.isNull())
    rows = vectors.where(whole).select(F.col(id_col).cast("long").alias("vec_id"), numbers.alias("vector"), is_query.alias("asks")).distinct()
    # Of equal vectors only the k + 1 smallest ids can be results, whatever the query.
    order = Window.partitionBy("vector").orderBy("vec_id")
    data = stored(rows.withColumn("_nth", F.row_number().over(order)).where(F.col("_nth") <= k + 1).select("vec_id", "vector"), "vectors")
    queries = rows.where("asks").select(F.col("vec_id").alias("query_id"), "vector")
    width, size = data.agg(F.max(F.size("vector")), F.count("*")).first()
    sample = data.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots or min(max(isqrt(size), PIVOTS[0]), PIVOTS[1])).toArrow()
    if width is None:
        return queries.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    centre_ids, centres = sample.column(0).to_numpy(), as_matrix(sample.column(1), width)
    line = in_line(centres.astype(float))
    centre_ids, centres = centre_ids[line], centres[line]
    points = centres.astype(float)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column(1), width).astype(float)
            cell = ((points ** 2).sum(1) - 2 * x @ points.T).argmin(1)
            yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(np.sqrt(((x - points[cell]) ** 2).sum(1)))],
                                  ["vec_id", "vector", "cell", "distance"])

    kinds = "vec_id long, vector array<long>, cell long, distance double"
    celled, homed = data.mapInArrow(assign, kinds), queries.mapInArrow(assign, kinds)
    radius, counts, asking = np.zeros(len(points)), np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    for cell, far, n in celled.groupBy("cell").agg(F.max("distance"), F.count("*")).collect():  # one row per pivot
        radius[cell], counts[cell] = far * (1 + 1e-9) + 1e-6, n
    for cell, n in homed.groupBy("cell").count().collect():  # one row per pivot
        asking[cell] = n
    first = (np.cumsum(counts) - counts) // most
    spans = np.maximum(np.cumsum(counts) - 1, 0) // most - first + 1  # blocks that a cell has a part in

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = dealt(batch.column(0).to_numpy(), batch.column(2).to_numpy(), counts, most)
            yield pa.record_batch([*batch.columns[:2], pa.array(block)], ["vec_id", "vector", "block"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, x = part.column(0).to_numpy(), as_matrix(part.column(1), width)
                known = scores_of(x, centres).astype(float)
                reach = known + np.sqrt((x.astype(float) ** 2).sum(1))[:, None] * radius
                known[ids[:, None] == centre_ids[None, :]] = -np.inf
                edge = np.partition(known, -k, axis=1)[:, -k] if len(centres) > k else np.full(len(ids), -np.inf)
                query, cell = np.nonzero((reach * (1 + 1e-9 * np.sign(reach)) + 1 >= edge[:, None]) & (counts > 0))
                nth = np.arange(spans[cell].sum()) - np.repeat(np.cumsum(spans[cell]) - spans[cell], spans[cell])
                query, block = np.unique([np.repeat(query, spans[cell]), np.repeat(first[cell], spans[cell]) + nth], axis=1)
                group = dealt(ids, part.column(2).to_numpy(), asking, most)[query]
                yield pa.record_batch([*(c.take(pa.array(query)) for c in part.columns[:2]), pa.array(block), pa.array(group)],
                                      ["query_id", "vector", "block", "group"])

    sent = homed.mapInArrow(send, "query_id long, vector array<long>, block long, group long")
    needed = sent.select("block", F.col("group").alias("asked_by")).distinct()
    held = celled.mapInArrow(place, "vec_id long, vector array<long>, block long").join(needed, "block")

    def search(asked: pa.Table, near: pa.Table) -> pa.Table:
        ids, x = near.column("vec_id").to_numpy(), as_matrix(near.column("vector"), width)
        own, q = asked.column("query_id").to_numpy(), as_matrix(asked.column("vector"), width)
        found = [np.zeros((3, 0), np.int64)]
        for at in range(0, len(own) if len(ids) else 0, 256):
            scores = scores_of(q[at:at + 256], x)
            query, row = best_rows(scores, ids, own[at:at + 256], k)
            found.append(np.stack([own[at + query], ids[row], scores[query, row]]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(found, axis=1), strict=True)))

    near = sent.groupBy("block", "group").cogroup(held.groupBy("block", "asked_by")).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth vector, on components in steps of 1/256."""
    rows = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return nearest_by_product(rows.where(finite).withColumn("vector", steps), F.col("vec_id") % 50 == 0)
