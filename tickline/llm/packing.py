"""Packing token pieces into training sequences, shortest pack first, over the histogram of lengths.

The plan is made from the counts per length alone, which are at most as many
as a sequence has tokens, whatever the size of the corpus. Packs of equal
content are one entry of the plan (a pattern and its count). Lengths are
placed longest first, always into the packs with the most room. The pieces
then take their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickline.llm.storage import stored
from tickline.llm.tokens import token_pieces
from tickline.sources.tables import read_table


class Run(NamedTuple):
    """Pieces of one length, from rank ``first_rank`` on, put ``copies`` to a sequence from ``sequence`` on."""

    length: int
    first_rank: int
    count: int
    sequence: int
    copies: int
    offset: int


def plan_packs(counts: dict[int, int], capacity: int) -> list[Run]:
    """Places for ``counts[length]`` pieces of each length in sequences of at most ``capacity`` tokens."""
    packs: list[tuple[int, int, int]] = []  # tokens in each, first sequence, number of sequences
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            if packs and packs[0][0] + length <= capacity:
                filled, sequence, n = heapq.heappop(packs)
                copies = max(1, min((capacity - filled) // length, left // n))
                if left < n:
                    heapq.heappush(packs, (filled, sequence + left, n - left))
                    n = left
            else:
                filled, sequence = 0, opened
                copies = min(capacity // length, left)
                n = left // copies
                opened += n
            runs.append(Run(length, rank, copies * n, sequence, copies, filled))
            heapq.heappush(packs, (filled + copies * length, sequence, n))
            rank += copies * n
            left -= copies * n
    return runs


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length",
                order_by: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """``pieces`` with the sequence each goes to (``sequence_id``) and its place there (``offset``).

    Every piece is in exactly one sequence, and the pieces of a sequence follow
    each other without a gap from 0. A piece whose length is null, below 1 or
    above ``capacity`` gets null for both. All other columns are carried, but
    for columns already named like the two new ones, which are replaced.
    ``pieces`` is read twice and must give the same rows each time, as a stored
    table does. Pieces equal in ``order_by`` may take each other's places.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    fits = F.col(length_col).between(1, capacity)
    # A common length is ranked in as many parts as there are shuffle partitions.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_part", F.pmod(F.xxhash64(*order_by), F.lit(parts)))
    counts = dealt.where(fits).groupBy(length_col, "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy(length_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(F.col(length_col).alias("_length"), F.col("_part").alias("_base_part"),
                          F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    histogram = {row[0]: row[1] for row in pieces.where(fits).groupBy(length_col).count().collect()}
    plan = sorted(plan_packs(histogram, capacity))
    table = np.array(plan or [(0,) * len(Run._fields)], np.int64).T
    reach = max([1, *histogram.values()])
    keys = table[0].astype(object) * reach + table[1]  # Python integers: no overflow however large the corpus
    keys = keys.astype(np.int64) if capacity * reach < 1 << 62 else keys

    within = Window.partitionBy(length_col, "_part").orderBy(*order_by)
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1)
    ranked = ranked.join(bases, (F.col(length_col) == F.col("_length")) & (F.col("_part") == F.col("_base_part")), "left")
    ranked = ranked.select(*pieces.columns, (F.col("_rank") + F.col("_base")).alias("_rank"))
    schema = pieces.schema.add("sequence_id", LongType()).add("offset", LongType())
    at = pieces.columns.index(length_col)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column(batch.num_columns - 1)
            none = np.asarray(rank.is_null())
            ranks = rank.fill_null(0).to_numpy(zero_copy_only=False)
            lengths = batch.column(at).cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False)
            run = np.maximum(np.searchsorted(keys, lengths * reach + ranks, side="right") - 1, 0)
            _, first, _, sequence, copies, offset = table[:, run]
            nth, copy = np.divmod(ranks - first, np.maximum(copies, 1))
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence + nth, pa.int64(), mask=none),
                                   pa.array(offset + copy * lengths, pa.int64(), mask=none)], schema.names)

    return ranked.mapInArrow(place, schema)


def packed_documents(spark: SparkSession, docs: DataFrame, capacity: int = 2048) -> DataFrame:
    """Every piece of every whole text with its checksum and its place in a training sequence."""
    pieces = token_pieces(docs, longest=capacity)
    pieces = stored(pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"), "pieces")
    return pack_pieces(pieces, capacity)


def document_packing(spark: SparkSession, root: str) -> DataFrame:
    """``documents`` packed into sequences of at most 2048 tokens."""
    return packed_documents(spark, read_table(spark, root, "documents"))
