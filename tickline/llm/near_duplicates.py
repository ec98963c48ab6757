"""Near-duplicate texts by weighted MinHash signatures made of darts.

A text is a bag of five-word shingles, each weighted by its number of
occurrences. Every shingle throws hashed darts into a region as wide as its
weight; the darts arrive at random times, the same for equal shingles in all
texts. A signature keeps the earliest dart of each coordinate. Two texts agree
in a coordinate with a chance equal to their weighted Jaccard similarity. Few
darts per text are needed: the longer a text, the sooner all coordinates have one.

Texts that agree in all rows of a band are candidates. Each bucket of
candidates is compared with its most connected text, which joins most of them
into components. Only texts of a bucket that are still in different components
are then compared with each other, in blocks, and a block gives back only the
links that hold its similar texts together. So no pairs within a bucket are
listed, and every two of its texts are compared or joined already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.components import components
from tickline.llm.storage import ROW_KEY, stored, with_row_key
from tickline.llm.words import WordHasher, batches_of, mixed, runs_of
from tickline.sources.tables import read_table

SHINGLE = 5
#: At a similarity of 0.8, all of 36 bands of 6 rows differ for 2 pairs in 100,000.
BANDS, ROWS = 36, 6
#: Chances of at most 0, 1, 2, ... darts of a cell in a unit of time, one being the mean.
DARTS_BELOW = np.exp(-1) * np.cumsum(1 / np.cumprod(np.append(1.0, np.arange(1, 16))))
#: Texts of a bucket that are compared with each other at a time, and their bytes.
BLOCK, BLOCK_BYTES = 512, 16_000_000


def occurrences(shingles: np.ndarray, owner: np.ndarray | None = None) -> np.ndarray:
    """Each shingle with its number of earlier occurrences in its text (``owner``) mixed in: the unit cells of its region."""
    owner = np.zeros(len(shingles), np.int64) if owner is None else owner
    order = np.lexsort((shingles, owner))
    ranked, text = shingles[order], owner[order]
    new = np.ones(len(ranked), bool)
    new[1:] = (ranked[1:] != ranked[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    nth = np.arange(len(ranked)) - np.repeat(first, np.diff(np.append(first, len(ranked))))
    out = np.empty_like(ranked)
    out[order] = mixed(ranked + mixed(nth.astype(np.uint64)))
    return out


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` copies of every ``i``: ``i``, and the number of the copy from 0."""
    which = np.repeat(np.arange(len(counts)), counts)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 1 drawn by hashes."""
    return (hashes >> np.uint64(11)).astype(float) * 2.0 ** -53


def dart_signatures(shingles: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for every bag of shingles; zeros for empty bags.

    In every unit of time a cell throws a Poisson number of darts, each at a
    hashed coordinate and moment. The units are gone through until each
    coordinate of a bag has a dart.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    cells = occurrences(shingles, owner)
    until = np.ceil((np.log(size) + 2) * size / np.maximum(counts, 1)).astype(np.int64)
    since = np.zeros_like(until)
    signatures, missing = np.zeros((len(counts), size), np.uint64), counts > 0
    while missing.any():
        units = np.where(missing, until - since, 0)
        cell, unit = spread(units[owner])
        unit += since[owner[cell]]
        thrown = mixed(cells[cell] + mixed(unit.astype(np.uint64) + np.uint64(1)))
        source, nth = spread(np.searchsorted(DARTS_BELOW, uniform(thrown), side="right"))
        dart = mixed(thrown[source] + mixed(nth.astype(np.uint64) + np.uint64(1)))
        place = owner[cell[source]] * size + (mixed(dart) % np.uint64(size)).astype(np.int64)
        order = np.argsort(-(unit[source] + uniform(dart)))  # the earliest is written last
        found = np.zeros(len(counts) * size, np.uint64)
        found[place[order]] = dart[order]
        signatures = np.where(signatures == 0, found.reshape(signatures.shape), signatures)
        missing = (counts > 0) & (signatures == 0).any(1)
        since, until = until, until * 2
    return signatures


def band_keys(darts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash per band of every signature."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)[None]
    for row in range(rows):
        keys = mixed(keys * np.uint64(31) + darts.reshape(-1, bands, rows)[:, :, row])
    return keys.view(np.int64)


def signed_texts(docs: DataFrame, id_col: str, text_col: str, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``node`` (hash of the text) and ``keys`` (of its bands; none without words) of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            keys = []
            for _, texts in batches_of(batch.column(2), 128):
                runs, counts = runs_of(*hasher.hashes(texts), SHINGLE)
                signed = band_keys(dart_signatures(runs, counts, bands * rows), bands, rows)
                keys += [row if count else [] for row, count in zip(signed, counts, strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "node", "keys"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("node"), F.col(text_col).alias("text"))
    return texts.mapInArrow(sign, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, node long, keys array<long>")


def with_cells(texts: DataFrame) -> DataFrame:
    """``node`` and the sorted unit cells of every ``text`` as ``cells``, so that comparing it again needs no new hashing."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = []
            for _, part in batches_of(batch.column(1), 128):
                found += [np.sort(occurrences(runs_of(*hasher.hashes([text]), SHINGLE)[0])).tobytes() for text in part]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["node", "cells"])

    return texts.select("node", "text").mapInArrow(describe, "node long, cells binary")


def with_similarity(pairs: DataFrame) -> DataFrame:
    """``node``, ``pivot`` and the exact weighted Jaccard similarity of their shingles, from ``cells`` and ``pivot_cells``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for some, others in zip(batch.column(2), batch.column(3), strict=True):
                own, held = np.frombuffer(some.as_buffer(), np.uint64), np.frombuffer(others.as_buffer(), np.uint64)
                shared = len(np.intersect1d(own, held, assume_unique=True))
                found.append(shared / max(1, len(own) + len(held) - shared))
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["node", "pivot", "similarity"])

    return pairs.select("node", "pivot", "cells", "pivot_cells").mapInArrow(compare, "node long, pivot long, similarity double")


def linked_in_block(block: pa.Table, least: float) -> pa.Table:
    """Links that join the similar texts of one block (``node``, ``cells``): each text to the smallest node it is joined to."""
    nodes = block.column("node").to_numpy()
    bags = [np.frombuffer(bag.as_buffer(), np.uint64) for bag in block.column("cells")]
    counts = np.array([len(bag) for bag in bags])
    cells, owner = np.concatenate(bags), np.repeat(np.arange(len(nodes)), counts)
    _, cell, uses = np.unique(cells, return_inverse=True, return_counts=True)
    common = np.cumsum(uses > 1) - 1
    owner, cell = owner[uses[cell] > 1], common[cell[uses[cell] > 1]]
    shared = np.zeros((len(nodes), len(nodes)), np.float32)
    order = np.argsort(cell, kind="stable")
    owner, cell = owner[order], cell[order]
    for first in range(0, int(cell[-1]) + 1 if len(cell) else 0, 4096):
        a, b = np.searchsorted(cell, [first, first + 4096])
        holds = np.zeros((len(nodes), 4096), np.float32)
        holds[owner[a:b], cell[a:b] - first] = 1
        shared += holds @ holds.T
    alike = shared >= least * (counts[:, None] + counts[None, :] - shared)
    np.fill_diagonal(alike, True)
    lowest, before = nodes, None
    while before is None or (lowest != before).any():
        before = lowest
        lowest = np.where(alike, lowest[None, :], np.iinfo(np.int64).max).min(1)
    joined = lowest != nodes
    return pa.table({"node": nodes[joined], "pivot": lowest[joined]})


def open_blocks(shared: DataFrame, joined: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key``, ``low``, ``high`` and ``node``: blocks in which the texts of a bucket that are not joined yet meet.

    Every two texts of a bucket (``key``, ``node``) that belong to different
    components (``joined``) meet in one block. Texts of the bucket's greatest
    component do not meet each other, so a large group with few others costs
    one pass over it. ``wanted`` gives the ``size`` of each text in bytes.
    """
    members = shared.where("n > 2").join(joined, "node", "left").join(wanted.select("node", "size"), "node")
    members = members.select("key", "node", "size", F.coalesce("component", "node").alias("component"))
    sums = members.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    sums = sums.withColumn("parts", F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_BYTES))
    top = F.max(F.struct("n", "component", "parts"))
    buckets = sums.groupBy("key").agg(top.alias("top"), F.sum("parts").alias("all"), F.count("*").alias("components")).where("components > 1")
    buckets = buckets.select("key", F.col("top.component").alias("main"), F.ceil("top.parts").cast("int").alias("main_parts"),
                             F.ceil(F.greatest(F.col("all") - F.col("top.parts"), F.lit(1e-9))).cast("int").alias("other_parts"))
    rows = members.join(buckets, "key").withColumn("in_main", F.col("component") == F.col("main"))
    part = F.when(F.col("in_main"), F.col("other_parts") + F.pmod(F.xxhash64("node"), "main_parts"))
    rows = rows.withColumn("part", part.otherwise(F.pmod(F.xxhash64("node"), "other_parts")).cast("int"))
    last = F.col("other_parts") + F.when(F.col("in_main"), 0).otherwise(F.col("main_parts")) - 1
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), last)))
    return rows.select("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "node")


def similar_components(keys: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``node`` and ``component`` of texts that links join: those alike by ``least`` or more that share a band key (``node``, ``key``)."""
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keys.join(sizes, "key"), "buckets")
    # The text with most company in all its buckets is the likeliest source of the others.
    company = shared.groupBy("node").agg(F.sum("n").alias("company"))
    wanted = texts.join(company.select("node"), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))
    wanted = stored(with_cells(wanted).withColumn("size", F.octet_length("cells")), "bucket-texts")
    met = shared.join(company, "node")
    pivots = met.groupBy("key").agg(F.max(F.struct("company", "node")).alias("top")).select("key", F.col("top.node").alias("pivot"))
    pairs = stored(met.join(pivots, "key").where("node != pivot").select("node", "pivot").distinct(), "compared")
    pairs = pairs.join(wanted.select("node", "cells"), "node")
    pairs = pairs.join(wanted.select(F.col("node").alias("pivot"), F.col("cells").alias("pivot_cells")), "pivot")
    joined = stored(components(with_similarity(pairs).where(F.col("similarity") >= least), "node", "pivot"), "joined")
    # What a pivot has not joined is compared with the rest of its bucket.
    blocks = open_blocks(shared, joined, wanted).join(wanted.select("node", "cells"), "node")
    linked = blocks.groupBy("key", "low", "high").applyInArrow(
        lambda block: linked_in_block(block.select(["node", "cells"]), least), "node long, pivot long")
    return components(joined.select("node", F.col("component").alias("pivot")).union(linked), "node", "pivot")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """The class of near-duplicates of every row: ``doc_id``, ``class_id`` (its smallest ``doc_id``) and ``members``.

    Texts whose weighted Jaccard similarity of five-word shingles is ``least``
    or more are linked, and a class is all that links join. Words are compared
    in lower case. A text of fewer than five words is one shingle. Equal texts
    are always one class, also empty ones; a null text is empty. Rows with a
    null id belong to classes too, and a class of only such rows has a null
    ``class_id``. Repeated rows count each. Other columns are left out.
    """
    signed = stored(signed_texts(docs, id_col, text_col, bands, rows), "signatures")
    # Equal texts are one node: their keys are summed up before the shuffle.
    keys = signed.select("node", F.explode("keys").alias("key")).distinct()
    texts = docs.select(F.xxhash64(F.coalesce(text_col, F.lit(""))).alias("node"), F.coalesce(text_col, F.lit("")).alias("text"))
    joined = similar_components(keys, texts, least)
    nodes = signed.groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    nodes = stored(nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), "classes")
    classes = nodes.groupBy("component").agg(F.min("first").alias("class_id"), F.sum("n").alias("members"))
    return signed.select("doc_id", "node").join(nodes.join(classes, "component").select("node", "class_id", "members"), "node").drop("node")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, root, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate class of ``docs``, that of the smallest ``doc_id``, with its columns.

    A row with a null id is kept only if its whole class has none. Of repeated
    rows one is kept.
    """
    keyed = with_row_key(docs)
    # Classes are made by row, so that neither repeated nor null ids mix up different rows.
    classes = near_duplicate_classes(keyed, id_col=ROW_KEY).select(F.col("doc_id").alias(ROW_KEY), "class_id")
    rows = classes.join(keyed.select(ROW_KEY, "doc_id"), ROW_KEY)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", ROW_KEY))
    chosen = rows.groupBy("class_id").agg(first.alias("first")).select(F.col(f"first.{ROW_KEY}").alias(ROW_KEY))
    return keyed.join(chosen, ROW_KEY, "left_semi").select(*docs.columns)
