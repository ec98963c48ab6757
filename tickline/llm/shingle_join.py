"""Texts with nearly the same set of word runs, found by signatures that similar sets are certain to share.

Two sets whose Jaccard similarity reaches the bound have sizes in the same or
in neighbouring bands, and differ in few elements. For each pair of bands the
domain of all elements is cut by a hash into groups, so many that one group at
least holds no more than one of the differences. A group is cut in two, and
each way to leave out one half gives a signature of what is left. Similar sets
thus share one signature for certain; chance plays no part.

Sets that share a signature are compared element by element. A bucket of many
sets is first compared with its best connected one; only sets that are still
apart then meet in blocks, so no bucket is ever listed pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.components import components
from tickline.llm.near_duplicates import linked_in_block, open_blocks, with_similarity
from tickline.llm.storage import stored
from tickline.llm.words import MAX_WORDS, batches_of, mixed, runs_of
from tickline.sources.tables import read_table

SHINGLE, LEAST_PERCENT = 4, 85
#: Pieces of a group, and how many of them a signature leaves out.
PIECES, LEFT_OUT = 2, 1
#: Places of the sketch of a small set.
LEAST_PLACES = 256
LOWER = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())


class ShingleSets:
    """Sets of hashed runs of words; words are split at ASCII white space and only A to Z are lower-cased."""

    def __init__(self, size: int):
        self.size = size
        self.known: dict[bytes, int] = {}

    def of(self, texts: list[str | None]) -> list[np.ndarray]:
        """The sorted distinct shingles of each text; one of all words if there are fewer, none without words."""
        rows = [(text or "").encode().translate(LOWER).split() for text in texts]
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        for word in set().union(*rows).difference(self.known):
            self.known[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        counts = np.fromiter(map(len, rows), np.int64, len(rows))
        hashes = np.fromiter((self.known[word] for words in rows for word in words), np.uint64, int(counts.sum()))
        runs, sizes = runs_of(hashes, counts, self.size)
        return [np.unique(part) for part in np.split(runs, np.cumsum(sizes)[:-1])]


def bands_of(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The band of each size, and the largest size of every band up to the one after the last.

    A band is so wide that a set finds all similar ones in its own and the
    neighbouring bands.
    """
    tops = [1]
    while len(tops) < 2 or tops[-2] < sizes.max(initial=0):
        tops.append((tops[-1] + 1) * 100 // percent * 100 // percent)
    return np.searchsorted(tops, sizes), np.array(tops)


def needed_groups(smaller: np.ndarray, larger: np.ndarray, percent: int) -> np.ndarray:
    """So many groups that two sets of these sizes, if similar, differ in one of them by LEFT_OUT elements at most."""
    return (smaller + larger) * (100 - percent) // (100 + percent) // (LEFT_OUT + 1) + 1


def with_spare(needed: np.ndarray) -> np.ndarray:
    """Some more groups than needed, so that signatures of few elements can be done without."""
    return needed + (needed + 7) // 8


def band_signatures(sets: list[np.ndarray], band: int, limits: np.ndarray, top: int, percent: int) -> list[np.ndarray]:
    """Signatures by which ``sets`` find all similar ones of at most ``limits`` elements among those of a band up to ``top``.

    Of all groups of the band a set uses the first ones, as many as its size
    calls for. A signature of few elements would be shared by many unlike sets
    too. It is left out if enough groups have none such, also among the first
    ones that a smaller set uses: similar sets then share one of those groups'.
    """
    sizes = np.array([len(found) for found in sets])
    needed = needed_groups(sizes, limits, percent)
    least = needed_groups(-(-sizes * percent // 100), sizes, percent)
    groups = int(with_spare(needed_groups(top, top, percent)))
    place = mixed(np.concatenate(sets) + np.uint64(band))
    piece = (place % np.uint64(groups * PIECES)).astype(np.int64) + np.repeat(np.arange(len(sets)), sizes) * groups * PIECES
    total = len(sets) * groups * PIECES
    sums = np.zeros(total, np.uint64)
    np.add.at(sums, piece, mixed(place))
    sums, held = sums.reshape(-1, groups, PIECES), np.bincount(piece, minlength=total).reshape(-1, groups, PIECES)
    chosen = [list(kept) for kept in combinations(range(PIECES), PIECES - LEFT_OUT)]
    keys = np.stack([sums[..., kept].sum(-1, dtype=np.uint64) for kept in chosen], -1)
    rich = np.stack([held[..., kept].sum(-1) > 1 for kept in chosen], -1)
    names = np.arange(keys[0].size, dtype=np.uint64).reshape(keys[0].shape) + np.uint64(band << 32)
    keys = mixed(keys + mixed(names)).view(np.int64)
    counts = np.arange(1, needed.max() + 1)
    enough = rich.all(-1).cumsum(1)[:, with_spare(counts) - 1] >= counts
    enough = (enough | (counts < least[:, None]) | (counts > needed[:, None])).all(1)
    wanted = (rich | ~enough[:, None, None]) & (np.arange(groups) < with_spare(needed)[:, None])[..., None]
    return [row[chosen_keys] for row, chosen_keys in zip(keys, wanted, strict=True)]


def signatures(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """All signatures of each set: those of its band, and of the next one if a similar set can be that large. An empty set has none."""
    sizes = np.array([len(found) for found in sets])
    bands, tops = bands_of(sizes, percent)
    largest = sizes * 100 // percent
    found = [[] for _ in sets]
    for ahead in (0, 1):
        there = (sizes > 0) & ((largest > tops[bands]) | (ahead == 0))
        for band in np.unique(bands[there]) + ahead:
            rows = np.flatnonzero(there & (bands + ahead == band))
            limits = np.minimum(largest[rows], tops[band])
            for row, keys in zip(rows, band_signatures([sets[i] for i in rows], int(band), limits, int(tops[band]), percent), strict=True):
                found[row].append(keys)
    return [np.concatenate(keys) if keys else np.zeros(0, np.int64) for keys in found]


def node_of(found: np.ndarray) -> int | None:
    """A number that equal sets share; none for the empty set."""
    return int(mixed(mixed(found).sum(keepdims=True)).view(np.int64)[0]) if len(found) else None


def signed_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``row``, ``node``, ``n_shingles``, ``sketch`` and ``keys`` (signatures) of the shingle set of every row of ``docs`` (``doc_id``, ``row``, ``text``)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = ShingleSets(size)
        for batch in batches:
            for at, texts in batches_of(batch.column(2), 1024):
                sets, part = shingles.of(texts), batch.slice(at, len(texts))
                keys = signatures(sets, percent)
                ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.record_batch([part.column(0), part.column(1), pa.array(map(node_of, sets), pa.int64()), pa.array(map(len, sets), pa.int64()),
                                       pa.array(map(sketch_of, sets), pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))],
                                      ["doc_id", "row", "node", "n_shingles", "sketch", "keys"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "row", "text").mapInArrow(sign, f"doc_id {kind}, row long, node long, n_shingles long, sketch binary, keys array<long>")


def sketch_of(found: np.ndarray) -> bytes:
    """Whether the number of elements at each of some hashed places is odd; there is a power of two of them, at least one per element.

    Sketches differ in no more places than sets in elements, also after folding.
    """
    places = max(LEAST_PLACES, 1 << (max(len(found), 1) - 1).bit_length())
    held = np.bincount((mixed(found) % np.uint64(places)).astype(np.int64), minlength=places)
    return np.packbits(held & 1).tobytes()


def folded(sketch: bytes, length: int) -> bytes:
    """The sketch that the same set has with ``length`` bytes, which are no more than it has now."""
    bits = np.frombuffer(sketch, np.uint8)
    return np.bitwise_xor.reduce(bits.reshape(-1, length)).tobytes()


def places_apart(one: bytes, other: bytes) -> int:
    """In how many places two sketches differ."""
    length = min(len(one), len(other))
    return (int.from_bytes(folded(one, length)) ^ int.from_bytes(folded(other, length))).bit_count()


def with_elements(sets: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``node`` and the elements, as ``cells``, of ``sets`` (``node``, ``row``), made anew from the texts of their rows in ``docs``."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = ShingleSets(size)
        for batch in batches:
            for _, part in batches_of(batch.column(0), 256):
                found = shingles.of(part)
                yield pa.record_batch([pa.array(map(node_of, found), pa.int64()), pa.array([cells.tobytes() for cells in found], pa.binary())],
                                      ["node", "cells"])

    texts = docs.join(stored(sets.select("row").distinct(), "rows-to-read"), "row", "left_semi").dropDuplicates(["row"])
    return stored(texts.select("text").mapInArrow(describe, "node long, cells binary"), "elements")


def possibly_alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``node``, ``pivot`` and more) whose sketches allow them to be similar."""
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = batch.column("sketch").to_pylist(), batch.column("pivot_sketch").to_pylist()
            apart = np.fromiter(map(places_apart, *sketches), np.int64, batch.num_rows)
            both = batch.column("n").to_numpy() + batch.column("pivot_n").to_numpy()
            yield batch.select(names).filter(pa.array(apart * (100 + percent) <= both * (100 - percent)))

    names = pairs.columns
    pivots = sets.select(F.col("node").alias("pivot"), F.col("n").alias("pivot_n"), F.col("sketch").alias("pivot_sketch"))
    return pairs.join(sets.select("node", "n", "sketch"), "node").join(pivots, "pivot").mapInArrow(possible, pairs.schema)


def alike(pairs: DataFrame, elements: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``node``, ``pivot``) whose sets are similar, compared element by element."""
    both = pairs.join(elements, "node").join(elements.select(F.col("node").alias("pivot"), F.col("cells").alias("pivot_cells")), "pivot")
    return with_similarity(both).where(F.col("similarity") >= percent / 100).select("node", "pivot")


def possible_partners(blocks: DataFrame, percent: int) -> DataFrame:
    """The rows of ``blocks`` whose sketch allows them to be similar to a row of another component in the same block."""
    def kept(block: pa.Table) -> pa.Table:
        sketches = block.column("sketch").to_pylist()
        length = min(map(len, sketches))
        places = np.frombuffer(b"".join(folded(sketch, length) for sketch in sketches), np.uint8).reshape(len(sketches), length)
        bits = np.unpackbits(places, axis=1).astype(np.float32)
        ones, n, component = bits.sum(1), block.column("n").to_numpy(), block.column("component").to_numpy()
        apart = ones[:, None] + ones[None, :] - 2 * (bits @ bits.T)
        near = apart * (100 + percent) <= (n[:, None] + n[None, :]) * (100 - percent)
        return block.select(names).filter(pa.array((near & (component[:, None] != component[None, :])).any(1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last block of a batch may go on in the next one
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            places = np.stack([table.column(name).to_numpy() for name in ("key", "low", "high")])
            starts = [0, *np.flatnonzero((places[:, 1:] != places[:, :-1]).any(0)) + 1] if len(table) else [0]
            for first, end in zip(starts, starts[1:]):
                yield from kept(table.slice(first, end - first)).to_batches()
            held = table.slice(starts[-1])
        if held is not None and len(held):
            yield from kept(held).to_batches()

    names = ["key", "low", "high", "node"]
    ordered = blocks.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return ordered.mapInArrow(search, "key long, low int, high int, node long")


def one_of_equal_groups(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows of one group of each choice of nodes, with its number of ``members``."""
    groups = rows.groupBy(*key).agg(F.count("*").alias("members"), F.sum(F.xxhash64("node").cast("decimal(20)")).alias("nodes"))
    chosen = groups.groupBy("members", "nodes").agg(F.min(F.struct(*key)).alias("chosen"))
    return rows.join(chosen.select("chosen.*", "members"), key)


def linked_sets(signed: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that links join."""
    keys = signed.select("node", F.explode("keys").alias("key"))
    met_twice = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("key")
    met = stored(keys.join(met_twice, "key").distinct(), "shared-signatures")
    # Similar sets share many signatures. Of those with the same members, one is enough.
    met = stored(one_of_equal_groups(met, ["key"]), "bucket-members")
    company = stored(met.groupBy("node").agg(F.sum("members").alias("company")), "company")
    # One row stands for all with the same set, so copies are not read again.
    first = signed.join(company, "node", "left_semi").groupBy("node").agg(F.min(F.struct("row", "n_shingles", "sketch")).alias("first"))
    sets = stored(first.select("node", "first.row", F.col("first.n_shingles").alias("n"), "first.sketch",
                               (F.col("first.n_shingles") * 8).alias("size")), "shared-sets")
    top = F.max(F.struct("company", "node"))
    pivots = met.join(company, "node").groupBy("key").agg(top.alias("top"), F.count("*").alias("n"))
    shared = stored(met.select("key", "node").join(pivots.select("key", F.col("top.node").alias("pivot"), "n"), "key"), "buckets")
    pairs = shared.where("node != pivot").groupBy("node", "pivot").agg(F.count("*").alias("keys"))
    pairs = stored(possibly_alike(pairs, sets, percent), "pairs")
    elements = with_elements(sets.join(pairs.select("node").union(pairs.select("pivot")), "node", "left_semi"), docs, size)
    # A set is first compared with the pivot that it meets most often, then with those it is still apart from.
    best = pairs.groupBy("node").agg(F.max(F.struct("keys", "pivot")).alias("best")).select("node", F.col("best.pivot").alias("pivot"))
    joined = stored(components(alike(best, elements, percent), "node", "pivot"), "joined")
    apart = pairs.join(joined, "node", "left").join(joined.select(F.col("node").alias("pivot"), F.col("component").alias("other")), "pivot", "left")
    apart = apart.where(F.coalesce("component", "node") != F.coalesce("other", "pivot")).join(best, ["node", "pivot"], "left_anti")
    links = joined.select("node", F.col("component").alias("pivot")).union(alike(apart.select("node", "pivot"), elements, percent))
    joined = stored(components(links, "node", "pivot"), "joined")
    blocks = open_blocks(shared.select("key", "node", "n"), joined, sets).join(sets.select("node", "n", "sketch"), "node")
    blocks = blocks.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    blocks = stored(possible_partners(blocks, percent), "possible-partners")
    blocks = stored(one_of_equal_groups(blocks, ["key", "low", "high"]), "open-blocks")
    elements = with_elements(sets.join(blocks, "node", "left_semi"), docs, size)
    linked = blocks.join(elements, "node").groupBy("key", "low", "high").applyInArrow(
        lambda block: linked_in_block(block.select(["node", "cells"]), percent / 100), "node long, pivot long")
    return components(joined.select("node", F.col("component").alias("pivot")).union(linked), "node", "pivot")


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE,
                       percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` (of its set) and ``component_id`` (the smallest id that links reach) of every row.

    Texts are linked when the Jaccard similarity of their sets of runs of
    ``size`` words is ``percent`` or more; counts of repeated runs do not
    matter. A text with fewer words has one run of all its words. A null text
    or one without words is linked with nothing, not even another such text.
    Repeated rows stay; a null id belongs to components too, and one of only
    null ids has none. Other columns are left out.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    signed = stored(signed_sets(texts, size, percent), "signed-sets")
    joined = linked_sets(signed, texts, size, percent)
    nodes = signed.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first")).join(joined, "node", "left")
    nodes = stored(nodes.withColumn("component", F.coalesce("component", "node")), "linked-sets")
    firsts = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    found = signed.select("doc_id", "node", "n_shingles").join(nodes.join(firsts, "component").select("node", "component_id"), "node", "left")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"))


def document_shingle_components(spark: SparkSession, root: str) -> DataFrame:
    """The components of all ``documents`` under links of 85% or more of their four-word runs."""
    return shingle_components(read_table(spark, root, "documents"))
