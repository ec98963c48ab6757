"""Passages that stand more than once in a corpus, found to the byte by sorting suffixes on their hashes.

A suffix matters here by its first ``length`` bytes. Prefix polynomial hashes
give the hash of any stretch of a text by one subtraction, so two suffixes are
compared by their hashes instead of their bytes, and a second hash verifies
every match. Spark sorts the suffixes over the whole cluster, and equal ones
end up as neighbours; ties are split by document, so a passage that stands in
a third of all texts is spread over many tasks.

Most suffixes never get there. Equal passages hold the same smallest gram at
the same place, so texts are first compared by the few runs of suffixes that
share their smallest gram. A run whose gram stands nowhere else holds no
repeat; runs that are equal as a whole are repeats from end to end. Only the
suffixes of the others, at the edges of repeats, are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tickline.llm.storage import stored
from tickline.llm.words import mixed, small_batches
from tickline.sources.tables import read_table

#: Bytes hashed at a time, which bounds the memory of a task; a place in them has PLACE_BITS bits.
PLACE_BITS = 18
STRETCH = 1 << PLACE_BITS
_PLACE = np.uint64(STRETCH - 1)
_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED03)


class PrefixHashes:
    """Polynomial hashes modulo 2 ** 64 of stretches of up to STRETCH bytes."""

    def __init__(self, base: int):
        self.powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(STRETCH, base, np.uint64)))
        self.inverse = np.multiply.accumulate(np.append(np.uint64(1), np.full(STRETCH, pow(base, -1, 1 << 64), np.uint64)))
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(base))

    def of(self, data: np.ndarray) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(self.letters[data] * self.powers[:len(data)]))

    def between(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each ``start`` up to ``end``, wherever they stand."""
        return mixed((prefix[end] - prefix[start]) * self.inverse[start])


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbours."""
    blocks = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(ahead[:len(values) - size + 1], np.minimum.accumulate(blocks, 1).ravel()[size - 1:len(values)])


def stretches(texts: list[str | None], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined to stretches: their bytes, and of each part the text's number, the place in it and the size.

    A text that is longer than a stretch continues in the next one, which
    repeats the bytes that a suffix across the cut needs.
    """
    data, parts, filled = [], [], 0
    for number, text in enumerate(texts):
        content = (text or "").encode("utf-8", "surrogatepass")
        start = 0
        while len(content) - start >= length:
            if STRETCH - filled < min(len(content) - start, STRETCH):
                yield np.frombuffer(b"".join(data), np.uint8), *np.array(parts, np.int64).T
                data, parts, filled = [], [], 0
            part = content[start:start + STRETCH]
            data.append(part)
            parts.append((number, start, len(part)))
            filled += len(part)
            if start + len(part) == len(content):
                break
            start += len(part) - length + 1
    if parts:
        yield np.frombuffer(b"".join(data), np.uint8), *np.array(parts, np.int64).T


def gram_runs(data: np.ndarray, sizes: np.ndarray, hashes: PrefixHashes, second: PrefixHashes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with one smallest gram: part, first place in ``data``, number, hashes of gram and run, and the run's second hash."""
    size = length // 2
    prefix = hashes.of(data)
    places = np.arange(len(data) - size + 1)
    grams = hashes.between(prefix, places, places + size)
    # The leftmost gram wins a tie, so equal suffixes agree in its place too.
    least = sliding_least((grams & ~_PLACE) | places.astype(np.uint64), length - size + 1)
    part = np.repeat(np.arange(len(sizes)), sizes)[:len(least)]
    valid = np.arange(len(least)) + length <= np.cumsum(sizes)[part]
    starts = np.flatnonzero(valid & np.append(True, (least[1:] != least[:-1]) | (part[1:] != part[:-1])))
    ends = np.append(starts[1:], len(least))
    before = np.append(0, np.cumsum(valid))
    counts = before[ends] - before[starts]
    whole, check = (h.between(p, starts, starts + counts - 1 + length) for h, p in ((hashes, prefix), (second, second.of(data))))
    return part[starts], starts, counts, grams[(least[starts] & _PLACE).astype(np.int64)], whole, check


def covered(n_bytes: int, starts: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Start and end of every maximal stretch covered by repeated suffixes' first ``length`` bytes."""
    change = np.bincount(starts, minlength=n_bytes + 1) - np.bincount(starts + counts - 1 + length, minlength=n_bytes + 1)
    inside = np.concatenate([[False], np.cumsum(change[:n_bytes]) > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)


def sorted_matches(suffixes: DataFrame) -> DataFrame:
    """``node`` and ``first`` of every suffix whose ``hash`` and ``check`` another one shares; ``suffixes`` also has these four columns."""
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, matched, opened = None, False, False  # the last row so far, and whether it equals the one before
        names = ["hash", "check", "node", "first", "edge"]

        def rows(table: np.ndarray, edge: bool) -> pa.RecordBatch:
            return pa.record_batch([*(pa.array(c) for c in table.T), pa.array(np.full(len(table), edge))], names)

        for batch in batches:
            table = np.column_stack([c.to_numpy() for c in batch.columns])
            if not len(table):
                continue
            if not opened:
                yield rows(table[:1], True)
                opened, first_only = True, len(table) == 1
            else:
                first_only = False
                table = np.concatenate([held, table])
            same = (table[1:, :2] == table[:-1, :2]).all(1)
            equal = np.append(matched, same) | np.append(same, False)
            yield rows(table[:-1][equal[:-1]], False)
            held, matched = table[-1:], bool(equal[-1])
        if held is not None:
            if matched:
                yield rows(held, False)
            if not first_only:
                yield rows(held, True)

    order = ["hash", "check", "node", "first"]
    ranged = suffixes.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    found = stored(ranged.mapInArrow(neighbours, "hash long, check long, node long, first long, edge boolean"), "matches")
    # Each task gives its first and last row, two at most, so that equal rows are also found across tasks.
    edges = found.where("edge")
    across = edges.groupBy("hash", "check").agg(F.count("*").alias("n")).where("n > 1")
    return found.where("not edge").select("node", "first").union(edges.join(across, ["hash", "check"]).select("node", "first"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``docs`` with ``kept`` (the UTF-8 bytes left of its text) and ``spans`` (start and end of each removed stretch).

    A byte is removed if it lies in a string of ``length`` bytes that also
    starts anywhere else in the table's texts, the same text included; matches
    never reach across texts and are judged on the input. Repeated rows are
    each other's repeats. A null text is empty, and a text shorter than
    ``length`` stays whole. All columns are carried; ones named ``kept`` or
    ``spans`` are replaced.
    """
    docs = docs.drop("kept", "spans")
    node = F.xxhash64(id_col, text_col)
    texts = docs.select(node.alias("node"), F.col(text_col).alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [PrefixHashes(base) for base in _BASES]
        for batch in small_batches(batches):
            nodes = batch.column(0).to_numpy()
            for data, number, start, sizes in stretches(batch.column(1).to_pylist(), length):
                part, first, counts, *found = gram_runs(data, sizes, *hashes, length)
                grams, whole, check = (h.view(np.int64) for h in found)
                inside = first - (np.cumsum(sizes) - sizes)[part] + start[part]
                yield pa.record_batch([pa.array(c) for c in (nodes[number[part]], inside, counts, grams, whole, check >> 32)],
                                      ["node", "first", "n", "gram", "whole", "check"])

    # All runs together are nearly as large as the texts, so they are made twice rather than stored.
    runs = texts.mapInArrow(summarise, "node long, first long, n long, gram long, whole long, check long")
    # Few grams stand in more than one run, and only their runs are compared.
    repeated = runs.groupBy("gram").agg(F.count("*").alias("all")).where("all > 1").select("gram")
    runs = stored(runs.join(repeated, "gram"), "repeated-grams")
    kinds = runs.groupBy("gram", "whole", "check").agg(F.count("*").alias("copies"), F.min(F.struct("node", "first", "n")).alias("one"))
    grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"))
    kinds = stored(kinds.join(grams, "gram"), "repeated-runs")
    equal = runs.join(kinds.where("copies > 1").select("gram", "whole", "check"), ["gram", "whole", "check"], "left_semi").select("node", "first", "n")
    # One run of each kind stands for its copies where the gram has several kinds.
    open_runs = kinds.where("kinds > 1").select("one.*").groupBy("node").agg(F.collect_list(F.struct("first", "n")).alias("runs"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = [PrefixHashes(base) for base in _BASES]
        for batch in small_batches(batches):
            for node, text, part in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                wanted = np.sort(np.concatenate([np.arange(r["first"], r["first"] + r["n"]) for r in part]))
                for at in range(0, len(data), STRETCH - length):
                    starts = wanted[(wanted >= at) & (wanted < at + STRETCH - length)] - at
                    if len(starts):
                        piece = data[at:at + STRETCH]
                        found = [h.between(h.of(piece), starts, starts + length).view(np.int64) for h in hashes]
                        yield pa.record_batch([pa.array(found[0]), pa.array(found[1] >> 32), pa.array(np.full(len(starts), node)), pa.array(starts + at)],
                                              ["hash", "check", "node", "first"])

    suffixes = texts.join(open_runs, "node").select("node", "text", "runs").mapInArrow(expand, "hash long, check long, node long, first long")
    marks = equal.union(sorted_matches(suffixes).withColumn("n", F.lit(1).cast("long")))
    marks = marks.groupBy("node").agg(F.collect_list(F.struct("first", "n")).alias("_marks"))
    schema = StructType([*docs.schema.fields]).add("kept", BinaryType()).add(
        "spans", ArrayType(StructType().add("start", LongType()).add("end", LongType())))
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, spans = [], []
            for text, found in zip(batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1), strict=True):
                content = (text or "").encode("utf-8", "surrogatepass")
                removed = np.zeros((0, 2), np.int64)
                if found.is_valid:
                    firsts, counts = (c.to_numpy() for c in found.values.flatten())
                    removed = covered(len(content), firsts, counts, length)
                edges = [0, *removed.ravel().tolist(), len(content)]
                kept.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                spans.append([{"start": a, "end": b} for a, b in removed.tolist()])
            yield pa.record_batch([*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(spans, spans_type)], schema.names)

    # The text is copied after the join, so that it is shuffled once.
    joined = docs.join(marks.withColumnRenamed("node", "_node"), node == F.col("_node"), "left")
    return joined.select(*docs.columns, F.col(text_col).alias("_text"), "_marks").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that stand elsewhere too."""
    found = repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def whole_letters(kept: pa.Array, spans: pa.Array) -> pa.Array:
    """The text of the ``kept`` bytes, without the parts of letters that are left at the edges of the removed ``spans``."""
    out = []
    for content, removed in zip(kept.to_pylist(), spans.to_pylist(), strict=True):
        start, gone, parts = 0, 0, []
        for span in removed:
            parts.append(content[start:span["start"] - gone])
            start, gone = span["start"] - gone, gone + span["end"] - span["start"]
        # The text was valid, so only the ends of a part can be cut letters.
        out.append("".join(part.decode("utf-8", "ignore") for part in [*parts, content[start:]]))
    return pa.array(out, pa.string())


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``, and ``n_chars`` to match; letters cut in half go too."""
    found = repeated_passages(docs)
    text = F.when(F.size("spans") == 0, F.col("text")).otherwise(F.arrow_udf(whole_letters, "string")("kept", "spans"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
