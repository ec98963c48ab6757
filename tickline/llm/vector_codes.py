"""Vectors compressed to one small code per part, in whole numbers throughout, so results are the same on every machine.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in a codebook of its own. Parts and entries are compared
after a Walsh-Hadamard transform, which needs additions only and multiplies
every squared distance by the same power of two. Coefficients are taken in
order of sequency (their number of sign changes), as smooth parts have most
of their distance in the first ones; an entry is left out as soon as what is
summed up so far exceeds the whole distance of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.storage import stored
from tickline.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Components from this magnitude on would overflow sums of 64 bits; no embedding comes near it.
LARGEST = 1024


def walsh_matrix(length: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of the least power of two that is at least ``length``, one column per sequency, cut to ``length`` rows.

    Leaving out rows is the same as padding what is transformed with zeros.
    """
    matrix = np.ones((1, 1), np.int64)
    while len(matrix) < length:
        matrix = np.block([[matrix, matrix], [matrix, -matrix]])
    changes = (matrix[1:] != matrix[:-1]).sum(0)
    return matrix[:length, np.argsort(changes)]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry to each part (the lower at ties) and the squared distance.

    Both are rows of whole numbers. Every part is first compared in a quarter
    of the coefficients; its whole distance to the entry that leads then bounds
    all others.
    """
    walsh = walsh_matrix(parts.shape[1])
    size = walsh.shape[1]
    some, others = parts @ walsh, entries @ walsh
    first = -(-size // 4)
    sums = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(first):
        sums += (some[:, k, None] - others[None, :, k]) ** 2
    leader = sums.argmin(1)
    bound = ((some - others[leader]) ** 2).sum(1)
    part, entry = np.nonzero(sums <= bound[:, None])
    left = sums[part, entry]
    for k in range(first, size):
        left = left + (some[part, k] - others[entry, k]) ** 2
        near = left <= bound[part]
        part, entry, left = part[near], entry[near], left[near]
    whole = np.full(sums.shape, np.iinfo(np.int64).max)
    whole[part, entry] = left
    return whole.argmin(1), whole.min(1) // size


def part_slices(length: int, parts: int) -> list[slice]:
    """The places of each of ``parts`` equal consecutive parts of a vector."""
    width = length // parts
    return [slice(at, at + width) for at in range(0, width * parts, width)]


def as_matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of whole numbers, one row each."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Rows of ``vectors`` that can be coded, with every component x as floor(``scale`` * x) in ``_whole``."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & (F.size(vector_col) > 0)
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return vectors.where(usable).withColumn("_whole", whole)


def entry_sums(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """Of the parts nearest to each entry: their number ``n`` and the ``total`` at each ``place``, per ``part`` and ``entry``."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(book), np.int64) for book in codebooks]
        totals = [np.zeros_like(book) for book in codebooks]
        for batch in batches:
            if batch.num_rows:
                rows = as_matrix(batch.column(0))
                for part, at in enumerate(part_slices(rows.shape[1], len(codebooks))):
                    entry, _ = nearest_entries(rows[:, at], codebooks[part])
                    np.add.at(counts[part], entry, 1)
                    np.add.at(totals[part], entry, rows[:, at])
        for part, (count, total) in enumerate(zip(counts, totals, strict=True)):
            entry, place = (found.ravel() for found in np.indices(total.shape))
            yield pa.record_batch([pa.array(np.full(len(entry), part)), pa.array(entry), pa.array(place),
                                   pa.array(count[entry]), pa.array(total.ravel())], ["part", "entry", "place", "n", "total"])

    sums = vectors.select("_whole").mapInArrow(add, "part long, entry long, place long, n long, total long")
    return sums.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def fitted_codebooks(vectors: DataFrame, id_col: str, parts: int, entries: int, rounds: int) -> list[np.ndarray]:
    """One codebook per part, fitted to all ``vectors`` (``_whole``) from the parts of the smallest ids on.

    Each round moves every entry to the rounded-down mean of the parts nearest
    to it; an entry without any stays. Only the codebooks and their sums come
    to the driver, whose size does not depend on the number of vectors.
    """
    first = np.array([row[0] for row in vectors.orderBy(id_col, "_whole").select("_whole").limit(entries).collect()], np.int64)
    codebooks = [first[:, at].copy() for at in part_slices(first.shape[1], parts)]
    for _ in range(rounds):
        for row in entry_sums(vectors, codebooks).where("n > 0").collect():
            codebooks[row.part][row.entry, row.place] = row.total // row.n
    return codebooks


def coded(vectors: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits per part, and ``error``, the squared distance to what the code stands for."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = as_matrix(batch.column("_whole")) if batch.num_rows else np.zeros((0, len(codebooks)), np.int64)
            found = [nearest_entries(rows[:, at], book)
                     for at, book in zip(part_slices(rows.shape[1], len(codebooks)), codebooks, strict=True)]
            digits = np.stack([entry for entry, _ in found], 1).astype(np.uint8).tobytes().hex()
            width = 2 * len(codebooks)
            code = [digits[at:at + width] for at in range(0, len(digits), width)]
            others = [column for name, column in zip(batch.schema.names, batch.columns, strict=True) if name != "_whole"]
            yield pa.record_batch([*others, pa.array(code, pa.string()), pa.array(sum(error for _, error in found))], names)

    kept = vectors.drop("_whole")
    names = [*kept.columns, "code", "error"]
    return vectors.mapInArrow(encode, kept.withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema)


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers with commas between."""
    return sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def vector_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", group_col: str = "label",
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """The code of every vector, under codebooks fitted to all of them.

    Columns: ``vec_id``; ``code``; ``error``; ``label_error``, the errors of all
    vectors of the same ``group_col`` together (nulls are one group); and
    ``codebooks_sha256``, equal for equal codebooks. There are at most 256
    ``entries``, fewer than asked for when there are fewer vectors.

    A vector that is null or empty, or holds a component that is null, not
    finite or of a magnitude of 1,024 or more, takes no part, nor does one of
    another length than that of the smallest id. A length that is no multiple
    of ``parts`` is refused. Repeated rows count each, a null id goes first,
    and other columns are left out. Without any vector the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be between 1 and 256")
    named = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"), F.col(group_col).alias("label"))
    whole = stored(whole_vectors(named, "vector", scale).drop("vector"), "whole-vectors")
    first = whole.orderBy("vec_id", "_whole").select(F.size("_whole")).first()
    if first is None:
        return whole.select("vec_id", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"),
                            F.lit(0).cast("long").alias("label_error"), F.lit("").alias("codebooks_sha256"))
    if first[0] % parts:
        raise ValueError(f"vectors of {first[0]} components cannot be cut into {parts} equal parts")
    whole = whole.where(F.size("_whole") == first[0])
    codebooks = fitted_codebooks(whole, "vec_id", parts, entries, rounds)
    codes = stored(coded(whole, codebooks), "vector-codes")
    sums = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "group")
    found = codes.join(sums, F.col("label").eqNullSafe(F.col("group")))
    return found.select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The codes of all ``embeddings``."""
    return vector_codes(read_table(spark, root, "embeddings"))
