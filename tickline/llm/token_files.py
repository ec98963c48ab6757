"""Token sequences of equal length in Arrow files, for zero-copy random access.

The ids of all documents, in ascending document order, form one stream that
is cut into sequences of equal length. A file holds the stream of a range of
documents as record batches with three columns:

* ``ids``: fixed-size list of unsigned integers, the sequence;
* ``mask``: fixed-size list of booleans, false on the padding that ends a file;
* ``pieces``: the documents in the sequence, each with its id, its number of
  ids before this piece, and the piece's place and length.

A trainer memory-maps a file and takes any sequence or mask as a slice of the
mapped buffer (``open_sequences``).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.llm.storage import stored
from tickline.llm.tokens import WORD_VOCABULARY, WordEncoder, read_text_file, tokenizer_file
from tickline.session import run_dir
from tickline.sources.tables import read_table

BATCH_SEQUENCES = 256
PIECES = pa.list_(pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("offset", pa.int32()), ("length", pa.int32())]))
FILES = "file string, first_id long, n_tokens long"
DOCUMENT_TOKENS = "doc_id long, start long, n_tokens long, ids binary"


def file_system(folder: str):
    """Arrow's file system for a folder given as a path or URI, and the folder's path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


class SequenceWriter:
    """Writes documents' ids to one Arrow file as sequences of ``length`` ids."""

    def __init__(self, sink, length: int, id_type: pa.DataType):
        self.length, self.id_type = length, id_type
        self.schema = pa.schema([("ids", pa.list_(id_type, length)), ("mask", pa.list_(pa.bool_(), length)), ("pieces", PIECES)])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.pieces: list[list[dict]] = [[]]
        self.filled = self.total = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        start = 0
        while start < len(ids):
            at = self.filled % self.length
            size = min(self.length - at, len(ids) - start)
            self.pieces[-1].append({"doc_id": doc_id, "start": start, "offset": at, "length": size})
            self.waiting.append(ids[start:start + size])
            start += size
            self.filled += size
            if at + size == self.length:
                if len(self.pieces) == BATCH_SEQUENCES:
                    self.flush()
                self.pieces.append([])
        self.total += len(ids)

    def flush(self) -> None:
        """Write the waiting sequences as one record batch; the last may be part padding."""
        self.pieces = [p for p in self.pieces if p]
        if self.pieces:
            ids = np.zeros(len(self.pieces) * self.length, self.id_type.to_pandas_dtype())
            ids[:self.filled] = np.concatenate(self.waiting)
            mask = np.arange(len(ids)) < self.filled
            self.writer.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
                 pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length), pa.array(self.pieces, PIECES)],
                schema=self.schema))
        self.waiting, self.pieces, self.filled = [], [], 0

    def close(self) -> int:
        self.flush()
        self.writer.close()
        return self.total


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1, sequence_length: int = 2048) -> DataFrame:
    """Write every whole text's ids to Arrow files under ``folder``; one row per file is returned.

    Documents are dealt by ranges of their id, one file per range, and sorted
    in it. A null or empty text is the end id alone; a null document id comes
    first; rows with equal ids are kept, in any order among themselves. An
    empty table gives no file. A task that runs again writes a file of another
    name, and the returned table lists only files of tasks that succeeded.
    ``folder`` must be shared storage that Arrow can write to.
    """
    content = read_text_file(tokenizer_file(vocabulary, WORD_VOCABULARY))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name, first = None, None, "", None
        store, path = file_system(folder)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                if writer is None:
                    encoder = WordEncoder(content, end_id)
                    small = encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16
                    name, first = f"tokens-{uuid.uuid4().hex}.arrow", part.column(0)[0].as_py()
                    store.create_dir(path, recursive=True)
                    sink = store.open_output_stream(f"{path}/{name}")
                    writer = SequenceWriter(sink, sequence_length, pa.uint16() if small else pa.uint32())
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    writer.add(doc_id, np.frombuffer(ids, "<u4"))
        if writer is not None:
            total = writer.close()
            sink.close()
            yield pa.record_batch([pa.array([name]), pa.array([first], pa.int64()), pa.array([total], pa.int64())],
                                  ["file", "first_id", "n_tokens"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return stored(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, FILES), "token-files")


def open_sequences(path: str) -> pa.Table:
    """The sequences of one local file, memory-mapped: slices of its columns copy nothing."""
    return pa.ipc.open_file(pa.memory_map(path)).read_all()


def file_documents(source) -> Iterator[tuple[int | None, bytes]]:
    """Each document of an open Arrow file with its ids, batch by batch."""
    reader = pa.ipc.open_file(source)
    doc_id, parts = None, []
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        ids = batch.column(0).flatten().to_numpy().astype("<u4")
        pieces = batch.column(2)
        row = np.repeat(np.arange(batch.num_rows), np.diff(pieces.offsets.to_numpy()))
        fields = pieces.flatten().flatten()
        begin = row * batch.schema.field(0).type.list_size + fields[2].to_numpy()
        for owner, start, at, size in zip(fields[0].to_pylist(), fields[1].to_pylist(), begin.tolist(), fields[3].to_pylist(), strict=True):
            if start == 0 and parts:
                yield doc_id, b"".join(parts)
                parts = []
            doc_id = owner
            parts.append(ids[at:at + size].tobytes())
    if parts:
        yield doc_id, b"".join(parts)


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents read back from the files that ``write_token_files`` listed.

    One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        names, types = ["doc_id", "start", "n_tokens", "ids"], [pa.int64()] * 3 + [pa.binary()]
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows, size, start = [], 0, base or 0
                with store.open_input_file(f"{path}/{name}") as source:
                    for doc_id, ids in file_documents(source):
                        rows.append((doc_id, start, len(ids) // 4, ids))
                        start += len(ids) // 4
                        size += len(ids)
                        if size > 8_000_000:
                            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))
    return placed.repartition(max(1, files.count())).mapInArrow(read, DOCUMENT_TOKENS)


def document_token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise ``documents`` to Arrow files and list each document's place and checksum as read back."""
    folder = run_dir(spark, "token-sequences")
    files = write_token_files(read_table(spark, root, "documents"), folder)
    return read_token_files(files, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
