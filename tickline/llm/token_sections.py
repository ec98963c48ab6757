"""Tokens of whole texts attributed to the fields or sections they stand in.

Encoding each section by itself gives other tokens than encoding the whole
text, since tokens can reach across a boundary. So each text is encoded once,
every token keeps its span of characters, and the spans are joined with the
sections' spans. A token that crosses a boundary counts for the section that
holds its first character.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.tokens import byte_letters, read_text_file, tokenizer_file
from tickline.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
MAX_CHUNKS = 500_000
#: White space and what follows it: the vocabulary's rules never join letters to white space after them.
_CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
#: Latin letters after at most one space, then ASCII marks: each is a pre-token whatever stands around it.
_PLAIN_CHUNK = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


class TokenStarts:
    """Finds the character at which each token of a text begins."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, list[int]] = {}
        probes = [" Word,", "straße", "É!!"]
        self.direct = all(self._plain(p) == self._whole([p])[0] for p in probes)

    def _whole(self, chunks: list[str]) -> list[bytes]:
        codes = self.tokenizer.encode_batch(chunks, add_special_tokens=False)
        return [np.array([span[0] for span in code.offsets], np.int32).tobytes() for code in codes]

    def _part(self, part: str) -> list[int]:
        found = self.parts.get(part)
        if found is None:
            owner = [k for k, letter in enumerate(part) for _ in letter.encode()]
            tokens = self.model.tokenize(part.encode().decode("latin-1").translate(self.letters))
            found = self.parts[part] = [owner[k] for k in accumulate([len(t.value) for t in tokens[:-1]], initial=0)]
        return found

    def _plain(self, chunk: str) -> bytes | None:
        match = _PLAIN_CHUNK.fullmatch(chunk)
        if not match:
            return None
        size = len(match[1])
        return np.array(self._part(match[1]) + [size + k for k in (self._part(match[2]) if match[2] else ())], np.int32).tobytes()

    def starts(self, text: str) -> np.ndarray:
        """First characters of the tokens of ``text``, in order."""
        chunks = _CHUNK.findall(text)
        if not chunks:
            return np.zeros(0, np.int64)
        new = set(chunks).difference(self.known)
        if len(self.known) + len(new) > MAX_CHUNKS:
            self.known.clear()
            self.parts.clear()
            new = set(chunks)
        hard = []
        for chunk in new:
            found = self._plain(chunk) if self.direct else None
            if found is None:
                hard.append(chunk)
            else:
                self.known[chunk] = found
        self.known.update(zip(hard, self._whole(hard), strict=True))
        spans = [self.known[c] for c in chunks]
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        numbers = np.fromiter(map(len, spans), np.int64, len(chunks)) // 4
        return np.frombuffer(b"".join(spans), np.int32) + np.repeat(np.cumsum(sizes) - sizes, numbers)


def section_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   starts_col: str | None = None) -> DataFrame:
    """Number of tokens of each section of every whole text.

    ``starts_col`` holds the first character of each section in rising order;
    a section ends where the next begins, the last with the text. Without that
    column the sections are the lines, each with its line feed. One row per
    section: ``doc_id``, ``section`` (from 0), ``start``, ``length`` (in
    characters) and ``n_tokens``. The tokens of a document's sections add up to
    those of the whole text; what stands before the first section counts for
    that one. A null text is empty; a text without sections (null or an empty
    list) has one. Other columns are left out.
    """
    content = read_text_file(tokenizer_file(vocabulary, BYTE_VOCABULARY))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"),
                       (F.col(starts_col) if starts_col else F.lit(None)).cast("array<long>").alias("starts"))

    def attribute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TokenStarts(content)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                owner, numbers, begins, sizes, counts = [], [], [], [], []
                for row, (text, starts) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)):
                    if starts_col is None:
                        starts = [0, *(m.end() for m in re.finditer("\n", text))]
                    first = np.array(starts or [0], np.int64)
                    section = np.maximum(np.searchsorted(first, finder.starts(text), side="right") - 1, 0)
                    owner.append(np.full(len(first), row))
                    numbers.append(np.arange(len(first)))
                    begins.append(first)
                    sizes.append(np.diff(first, append=len(text)))
                    counts.append(np.bincount(section, minlength=len(first)))
                yield pa.record_batch([part.column(0).take(pa.array(np.concatenate(owner))),
                                       *(pa.array(np.concatenate(c).astype(np.int64)) for c in (numbers, begins, sizes, counts))],
                                      ["doc_id", "section", "start", "length", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(attribute, f"doc_id {kind}, section long, start long, length long, n_tokens long")


def document_line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole text."""
    return section_tokens(read_table(spark, root, "documents"))
