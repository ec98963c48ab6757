"""Exact byte-pair encoding by backtracking over a sentence-piece vocabulary, and decoding.

Merging pairs bottom-up gives one definite row of pieces for a text. The same
row is the only one in which every two neighbours are compatible: merging
their joint text gives the two back. So the encoder walks the text from the
left with the longest piece at each place, steps back when a neighbour does
not fit, and keeps one bit per place that turned out to lead nowhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.tokens import tokenizer_file
from tickline.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Entries of a task's tables of words and of pairs before they are emptied, which bounds their memory.
MAX_ENTRIES = 500_000


class PieceEncoder:
    """Encodes text as the model's merges would, without running them over the text."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        plain = [i for i in range(size) if not (self.library.is_control(i) or self.library.is_unknown(i)
                                                or self.library.is_byte(i) or self.library.is_unused(i))]
        self.ids = {self.library.id_to_piece(i): i for i in plain}
        self.scores = {self.library.id_to_piece(i): self.library.get_score(i) for i in plain}
        self.bytes = {b: self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)}
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            self.automaton.add_word(piece, len(piece))
        self.automaton.make_automaton()
        # Where no piece joins two letters, the text can be cut between them.
        self.joined = joined = {piece[k:k + 2] for piece in self.ids for k in range(len(piece) - 1)}
        self.spaced = any(p[1] == SPACE and p[0] != SPACE for p in joined)
        self.words: dict[str, tuple[int, ...]] = {}
        self.parts: dict[str, tuple[int, ...]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging, best score first and leftmost among equals."""
        parts, never = list(text), float("-inf")
        scores = [self.scores.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > never:
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = self.scores.get(parts[k - 1] + parts[k], never)
            if k < len(scores):
                scores[k] = self.scores.get(parts[k] + parts[k + 1], never)
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the joint text of two pieces gives the two back; ``left`` is empty before the first."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= MAX_ENTRIES:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def pieces(self, text: str) -> list[str]:
        """The pieces of ``text`` by backtracking."""
        longest = [1] * len(text)  # size of the longest piece that begins at each place
        for end, size in self.automaton.iter(text):
            longest[end + 1 - size] = size
        failed = 0  # bit k: no encoding goes on from place k
        row: list[str] = []
        at, size, last = 0, longest[0], ""
        while at < len(text):
            while size:
                piece = text[at:at + size]
                if (size == 1 or piece in self.ids) and not failed >> at + size & 1:
                    fits = self.pairs.get((last, piece))
                    if fits or fits is None and self.compatible(last, piece):
                        break
                size -= 1
            if size:
                row.append(piece)
                at, last = at + size, piece
                size = longest[at] if at < len(text) else 0
            else:
                failed |= 1 << at
                size = len(row.pop())
                at, size, last = at - size, size - 1, row[-1] if row else ""
        return row

    def part(self, text: str) -> tuple[int, ...]:
        """Ids of a stretch; letters outside the vocabulary become bytes."""
        pieces = self.pieces(text)
        try:
            return tuple(map(self.ids.__getitem__, pieces))
        except KeyError:
            return tuple(chain.from_iterable([self.ids[p]] if p in self.ids else [self.bytes[b] for b in p.encode()] for p in pieces))

    def word(self, text: str) -> tuple[int, ...]:
        """Ids of a word; closing marks that no piece joins to it are encoded apart."""
        stem = text.rstrip(punctuation)
        if not stem or len(stem) == len(text) or text[len(stem) - 1:len(stem) + 1] in self.joined:
            return self.part(text)
        ids = ()
        for part in (stem, text[len(stem):]):
            known = self.parts.get(part)
            if known is None:
                if len(self.parts) >= MAX_ENTRIES:
                    self.parts.clear()
                known = self.parts[part] = self.words.get(part) or self.part(part)
            ids += known
        return ids

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, equal to the library's own ``encode``."""
        text = self.library.normalize(text) if text else ""
        words = [text] if self.spaced else re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text)
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > MAX_ENTRIES:
            self.words.clear()
            new = set(words)
        self.words.update((word, self.word(word)) for word in new)
        return list(chain.from_iterable(map(self.words.__getitem__, words)))


def encode_and_decode(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                      end_id: bool = True) -> DataFrame:
    """``ids`` of every whole text under a sentence-piece model, and the text that they decode to.

    One row per row of ``docs``: ``doc_id``, ``ids`` (closed by the model's end
    id if ``end_id``) and ``decoded``. A null or empty text has the end id alone
    and decodes to an empty text. Other columns are left out.
    """
    with open(tokenizer_file(model, PIECE_MODEL), "rb") as file:
        content = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(content)
        end = [encoder.library.eos_id()] if end_id else []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text or "") + end for text in part.column(1).to_pylist()]
                yield pa.record_batch([part.column(0), pa.array(ids, pa.list_(pa.int32())),
                                       pa.array([encoder.library.decode(i) for i in ids], pa.string())],
                                      ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded string")


def document_piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's piece ids, and digest of the text decoded from them."""
    coded = encode_and_decode(read_table(spark, root, "documents"))
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
