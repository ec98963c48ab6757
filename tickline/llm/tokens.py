"""Token ids of whole texts under a word-level byte-pair vocabulary.

The vocabulary drops white space and never merges across it, so the ids of a
text are the ids of its words one after the other. Each distinct word is
encoded once per task and then looked up.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_VOCABULARY = "word_bpe_49k.json"
#: Words kept in a task's table before it is emptied, which bounds its memory.
MAX_WORDS = 500_000
#: Latin letters, then ASCII marks other than the apostrophe: two pre-tokens whatever stands around them.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_PROBES = ("Word", "straße,", "ÉTÉ!!", "a|*")


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or file ``name`` of the folder in the environment variable TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_text_file(path: str) -> str:
    """Content of a vocabulary file, read once on the driver and sent with the tasks (1 to 2 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[int, str]:
    """The printable letter by which a byte-level vocabulary writes each byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Found(dict):
    """A table that finds the value of a key at its first use."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self.find = find

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.find(key)
        return value


class WordEncoder:
    """Encodes texts word by word, equal to encoding each whole text at once.

    Words of Latin letters with closing marks go straight to the vocabulary's
    merge model, past the normalizer; the constructor tries this on a few
    words and leaves it out for a vocabulary whose rules differ.
    """

    def __init__(self, vocabulary: str, end_id: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.end = b"" if end_id is None else packed([end_id])
        self.parts = Found(self._part)
        self.words = Found(self._plain if all(self._plain(w) == self._whole(w) for w in _PROBES) else self._whole)

    def _whole(self, word: str) -> bytes:
        return packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        text = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        return packed([t.id for t in self.model.tokenize(text)])

    def _plain(self, word: str) -> bytes:
        match = _PLAIN_WORD.fullmatch(word)
        if match is None:
            return self._whole(word)
        letters, marks = match.groups()
        ids = self.parts[letters.lower()]
        return ids + self.parts[marks] if marks else ids

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text with the end id, as little-endian unsigned 32-bit integers; null counts as empty."""
        ids_of = self.words.__getitem__
        for text in texts:
            if len(self.words) > MAX_WORDS:
                self.words.clear()
                self.parts.clear()
            yield b"".join(map(ids_of, (text or "").replace("\n", " ").split(" "))) + self.end


def token_pieces(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int = 1, longest: int = 2048) -> DataFrame:
    """Token ids of every whole text, cut into pieces of at most ``longest`` ids.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit
    integers). Every document ends with ``end_id``, so a null or empty text
    gives one piece of one id. Other columns of ``docs`` are left out; repeated
    rows and null ids are kept as they are.
    """
    content = read_text_file(tokenizer_file(vocabulary, WORD_VOCABULARY))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(content, end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owner, starts, lengths, totals, ids = [], [], [], [], []
                for row, data in enumerate(encoder.encode(part.column(1).to_pylist())):
                    for start in range(0, len(data), 4 * longest):
                        piece = data[start:start + 4 * longest]
                        owner.append(row)
                        starts.append(start // 4)
                        lengths.append(len(piece) // 4)
                        totals.append(len(data) // 4)
                        ids.append(piece)
                yield pa.record_batch([part.column(0).take(pa.array(owner, pa.int64())), pa.array(starts, pa.int64()),
                                       pa.array(lengths, pa.int64()), pa.array(totals, pa.int64()),
                                       pa.array(ids, pa.binary())],
                                      ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")
