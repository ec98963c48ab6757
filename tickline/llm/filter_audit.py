"""How the filters of a corpus overlap: what each removes, alone and after others, in every order.

Documents are read as a stream of files, so an audit can go on as files
arrive. Five filters are tried on each text; which of them fail is kept as a
set of bits. Whether a text is a copy depends on ids still to come: state held
by text knows the smallest id so far, and when a smaller one arrives, the
earlier document's count is taken back and given again as that of a copy.
So the counters by part are right after every micro-batch, and every order
of the filters can be worked out from them alone.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from string import ascii_uppercase

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from tickline.session import run_dir
from tickline.sources.sinks import require_own_checkpoint, start, table_exists
from tickline.sources.tables import read_table, stream_table
from tickline.streaming.runner import AVAILABLE_NOW, run_to_end

#: The filters and their bits. A: fewer than 50 words. B: less than 65% of the words are distinct. C: more than 5%
#: of the characters are capital letters. D: a mark of markup or code. E: a copy of a text with a smaller id.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
COPY = FILTERS["E"]
CAPITALS, MARKS = ascii_uppercase.encode(), b"#$%&*|"
#: Texts that share one entry of the stream's state, which saves calls for single texts.
TEXTS_PER_BUCKET = 128
FILES_PER_BATCH = 1000
COUNTERS = "part string, failed int, good boolean, toxic boolean, documents long"


def failed_filters(text: bytes, characters: int) -> int:
    """Bits of the filters A to D that ``text`` fails; words are split at ASCII white space."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return (FILTERS["A"] * (len(words) < 50) | FILTERS["B"] * (100 * len(set(words)) < 65 * len(words))
            | FILTERS["C"] * (100 * capitals > 5 * characters) | FILTERS["D"] * (len(text.translate(None, MARKS)) < len(text)))


def judged_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, ``text_key`` (a 128-bit hash) and ``failed`` (bits of A to D) of every row of ``docs`` (``doc_id``, ``part``, ``text``)."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            lengths = pc.utf8_length(texts).to_pylist()
            contents = texts.cast(pa.binary()).to_pylist()
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"),
                                   pa.array([blake2b(text, digest_size=16).hexdigest() for text in contents], pa.string()),
                                   pa.array(map(failed_filters, contents, lengths), pa.int32())],
                                  ["doc_id", "part", "text_key", "failed"])

    return docs.mapInArrow(judge, "doc_id long, part string, text_key string, failed int")


def merged_copies(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per text and batch of rows, so that a text with very many copies is a few rows in the shuffle.

    ``lowest`` counts the documents of the text's smallest id ``low`` by
    ``[part, good, toxic]``; ``settled`` those whose filters are known already:
    copies with a larger id, and documents without an id, which are no copies.
    """
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list] = {}
            for doc_id, part, key, failed, good, toxic in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                texts.setdefault(key, [failed]).append((doc_id, part, good, toxic))
            found = []
            for key, (failed, *held) in texts.items():
                low = min((row[0] for row in held if row[0] is not None), default=None)
                lowest = Counter(row[1:] for row in held if row[0] == low and low is not None)
                settled = Counter((row[1], failed | COPY * (row[0] is not None), *row[2:]) for row in held if row[0] != low or low is None)
                found.append((int(key[:15], 16) % buckets, key, failed, low, listed(lowest), listed(settled)))
            yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)] if found
                                  else [pa.array([], kind) for kind in kinds], names)

    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string()]
    names = ["bucket", "text_key", "failed", "low", "lowest", "settled"]
    return rows.select("doc_id", "part", "text_key", "failed", "good", "toxic").mapInArrow(
        merge, "bucket long, text_key string, failed int, low long, lowest string, settled string")


def listed(counts: Counter) -> str:
    """Counts as JSON text."""
    return json.dumps([[*key, n] for key, n in counts.items()])


def count_changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters by a bucket's new rows; its state holds the smallest id of each text and who has it."""
    texts = json.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for frame in frames:
        for text, failed, low, lowest, settled in zip(frame["text_key"], frame["failed"], frame["low"], frame["lowest"],
                                                      frame["settled"], strict=True):
            for *kind, n in json.loads(settled):
                changes[tuple(kind)] += n
            holders = json.loads(lowest)
            if not holders:
                continue
            low, failed = int(low), int(failed)
            known, before = texts.get(text, (low, []))
            for part, good, toxic, n in holders:
                changes[part, failed | COPY * (low > known), good, toxic] += n
            if low < known:
                for part, good, toxic, n in before:
                    changes[part, failed, good, toxic] -= n
                    changes[part, failed | COPY, good, toxic] += n
                before = []
            if low <= known:
                texts[text] = (low, before + holders)
    state.update((json.dumps(texts),))
    yield pd.DataFrame([(*kind, n) for kind, n in changes.items() if n], columns=["part", "failed", "good", "toxic", "documents"])


def start_audit(docs: DataFrame, labels: DataFrame, folder: str, buckets: int, trigger: dict | None = None) -> StreamingQuery:
    """Count the stream ``docs`` (``doc_id``, ``part``, ``text``) into ``folder``, where a later run goes on.

    ``buckets`` must stay the same for one folder; about one per 128 texts
    keeps the entries of the state small. For a large corpus, keep the state
    in RocksDB.
    """
    rated = labels.groupBy("doc_id").agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                                         F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = judged_texts(docs).join(rated, "doc_id", "left").fillna(False, ["good", "toxic"])
    # An id can be as large as a long, which a float with gaps for nulls would round; text keeps it whole.
    merged = merged_copies(rows, buckets).withColumn("low", F.col("low").cast("string"))
    changes = merged.groupBy("bucket").applyInPandasWithState(count_changes, COUNTERS, "texts string", "update", "NoTimeout")

    def record(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy("part", "failed", "good", "toxic").agg(F.sum("documents").alias("documents"))
        sums.write.mode("overwrite").parquet(f"{folder}/counters/batch_id={batch_id}")

    require_own_checkpoint(docs.sparkSession, f"{folder}/counters", f"{folder}/checkpoint")
    return start(changes.writeStream.outputMode("update").foreachBatch(record), f"{folder}/checkpoint", trigger)


def read_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Documents by part, failed filters and labels, as counted in ``folder`` so far."""
    if not table_exists(spark, f"{folder}/counters"):
        return spark.createDataFrame([], COUNTERS)
    changes = spark.read.schema(COUNTERS).parquet(f"{folder}/counters")
    return changes.groupBy("part", "failed", "good", "toxic").agg(F.sum("documents").alias("documents")).where("documents != 0")


def filter_orders() -> list[dict]:
    """Every step of every order of the filters: the bits of its filter, and of those before it."""
    steps = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append({"filter_order": "".join(order), "step": step, "own": FILTERS[name], "before": before})
            before |= FILTERS[name]
    return steps


def interactions(counters: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, per part, with rows of zeros included.

    ``kept``: documents left after the step; ``removed``: taken out by it;
    ``redundant``: failing its filter, but removed before; ``unique_fails``:
    failing no other filter; ``good_lost`` and ``toxic_lost``: removed by it
    though labelled good, or as labelled toxic; ``shapley``: removed by its
    filter in all 120 orders together. A document that fails k filters meets
    each of them first in 120/k orders.
    """
    steps = F.from_json(F.lit(json.dumps(filter_orders())), "array<struct<filter_order: string, step: int, own: int, before: int>>")
    rows = counters.select("*", F.inline(steps))
    fails, failed_before = F.expr("failed & own != 0"), F.expr("failed & before != 0")
    orders = len(filter_orders()) // len(FILTERS)

    def documents(condition):
        return F.sum(F.when(condition, F.col("documents")).otherwise(0))

    removed = fails & ~failed_before
    return rows.groupBy("part", "filter_order", "step").agg(
        documents(~fails & ~failed_before).alias("kept"),
        documents(removed).alias("removed"),
        documents(fails & failed_before).alias("redundant"),
        documents(F.col("failed") == F.col("own")).alias("unique_fails"),
        documents(removed & F.col("good")).alias("good_lost"),
        documents(removed & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(fails, F.expr(f"documents * ({orders} div bit_count(failed))")).otherwise(0)).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """How five filters interact on all ``documents``, by source.

    A null text is empty, and a null source the part with an empty name. Of
    repeated rows with one id none is a copy of the other. Documents without
    an id are no copies, and make none. Labels that are missing or null count
    as neither good nor toxic; of several for one document the highest holds.
    """
    table = read_table(spark, root, "documents")
    stream = stream_table(spark, root, "documents", table.schema, files_per_batch)
    docs = stream.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    folder = run_dir(spark, "filter-audit")
    # The number of rows stands in the files' footers.
    buckets = table.count() // TEXTS_PER_BUCKET + 1
    run_to_end(start_audit(docs, read_table(spark, root, "labels"), folder, buckets, AVAILABLE_NOW))
    return interactions(read_counters(spark, folder))
