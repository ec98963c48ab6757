"""Fingerprints of texts that add up: equal for equal contents, and close for close ones.

A text is a bag of paragraphs, here its stretches up to and with a line feed or
mark; white space around them does not count. Each paragraph hashes to a wide
vector of small numbers, and the fingerprint is the number of paragraphs and
the sum of these vectors, each component modulo 2 ** 32. So the order of
paragraphs does not matter, and a paragraph is inserted into a stored
fingerprint or deleted from it by adding or subtracting its vector. Two
fingerprints are compared by the length of their difference, which grows with
the paragraphs not shared.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickline.sources.tables import read_table

#: Between a mark or line feed and anything else.
PARAGRAPH_ENDS = r"(?<=[.,;:!?|\n])(?![.,;:!?|\n])"
SPACE = " \t\r\n\f\v"
#: A hash gives 16 components of 4 bits, summed two to a 64-bit integer with 32 bits each.
HASHES, PAIRS = 4, 8
PAIR_BITS = 0x0000000F0000000F
MEAN = 7.5


def paragraph_vector(paragraph: Column) -> list[Column]:
    """What a paragraph adds to a fingerprint: 1, then its components in pairs; only zeros if it is empty."""
    filled = F.trim(paragraph, F.lit(SPACE))
    hashes = [F.when(filled != "", F.xxhash64(filled, F.lit(seed))).otherwise(0) for seed in range(HASHES)]
    pairs = [F.shiftrightunsigned(h, 4 * k).bitwiseAND(F.lit(PAIR_BITS)) for h in hashes for k in range(PAIRS)]
    return [(filled != "").cast("long"), *pairs]


def text_vector(text: Column) -> Column:
    """Sum of the vectors of a text's paragraphs."""
    return F.aggregate(F.split(text, PARAGRAPH_ENDS), F.array_repeat(F.lit(0).cast("long"), 1 + HASHES * PAIRS),
                       lambda total, paragraph: F.zip_with(total, F.array(*paragraph_vector(paragraph)), lambda x, y: x + y))


def as_text(vector: Column) -> Column:
    """A fingerprint as text, 16 hexadecimal digits for the number of paragraphs and for each pair of components."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def as_vector(fingerprint: Column) -> Column:
    """The numbers that a fingerprint's text holds."""
    return F.transform(F.sequence(F.lit(0), F.lit(HASHES * PAIRS)), lambda k: F.conv(F.substring(fingerprint, 16 * k + 1, F.lit(16)), 16, 10).cast("long"))


def inserted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint of a text after ``paragraphs``, a text of whole ones, are put between any two of its own."""
    return as_text(F.zip_with(as_vector(fingerprint), text_vector(paragraphs), lambda x, y: x + y))


def deleted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint of a text without ``paragraphs``, all of which it must hold."""
    return as_text(F.zip_with(as_vector(fingerprint), text_vector(paragraphs), lambda x, y: x - y))


def centred(vector: Column) -> Column:
    """Components less their expected value, so that unrelated texts are at right angles."""
    mean, pairs = F.get(vector, F.lit(0)) * F.lit(MEAN), F.slice(vector, 2, HASHES * PAIRS)
    return F.concat(F.transform(pairs, lambda x: x.bitwiseAND(F.lit(0xFFFFFFFF)) - mean), F.transform(pairs, lambda x: F.shiftright(x, 32) - mean))


def centred_likeness(one: Column, other: Column) -> Column:
    """1 less the squared difference over the squared lengths, from 0 to 1; two empty texts are alike."""
    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    lengths = dot(one, one) + dot(other, other)
    return F.when(lengths == 0, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(one, other) / lengths)))


def likeness(one: Column, other: Column) -> Column:
    """How alike the texts of two stored fingerprints are, from 0 to 1."""
    return centred_likeness(centred(as_vector(one)), centred(as_vector(other)))


def range_of(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are not above ``key``, found in two steps of about the square root of their number."""
    if not bounds:
        return F.lit(0)
    step = isqrt(len(bounds)) + 1
    groups = [bounds[at:at + step] for at in range(0, len(bounds), step)]

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound <= key))

    group = passed(F.array(*(F.lit(g[0]) for g in groups))) - 1
    within = F.get(F.array(*(F.array(*map(F.lit, g)) for g in groups)), group)
    return F.when(group < 0, 0).otherwise(group * step + passed(within))


def with_ranges(docs: DataFrame, id_col: str, ranges: int) -> DataFrame:
    """Rows dealt to ranges of their id (``_range``), each range closed by a copy (``_guard``) of the next one's first row.

    The copy lets each range look one row ahead by itself; the last range gets
    the first row of all. Only one number per range reaches the driver.
    """
    key = F.col(id_col)
    shares = [k / ranges for k in range(1, ranges)]
    bounds = sorted(set((docs.select(F.percentile_approx(id_col, shares)).first()[0] if shares else None) or []))
    dealt = docs.withColumn("_range", range_of(key, bounds))
    heads = sorted(((row[0], row[1]) for row in dealt.groupBy("_range").agg(F.min(id_col)).collect()), key=lambda h: h[0])
    before = {place: (first, heads[k - 1][0]) for k, (place, first) in enumerate(heads) if first is not None}
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("guard"))
    if not before:
        return dealt.withColumn("_guard", F.lit(False))
    first, last = (F.get(F.array(*(F.lit(before.get(k, (None, None))[i]).cast("long") for k in range(len(bounds) + 1))), F.col("_range")) for i in (0, 1))
    copy = F.struct(last.cast("int").alias("range"), F.lit(True).alias("guard"))
    spread = dealt.withColumn("_to", F.explode(F.when(key == first, F.array(own, copy)).otherwise(F.array(own))))
    return spread.withColumn("_range", F.col("_to.range")).withColumn("_guard", F.col("_to.guard")).drop("_to")


def edit_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of its edited text, and their likeness.

    The edited text has its last quarter of characters replaced by as many from
    the start of the next text by rising id (after the last comes the first).
    Columns: ``doc_id``, ``n_chars``, ``edited`` (SHA-256 of the edited text),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    A null text is empty; an empty text has the fingerprint zero. A null id
    comes first; rows with equal ids follow each other in any order. Other
    columns are left out. Ids must be whole numbers.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("_range").orderBy("_guard", "doc_id")
    n, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    ahead = with_ranges(texts, "doc_id", parts).select(
        "_range", "_guard", "doc_id", "text", F.row_number().over(order).alias("_place"), F.lead("text", 1, "").over(order).alias("_next"))
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("_next", F.lit(1), quarter))
    both = ahead.select("_range", "_guard", "_place", "doc_id", n.cast("long").alias("n_chars"), F.array("text", edited).alias("texts"))
    sides = both.select("_range", "_guard", "_place", "doc_id", "n_chars", F.posexplode("texts").alias("_side", "text"))
    sides = sides.withColumn("edited", F.when(F.col("_side") == 1, F.sha2("text", 256)))
    keys = ["_range", "_guard", "_place", "doc_id", "n_chars", "_side", "edited"]
    # The ranges already hold all rows of a text, so these sums need no shuffle.
    sums = sides.select(*keys, F.explode(F.split("text", PARAGRAPH_ENDS)).alias("paragraph")).groupBy(*keys).agg(
        F.array(*map(F.sum, paragraph_vector(F.col("paragraph")))).alias("_sums"))
    sums = sums.withColumn("_vector", centred(F.col("_sums"))).withColumn("_print", as_text(F.col("_sums")))
    row = Window.partitionBy("_range").orderBy("_place", "_side")
    found = sums.select(
        "_guard", "_side", "doc_id", "n_chars", F.lead("edited").over(row).alias("edited"), F.col("_print").alias("fingerprint"),
        F.lead("_print").over(row).alias("edited_fingerprint"), "_vector", F.lead("_vector", 1).over(row).alias("_edited"),
        F.lead("_vector", 2).over(row).alias("_next")).where((F.col("_side") == 0) & ~F.col("_guard"))
    return found.select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                        centred_likeness(F.col("_vector"), F.col("_edited")).alias("near_edited"),
                        centred_likeness(F.col("_vector"), F.coalesce("_next", "_vector")).alias("near_next"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of ``documents``, compared with an edited copy and with the next document."""
    return edit_fingerprints(read_table(spark, root, "documents")).withColumnRenamed("edited", "edited_sha256")
