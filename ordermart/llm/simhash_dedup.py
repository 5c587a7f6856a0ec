"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints meet in the middle: each emits every variant within half the
radius, and two whose distance is at most the radius share a variant. An odd
radius leaves one bit over. Then a third of the bits is blanked at a time: one
of the differing bits lies in some third, so without it the rest meets in the
middle. Equal variants come together in one shuffle, and whatever meets is
verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.byte_text import byte_columns
from ordermart.llm.components import connected_components
from ordermart.llm.frames import checkpointed, read_folder_table, stored

SEED = 42
BLOCK = 1 << 14


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of one text: a bit is set if over half of the shingle hashes have it."""
    words = text.lower().split()  # on bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    grams = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(gram, SEED) for gram in grams), np.uint64)
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[low:low + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint_of(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number. Null and empty texts have 0."""

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = byte_columns(texts)
            yield pa.array([fingerprint(data[low:high].tobytes(), shingle)
                            for low, high in zip(offsets[:-1], offsets[1:])], pa.int64())

    return compute(text)


def _signed(bits: Iterable[int]) -> int:
    """The signed 64-bit number in which just these bits are set."""
    number = sum(1 << bit for bit in bits)
    return number - (1 << 64) if number >> 63 else number


def _variants(prints: DataFrame, max_bits: int, name: str) -> DataFrame:
    """Each fingerprint with up to half of ``max_bits`` bits flipped, whole or with a third blanked at a time."""
    views = []
    for blank in (range(21), range(21, 42), range(42, 64)) if max_bits % 2 else (range(0),):
        seen = [bit for bit in range(64) if bit not in blank]
        flips = [_signed(bits) for count in range(max_bits // 2 + 1) for bits in combinations(seen, count)]
        views.append(F.struct(F.lit(_signed(seen)).cast("bigint").alias("seen"),
                              F.lit(flips).cast("array<bigint>").alias("flips")))
    viewed = prints.select("print", F.inline(F.array(*views)))
    return viewed.select("print", "seen", F.explode("flips").alias("flip")).select(
        F.col("print").alias(name), F.col("print").bitwiseAND(F.col("seen")).bitwiseXOR(F.col("flip")).alias("variant"))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``print``) that differ in at most ``max_bits`` bits.

    The variants are many times the fingerprints, which Spark's size estimate
    does not see, so the join is told to sort and merge rather than broadcast.
    """
    met = _variants(prints, max_bits, "a").join(_variants(prints, max_bits, "b").hint("merge"), "variant")
    return (met.filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                          max_bits: int = 3) -> DataFrame:
    """``key``, ``print`` and ``component`` (smallest key reachable by links) for every row of ``docs``.

    Texts with equal fingerprints are linked through the fingerprint itself, so
    a large group of copies costs one row, not all its pairs. Texts without a
    word have fingerprint 0 and are linked like any other. A null key takes
    part in links but is never the smallest; a group of null keys alone has a
    null component. Repeated rows stay.
    """
    prints = checkpointed(docs.select(F.col(key).alias("key"), fingerprint_of(F.col(text), shingle).alias("print")))
    distinct = stored(prints.groupBy("print").agg(F.min("key").alias("first")), "fingerprints")
    linked = connected_components(close_pairs(distinct.select("print"), max_bits)).select(
        F.col("node").alias("print"), F.col("component").alias("root"))
    of = distinct.join(linked, "print", "left").withColumn("root", F.coalesce("root", "print"))
    smallest = of.groupBy("root").agg(F.min("first").alias("component"))
    groups = checkpointed(of.join(smallest, "root").select("print", "component"))
    return prints.join(groups, "print").select(F.col("key").alias(key), "print", "component")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_folder_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest id.

    Of rows that repeat that id, one stays. Rows without an id are all kept:
    nothing tells which of them is the first.
    """
    groups = near_duplicate_groups(docs).filter(F.col("doc_id").isNotNull())
    rows = groups.groupBy("doc_id").agg(F.min("component").alias("component"), F.count("*").alias("rows"))
    marked = stored(rows.select("doc_id", (F.col("doc_id") == F.col("component")).alias("first"), "rows")
                    .filter(~F.col("first") | (F.col("rows") > 1)), "near-duplicates")
    kept = docs.join(marked.filter(~F.col("first")), "doc_id", "left_anti")
    repeated = marked.filter("first")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(
            kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    return kept.select(*docs.columns)
