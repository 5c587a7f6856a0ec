"""Documents in shards of near-equal size, with all copies of a text in one shard.

Groups of equal texts are indivisible. Sorted by size, each enters the shard
that it leaves the least room in; a balanced tree of the shards' rooms finds
it. Groups too small to matter are first bundled by hash, so the list that is
packed has a bounded length however many documents there are.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.frames import checkpointed, read_folder_table

BUNDLES_PER_SHARD = 512
STRETCHES = 1024


class RoomTree:
    """Shards ordered by room, in a tree that random priorities keep balanced."""

    def __init__(self):
        self.root, self.random = None, random.Random(11)

    def _split(self, node, key):
        if node is None:
            return None, None
        if node[0] < key:
            node[2], right = self._split(node[2], key)
            return node, right
        left, node[1] = self._split(node[1], key)
        return left, node

    def _join(self, left, right):
        if left is None or right is None:
            return left or right
        if left[3] > right[3]:
            left[2] = self._join(left[2], right)
            return left
        right[1] = self._join(left, right[1])
        return right

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self.root, (room, shard))
        self.root = self._join(self._join(left, [(room, shard), None, None, self.random.random()]), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the smallest room of at least ``size``, and its shard."""
        left, right = self._split(self.root, (size, -1))
        if right is None:
            self.root = left
            return None
        found = right
        while found[1] is not None:
            found = found[1]
        _, rest = self._split(right, (found[0][0], found[0][1] + 1))
        self.root = self._join(left, rest)
        return found[0]


def pack_groups(sizes: list[int], capacity: int) -> list[int]:
    """The shard of each group: largest first, each into the tightest room; a new shard where none fits.

    A group larger than the capacity gets a shard of its own.
    """
    tree, shards, opened = RoomTree(), [0] * len(sizes), 0
    for index in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[index])
        if found is None:
            found, opened = (max(capacity, sizes[index]), opened), opened + 1
        room, shards[index] = found
        tree.add(room - sizes[index], shards[index])
    return shards


def pack_into(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group, for the smallest capacity found that needs no more than ``shards``."""
    if not sizes:
        return []
    low = max(-(-sum(sizes) // shards), max(sizes))
    high = 2 * low
    best = pack_groups(sizes, high)
    while high - low > max(1, low // 20_000):
        middle = (low + high) // 2
        packed = pack_groups(sizes, middle)
        if max(packed) < shards:
            best, high = packed, middle
        else:
            low = middle
    return best


def shard_documents(docs: DataFrame, shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    The size is the text's UTF-8 bytes plus 1. Slots number a shard's rows
    from 0 without gaps. A null text counts as empty, so both are one group.
    Repeated rows stay and follow one another. Shard sizes differ by little,
    unless one text's copies alone exceed an even share.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(key).alias("key"), (F.octet_length(content) + 1).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("crc"), F.xxhash64(content).alias("copies")))
    groups = checkpointed(rows.groupBy("copies").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundles = BUNDLES_PER_SHARD * shards
    bundle = F.pmod("copies", F.lit(bundles))
    large = F.col("size") * bundles > total  # fewer groups than bundles can be
    alone = groups.filter(large).collect()
    bundled = groups.filter(~large).groupBy(bundle.alias("bundle")).agg(F.sum("size").alias("size")).collect()
    packed = pack_into([row["size"] for row in alone + bundled], shards)
    alone_in = spark.createDataFrame([(row["copies"], shard) for row, shard in zip(alone, packed)],
                                     "copies long, alone_in int")
    bundle_in = spark.createDataFrame([(row["bundle"], shard) for row, shard in zip(bundled, packed[len(alone):])],
                                      "bundle long, bundle_in int")
    placed = (rows.withColumn("bundle", bundle).withColumn("stretch", F.pmod(F.xxhash64("key"), F.lit(STRETCHES)))
              .join(F.broadcast(alone_in), "copies", "left").join(F.broadcast(bundle_in), "bundle", "left")
              .withColumn("shard", F.coalesce("alone_in", "bundle_in")))
    # A shard is too large to number in one place: count its stretches, then number each.
    earlier = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "stretch").agg(F.count("*").alias("rows"))
              .select("shard", "stretch", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "stretch").orderBy("key", "crc", "size")
    numbered = placed.withColumn("number", F.row_number().over(within) - 1)
    # At most one row for each shard and stretch.
    return numbered.join(F.broadcast(starts), ["shard", "stretch"]).select(
        F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), "shard",
        (F.col("start") + F.col("number")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in eight shards of near-equal size in bytes."""
    placed = shard_documents(read_folder_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
