"""Vector columns for the operators on embeddings: which rows take part, and blockwise comparison."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ("block", "asks", "id", "vector")


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Left out are null keys and vectors that are null, empty, all zero, hold a
    null or non-finite component, or have another length than most. Rows that
    repeat a key count once, with the smallest vector.
    """
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    found = (rows.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
             .filter(F.col("id").isNotNull() & F.col("vector").isNotNull()).filter(~bad)
             .filter(F.exists("vector", lambda x: x != 0)))
    usual = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return found.filter(F.size("vector") == (usual["n"] if usual else 0)).groupBy("id").agg(
        F.min("vector").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares within range
    vectors = vectors / largest
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def ask_blocks(index: DataFrame, queries: DataFrame, build: Callable, schema: str) -> DataFrame:
    """Put every row of ``queries`` to the block of ``index`` rows that it names.

    Both have ``block``, ``id`` and ``vector``. A task holds one block at a
    time, as ``build(ids, vectors)``, and the queries stream past it. The built
    object answers ``ask(ids, vectors)`` and finally ``end()`` with a record
    batch or None.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, built = None, [], None
        for batch in batches:
            blocks, asks, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            change = np.flatnonzero((np.diff(blocks) != 0) | (asks[1:] != asks[:-1])) + 1
            edges = [0, *change.tolist(), len(ids)]
            for low, high in zip(edges[:-1], edges[1:]):
                if low == high:
                    continue
                rows = ids[low:high], matrix(batch.column(3).slice(low, high - low))
                if blocks[low] != block:
                    if built and (out := built.end()):
                        yield out
                    block, parts, built = blocks[low], [], None
                if not asks[low]:
                    parts.append(rows)
                elif parts or built:
                    built = built or build(np.concatenate([p[0] for p in parts]), np.vstack([p[1] for p in parts]))
                    parts = []
                    if out := built.ask(*rows):
                        yield out
        if built and (out := built.end()):
            yield out

    both = index.withColumn("asks", F.lit(False)).select(*FIELDS).union(
        queries.withColumn("asks", F.lit(True)).select(*FIELDS))
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)
