"""Nearest neighbours through binary codes and a multi-index of their substrings.

Vectors are rotated, by a rotation learned to lose little, and reduced to the
signs of their components. Codes are split into substrings, each with an index
of its own. Codes within a Hamming radius of a query must come close to it in
at least one substring, so probing every index nearby finds all of them. What
is found is ranked by the exact distance of the vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.frames import checkpointed, read_folder_table
from ordermart.llm.vectors import ask_blocks, usable_vectors

PART = 8  # bits of a substring
MASKS = [np.array([sum(1 << bit for bit in bits) for count in range(reach + 1)
                   for bits in combinations(range(PART), count)], np.int64) for reach in range(PART + 1)]


@dataclass
class BinaryCoder:
    """A centre and a rotation; the code of a vector is the signs of its rotated offsets.

    ``radius`` is the Hamming distance that held nearly all neighbours of the fitting sample.
    """

    centre: np.ndarray
    rotation: np.ndarray
    radius: int = 0

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """One byte a substring."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def fit_coder(sample: np.ndarray, neighbours: int, kept: float = 0.98, steps: int = 30) -> BinaryCoder:
    """Learn the rotation by turns: signs from the rotation, then the rotation that best meets the signs.

    The radius is read off the sample. Neighbours in the whole table are nearer
    than in a sample of it, so the radius errs on the safe side there.
    """
    width = -(-sample.shape[1] // PART) * PART
    rng = np.random.default_rng(5)
    centre = sample.mean(0)
    offsets = sample - centre
    rotation = np.linalg.qr(rng.normal(size=(width, width)))[0][:sample.shape[1]]
    for _ in range(steps):
        signs = np.where(offsets @ rotation > 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(offsets.T @ signs, full_matrices=False)
        rotation = left @ right
    coder = BinaryCoder(centre, rotation)
    codes, asked = coder.codes(sample), min(len(sample), 500)
    apart = []
    for row in range(asked):
        distance = ((sample - sample[row]) ** 2).sum(1)
        distance[row] = np.inf
        near = np.argsort(distance)[:min(neighbours, len(sample) - 1)]
        apart.extend(np.bitwise_count(codes[near] ^ codes[row]).sum(1))
    coder.radius = int(np.quantile(apart, kept)) + 1 if apart else width
    return coder


class MultiIndex:
    """The codes of one block, indexed by each substring."""

    def __init__(self, coder: BinaryCoder, neighbours: int, ids: np.ndarray, vectors: np.ndarray):
        self.coder, self.neighbours, self.ids, self.vectors = coder, neighbours, ids, vectors
        self.codes = coder.codes(vectors)
        self.order = np.argsort(self.codes, axis=0, kind="stable")
        self.starts = [np.searchsorted(part, np.arange((1 << PART) + 1), sorter=order)
                       for part, order in zip(self.codes.T, self.order.T)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        parts = len(code)
        found = np.zeros(len(self.ids), bool)
        for number in range(parts):
            # If every substring differed by more than its reach, the codes would differ by more than the radius.
            reach = radius // parts - (number > radius % parts)
            if reach < 0:
                continue
            probed = MASKS[min(reach, PART)] ^ int(code[number])
            low, high = self.starts[number][probed], self.starts[number][probed + 1]
            count = high - low
            places = np.repeat(high - np.cumsum(count), count) + np.arange(count.sum())
            found[self.order[places, number]] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(1) <= radius]

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        """The nearest rows for each query. The radius grows while it holds too few."""
        asked, near, far = [], [], []
        for query, vector, code in zip(ids, vectors, self.coder.codes(vectors)):
            radius, widest = self.coder.radius, PART * len(code)
            rows = self.within(code, radius)
            while len(rows) <= self.neighbours and radius < widest:
                radius = min(radius + PART, widest)
                rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query]
            distance = np.sqrt(((self.vectors[rows] - vector) ** 2).sum(1))
            best = np.lexsort((self.ids[rows], distance))[:self.neighbours]
            asked.append(np.full(len(best), query))
            near.append(self.ids[rows][best])
            far.append(distance[best])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (asked, near, far)],
                                          ["query_id", "vec_id", "score"])

    def end(self) -> None:
        return None


def nearest(rows: DataFrame, queries: DataFrame, neighbours: int = 10, sample: int = 5_000,
            per_block: int = 50_000) -> DataFrame:
    """The ``neighbours`` nearest rows found for each query, by Euclidean distance.

    Both have ``id`` and ``vector``, as ``usable_vectors`` returns them. A row
    with the query's id is no neighbour of it. The coder is fitted on about
    ``sample`` rows; every row is indexed, in blocks of about ``per_block``,
    and every query goes to every block. Ties go to the smaller id.
    """
    count = rows.count()
    share = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < F.lit(int(1_000_000 * sample / max(count, 1)))
    fitted = rows.filter(share if count > sample else F.lit(True)).select("vector").limit(2 * sample).collect()
    schema = "query_id long, vec_id long, score double"
    if not fitted:
        return rows.sparkSession.createDataFrame([], schema + ", rank int")
    coder = fit_coder(np.array([row[0] for row in fitted]), neighbours)
    blocks = -(-count // per_block)
    found = ask_blocks(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))),
                       queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))),
                       lambda ids, vectors: MultiIndex(coder, neighbours, ids, vectors), schema)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    rows = checkpointed(usable_vectors(read_folder_table(spark, folder, "embeddings"), "vec_id", "embedding"))
    return nearest(rows, rows.filter(F.col("id") % 100 == 0)).select("query_id", "rank", "vec_id", "score")
