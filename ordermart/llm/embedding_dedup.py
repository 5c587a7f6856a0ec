"""Near-duplicate vectors by neighbour descent.

Every vector keeps a list of its nearest neighbours found so far. Lists start
from vectors that lie next to each other in several random orders, and improve
by comparing the neighbours of a vector with one another. A list full of
near-duplicates is enlarged, so that it still leads elsewhere. After each turn
an audit compares a sample with all other vectors and tells how many of those
with links miss one. If too many still do in the end, all vectors are compared.
Within the groups that the links form, links are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.components import connected_components
from ordermart.llm.frames import checkpointed, read_folder_table
from ordermart.llm.vectors import ask_blocks, matrix, unit, usable_vectors

PAIRS = "a long, b long, cosine double"
NEIGHBOURS = 8
CHUNK = 256
ORDERS = 6
SLICE = 8192
PORTION = 1 << 20  # numbers in the vectors that an audit compares with all others at a time
AUDITED = 1000
PORTIONS = 16


def _pairs(ids: np.ndarray, others: np.ndarray, cosines: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, others, cosines)], ["a", "b", "cosine"])


def _best_within(ids: np.ndarray, vectors: np.ndarray, floors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """For each vector of a small group, its ``count`` nearest in the group that beat its floor."""
    cosines = vectors @ vectors.T
    cosines[ids[:, None] == ids] = -2
    count = min(count, len(ids) - 1)
    near = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
    value = np.take_along_axis(cosines, near, 1)
    row, column = np.nonzero(value > floors[:, None])
    return ids[row], ids[near[row, column]], value[row, column]


def _by_group(count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the rows of each group. Groups arrive in order; one may span two batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            part = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)] + [matrix(batch.column(3))]
            part = part if rest is None else [np.concatenate(x) for x in zip(rest, part)]
            cut = int(np.searchsorted(part[0], part[0][-1]))
            rest = [x[cut:] for x in part]
            if cut:
                yield compare([x[:cut] for x in part])
        if rest is not None:
            yield compare(rest)

    def compare(part: list[np.ndarray]) -> pa.RecordBatch:
        groups, ids, floors, vectors = part
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        found = [_best_within(ids[low:high], vectors[low:high], floors[low:high], count)
                 for low, high in zip(edges[:-1], edges[1:]) if high - low > 1]
        return _pairs(*(map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))))

    return run


def first_neighbours(rows: DataFrame, orders: int = ORDERS) -> DataFrame:
    """Pairs from several random orders: each vector with the nearest among those next to it.

    An order sorts vectors by the signs of random projections. Runs of it are
    cut by length, so a crowd of equal vectors is spread over many runs.
    """

    @F.arrow_udf("array<bigint>")
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            vectors = matrix(column)
            planes = np.random.default_rng(3).normal(size=(vectors.shape[1], 24 * orders))
            signs = (vectors @ planes > 0).reshape(len(vectors), orders, 24)
            yield pa.array(list(signs @ (1 << np.arange(23, -1, -1))), pa.list_(pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1))
            floors = np.full(len(ids), -1.0)
            for low in range(0, max(len(ids) - CHUNK // 2, 1), CHUNK // 2):  # runs overlap by half
                part = slice(low, low + CHUNK)
                if len(ids[part]) > 1:
                    yield _pairs(*_best_within(ids[part], vectors[part], floors[part], NEIGHBOURS))

    placed = rows.select("id", "vector", F.posexplode(places("vector")).alias("order", "place"))
    return placed.orderBy("order", "place", F.xxhash64("id", "order")).select("id", "vector").mapInArrow(run, PAIRS)


def shortened(pairs: DataFrame, threshold: float) -> DataFrame:
    """The nearest neighbours of each vector. Links do not use up the places of the others,
    so a list full of near-duplicates grows to twice its length."""
    order = Window.partitionBy("a", F.col("cosine") >= threshold).orderBy(F.desc("cosine"), "b")
    return (pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= NEIGHBOURS).drop("place"))


def improved(rows: DataFrame, graph: DataFrame, threshold: float) -> DataFrame:
    """Pairs found by comparing the neighbours of each vector, and those it is a neighbour of, with one another.

    A vector that many others list is compared with them in portions.
    """
    listed = Window.partitionBy("b").orderBy(F.xxhash64("a"))
    back = graph.withColumn("portion", F.floor((F.row_number().over(listed) - 1) / (2 * NEIGHBOURS)))
    members = (graph.select(F.col("a").alias("pivot"), F.lit(0).cast("long").alias("portion"), F.col("b").alias("id"))
               .union(back.select("b", "portion", "a")).union(back.select("b", "portion", "b").distinct()).distinct())
    floors = graph.filter(F.col("cosine") < threshold).groupBy("a").agg(
        F.when(F.count("*") >= NEIGHBOURS, F.min("cosine")).otherwise(F.lit(-1.0)).alias("floor"))
    known = rows.join(floors.withColumnRenamed("a", "id"), "id", "left")
    groups = members.join(known, "id").select(F.xxhash64("pivot", "portion").alias("group"), "id",
                                              F.coalesce("floor", F.lit(-1.0)).alias("floor"), "vector")
    return groups.repartition("group").sortWithinPartitions("group").mapInArrow(_by_group(NEIGHBOURS), PAIRS)


def _joining(own: np.ndarray, ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """Pairs of groups that links run between, as few as join the same groups.

    ``own`` are the groups of the rows of ``linked``, ``ids`` those of its columns.
    """
    row, column = np.nonzero(linked)
    first = linked.argmax(1)[row]
    return np.unique(np.column_stack([np.where(column == first, own[row], ids[first]), ids[column]]), axis=0)


def missing_links(rows: DataFrame, groups: DataFrame, threshold: float,
                  enough: int | None = None) -> tuple[float, DataFrame]:
    """The share of linked vectors whose links all lie within their group, and the links ``a``, ``b`` between groups.

    Vectors are compared with all others, a portion at a time, until ``enough``
    of them have links or ``PORTIONS`` portions were asked, so that the work of
    an audit grows with the table and not with its square. Of a large group
    only the first vector is asked at the start, so that it does not speak for
    the small ones. Without ``enough``, or on a table of few portions, all are
    compared: then no link is missing beside those returned, and the share is
    1. The largest group is never asked as a whole, since a link that leaves it
    has its other end elsewhere.
    """
    labelled = checkpointed(rows.join(groups, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"), "vector"))
    total, width = labelled.agg(F.count("*"), F.max(F.size("vector"))).first()
    sizes = groups.groupBy("component").count().filter(F.col("count") > max(100, total // 1000)).orderBy(F.desc("count"))
    large = [row["component"] for row in sizes.collect()]
    others = F.col("component").isin(large) & (F.col("id") != F.col("component"))
    portion = max(PORTION // (width or 1), 1)
    linked = whole = asked_portions = 0
    between = []
    for asked in (~others, others & ~F.col("component").isin(large[:1])):
        pool = labelled.filter(asked)
        portions = -(-pool.count() // portion)
        for number in range(portions):
            part = pool.filter(F.pmod(F.xxhash64("id", F.lit("audit")), F.lit(portions)) == number).toArrow()
            if not len(part):
                continue
            found = checkpointed(labelled.mapInArrow(_against(part, threshold), "id long, missing boolean, a long, b long"))
            between.append(found.filter("id is null").select("a", "b"))
            seen = found.filter("id is not null").groupBy("id").agg(F.bool_or("missing").alias("missing")).agg(
                F.count("*"), F.count_if(~F.col("missing"))).first()
            linked, whole, asked_portions = linked + seen[0], whole + seen[1], asked_portions + 1
            if enough and (linked >= enough or asked_portions == PORTIONS):
                return whole / linked if linked else 1.0, reduce(DataFrame.union, between)
    return 1.0, reduce(DataFrame.union, between, groups.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0))


def _against(part: pa.Table, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares rows with those of ``part``: which of these have links or miss one, and the links between groups."""
    ids, components = (part.column(i).to_numpy() for i in range(2))
    vectors = matrix(part.column(2).combine_chunks())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, missing = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        for batch in batches:
            own, component, others = batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2))
            for low in range(0, len(own), CHUNK):
                part = slice(low, low + CHUNK)
                linked = (others[part] @ vectors.T >= threshold) & (own[part, None] != ids)
                links |= linked.any(0)
                linked &= component[part, None] != components
                if linked.any():
                    missing |= linked.any(0)
                    ends = _joining(component[part], components, linked)
                    none = pa.nulls(len(ends))
                    yield pa.RecordBatch.from_arrays([none.cast(pa.int64()), none.cast(pa.bool_()), pa.array(ends[:, 0]),
                                                      pa.array(ends[:, 1])], ["id", "missing", "a", "b"])
        none = pa.nulls(int(links.sum()), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(ids[links]), pa.array(missing[links]), none, none],
                                         ["id", "missing", "a", "b"])

    return run


class _Slice:
    """Part of a group's vectors, to count the links that vectors outside its core have with them."""

    def __init__(self, threshold: float, ids: np.ndarray, vectors: np.ndarray):
        self.threshold, self.ids, self.vectors = threshold, ids, vectors
        self.from_outside = np.zeros(len(ids), np.int64)

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        links = np.zeros(len(ids), np.int64)
        for low in range(0, len(ids), 512):
            linked = (vectors[low:low + 512] @ self.vectors.T >= self.threshold) & (ids[low:low + 512, None] != self.ids)
            links[low:low + 512] = linked.sum(1)
            self.from_outside += linked.sum(0)
        return self._counts(ids, links, np.zeros(len(ids), np.int64))

    def end(self) -> pa.RecordBatch:
        return self._counts(self.ids, np.zeros(len(self.ids), np.int64), self.from_outside)

    def _counts(self, *columns: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["id", "links", "from_outside"])


def count_links(rows: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``n_links`` for every vector in a group.

    The core of a group is what lies within half the threshold's angle of its
    first vector. Any two vectors there are linked, so counting the core is
    enough. Only the others are compared, with all of their group, in slices.
    """
    half = float(np.cos(np.arccos(threshold) / 2)) + 1e-9
    members = rows.join(groups, "id")
    roots = members.filter(F.col("id") == F.col("component")).select("component", F.col("vector").alias("root"))
    toward = F.aggregate(F.zip_with("vector", "root", lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)
    placed = checkpointed(members.join(roots, "component").select(
        "id", "component", "vector", ((toward >= half) | (F.col("id") == F.col("component"))).alias("core")))
    sizes = checkpointed(placed.groupBy("component").agg(
        F.count_if("core").alias("cores"), F.ceil(F.count("*") / SLICE).alias("slices"),
        F.count_if(~F.col("core")).alias("outside")))
    mixed = placed.join(sizes.filter("outside > 0").select("component", "slices"), "component")
    index = mixed.withColumn("block", F.xxhash64("component", F.pmod(F.xxhash64("id"), "slices")))
    outside = mixed.filter(~F.col("core")).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    compared = ask_blocks(index, outside.withColumn("block", F.xxhash64("component", "slice")),
                          lambda ids, vectors: _Slice(threshold, ids, vectors), "id long, links long, from_outside long")
    counted = compared.groupBy("id").agg(F.sum("links").alias("links"), F.sum("from_outside").alias("from_outside"))
    with_core = F.col("cores") - 1 + F.coalesce("from_outside", F.lit(0))
    return placed.select("id", "component", "core").join(sizes, "component").join(counted, "id", "left").select(
        "id", F.when(F.col("core"), with_core).otherwise(F.col("links")).alias("n_links"))


def near_duplicate_vectors(rows: DataFrame, threshold: float = 0.9, enough: float = 0.995,
                           turns: int = 4) -> DataFrame:
    """``id``, ``n_links`` and ``component`` of every vector in a group of near-duplicates.

    ``rows`` are as ``usable_vectors`` returns them. Two vectors are linked if
    their cosine is at least ``threshold``. The lists are refined until the
    share ``enough`` of the audited vectors miss no link. If they do not get
    there in ``turns`` turns, every vector is compared with all others.
    """

    @F.arrow_udf("array<double>")
    def scaled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            vectors = unit(matrix(column))
            offsets = np.arange(0, vectors.size + 1, vectors.shape[1], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(vectors.ravel()))

    rows = checkpointed(rows.select("id", scaled("vector").alias("vector")))
    pairs = checkpointed(first_neighbours(rows))
    links = pairs.filter(F.col("cosine") >= threshold)
    for _ in range(turns):
        graph = checkpointed(shortened(pairs, threshold))
        pairs = checkpointed(improved(rows, graph, threshold))
        links = links.union(pairs.filter(F.col("cosine") >= threshold))
        groups = checkpointed(connected_components(links.select("a", "b")).withColumnRenamed("node", "id"))
        share, missing = missing_links(rows, groups, threshold, AUDITED)
        if share >= enough:
            break
        pairs = pairs.union(graph)
    else:
        _, missing = missing_links(rows, groups, threshold)
    if not missing.isEmpty():
        groups = checkpointed(connected_components(links.select("a", "b").union(missing)).withColumnRenamed("node", "id"))
    return groups.join(count_links(rows, groups, threshold), "id")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding; the first of each group is kept.

    Vectors that cannot be compared link with nothing and are kept.
    """
    table = read_folder_table(spark, folder, "embeddings")
    found = near_duplicate_vectors(checkpointed(usable_vectors(table, "vec_id", "embedding")))
    every = table.select("vec_id").distinct().join(found.withColumnRenamed("id", "vec_id"), "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
