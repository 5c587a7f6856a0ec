"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each that it belongs to it.

Rows are the leaves of one tree for each group, and the roots of these trees
are the leaves of a last one. Trees are built in tiers of a few thousand nodes,
so no task holds a whole tree. Proofs of the leaves of one partition share most
of their nodes: the partition lists the few nodes that its own leaves do not
give, fetches each once, derives all others and reads every proof off them.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.frames import checkpointed, numbered, stored

SPAN = 12  # levels that one task builds: 4,096 leaves


def record_digest(*columns: str | Column) -> Column:
    """The SHA-256 digest of a record as lower-case hex text.

    Each value enters as the bytes of its text after their count and a colon,
    a null as a hyphen, so no two records run into the same text.
    """
    values = [(F.col(column) if isinstance(column, str) else column).cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
                             for value in values]), 256)


def digest_of(nodes: str) -> str:
    """The digest of digests joined as hex text."""
    return sha256(nodes.encode()).hexdigest()


def missing_nodes(leaves: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Level and index of the fewest nodes that, with these leaves, give the root of a tree of ``size`` leaves."""
    missing, known = [], np.unique(leaves)
    for level in range((size - 1).bit_length()):
        siblings = np.setdiff1d(known ^ 1, known, assume_unique=True)
        missing += [(level, int(index)) for index in siblings if index < size]
        known, size = np.unique(known >> 1), (size + 1) // 2
    return missing


def _climb(level: int, span: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Builds the nodes above one tier's share of a tree; the lowest tier keeps only the last of them."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        tree, size, first = (int(rows[name].iloc[0]) for name in ("tree", "size", "place"))
        nodes, top = rows["digest"].tolist(), min(level + span, (size - 1).bit_length())
        built = [(top, first, nodes[0])] if top == level else []
        for above in range(level + 1, top + 1):
            nodes = [digest_of("".join(nodes[low:low + 2])) for low in range(0, len(nodes), 2)]
            first >>= 1
            if level or above == top:
                built += [(above, first + number, node) for number, node in enumerate(nodes)]
        found = pd.DataFrame(built, columns=["level", "place", "digest"])
        return found.assign(tree=tree, size=size, top=found["level"] == top)

    return run


def _upper_nodes(leaves: DataFrame, span: int) -> DataFrame:
    """``tree``, ``level``, ``place``, ``digest`` and ``size`` of all nodes from the top of the lowest tier up."""
    level, nodes, below = 0, None, leaves.select("tree", "place", "digest", "size")
    while level == 0 or not below.isEmpty():
        built = checkpointed(below.groupBy("tree", F.shiftright("place", span).alias("share")).applyInPandas(
            _climb(level, span), "tree long, level int, place long, digest string, size long, top boolean"))
        nodes = built if nodes is None else nodes.unionByName(built)
        level += span
        below = built.filter(F.col("top") & (F.col("level") == level) & (F.col("size") > 1 << level))
    return nodes


def _read_proofs(leaves: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """The proofs of one partition's leaves, from its own digests and the fetched nodes."""
    if leaves.empty:
        return leaves.assign(root=[], siblings=[])
    path = leaves["place"].to_numpy()
    nodes = dict(zip(path.tolist(), leaves["digest"]))
    given: dict[int, dict[int, str]] = {}
    for level, place, digest in zip(fetched["level"], fetched["place"], fetched["digest"]):
        given.setdefault(level, {})[place] = digest
    levels = []
    for level in range((int(leaves["size"].iloc[0]) - 1).bit_length()):
        nodes |= given.get(level, {})
        levels.append([nodes.get(index, "") for index in (path ^ 1).tolist()])
        path = path >> 1
        nodes = {index: digest_of(nodes[2 * index] + nodes.get(2 * index + 1, "")) for index in np.unique(path).tolist()}
    return leaves.assign(root=nodes[0], siblings=list(zip(*levels)) if levels else [()] * len(leaves))


def proofs(leaves: DataFrame, span: int = SPAN) -> DataFrame:
    """``leaves`` with the ``root`` of their tree and, from the leaf up, their ``siblings``.

    ``leaves`` has ``tree``, ``digest``, and ``place`` of ``size`` in the tree,
    counted from 0 without gaps. While a level has several nodes, every two of
    them become one; a last one alone is hashed alone and has an empty sibling.
    """
    upper = _upper_nodes(leaves, span)

    @F.pandas_udf("array<struct<level:int,place:bigint>>")
    def to_fetch(share: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series([[{"level": level, "place": place} for level, place in
                           missing_nodes(np.arange(low << span, min(low + 1 << span, rows)), rows)]
                          for low, rows in zip(share.tolist(), size.tolist())])

    lowest = upper.filter((F.col("level") == span) | (F.col("size") <= 1 << span))
    wanted = lowest.select("tree", F.col("place").alias("share"), F.inline(to_fetch("place", "size")))
    fetched = wanted.join(upper.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    shape = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in leaves.schema)
    return (leaves.groupBy("tree", F.shiftright("place", span).alias("share"))
            .cogroup(fetched.groupBy("tree", "share"))
            .applyInPandas(_read_proofs, f"{shape}, root string, siblings array<string>"))


def _steps(place: Column, siblings: Column) -> Column:
    """What stands left and right of the node at each level of a proof."""
    def step(digest: Column, level: Column) -> Column:
        on_right = F.call_function("shiftright", place, level).bitwiseAND(F.lit(1)) == 1
        return F.struct(F.when(on_right, digest).otherwise("").alias("left"),
                        F.when(on_right, "").otherwise(digest).alias("right"))

    return F.transform(siblings, step)


def manifest(records: DataFrame, key: str, group: str, digest: str, received: str) -> DataFrame:
    """``key`` of every record, its ``leaf``, ``subroot`` and ``root``, and what its proof says of ``received``.

    ``digest`` is the record's digest in the dataset, ``received`` that of the
    copy to be verified (null: the same). Each ``group`` has a tree of its own,
    in order of ``key``; subroots follow in order of ``group``. Nulls come first
    in both and are a group like any other; records that share a key follow by
    digest. ``proof_sha256`` is the digest of the whole proof, ``folded_root``
    the root that the received copy leads to, and ``verified`` tells whether it
    is the dataset's. An empty dataset has an empty manifest.
    """
    rows = records.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(digest).alias("digest"),
                          F.coalesce(received, digest).alias("received"))
    groups = stored(numbered(rows.select("group").distinct(), ["group"]).select(
        F.col("group").alias("name"), F.col("place").alias("tree"), F.col("size").alias("trees")), "manifest-groups")
    leaves = rows.join(groups, F.col("group").eqNullSafe(F.col("name"))).select("tree", "key", "digest", "received")
    leaves = numbered(leaves, ["key", "digest", "received"], within=["tree"])
    proved = checkpointed(proofs(leaves))
    subroots = proved.filter("place = 0").select("tree", F.col("root").alias("digest"))
    subroots = subroots.join(groups, "tree").select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                                    F.col("trees").alias("size"), "digest")
    tops = stored(proofs(subroots).select(F.col("place").alias("tree"), F.col("root").alias("top"),
                                          _steps(F.col("place"), F.col("siblings")).alias("last_steps")), "manifest-roots")
    steps = F.concat(_steps(F.col("place"), F.col("siblings")), "last_steps")
    whole = proved.join(tops, "tree").withColumn("steps", steps)
    folded = F.aggregate("steps", F.col("received"),
                         lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))
    proof = F.sha2(F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), ""), 256)
    found = whole.select(F.col("key").alias(key), F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
                         F.col("top").alias("root"), proof.alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
