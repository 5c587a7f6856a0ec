"""Merkle manifests against trees built one node at a time."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import manifest
from ordermart.llm.frames import numbered


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf what stands left and right of its node at every level."""
    nodes, members, steps = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        above, joined = [], []
        for low in range(0, len(nodes), 2):
            pair = nodes[low:low + 2]
            for side, group in enumerate(members[low:low + 2]):
                for leaf in group:
                    steps[leaf].append(("".join(pair[:side]), "".join(pair[side + 1:])))
            above.append(sha("".join(pair)))
            joined.append(sum(members[low:low + 2], []))
        nodes, members = above, joined
    return nodes[0], steps


def fold(node: str, steps: list[tuple[str, str]]) -> str:
    for left, right in steps:
        node = sha(left + node + right)
    return node


@pytest.mark.parametrize("span", [1, 3, 12])
def test_manifest_equals_plain_trees(spark, span, monkeypatch):
    """Made-up records: null and repeated keys, a null group, a group of one, repeated rows, changed copies."""
    rng = random.Random(span)
    rows = [(rng.choice([None, *range(400)]), rng.choice(["de", "en", "en", "en", None]), sha(str(i)),
             sha(f"changed {i}") if i % 7 == 0 else None, "x") for i in range(300)]
    rows += [(7, "é", sha("alone"), None, "x"), rows[0], rows[0]]
    records = spark.createDataFrame(rows, "doc_id long, lang string, digest string, received string, place string")
    monkeypatch.setattr(manifest.proofs, "__defaults__", (span,))
    found = manifest.manifest(records.repartition(7), "doc_id", "lang", "digest", "received").collect()

    first = lambda value: (value is not None, value or 0)
    groups = sorted({row[1] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: sorted((row for row in rows if row[1] == name), key=lambda row: (first(row[0]), row[2])) for name in groups}
    grown = {name: plain_tree([row[2] for row in tree]) for name, tree in trees.items()}
    root, tops = plain_tree([grown[name][0] for name in groups])
    want = []
    for name, top in zip(groups, tops):
        for row, steps in zip(trees[name], grown[name][1]):
            path = steps + top
            folded = fold(row[3] or row[2], path)
            want.append((str(row[0]), row[2], grown[name][0], root, sha("".join(a + b for a, b in path)), folded,
                         folded == root))
    assert sorted((str(row[0]), *row[1:]) for row in found) == sorted(want)
    assert {row.verified for row in found} == {True, False}


def test_empty_and_single_datasets(spark):
    records = spark.createDataFrame([(1, None, sha("a"), None)], "id long, lang string, digest string, received string")
    assert manifest.manifest(records.limit(0), "id", "lang", "digest", "received").count() == 0
    row, = manifest.manifest(records, "id", "lang", "digest", "received").collect()
    assert row.root == row.subroot == row.leaf == row.folded_root == sha("a")
    assert row.proof_sha256 == sha("") and row.verified


def test_missing_nodes_are_just_enough():
    """From any leaves and the missing nodes, and no fewer, the root follows."""
    rng = np.random.default_rng(1)
    for _ in range(200):
        size = int(rng.integers(1, 40))
        leaves = rng.choice(size, rng.integers(1, size + 1), replace=False)
        missing = manifest.missing_nodes(leaves, size)

        def gives_root(given: list) -> bool:
            known, rows = set(leaves.tolist()), size
            for level in range((size - 1).bit_length()):
                known |= {place for at, place in given if at == level}
                known = {place >> 1 for place in known if place ^ 1 in known or place ^ 1 >= rows}
                rows = (rows + 1) // 2
            return known == {0}

        assert gives_root(missing)
        assert not any(gives_root(missing[:n] + missing[n + 1:]) for n in range(len(missing)))


def test_record_digest_tells_nulls_from_text(spark):
    rows = spark.createDataFrame([(1, None, "é"), (1, "-", "é"), (1, "", "2:é")], "n long, a string, b string")
    digests = [row[0] for row in rows.select(manifest.record_digest("n", "a", F.col("b"))).collect()]
    assert digests == [sha("1:1-2:é"), sha("1:11:-2:é"), sha("1:10:4:2:é")]


def test_rows_are_numbered_without_gaps(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 10 < 7).cast("int").alias("group")).repartition(9)
    found = numbered(rows, [F.col("id").desc()], within=["group"]).orderBy("group", "place").collect()
    for group, size in ((0, 300), (1, 700)):
        own = [row for row in found if row.group == group]
        assert [row.place for row in own] == list(range(size)) and {row["size"] for row in own} == {size}
        assert [row.id for row in own] == sorted((row.id for row in own), reverse=True)
