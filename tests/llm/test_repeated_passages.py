"""Removal of repeated passages against a version that looks every string up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ordermart.llm.repeated_passages import without_repeated_passages

SCHEMA = "doc_id long, text string, home string, part string"


def plain(rows: list[tuple], length: int) -> Counter:
    texts = [(-1 if key is None else key, (text or "").encode()) for key, text, *_ in rows]
    first: dict[bytes, int] = {}
    for key, data in texts:
        for low in range(len(data) - length + 1):
            first[data[low:low + length]] = min(key, first.get(data[low:low + length], key))
    found = Counter()
    for key, data in texts:
        gone = set()
        for low in range(len(data) - length + 1):
            if first[data[low:low + length]] < key:
                gone |= set(range(low, low + length))
        spans = []
        for place in sorted(gone):
            if spans and spans[-1][1] == place:
                spans[-1][1] += 1
            else:
                spans.append([place, place + 1])
        kept = bytes(byte for place, byte in enumerate(data) if place not in gone)
        found[None if key == -1 else key, kept, tuple(map(tuple, spans))] += 1
    return found


def made_up(seed: int) -> list[tuple]:
    """Texts that share passages of many lengths: copies, near copies, overlaps, one letter repeated, odd rows."""
    rng = random.Random(seed)
    letters = rng.choice(["ab", "abcdefgh é", "日本語ab"])
    fresh = lambda n: "".join(rng.choice(letters) for _ in range(n))
    pool = [fresh(rng.randint(5, 400)) for _ in range(12)]

    def cut() -> str:
        passage = rng.choice(pool)
        low = rng.randrange(len(passage))
        return passage[low:low + rng.randint(1, 300)]

    rows = [(i, "".join(cut() if rng.random() < 0.6 else fresh(rng.randint(0, 80)) for _ in range(rng.randint(0, 6))))
            for i in rng.sample(range(1000), 60)]
    rows += [(2000 + i, rows[i % 3][1]) for i in range(9)] + [(3000, "a" * 500), (3001, "b" + "a" * 200), (3002, "a" * 49)]
    rows += [(None, rows[0][1]), (None, pool[0]), (3003, None), (3004, ""), rows[1], (rows[2][0], pool[1] * 2)]
    return [(*row, "x", "y") for row in rows]


@pytest.mark.parametrize("seed, length, home_bytes", [(1, 50, 2000), (2, 50, 1 << 20), (3, 7, 1000), (4, 2, 3000), (5, 50, 300)])
def test_equals_plain_version(spark, seed, length, home_bytes):
    rows = made_up(seed)
    found = without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), length=length, home_bytes=home_bytes)
    assert Counter((row.doc_id, bytes(row.kept), tuple(map(tuple, row.removed))) for row in found.collect()) == plain(rows, length)


def test_empty_table_and_texts(spark):
    assert without_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(1, None, "", ""), (2, "", "", "")], SCHEMA)
    assert sorted((row.doc_id, bytes(row.kept), row.removed) for row in without_repeated_passages(rows).collect()) == [
        (1, b"", []), (2, b"", [])]
