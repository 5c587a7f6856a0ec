"""Importance resampling against a version that joins and hashes every run of words."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ordermart.llm import resampling

SCHEMA = "doc_id long, text string, weight string, place string"


def plain_buckets(text: str | None, buckets: int) -> tuple[list[int], int]:
    lower = re.sub("[A-Z]", lambda found: found[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets
            for n in (1, 2, 3) for i in range(len(words) - n + 1)], len(words)


def plain_resample(docs: list, target: list, percent: int, buckets: int) -> set[tuple]:
    found = [(key, *plain_buckets(text, buckets)) for key, text, *_ in docs]
    s, t = Counter(b for row in found for b in row[1]), Counter(b for text in target for b in plain_buckets(text, buckets)[0])
    total, wanted = sum(s.values()), sum(t.values())
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (wanted + buckets)))) for b in s}
    rows = []
    for key, runs, words in found:
        weight = sum(gain[b] for b in runs)
        h = int(hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(runs), weight, score, None, words])
    able = sorted((row for row in rows if row[5] >= 20), key=lambda row: (-row[3], row[0] is not None, row[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return Counter(tuple(row[:5]) for row in rows)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: odd delimiters, null and empty ones, copies, one long, many words outside any dictionary."""
    rng = random.Random(5)
    known = ["the", "The", "of", "é", "ÉTÉ", "日本", "a b", "x1", "42"]
    word = lambda: rng.choice(known) if rng.random() < 0.7 else f"w{rng.randrange(10**6)}"
    text = lambda n: "".join(word() + rng.choice([" ", " ", ", ", "\n\n", "\x00", "--", "'", "　"]) for _ in range(n))
    rows = [(i, text(rng.randint(0, 60))) for i in range(300)] + [(400, text(20_000)), (401, None), (402, ""), (None, text(30))]
    return [(*row, "x", "y") for row in rows + [rows[9], (500, rows[9][1])]]


@pytest.mark.parametrize("dictionary", [0, 8, 50_000])
def test_equals_plain_version(spark, rows, dictionary, monkeypatch):
    monkeypatch.setattr(resampling.frequent_words, "__defaults__", (resampling.DICTIONARY_ROWS, dictionary))
    target = ["the of the été 42 of the", None, "", "日本 日本 x1"]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = resampling.resample(docs, spark.createDataFrame([(text,) for text in target], "text string"), percent=30, buckets=500)
    assert Counter(map(tuple, found.collect())) == plain_resample(rows, target, 30, 500)


def test_empty_tables(spark, rows):
    docs, nothing = spark.createDataFrame(rows[:5], SCHEMA), spark.createDataFrame([], SCHEMA)
    assert resampling.resample(nothing, docs).count() == 0
    assert resampling.resample(docs, nothing).count() == 5
