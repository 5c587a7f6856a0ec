"""Operators on documents, each against a brute-force version or held-out accuracy on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.llm import curriculum, language_id, licences, packing, sharding, simhash_dedup, toxicity

COLUMNS = "doc_id long, text string, lang string, source string, size string, score string"
SYLLABLES = {"en": "the ing tion and er th", "de": "sch ung ein der ch keit", "fr": "eau tion les que oux é",
             "es": "ción los ado que ñ la"}


def prose(rng: random.Random, lang: str, words: int) -> str:
    """Invented words of the syllables of one language."""
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, null and empty texts, null ids and sources, one long text."""
    rng = random.Random(1)
    rows = [(i, prose(rng, lang := rng.choice(list(SYLLABLES)), rng.randint(1, 300)), lang, f"s{i % 4}") for i in range(200)]
    rows += [(200 + i, rows[3][1], "en", "s0") for i in range(40)] + [(250, rows[5][1] + " more", "en", None)]
    rows += [(260, None, None, None), (261, "", "en", "s1"), (262, "?! 12", "en", "s1"), (None, "the ing", None, "s2")]
    rows += [(263, prose(rng, "de", 30_000), "de", "s3"), rows[7], rows[7]]
    return spark.createDataFrame([(*row, "x", "y") for row in rows], COLUMNS).repartition(5).cache()


def test_languages_are_told_apart(spark, docs):
    model = language_id.train(docs.filter("doc_id % 3 != 1"))
    found = language_id.identify(docs, model).collect()
    assert len(found) == docs.count()
    known = [row for row in found if row.doc_id is not None and row.doc_id < 200 and row.doc_id % 3 == 1 and len(row.text) > 100]
    assert np.mean([row.lang == row.lang_pred for row in known]) > 0.95
    assert {row.lang_pred for row in found if row.doc_id in (260, 261, 262)} == {"und"}
    assert all(0 <= row.lang_score <= 1 for row in found)
    assert language_id.identify(docs, language_id.train(docs.limit(0))).filter("lang_pred != 'und'").isEmpty()


def test_texts_without_a_language_go(spark):
    """Made-up texts. Without declared languages all with letters stay; with them, those like no language go."""
    words = {"en": "the house and the garden with", "fr": "la maison et le jardin avec", "pl": "dom oraz ogród przy szkole"}
    rows = [(f"{lang}{i}", f"{text} {i}", lang) for lang, text in words.items() for i in range(20)]
    docs = spark.createDataFrame([*rows, ("noise", "zq9x7kj5vw3" * 6, None), ("short", "zq9x7kj", None), ("digits", "12 34", None)],
                                 "doc_id string, text string, lang string")
    clean = {row[0] for row in rows} | {"short"}
    kept = language_id.keep_identified(spark, docs, "")
    assert {row.doc_id for row in kept.collect()} == clean
    kept = language_id.keep_identified(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {row.doc_id for row in kept.collect()} == clean | {"noise"}


def test_toxic_words_are_learned(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        lang, bad = rng.choice(list(SYLLABLES)), i % 4 == 0
        words = prose(rng, lang, rng.randint(20, 200)).split()
        if bad:  # "grobian" and "rüpel" stand for insults in this test
            words[rng.randrange(len(words))] = rng.choice(["grobian", "Rüpel", "rüpelhaft", "rüpelei"])
        rows.append((i, " ".join(words), lang, int(bad)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    learned = frame.filter("doc_id % 3 != 1")
    model = toxicity.train(learned.drop("toxic"), learned.select("doc_id", "toxic"))
    held = frame.filter("doc_id % 3 = 1").withColumn("score", toxicity.toxicity(model, F.col("text"))).collect()
    assert np.mean([(row.score >= toxicity.LIMIT) == row.toxic for row in held]) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("grobian " * 20_000,)], "text string")
    scores = [row[0] for row in odd.select(toxicity.toxicity(model, F.col("text"))).collect()]
    assert scores[0] == scores[1] < toxicity.LIMIT <= scores[2] <= 1


def test_toxicity_is_learned_from_long_texts_too(spark):
    """Made-up texts. Only those of more than 20,000 characters hold the insult "grobian"."""
    rng = random.Random(3)
    rows = [(i, prose(rng, "de", 4000 if i % 4 == 0 else 100) + " grobian" * (i % 4 == 0), "de", int(i % 4 == 0)) for i in range(120)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.train(frame.drop("toxic"), frame.select("doc_id", "toxic"))
    texts = spark.createDataFrame([(prose(rng, "de", 100),), (prose(rng, "de", 100) + " grobian",)], "text string")
    clean, toxic = [row[0] for row in texts.select(toxicity.toxicity(model, F.col("text"))).collect()]
    assert clean < toxicity.LIMIT <= toxic


def _groups(prints: dict, radius: int) -> dict:
    root = {key: key for key in prints}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    for a, b in combinations(prints, 2):
        if ((prints[a] ^ prints[b]) & (2 ** 64 - 1)).bit_count() <= radius:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {key: find(key) for key in prints}


@pytest.mark.parametrize("radius", [2, 3, 5])
def test_close_fingerprints_are_all_found(spark, radius):
    rng = random.Random(radius)
    prints = [rng.getrandbits(64) for _ in range(30)]
    prints += [p ^ sum(1 << bit for bit in rng.sample(range(64), flips)) for p in prints for flips in range(1, 7)]
    signed = sorted({p - (1 << 64) if p >> 63 else p for p in prints})
    want = {(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= radius}
    frame = spark.createDataFrame([(p,) for p in signed], "print long")
    assert {tuple(row) for row in simhash_dedup.close_pairs(frame, radius).collect()} == want


def test_near_duplicate_groups(spark, docs):
    found = simhash_dedup.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    prints = {row.doc_id: row.print for row in found if row.doc_id is not None}
    assert {row.doc_id: row.component for row in found if row.doc_id is not None} == _groups(prints, 3)
    kept = simhash_dedup.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = sorted({row.component for row in found if row.doc_id is not None})
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == want


def test_targets_are_dealt_by_weight_up_to_the_cap(spark):
    sizes = {"a": 10, "b": 500, "c": 700, "d": 40, None: 90}
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), (5, 2, 1, 5, 2)))
    target, left = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while left > 1e-9:  # share out, cut off at the cap, share the rest
        free = [s for s in sizes if target[s] < 2 * sizes[s]]
        total, dealt = sum(weights[s] for s in free), left
        for s in free:
            got = min(dealt * weights[s] / total, 2 * sizes[s] - target[s])
            target[s] += got
            left -= got
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row.source: row.target for row in curriculum.source_targets(frame).collect()}
    assert found == pytest.approx(target)


def test_mix_reaches_its_targets_in_order(spark, docs):
    placed = curriculum.training_positions(docs)
    rows = placed.collect()
    again = curriculum.training_positions(docs.repartition(3)).collect()
    assert len(rows) == docs.count() and sorted(rows, key=str) == sorted(again, key=str)
    by_source = {}
    for row in rows:
        by_source.setdefault(row.source, []).append(row)
        assert len(row.positions) <= 2 and list(row.positions) == sorted(row.positions)
    for own in by_source.values():
        assert sum(row.size for row in own) == own[0].source_size
        assert abs(sum(row.size * len(row.positions) for row in own) - own[0].target) <= max(row.size for row in own)
    assert curriculum.mix_in_training_order(spark, docs, "").columns == docs.columns
    assert curriculum.training_positions(docs.limit(0)).isEmpty()


def test_shards_are_even_and_keep_copies_together(spark, docs):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == docs.count()
    shards, homes = {}, {}
    for row in rows:
        shards.setdefault(row.shard, []).append(row)
        homes.setdefault((row.text_crc32, row.size), set()).add(row.shard)
    assert all(sorted(row.slot for row in own) == list(range(len(own))) for own in shards.values())
    assert all(len(places) == 1 for places in homes.values())
    assert sharding.shard_documents(docs.limit(0)).isEmpty()


def test_best_fit_takes_the_tightest_shard():
    rng = random.Random(3)
    sizes = [rng.randint(1, 60) for _ in range(300)]
    rooms, want = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, shard) for shard, room in enumerate(rooms) if room >= sizes[i]]
        if not fits:
            fits = [(100, len(rooms))]
            rooms.append(100)
        room, want[i] = min(fits)
        rooms[want[i]] = room - sizes[i]
    assert sharding.pack_groups(sizes, 100) == want


def test_packed_pieces_hold_the_documents_tokens(spark, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(900, "It's DON'T  'so'\tΟΔΟΣ. İx, éa <|endoftext|>.\x1cb 12.5 日本語 (foo)--")],
                                "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(odd)
    want = []
    for row in rows.collect():
        ids = np.array(tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1], "<u4")
        want += [(row.doc_id or -1, n, low, len(ids[low:low + 512]), zlib.crc32(ids[low:low + 512].tobytes()))
                 for n, low in enumerate(range(0, len(ids), 512))]
    packed = packing.pack(packing.document_pieces(rows, path, capacity=512), 512, per_partition=100).collect()
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == sorted(want)
    sequences = {}
    for row in packed:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in sequences.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 512
    assert len(sequences) <= 1.02 * packing.fewest_sequences(np.array([w[3] for w in want]), 512) + 1


def test_lower_bound_never_exceeds_a_packing():
    rng = np.random.default_rng(4)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 60))
        assert packing.fewest_sequences(lengths, 100) <= packing.best_fit_decreasing(lengths, 100)[0].max() + 1
    assert packing.fewest_sequences(np.array([60, 60, 60]), 100) == 3


def test_related_licences_are_told_apart():
    """Notices, and whole texts in which one word in forty was deliberately changed for this test."""
    start = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    end = "of the License, or (at your option) any later version."
    by = "as published by the Free Software Foundation; either version"
    texts = {f"This program {start} Affero General Public License {by} 3 {end}": "AGPL-3.0-or-later",
             f"This library {start} Lesser General Public License {by} 2.1 {end}": "LGPL-2.1-or-later",
             f"This program {start} Lesser General Public License {by} 3 {end}": "LGPL-3.0-or-later",
             f"This program {start} General Public License {by} 2 {end}": "GPL-2.0-or-later",
             "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0"}
    for licence, text in licences.whole_texts():
        words = ["changed" if i % 40 == 7 else word for i, word in enumerate(text.split())]
        texts["some words before " + " ".join(words)] = licence
    data, offsets = licences.byte_columns(licences.pa.array([text.lower() for text in texts]))
    found = [[match[0] for match in matches] for matches in licences.LicenceScanner()(data, offsets)]
    assert found == [[licence] for licence in texts.values()]


def test_licence_passages(spark):
    long = dict(licences.TEMPLATES)["BSD-3-Clause"]
    texts = {1: "Some words. Released under the MIT License.", 2: "Licensed under CC BY-NC 4.0. Then more.",
             3: "x " * 5000 + long.upper().replace("source", "program") + " y" * 5000, 4: None, 5: "", 6: "the license of the work",
             7: "This work is licensed under the GNU General Public License, version 3.\nLicensed under the Apache License, Version 2.0."}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = frame.select("doc_id", F.inline(licences.licences_in(F.col("text")))).collect()
    assert [(row.doc_id, row.licence) for row in sorted(found)] == [
        (1, "MIT"), (2, "CC-BY-NC-4.0"), (3, "BSD-3-Clause"), (7, "Apache-2.0"), (7, "GPL-3.0")]
    assert next(row for row in found if row.doc_id == 3).first_word in range(4990, 5011)


def test_the_mix_keeps_columns_of_any_name(spark):
    """Made-up documents with a column named like one that the mix adds while it works."""
    docs = spark.createDataFrame([(i, "some words here", f"s{i % 3}", "mine") for i in range(30)],
                                 "doc_id long, text string, source string, _mix_position string")
    mixed = curriculum.mix_in_training_order(spark, docs, "")
    assert mixed.columns == docs.columns and {row._mix_position for row in mixed.collect()} == {"mine"}
