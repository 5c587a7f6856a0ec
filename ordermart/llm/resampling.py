"""Choosing documents that resemble a target, by importance resampling over hashed runs of words.

Texts and target are counted in buckets of word n-grams. A document weighs the
sum of its n-grams' log ratios, and random keys turn weights into a draw
without replacement.

An n-gram's bucket comes from the CRC-32 of its text, and the CRC-32 of joined
texts follows from those of the parts and their lengths. So one automaton, whose
dictionary gives both for each known word between two delimiters, scans a text
once, and runs of adjacent words are composed from what it finds. Words outside
the dictionary show as gaps between finds and are hashed as they are met: the
dictionary decides the speed, never the result.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.frames import numbered, read_folder_table, stored

BUCKETS = 10_000
LONGEST_RUN = 3
DICTIONARY_WORDS = 50_000
DICTIONARY_ROWS = 5_000
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of text whose A-Z are lower case
PORTION = 1 << 20
# Of the bytes of a text, one delimiter for all that are in no word, and lower case for A-Z.
PLAIN = bytes(ord(" ") if byte < 0x30 or 0x3A <= byte <= 0x40 or 0x5B <= byte <= 0x60 or 0x7B <= byte <= 0x7F
              else byte + 32 if 0x41 <= byte <= 0x5A else byte for byte in range(256))
TEXT_END = b"\x00"
LENGTH_BITS = 31


@cache
def _shift_table(length: int) -> np.ndarray:
    """What ``length`` more bytes make of each byte of a CRC-32: four tables of 256 entries."""
    if length == 1:
        low = np.array([zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32)
        return np.stack([low, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * place) for place in (0, 1, 2))])
    half = _shift_table(length // 2)
    table = _shifted(_shifted(_IDENTITY, half), half)
    return _shifted(table, _shift_table(1)) if length % 2 else table


_IDENTITY = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * place) for place in range(4)])


def _shifted(sums: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][sums & 255] ^ table[1][(sums >> np.uint32(8)) & 255]
            ^ table[2][(sums >> np.uint32(16)) & 255] ^ table[3][sums >> np.uint32(24)])


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of texts put together, from that of each part and the second's length in bytes."""
    out = np.empty_like(first)
    order = np.argsort(length, kind="stable")
    sizes, starts = np.unique(length[order], return_index=True)
    for size, own in zip(sizes.tolist(), np.split(order, starts[1:])):
        out[own] = _shifted(first[own], _shift_table(size)) if size else first[own]
    return out ^ second


def _payload(word: bytes) -> int:
    """CRC-32 and length of a word in one number."""
    return zlib.crc32(word) << LENGTH_BITS | len(word)


END_PAYLOAD = 1  # no single byte has the CRC-32 0


class FeatureScanner:
    """Buckets of all runs of up to ``longest`` words of whole texts."""

    def __init__(self, words: tuple[str, ...], buckets: int, longest: int):
        self.buckets, self.longest = buckets, longest
        self.known = ahocorasick.Automaton()  # over bytes, each as the character of its number
        for word in words:
            self.known.add_word(f" {word.encode().decode('latin-1')} ", _payload(word.encode()))
        self.known.add_word(f" {TEXT_END.decode()} ", END_PAYLOAD)
        self.known.make_automaton()

    def _payloads(self, texts: list[str]) -> np.ndarray:
        """The payload of every word in order, with a mark at the end of each text."""
        data = b" " + b"".join(text.encode().translate(PLAIN) + b" " + TEXT_END + b" " for text in texts)
        while b"  " in data:
            data = data.replace(b"  ", b" ")
        found = np.fromiter(chain.from_iterable(self.known.iter(data.decode("latin-1"))), np.int64).reshape(-1, 2)
        ends, payloads = found[:, 0], found[:, 1]
        starts = ends - (payloads & (1 << LENGTH_BITS) - 1) - 1
        reached = np.append(0, ends[:-1])
        gaps = np.flatnonzero(starts > reached)
        new = [data[low + 1:high].split(b" ") for low, high in zip(reached[gaps].tolist(), starts[gaps].tolist())]
        return np.insert(payloads, np.repeat(gaps, [len(words) for words in new]),
                         [_payload(word) for words in new for word in words])

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The buckets of all runs, the text that each is in, and the number of words of each text."""
        words = self._payloads(texts)
        ends = words == END_PAYLOAD
        text = np.cumsum(ends)[~ends]
        words = words[~ends]
        sums = (words >> LENGTH_BITS).astype(np.uint32)
        lengths = words & (1 << LENGTH_BITS) - 1
        spaced = joined_crc(np.full(len(sums), zlib.crc32(b" "), np.uint32), sums, lengths)
        runs, owners, run = [sums], [text], sums
        for more in range(1, self.longest):
            if len(sums) <= more:
                break
            run = joined_crc(run[:-1], spaced[more:], lengths[more:] + 1)
            whole = text[more:] == text[:-more]
            runs.append(run[whole])
            owners.append(text[:-more][whole])
        return (np.concatenate(runs) % np.uint32(self.buckets), np.concatenate(owners),
                np.bincount(text, minlength=len(texts)))


@lru_cache(maxsize=2)
def scanner(words: tuple[str, ...], buckets: int, longest: int) -> FeatureScanner:
    """One automaton for each worker process."""
    return FeatureScanner(words, buckets, longest)


def _portions(texts: pa.Array) -> Iterator[list[str]]:
    """Consecutive texts of about a million characters together; a longer one comes alone."""
    portion, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if portion and size + len(text) > PORTION:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion


def frequent_words(docs: DataFrame, text: str, rows: int = DICTIONARY_ROWS, words: int = DICTIONARY_WORDS) -> tuple[str, ...]:
    """The most frequent ``words`` of about ``rows`` texts, picked by a hash of their content."""
    total = max(1, docs.count())
    some = docs.filter(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < math.ceil(1_000_000 * rows / total))
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = some.select(F.explode(F.regexp_extract_all(lower, F.lit(f"({WORD})"))).alias("word"))
    top = found.filter(F.length("word") < 100).groupBy("word").count().orderBy(F.desc("count"), "word").limit(words)
    return tuple(row.word for row in top.collect())


def bucket_counts(docs: DataFrame, text: str, words: tuple[str, ...], buckets: int = BUCKETS,
                  longest: int = LONGEST_RUN) -> np.ndarray:
    """How often each bucket occurs in all texts. Tasks add up their own texts first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan, totals = scanner(words, buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for portion in _portions(batch.column(0)):
                totals += np.bincount(scan(portion)[0], minlength=buckets)
        met = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(totals[met])], ["bucket", "n"])

    found = docs.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # a row a bucket at most
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the source: log ratios in thousandths, rounded down."""
    buckets, of_source, of_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((float(t + 1) * float(of_source + buckets))
                                                / (float(s + 1) * float(of_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def text_weights(text: Column, gains: np.ndarray, words: tuple[str, ...], longest: int = LONGEST_RUN) -> Column:
    """``words``, ``features`` (runs of words) and ``weight`` (the sum of their gains) of each whole text."""

    @F.arrow_udf("struct<words:bigint,features:bigint,weight:bigint>")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = scanner(words, len(gains), longest)
        for texts in batches:
            parts = [np.zeros((3, 0), np.int64)]
            for portion in _portions(texts):
                runs, owner, counts = scan(portion)
                sums = np.zeros(len(portion), np.int64)
                np.add.at(sums, owner, gains[runs])
                parts.append(np.stack([counts, np.bincount(owner, minlength=len(portion)), sums]))
            yield pa.StructArray.from_arrays([pa.array(part) for part in np.concatenate(parts, axis=1)],
                                             ["words", "features", "weight"])

    return weigh(text)


def random_key(key: str | Column, seed: int = 42) -> Column:
    """A Gumbel-distributed key in thousandths, rounded down, fixed by ``seed`` and the row's key (null: empty)."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
             least_words: int = 20, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the documents with ``least_words`` words, ``percent`` in a hundred are
    drawn, highest score first, ties to the smaller key; ``rank`` counts them
    from 1 and is null for the rest. A null or empty text has no features and
    weight 0, and so has every text if both tables are empty. Rows that repeat
    a key are ranked one after the other; null keys come first.
    """
    words = frequent_words(docs, text)
    gains = bucket_gains(bucket_counts(docs, text, words, buckets, longest),
                         bucket_counts(target, text, words, buckets, longest))
    found = docs.select(F.col(key).alias("key"), text_weights(F.col(text), gains, words, longest).alias("found"))
    scored = stored(found.select("key", "found.*").withColumn("score", F.col("weight") + random_key("key")), "resampling")
    columns = [F.col("key").alias(key), F.col("features").alias("n_features"), "weight", "score"]
    ranked = numbered(scored.filter(F.col("words") >= least_words), [F.desc("score"), "key"])
    rank = F.when(F.col("place") < F.floor(F.col("size") * percent / 100), F.col("place") + 1)
    return ranked.select(*columns, rank.alias("rank")).unionByName(
        scored.filter(F.col("words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with their weight towards the benchmark texts, and the rank of those drawn."""
    return resample(read_folder_table(spark, folder, "documents"), read_folder_table(spark, folder, "benchmark"))
