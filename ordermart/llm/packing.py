"""Packing token sequences: documents into as few training sequences of fixed length as possible.

Pieces of documents are dealt to partitions and packed there by best-fit
decreasing. Lower bounds from dual feasible functions certify how many
sequences a partition needs at least. A partition that meets its bound only
gives up its emptiest sequence; one that does not gives up all with room to
spare. What was given up is exchanged among fewer partitions and packed again.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermart.llm.frames import checkpointed, read_folder_table

VOCABULARY = "word_bpe_49k.json"
CAPACITY = 4096
END_OF_DOCUMENT = 1
PER_PARTITION = 20_000
PIECES = "piece int, start long, length long, ids_crc32 long"
PACKED = "row long, doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, " \
         "settled boolean"


# What the vocabulary's rule for where words end tells apart: white space, letters, numbers, the rest.
SPACE, LETTER, NUMBER, OTHER = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WORD_END, TEXT_END = "\x01", "\x02"
# Special tokens, the marks above, and characters that case or white space rules treat in ways of their own.
UNUSUAL = regex.compile("<\\||[\x01\x02\x1c-\x1f\x85\u0130\u03a3]")
LONGEST_WORD = 1000


def character_classes() -> np.ndarray:
    """The class of every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = ord("?")  # surrogates are no characters
    characters = points.tobytes().decode("utf-32-le")
    for number, run in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for found in regex.finditer(run, characters):
            classes[found.start():found.end()] = number
    return classes


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + n): byte for n, byte in enumerate(others)}


class WordTokenizer:
    """Token ids of whole texts under a vocabulary of words, whose ids follow the order of its merges.

    Word ends are found for many texts at once and marked by a character of
    their own, which stands for the vocabulary's end-of-word suffix. The marked
    words are then merged by rank. Texts with unusual characters or very long
    words go through the vocabulary's own tokenizer, one at a time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.classes = character_classes()
        byte_of, suffix = byte_alphabet(), "</w>"
        ranks = {}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            ends = token.endswith(suffix) and token != suffix
            content = bytes(byte_of[character] for character in (token.removesuffix(suffix) if ends else token))
            ranks[content + WORD_END.encode() * ends] = number
        self.merger = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]*{WORD_END}", mergeable_ranks=ranks,
                                        special_tokens={})
        self.text_end = ranks[(TEXT_END + WORD_END).encode()]

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        usual = [is_normalized("NFC", text) and not UNUSUAL.search(text) for text in texts]
        found = iter(self._together([text for text, plain in zip(texts, usual) if plain]))
        return [next(found) if plain else self._alone(text) for text, plain in zip(texts, usual)]

    def _alone(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _together(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        marked, longest = self._marked("".join(f"{text} {TEXT_END} " for text in texts).lower())
        if longest > LONGEST_WORD:  # merging takes the square of a word's length
            return [self._alone(texts[0])] if len(texts) == 1 else [self._together([text])[0] for text in texts]
        ids = self.merger.encode_to_numpy(marked).astype("<u4")
        ends = np.flatnonzero(ids == self.text_end)
        return [ids[low:high].tobytes() for low, high in zip([0, *(ends[:-1] + 1)], ends)]

    def _marked(self, text: str) -> tuple[str, int]:
        """The words of a text without white space, each followed by a mark, and the longest one's length."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        classes = self.classes[points]
        ends = np.append((classes[1:] != classes[:-1]) | (classes[:-1] == NUMBER), True) & (classes != SPACE)
        # An apostrophe alone before letters takes a contraction's letters into its word.
        quotes = np.flatnonzero((points[:-1] == ord("'")) & ends[:-1] & (classes[1:] == LETTER))
        quotes = quotes[(quotes == 0) | (classes[quotes - 1] != OTHER)]
        after = np.append(points, [0, 0])
        for letters in CONTRACTIONS:
            taken = quotes[np.all([after[quotes + 1 + n] == ord(letter) for n, letter in enumerate(letters)], axis=0)]
            ends[taken] = False
            ends[taken + len(letters)] = True
        kept = classes != SPACE
        place = np.cumsum(kept.astype(np.int8) + ends, dtype=np.int64) - 1 - ends
        out = np.full(np.count_nonzero(kept) + np.count_nonzero(ends), ord(WORD_END), "<u4")
        out[place[kept]] = points[kept]
        return out.tobytes().decode("utf-32-le"), int(np.diff(place[ends], prepend=-2).max()) - 1


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, shared by the tasks that it runs."""
    return WordTokenizer(path)


def document_pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY) -> DataFrame:
    """``doc_id`` and the pieces of every row: its ids and an end mark, cut only where longer than ``capacity``.

    ``row`` tells rows apart that repeat an id. ``ids_crc32`` is the checksum
    of the ids. A null or empty text is one piece holding the end mark.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    @F.arrow_udf(f"array<struct<{PIECES}>>".replace(" int", ":int").replace(" long", ":bigint"))
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = word_tokenizer(tokenizer)
        for texts in batches:
            counts, starts, lengths, sums = [], [], [], []
            for ids in (ids + end for low in range(0, len(texts), 64)
                        for ids in ids_of([text or "" for text in texts[low:low + 64].to_pylist()])):
                places = range(0, len(ids), 4 * capacity)
                counts.append(len(places))
                for place in places:
                    piece = ids[place:place + 4 * capacity]
                    starts.append(place // 4)
                    lengths.append(len(piece) // 4)
                    sums.append(zlib.crc32(piece))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            number = np.arange(len(starts)) - np.repeat(offsets[:-1], counts)
            pieces = pa.StructArray.from_arrays(
                [pa.array(number, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(offsets), pieces)

    return (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", cut(F.col(text)).alias("pieces"))
            .select("row", "doc_id", F.inline("pieces")))


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences that these lengths need.

    For each threshold, a dual feasible function counts a piece as a whole
    sequence if it leaves no room for the threshold, as nothing if it is
    shorter, and by its length otherwise. Counted lengths that share a
    sequence never exceed it, so their total over the capacity is a bound.
    """
    lengths = np.sort(lengths)
    total = np.concatenate([[0], np.cumsum(lengths)])
    thresholds = np.unique(np.concatenate([[0, capacity // 2], lengths[lengths <= capacity // 2]]))
    short = np.searchsorted(lengths, thresholds, "left")
    long = np.searchsorted(lengths, capacity - thresholds, "right")
    counted = total[np.maximum(long, short)] - total[short] + capacity * (len(lengths) - np.maximum(long, short))
    return int(-(-counted.max() // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each length, and its place there: longest first, each where it leaves the least room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms is set if a sequence has room r
    for index in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[index])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, place, opened = capacity, opened, opened + 1
        sequence[index], offset[index] = place, capacity - room
        with_room[room - length].append(place)
        rooms |= 1 << (room - length)
    return sequence, offset


def partition_packer(capacity: int, spare: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Packs one partition's pieces and settles the sequences that need no further exchange."""
    columns = [part.split()[0] for part in PACKED.split(", ")]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["row", "piece"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, lengths)
        settled = np.ones(len(filled), bool)
        if not last:
            if len(filled) > fewest_sequences(lengths, capacity):
                settled = filled >= capacity - spare
            settled[filled.argmin()] = filled.min() == capacity
        return rows.assign(sequence_id=rows["sequence_id"] + sequence, offset=offset,
                           settled=settled[sequence])[columns]

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_partition: int = PER_PARTITION,
         spare: int = CAPACITY // 64, rounds: int = 6) -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``; offsets of a sequence are gapless from 0.

    Partitions hold about ``per_partition`` pieces whatever the input's size.
    Exchanges end when one partition holds what is left, or after ``rounds``.
    Pieces that fill a sequence take no part.
    """
    pieces = checkpointed(pieces)
    columns = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    full = F.col("length") == capacity
    packed = pieces.filter(full).withColumn(
        "sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")).select(*columns)
    left, first = pieces.filter(~full), 0
    for turn in range(rounds):
        count = left.count()
        if not count:
            break
        parts = -(-count // per_partition)
        last = parts == 1 or turn == rounds - 1
        # A number of its own for each sequence: past those of earlier turns, and
        # a partition never opens more sequences than it has pieces.
        dealt = left.withColumn("part", F.pmod(F.xxhash64("row", "piece", F.lit(turn)), F.lit(parts))).withColumn(
            "sequence_id", F.lit(first) + F.col("part") * (1 << 32))

        done = checkpointed(dealt.groupBy("part").applyInPandas(partition_packer(capacity, spare, last), PACKED))
        packed = packed.unionByName(done.filter("settled").select(*columns))
        left, first = done.filter(~F.col("settled")).select(*pieces.columns), first + parts * (1 << 32)
        if last:
            break
    return packed


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_in_sequences(spark, read_folder_table(spark, folder, "documents"), folder, tokenizer)


def pack_in_sequences(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str | None = None) -> DataFrame:
    """``docs`` packed into sequences. ``tokenizer`` defaults to the vocabulary in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return pack(document_pieces(docs, path))
