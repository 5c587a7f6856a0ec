"""Removing passages that an earlier document already holds, byte by byte.

Every byte starts a suffix, and suffixes that share their first bytes form a
bucket. Buckets start from short grams and are refined by the identifiers of
longer and longer strings until they stand for whole passages. Only buckets that
several documents share are refined, and what one refinement settles is carried
on into the next:

1. Strings of the passage length are grouped into runs: neighbours whose
   smallest gram is the same. That gram decides the first bucket. Equal strings
   have equal smallest grams, so they always meet.
2. In shared buckets, whole runs are compared. A run that an earlier document
   holds too is settled, and so is a bucket whose runs are all alike.
3. The strings of the runs left over are compared one by one.

Identifiers are 64-bit hashes of content. Texts are dealt to homes of a few
megabytes and shuffled once; each round sends only identifiers to where equal
ones are sorted together, and gets back a flag for each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.byte_text import BASE, byte_columns, row_groups
from ordermart.llm.frames import read_folder_table

LENGTH = 50
HOME_BYTES = 8 << 20
PORTION = 1 << 20
MESSAGES = "part long, home long, ids binary, holders binary, carried binary"
TEXTS_A_TASK = 16  # homes
SHARED, EARLIER = 1, 2  # what is known of an identifier: it has several holders; one comes before this home's first


@dataclass
class Runs:
    """Runs of strings of the passage length: text and first byte, how many strings, and identifiers."""
    document: np.ndarray
    start: np.ndarray
    count: np.ndarray
    gram: np.ndarray
    whole: np.ndarray


class PassageIds:
    """Identifiers of the strings of a portion of texts, read off prefix sums."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        powers = np.full(len(data), BASE, np.uint64)
        powers[:1] = 1
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.multiply.accumulate(powers), out=self.sums[1:])
        inverse = np.full(len(data), pow(int(BASE), -1, 1 << 64), np.uint64)
        inverse[:1] = 1
        self.scale = np.multiply.accumulate(inverse)
        self.offsets, self.length = offsets, length

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        ids = (self.sums[ends] - self.sums[starts]) * self.scale[starts]
        ids ^= ids >> np.uint64(29)
        ids *= np.uint64(0xBF58476D1CE4E5B9)
        return ids ^ (ids >> np.uint64(32))

    def runs(self) -> Runs:
        gram = max(1, 2 * self.length // 5)
        strings = len(self.scale) - self.length + 1
        if strings <= 0:
            return Runs(*(np.zeros(0, np.int64) for _ in range(3)), *(np.zeros(0, np.uint64) for _ in range(2)))
        smallest, width, wanted = self.of(slice(0, len(self.scale) - gram + 1), slice(gram, None)), 1, self.length - gram + 1
        while 2 * width <= wanted:
            smallest = np.minimum(smallest[:-width], smallest[width:])
            width *= 2
        smallest = np.minimum(smallest[:strings], smallest[wanted - width:][:strings])
        # Runs end where the smallest gram changes and where a text begins or has no room for a string.
        lasts = self.offsets[1:] - self.length
        breaks = np.concatenate([np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, self.offsets[:-1], lasts + 1])
        starts = np.unique(breaks[(breaks >= 0) & (breaks < strings)])
        count = np.diff(np.append(starts, strings))
        document = np.searchsorted(self.offsets, starts, "right") - 1
        inside = starts <= lasts[document]
        starts, count, document = starts[inside], count[inside], document[inside]
        return Runs(document, starts, count, smallest[starts], self.of(starts, starts + count + self.length - 1))


def _members(starts: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers of the given runs in a row."""
    return np.arange(count.sum()) + np.repeat(starts - (np.cumsum(count) - count), count)


class Home:
    """The texts of one home in order of their documents, and what is known of their runs."""

    def __init__(self, table: pa.Table, length: int):
        # Rows without an id come before all others. Rows that share one follow by text: every round needs the same order.
        table = table.append_column("holder", table["doc_id"].fill_null(np.iinfo(np.int64).min))
        self.table = table.sort_by([("holder", "ascending"), ("text", "ascending")])
        self.ids, self.length = self.table["holder"].to_numpy(), length
        self.number = self.table["home"][0].as_py()
        self.data, self.offsets = byte_columns(self.table["text"].combine_chunks())

    def portions(self) -> Iterator[tuple[int, PassageIds]]:
        """The first text of each portion, and its identifiers."""
        for low, high in row_groups(self.offsets, PORTION):
            data = self.data[self.offsets[low]:self.offsets[high]]
            yield low, PassageIds(data, self.offsets[low:high + 1] - self.offsets[low], self.length)

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Grams, whole identifiers and documents of all runs."""
        found = [(runs.gram, runs.whole, self.ids[low + runs.document]) for low, ids in self.portions() for runs in [ids.runs()]]
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),)

    def strings(self, open_runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Identifiers and documents of all strings of the open runs."""
        ids, documents, done = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for low, portion in self.portions():
            runs = portion.runs()
            own = open_runs[done:done + len(runs.start)]
            done += len(runs.start)
            places = _members(runs.start[own], runs.count[own])
            ids.append(portion.of(places, places + self.length))
            documents.append(np.repeat(self.ids[low + runs.document[own]], runs.count[own]))
        return np.concatenate(ids), np.concatenate(documents)


class Question:
    """Identifiers sent from a home to where all equal ones meet: each once for its first and last holder.

    A ``short`` question sends half of each identifier. Others may then seem
    to share it, so it may only serve to leave identifiers out.
    """

    def __init__(self, ids: np.ndarray, holders: np.ndarray, parts: int, shift: int = 0, short: bool = False):
        order = np.lexsort([holders, ids])
        begins = np.flatnonzero(np.append(True, ids[order[1:]] != ids[order[:-1]])[:len(ids)])
        sizes = np.diff(np.append(begins, len(ids)))
        self.entry = np.empty(len(ids), np.int64)
        self.entry[order] = np.repeat(np.arange(len(begins)), sizes)
        first = order[begins]
        self.ids, self.first, self.last = ids[first], holders[first], holders[order[begins + sizes - 1]]
        self.holders, self.shift = holders, shift
        part = ((self.ids >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
        self.order = np.lexsort([first, part])  # neighbours in a text stay neighbours, and compress well
        self.sizes = np.bincount(part, minlength=parts)
        if short:
            self.ids = (self.ids >> np.uint64(32)).astype(np.uint32)

    def messages(self, home: int, carried: bytes | None) -> pa.Table:
        parts = np.flatnonzero(self.sizes)
        edges = np.cumsum(self.sizes) - self.sizes
        rows = []
        for part in parts.tolist():
            own = self.order[edges[part]:edges[part] + self.sizes[part]]
            both = own[self.last[own] != self.first[own]]
            rows.append((part + self.shift, home, np.concatenate([self.ids[own], self.ids[both]]).tobytes(),
                         np.concatenate([self.first[own], self.last[both]]).tobytes(), None))
        if carried is not None:
            rows.append((home, home, None, None, carried))
        return pa.table([pa.array(column, kind) for column, kind in
                         zip(zip(*rows) if rows else [()] * 5, (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()))],
                        ["part", "home", "ids", "holders", "carried"])

    def answers(self, replies: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """For each identifier asked about: whether it has several holders, and whether one comes before its own."""
        flags = np.zeros(len(self.first), np.uint8)
        edges = np.cumsum(self.sizes) - self.sizes
        for part in np.flatnonzero(self.sizes).tolist():
            own = self.order[edges[part]:edges[part] + self.sizes[part]]
            flags[own] = replies[part + self.shift][:len(own)]
        found = flags[self.entry]
        return found & SHARED > 0, (found & EARLIER > 0) | (self.holders > self.first[self.entry])


def _reply(messages: pa.Table) -> pa.Table:
    """Sorts all identifiers of one part together and tells each home what it asked."""
    asked = [i for i, ids in enumerate(messages["ids"]) if ids.is_valid]
    replies = [None] * messages.num_rows
    if asked:
        holders = [np.frombuffer(messages["holders"][i].as_buffer(), np.int64) for i in asked]
        sizes, holders = [len(own) for own in holders], np.concatenate(holders)
        ids = [messages["ids"][i].as_buffer() for i in asked]
        width = sum(own.size for own in ids) // len(holders)
        ids = np.concatenate([np.frombuffer(own, f"u{width}") for own in ids])
        order = np.lexsort([holders, ids])
        begins = np.flatnonzero(np.append(True, ids[order[1:]] != ids[order[:-1]]))
        ends = np.append(begins[1:], len(order)) - 1
        sizes_of = ends - begins + 1
        first, last = (np.repeat(holders[order[edge]], sizes_of) for edge in (begins, ends))
        flags = np.zeros(len(order), np.uint8)
        flags[order] = SHARED * (first != last) + EARLIER * (first < holders[order])
        for i, own in zip(asked, np.split(flags, np.cumsum(sizes)[:-1])):
            replies[i] = own.tobytes()
    empty = pa.nulls(messages.num_rows, pa.binary())
    return pa.table([messages["part"], messages["home"], pa.array(replies, pa.binary()), empty, messages["carried"]],
                    ["part", "home", "ids", "holders", "carried"])


def _received(replies: pa.Table) -> tuple[dict[int, np.ndarray], np.ndarray]:
    """Replies by part, and what the home carried on from its last round."""
    flags, carried = {}, np.zeros(0, np.uint8)
    for part, ids, own in zip(replies["part"].to_pylist(), replies["ids"], replies["carried"]):
        if ids.is_valid:
            flags[part] = np.frombuffer(ids.as_buffer(), np.uint8)
        if own.is_valid:
            carried = np.frombuffer(own.as_buffer(), np.uint8)
    return flags, carried


def _rounds(length: int, parts: int) -> tuple[Callable, ...]:
    """What a home does in each round. Runs are 0 (no earlier document has them), 1 (open) or 2 (removed)."""

    def ask_grams(texts: pa.Table) -> pa.Table:
        home = Home(texts, length)
        grams, _, documents = home.runs()
        return Question(grams, documents, parts, short=True).messages(home.number, b"")

    def about_runs(runs: tuple, shared: np.ndarray) -> tuple[Question, Question]:
        """Which documents hold the same run, and which buckets hold different runs."""
        grams, whole, documents = (column[shared] for column in runs)
        return Question(whole, documents, parts), Question(grams, whole.view(np.int64), parts, shift=parts, short=True)

    def ask_runs(texts: pa.Table, replies: pa.Table) -> pa.Table:
        home, (flags, _) = Home(texts, length), _received(replies)
        runs = home.runs()
        shared, _ = Question(runs[0], runs[2], parts, short=True).answers(flags)
        same, different = about_runs(runs, shared)
        return pa.concat_tables([same.messages(home.number, shared.astype(np.uint8).tobytes()),
                                 different.messages(home.number, None)])

    def ask_strings(texts: pa.Table, replies: pa.Table) -> pa.Table:
        home, (flags, carried) = Home(texts, length), _received(replies)
        state, shared = carried.copy(), carried > 0
        same, different = about_runs(home.runs(), shared)
        state[shared] = np.where(same.answers(flags)[1], 2, different.answers(flags)[0])
        return Question(*home.strings(state == 1), parts).messages(home.number, state.tobytes())

    def remove(texts: pa.Table, replies: pa.Table) -> pa.Table:
        home, (flags, state) = Home(texts, length), _received(replies)
        _, earlier = Question(*home.strings(state == 1), parts).answers(flags)
        kept, spans, done, seen = [], [], 0, 0
        for low, portion in home.portions():
            runs, edges = portion.runs(), portion.offsets
            own = state[done:done + len(runs.start)]
            done += len(own)
            places = _members(runs.start[own == 1], runs.count[own == 1])
            places = places[earlier[seen:seen + len(places)]]
            seen += int(runs.count[own == 1].sum())
            starts = np.concatenate([places, _members(runs.start[own == 2], runs.count[own == 2])])
            change = np.zeros(edges[-1] + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            data = home.data[home.offsets[low]:home.offsets[low] + edges[-1]]
            for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
                bounds = np.flatnonzero(np.diff(gone[first:last], prepend=False, append=False))
                kept.append(data[first:last][~gone[first:last]].tobytes() if len(bounds) else data[first:last].tobytes())
                spans.append(bounds.reshape(-1, 2))
        offsets = pa.array(np.concatenate([[0], np.cumsum([len(own) for own in spans])]).astype(np.int32))
        both = np.concatenate([np.zeros((0, 2), np.int64), *spans])
        removed = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
            [pa.array(both[:, 0], pa.int64()), pa.array(both[:, 1], pa.int64())], ["start", "stop"]))
        return pa.table([home.table["doc_id"], pa.array(kept, pa.binary()), removed], ["doc_id", "kept", "removed"])

    return ask_grams, ask_runs, ask_strings, remove


def without_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH,
                              home_bytes: int = HOME_BYTES) -> DataFrame:
    """``key``, the ``kept`` bytes and the ``removed`` spans (``start``, ``stop``) of every row of ``docs``.

    A byte goes if a string of ``length`` bytes covers it that also starts in a
    document with a smaller key, in that document's whole text. Keys are whole
    numbers; rows without one come first, and rows that share a key take nothing
    from each other. A null text is empty, and texts shorter than ``length``
    stay whole. Spans are in bytes and may cut characters.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    homes = total // home_bytes + 1
    texts = docs.select(F.pmod(F.xxhash64(key, text), F.lit(homes)).alias("home"), F.col(key).cast("long").alias("doc_id"),
                        F.col(text).alias("text"))
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), homes // TEXTS_A_TASK)
    texts = texts.repartition(tasks, "home")
    first, *middle, last = _rounds(length, homes)
    messages = texts.groupBy("home").applyInArrow(first, MESSAGES)
    for step, shape in [*((step, MESSAGES) for step in middle),
                        (last, "doc_id long, kept binary, removed array<struct<start:bigint,stop:bigint>>")]:
        replies = messages.repartition(tasks, "part").groupBy("part").applyInArrow(_reply, MESSAGES)
        messages = texts.groupBy("home").cogroup(replies.groupBy("home")).applyInArrow(step, shape)
    return messages.withColumnRenamed("doc_id", key)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document earlier ones hold already, and the digest of what remains."""
    found = without_repeated_passages(read_folder_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
