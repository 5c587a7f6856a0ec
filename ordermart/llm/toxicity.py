"""Toxicity scores from a convolutional text classifier.

Every word is looked up in a table of hashed embeddings, by itself and by its
first letters, so that unseen forms of a word still count. Filters over one,
two and three neighbouring words slide over the whole text, the strongest
response of each filter is kept, and a logistic layer turns these into a
score. Cut-offs are calibrated for each language, as the text itself shows it,
and scores are rescaled so that one limit holds for all languages.

All labelled documents are learned from, whole. Each task trains on its own share
of them, and the changes that tasks make to the weights are averaged after every
round. Two more models each leave half of the documents out. They score the half
they have not seen, so that every document also helps to place the cut-offs.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.byte_text import WINDOW, WordHasher, byte_columns, row_groups
from ordermart.llm.frames import free_name, held_out, read_folder_table, stored
from ordermart.llm.language_id import WIDTH as TRIGRAMS
from ordermart.llm.language_id import trigram_features

LIMIT = 0.7
PREFIXES = (4, 5, 6)
TABLE = 1 << 17
DIMENSIONS = 4
WIDTHS = (1, 2, 3)
FILTERS = 6
HALVES = 2
BLOCK = 1 << 15  # numbers that are added up together
STEPS = 100  # places for a cut-off in each unit of log-odds


def embedding_rows(hashes: np.ndarray) -> np.ndarray:
    """Two table rows for each hash. Words that share one of them seldom share both."""
    low, high = hashes & np.uint64(TABLE - 1), (hashes >> np.uint64(40)) & np.uint64(TABLE - 1)
    return np.concatenate([low, high], axis=1).astype(np.int32)


def texts_as_rows(data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows by word, and offsets by text. A text ends in empty words that
    give every filter room and keep neighbouring texts apart."""
    hashes, words = hasher(data, offsets)
    room = max(WIDTHS)
    rows = np.full((len(hashes) + room * (len(words) - 1), 2 * hashes.shape[1]), TABLE, np.int32)
    text = np.repeat(np.arange(len(words) - 1), np.diff(words))
    rows[np.arange(len(hashes)) + room * text] = embedding_rows(hashes)
    return rows, words + room * np.arange(len(words))


@dataclass
class ToxicityModel:
    table: np.ndarray | None = None
    filters: list[np.ndarray] = field(default_factory=list)
    bias: np.ndarray | None = None
    output: np.ndarray | None = None
    languages: dict[str, np.ndarray] = field(default_factory=dict)  # mean trigram features of each
    cutoffs: dict[str, float] = field(default_factory=dict)

    def weights(self) -> list[np.ndarray]:
        return [self.table, *self.filters, self.bias, self.output]

    def moved(self, change: np.ndarray) -> None:
        """Add a change of all weights, given end to end."""
        for part in self.weights():
            part += change[:part.size].reshape(part.shape)
            change = change[part.size:]

    def language(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The language whose mean each text is closest to; empty if none is known."""
        if not self.languages:
            return np.full(len(offsets) - 1, "", object)
        near = trigram_features(data, offsets) @ np.stack(list(self.languages.values())).T
        return np.array(list(self.languages), object)[near.argmax(1)]

    def embed(self, rows: np.ndarray) -> np.ndarray:
        out = self.table[rows[:, 0]].copy()
        for column in range(1, rows.shape[1]):
            out += self.table[rows[:, column]]
        return out

    def responses(self, words: np.ndarray) -> np.ndarray:
        """The response of every filter at every word (the last few have no full window)."""
        value = words @ np.hstack([weights[0] for weights in self.filters])
        for number, width in enumerate(WIDTHS):
            for shift in range(1, width):
                value[:-shift, number * FILTERS:(number + 1) * FILTERS] += words[shift:] @ self.filters[number][shift]
        return value

    def strongest(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each text, taken window by window."""
        best = np.full((len(offsets) - 1, len(self.bias)), -np.inf, np.float32)
        room = max(WIDTHS)
        for low in range(0, len(rows), WINDOW // 8):
            high = min(low + WINDOW // 8, len(rows))
            value = self.responses(self.embed(rows[low:high + room]))[:high - low]
            first, last = np.searchsorted(offsets, (low, high - 1), "right") - 1
            cuts = np.maximum(offsets[first:last + 1], low) - low
            best[first:last + 1] = np.maximum(best[first:last + 1], np.maximum.reduceat(value, cuts))
        return best

    def raw_scores(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pooled = np.maximum(self.strongest(rows, offsets) + self.bias, 0)
        return 1 / (1 + np.exp(-np.clip(pooled @ self.output[:-1] + self.output[-1], -30, 30)))

    def scores(self, data: np.ndarray, offsets: np.ndarray, hasher: WordHasher) -> np.ndarray:
        """Scores of whole texts, rescaled so that each language's cut-off lies at ``LIMIT``."""
        if self.table is None:
            return np.zeros(len(offsets) - 1)
        raw = self.raw_scores(*texts_as_rows(data, offsets, hasher)).astype(np.float64)
        cut = np.array([self.cutoffs.get(name, self.cutoffs[""]) for name in self.language(data, offsets)])
        return np.where(raw < cut, LIMIT * raw / cut, LIMIT + (1 - LIMIT) * (raw - cut) / (1 - cut))


def _first_model(seen: np.ndarray, of: np.ndarray) -> ToxicityModel:
    """Start each table row from how much more often toxic texts hold it than others.

    ``seen`` counts the clean and the toxic texts with each row, ``of`` all of them.
    """
    rng = np.random.default_rng(7)
    rate = (seen + 0.5) / (of[:, None] + 1) if of.min() else np.ones_like(seen)
    table = rng.normal(0, 0.01, (TABLE + 1, DIMENSIONS)).astype(np.float32)
    lift = np.log(rate[1] / rate[0])
    table[:, 0] = np.where(seen.sum(0) > 1, lift, np.minimum(lift, 0)) / (2 * (1 + len(PREFIXES)))
    table[TABLE] = 0
    filters = [rng.normal(0, 0.1, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
    for weights in filters:
        weights[:, 0] = np.abs(weights[:, 0]) + 0.5 / len(weights)
    bias = np.zeros(FILTERS * len(WIDTHS), np.float32)
    return ToxicityModel(table, filters, bias, np.append(np.full(len(bias), 0.2), -1.0).astype(np.float32))


def _peaks(model: ToxicityModel, rows: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest response of each filter in each text, and the word it lies at, taken window by window."""
    best = np.full((len(offsets) - 1, len(model.bias)), -np.inf, np.float32)
    where = np.zeros(best.shape, np.int64)
    for low in range(0, len(rows), WINDOW // 8):
        high = min(low + WINDOW // 8, len(rows))
        value = model.responses(model.embed(rows[low:high + max(WIDTHS)]))[:high - low]
        first, last = np.searchsorted(offsets, (low, high - 1), "right") - 1
        for text in range(first, last + 1):
            start = max(offsets[text] - low, 0)
            part = value[start:offsets[text + 1] - low]
            at = part.argmax(0)
            top = part[at, np.arange(len(at))]
            where[text] = np.where(top > best[text], low + start + at, where[text])
            best[text] = np.maximum(best[text], top)
    return best, where


def _step(model: ToxicityModel, spans: list[np.ndarray], toxic: np.ndarray, balance: np.ndarray, rate: float) -> None:
    """One step of gradient descent; only the strongest response of a filter passes its gradient on."""
    rows = np.concatenate(spans)
    best, where = _peaks(model, rows, np.cumsum([0, *map(len, spans)]))
    pooled = np.maximum(best + model.bias, 0)
    score = 1 / (1 + np.exp(-np.clip(pooled @ model.output[:-1] + model.output[-1], -30, 30)))
    error = ((score - toxic) * balance[toxic] / len(toxic)).astype(np.float32)
    back = error[:, None] * model.output[:-1] * (pooled > 0)
    model.output -= rate * np.append(pooled.T @ error, error.sum())
    model.bias -= rate * back.sum(0)
    slots, changes = [], []
    for number, width in enumerate(WIDTHS):
        columns = slice(number * FILTERS, (number + 1) * FILTERS)
        pushed = back[:, columns]
        for shift in range(width):
            place = rows[np.minimum(where[:, columns] + shift, len(rows) - 1)]
            slope = np.einsum("tfd,tf->df", model.table[place].sum(2), pushed)
            change = rate * pushed[..., None] * model.filters[number][shift].T
            model.filters[number][shift] -= rate * slope
            slots.append(place.reshape(-1, rows.shape[1]))
            changes.append(change.reshape(-1, DIMENSIONS))
    slots, changes = np.concatenate(slots), np.concatenate(changes)
    flat = slots[..., None].astype(np.int64) * DIMENSIONS + np.arange(DIMENSIONS)
    np.subtract.at(model.table.reshape(-1), flat.reshape(-1), np.repeat(changes[:, None], rows.shape[1], 1).reshape(-1))
    model.table[TABLE] = 0


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Some texts at a time: their bytes and offsets, the embedding rows of each, and the other columns."""
    hasher = WordHasher(PREFIXES)
    for batch in batches:
        data, offsets = byte_columns(batch["text"])
        toxic, half = (batch[name].to_numpy(zero_copy_only=False) for name in ("toxic", "half"))
        for a, b in row_groups(offsets):
            part, ends = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            rows, at = texts_as_rows(part, ends, hasher)
            spans = [rows[low:high] for low, high in zip(at[:-1], at[1:])]
            yield part, ends, spans, toxic[a:b], half[a:b], batch["lang"].slice(a, b - a)


def _blocks(found: dict[str, np.ndarray]) -> pa.RecordBatch:
    rows = [(name, low, values[low:low + BLOCK].astype(np.float32).tobytes())
            for name, values in found.items() for low in range(0, len(values), BLOCK)]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
        zip(*rows), (pa.string(), pa.int64(), pa.binary()))], ["name", "low", "numbers"])


def _together(rows: DataFrame, work, mean: bool = False) -> dict[str, np.ndarray]:
    """Add up, number by number, the named arrays that ``work`` makes in each task.

    With ``mean``, each number is averaged over the tasks where it is not 0.
    """
    schema = "name string, low long, numbers binary"

    def add(table: pa.Table) -> pa.Table:
        total = count = 0
        for numbers in table["numbers"]:
            numbers = np.frombuffer(numbers.as_buffer(), np.float32)
            total, count = total + numbers.astype(np.float64), count + (numbers != 0)
        total = total / np.maximum(count, 1) if mean else total
        return table.slice(0, 1).set_column(2, "numbers", pa.array([total.tobytes()], pa.binary()))

    found: dict[str, list] = {}
    sums = rows.mapInArrow(work, schema).groupBy("name", "low").applyInArrow(add, schema)
    for name, _, numbers in sorted(map(tuple, sums.collect()), key=lambda row: row[:2]):
        found.setdefault(name, []).append(np.frombuffer(numbers, np.float64))
    return {name: np.concatenate(parts) for name, parts in found.items()}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each embedding row by half and label (the last number: all texts), and trigrams by language."""
    found: dict[str, np.ndarray] = {}
    for data, offsets, spans, toxic, half, lang in _portions(batches):
        for span, label, part in zip(spans, toxic, half):
            seen = found.setdefault(f"texts {part} {label}", np.zeros(TABLE + 2))
            seen[span] = seen[span] + 1  # once, however often the text holds it
            seen[-1] += 1
        features, names = trigram_features(data, offsets), np.array(lang.to_pylist(), object)
        for name in {name for name in names if name is not None}:
            sums = found.setdefault(f"language {name}", np.zeros(TRIGRAMS))
            sums += features[names == name].sum(0)
    if found:
        yield _blocks(found)


def _learn(models: list[ToxicityModel], balances: list[np.ndarray], rates: list[float], batch: int):
    """Train each model on a task's texts, all but the half with the model's number, and give the changes."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, texts = deepcopy(models), np.random.default_rng(7), 0
        for _, _, spans, toxic, half, _ in _portions(batches):
            texts += len(spans)
            for rate in rates:
                for group in np.array_split(rng.permutation(len(spans)), max(1, len(spans) // batch)):
                    for number, model in enumerate(own):
                        rows = group[half[group] != number]
                        if len(rows):
                            _step(model, [spans[i] for i in rows], toxic[rows], balances[number], rate)
        if texts:
            yield _blocks({str(number): np.concatenate([(new - old).ravel() for new, old in zip(
                model.weights(), models[number].weights())]) for number, model in enumerate(own)})

    return work


def _best_cutoff(counts: dict[int, np.ndarray]) -> float:
    """The middle of the widest gap among the cut-offs that make the fewest mistakes.

    ``counts`` has the clean and the toxic texts at each place on the scale of log-odds.
    """
    places = sorted(counts)
    clean, toxic = np.array([counts[place] for place in places]).T
    wrong = np.append(0, np.cumsum(toxic)) + np.append(np.cumsum(clean[::-1])[::-1], 0)
    end = np.log(99) * STEPS
    gaps = np.where(wrong == wrong.min(), np.diff([-end, *places, end]), -np.inf)
    best = int(gaps.argmax())
    middle = (([-end, *places][best]) + ([*places, end][best])) / 2
    return float(1 / (1 + np.exp(-middle / STEPS)))


def _calibrate(model: ToxicityModel, judges: list[ToxicityModel], rows: DataFrame) -> None:
    """Place the cut-offs by the scores that all texts get from models that have not seen them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, spans, toxic, half, _ in _portions(batches):
            scores, at = np.zeros(len(spans)), np.cumsum([0, *map(len, spans)])
            for number, judge in enumerate(judges):
                own = np.flatnonzero(half == number)
                if len(own):
                    scores[own] = judge.raw_scores(np.concatenate([spans[i] for i in own]),
                                                   np.cumsum([0, *np.diff(at)[own]]))
            scores = np.clip(scores, 0.01, 0.99)
            places = np.rint(np.log(scores / (1 - scores)) * STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(model.language(data, offsets), pa.string()), pa.array(places),
                                              pa.array(toxic, pa.int32())], ["lang", "place", "toxic"])

    found: dict[str, dict[int, np.ndarray]] = {"": {}}
    counts = rows.mapInArrow(work, "lang string, place long, toxic int").groupBy("lang", "place", "toxic").count()
    for lang, place, toxic, count in counts.collect():  # at most some 2,000 a language
        for name in {"", lang}:
            found.setdefault(name, {}).setdefault(place, np.zeros(2, int))[toxic] += count
    for name, own in found.items():
        if not name or sum(own.values()).min() >= 10:
            model.cutoffs[name] = _best_cutoff(own)


def train(docs: DataFrame, labels: DataFrame, rounds: int = 3, epochs: int = 2, batch: int = 64,
          rate: float = 0.02) -> ToxicityModel:
    """A model from all labelled documents. Without documents of both labels, every score is 0.

    In each round every task goes ``epochs`` times over its texts. The declared
    language only shows what texts of a language look like.
    """
    marks = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.lower("text").alias("text"), "lang")
    order = F.xxhash64("text")  # mixes the labels, and keeps copies of a text in one half
    # Joined by shuffling even if one side is small: it deals the texts to tasks evenly, whatever files they come from.
    rows = stored(texts.join(marks.dropDuplicates(["doc_id"]).hint("merge"), "doc_id")
                  .select("text", "lang", "toxic", F.pmod(order, F.lit(HALVES)).cast("int").alias("half"))
                  .sortWithinPartitions(order, "toxic"), "labelled-texts")
    found = _together(rows, _count)
    seen = np.array([[found.get(f"texts {half} {label}", np.zeros(TABLE + 2)) for label in (0, 1)]
                     for half in range(HALVES)])
    if not seen[..., -1].sum(0).min():
        return ToxicityModel()
    shares = [seen.sum(0) - left_out for left_out in (*seen, 0)]  # the last model leaves nothing out
    models = [_first_model(share[:, :-1], share[:, -1]) for share in shares]
    balances = [share[:, -1].sum() / (2 * np.maximum(share[:, -1], 1)) for share in shares]
    for turn in range(rounds):
        rates = [rate * 0.7 ** (turn * epochs + epoch) for epoch in range(epochs)]
        changes = _together(rows, _learn(models, balances, rates, batch), mean=True)
        for number, model in enumerate(models):
            model.moved(changes[str(number)])
    *judges, model = models
    judges = [judge if share[:, -1].min() else model for judge, share in zip(judges, shares)]
    model.languages = {name.removeprefix("language "): (sums / max(np.linalg.norm(sums), 1e-9)).astype(np.float32)
                       for name, sums in found.items() if name.startswith("language ")}
    _calibrate(model, judges, rows)
    return model


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The score of each whole text: 0 to 1, toxic from ``LIMIT`` on. Null counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(PREFIXES)
        for texts in batches:
            data, offsets = byte_columns(texts)
            parts = [model.scores(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], hasher)
                     for a, b in row_groups(offsets, WINDOW)]
            yield pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return score(F.lower(F.coalesce(text, F.lit(""))))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the documents whose labels the model never saw.
    """
    docs = read_folder_table(spark, folder, "documents")
    model = train(docs.filter(~held_out("doc_id")), read_folder_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LIMIT).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit, with their columns unchanged."""
    model = train(docs, read_folder_table(spark, folder, "labels"))
    found = free_name(docs, "toxicity")
    return docs.withColumn(found, toxicity(model, F.col("text"))).filter(F.col(found) < LIMIT).drop(found)
