"""Language identification in two steps: the family first, then the language within it.

A linear support vector machine per family picks the family; within it, one
machine for each pair of languages votes on the language. Features are counts
of byte trigrams over the whole text, hashed to a fixed width.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.byte_text import WINDOW, byte_columns, row_groups
from ordermart.llm.frames import free_name, held_out, read_folder_table, training_rows

UNKNOWN = "und"
WIDTH = 4096
LEAST_SCORE = 0.5
LEAST_JUDGED = 40  # characters; what a shorter text scores says little
SCHEMA = "lang string, score double"

# Language families by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "malayic": ("id", "jv", "ms", "su", "tl"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}


def trigram_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A unit vector for each text: square roots of its trigram frequencies."""
    rows = len(offsets) - 1
    counts = np.zeros(rows * WIDTH)
    for low in range(0, max(len(data) - 2, 0), WINDOW):
        piece = data[low:low + WINDOW + 2].astype(np.uint32)
        code = (piece[:-2] * np.uint32(961) + piece[1:-1] * np.uint32(31) + piece[2:]) * np.uint32(0x9E3779B1)
        code = (code >> np.uint32(20)).astype(np.int64)
        first, last = np.searchsorted(offsets, (low, low + len(code)), "right") - 1
        last = min(int(last), rows - 1)
        inside = np.diff(np.clip(offsets[first:last + 2] - low, 0, len(code)))
        code += np.repeat(np.arange(len(inside)) * WIDTH, inside)
        part = np.bincount(code, minlength=len(inside) * WIDTH)
        counts[first * WIDTH:(last + 1) * WIDTH] += part
    roots = np.sqrt(counts.reshape(rows, WIDTH)).astype(np.float32)
    return roots / np.maximum(np.linalg.norm(roots, axis=1, keepdims=True), 1e-9)


def fit_machines(x: np.ndarray, targets: np.ndarray, steps: int = 80, penalty: float = 1e-4) -> np.ndarray:
    """Linear support vector machines with squared hinge loss, one a column of ``targets``.

    A target of 1 or -1 is a side, 0 leaves the row out. The last row of the
    result is the offset. Trained by accelerated gradient descent.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    sides = targets.astype(np.float32)
    weight = np.zeros_like(sides)  # both sides of a machine weigh the same, however many rows they have
    for side in (1, -1):
        members = sides == side
        weight += members / np.maximum(2 * members.sum(0), 1)
    w = ahead = np.zeros((x.shape[1], sides.shape[1]), np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - sides * (x @ ahead))
        gradient = penalty * ahead - x.T @ (2 * weight * sides * slack)
        new = ahead - 0.2 * gradient
        ahead = new + step / (step + 3) * (new - w)
        w = new
    return w


@dataclass
class LanguageModel:
    """Machines for the families, and for the pairs of languages in each."""

    families: dict[str, list[str]] = field(default_factory=dict)
    family_weights: np.ndarray | None = None
    pair_weights: dict[str, np.ndarray] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each feature row, and how sure both steps are (0 to 1)."""
        names = list(self.families)
        languages = np.full(len(x), UNKNOWN, object)
        if not names:
            return languages, np.zeros(len(x))
        margins = x @ self.family_weights[:-1] + self.family_weights[-1]
        odds = np.exp(4 * (margins - margins.max(1, keepdims=True)))
        family, sure = margins.argmax(1), odds.max(1) / odds.sum(1)
        for number, name in enumerate(names):
            rows, members = np.flatnonzero(family == number), self.families[name]
            if len(members) == 1 or not len(rows):
                languages[rows] = members[0]
                continue
            weights = self.pair_weights[name]
            margin = x[rows] @ weights[:-1] + weights[-1]
            first = 1 / (1 + np.exp(-4 * np.clip(margin, -20, 20)))
            votes = np.zeros((len(rows), len(members)))
            for column, (a, b) in enumerate(combinations(range(len(members)), 2)):
                votes[:, a] += (margin[:, column] > 0) + 0.5 * first[:, column]
                votes[:, b] += (margin[:, column] <= 0) + 0.5 * (1 - first[:, column])
            best = votes.argmax(1)
            languages[rows] = np.array(members, object)[best]
            sure[rows] *= votes[np.arange(len(rows)), best] / (1.5 * (len(members) - 1))
        return languages, np.clip(sure, 0, 1)


def fit_language_model(texts: list[str] | pa.Array, languages: list[str]) -> LanguageModel:
    """Train on texts whose language is known. Without any, every text stays unknown."""
    if not languages:
        return LanguageModel()
    data, offsets = byte_columns(pc.utf8_lower(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts))
    x = np.vstack([trigram_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
                   for a, b in row_groups(offsets)])
    known = np.array(languages, object)
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(FAMILY_OF.get(language, language), []).append(language)
    side = np.column_stack([np.where(np.isin(known, members), 1, -1) for members in families.values()])
    model = LanguageModel(families, fit_machines(x, side))
    for name, members in families.items():
        if len(members) > 1:
            rows = np.isin(known, members)
            pairs = [(known[rows] == a).astype(int) - (known[rows] == b) for a, b in combinations(members, 2)]
            model.pair_weights[name] = fit_machines(x[rows], np.column_stack(pairs))
    return model


def train(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 800,
          max_chars: int = 20_000) -> LanguageModel:
    """A model from about ``per_language`` labelled rows of each language."""
    rows = training_rows(docs, lang, text, per_language, max_chars).toArrow()
    return fit_language_model(rows[text].combine_chunks(), rows[lang].to_pylist())


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of language and score for each whole text.

    A null text and one without a letter are ``und`` with score 0.
    """

    @F.arrow_udf(SCHEMA)
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            data, offsets = byte_columns(texts)
            found = [model.predict(trigram_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
                     for a, b in row_groups(offsets, WINDOW)]
            yield pa.StructArray.from_arrays(
                [pa.array([name for names, _ in found for name in names], pa.string()),
                 pa.array([float(s) for _, scores in found for s in scores], pa.float64())], ["lang", "score"])

    found = classify(F.lower(F.coalesce(text, F.lit(""))))
    return F.when(has_letter(text), found).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``lang_score`` after its own.

    Every row stays, repeated rows too; equal texts get equal results. Columns
    of ``docs`` with those names are replaced.
    """
    found = free_name(docs, "language")
    return (docs.withColumn(found, language_of(model, F.col(text)))
            .withColumn("lang_pred", F.col(found)["lang"]).withColumn("lang_score", F.col(found)["score"])
            .drop(found))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them.

    ``held_out`` marks the documents that the model never saw, so comparing
    their ``lang_pred`` with their declared language measures its accuracy.
    """
    docs = read_folder_table(spark, folder, "documents")
    model = train(docs.filter(~held_out("doc_id")))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a recognisable language; the others are dropped.

    Dropped are texts without a letter, and those that the model places with a
    score under ``LEAST_SCORE``: they are about as unlike one language as the
    next. Texts under ``LEAST_JUDGED`` characters stay if they have a letter, as
    a word or two may belong to several languages. Repeated rows stay. Where no document has a declared language nothing can be learned, and
    every text with a letter stays.
    """
    model = train(docs)
    if not model.families:
        return docs.filter(has_letter(F.col("text")))
    found = free_name(docs, "language")
    return (docs.withColumn(found, language_of(model, F.col("text")))
            .filter((F.col(found)["lang"] != UNKNOWN)
                    & ((F.col(found)["score"] >= LEAST_SCORE) | (F.length("text") < LEAST_JUDGED))).drop(found))
