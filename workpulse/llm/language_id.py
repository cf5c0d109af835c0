"""Language identification in two steps: the language family, then the language within it.

Texts are bags of hashed three-character sequences.  One linear support vector
machine is trained for every pair of families and for every pair of languages of
one family; the class that wins most of its pairs is predicted.  Closely related
languages are thus only told apart by machines trained on just these two.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Language families by ISO 639-1 code.  Languages not listed form one more family, so the number of families is bounded.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "co", "es", "fr", "gl", "it", "la", "oc", "pt", "rm", "ro", "sc", "wa"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "celtic": ("br", "cy", "ga", "gd", "gv", "kw"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu", "se"),
    "turkic": ("az", "ba", "cv", "kk", "ky", "tk", "tr", "tt", "ug", "uz"),
    "iranian": ("fa", "ku", "os", "ps", "tg"),
    "indic": ("as", "bn", "gu", "hi", "mr", "ne", "or", "pa", "sa", "sd", "si", "ur"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "semitic": ("am", "ar", "he", "mt", "ti"),
    "bantu": ("lg", "ln", "nd", "nr", "ny", "rn", "rw", "sn", "ss", "st", "sw", "tn", "ts", "ve", "xh", "zu"),
    "sino-tibetan": ("bo", "dz", "my", "zh"),
    "austronesian": ("id", "jv", "mg", "mi", "ms", "sm", "su", "tl", "to"),
}
OTHER = "other"
#: What two tosses of a coin would score: families and languages that the text does not tell apart.
CHANCE = 0.25
UNKNOWN = "und"
FEATURE_BITS = 15
PREDICTION = "lang string, score double"


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def features(text: str) -> np.ndarray:
    """Feature number of each three-character sequence of the text between two spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B) + codes[2:] * np.uint32(0xC2B2AE35)
    return mixed >> np.uint32(32 - FEATURE_BITS)


def support_vector_machine(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float = 1.0,
                           epochs: int = 12) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by dual coordinate descent over sparse rows."""
    weights, alpha = np.zeros(1 << FEATURE_BITS), np.zeros(len(rows))
    norms = np.array([v @ v for _, v in rows]) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            at, values = rows[i]
            slope = signs[i] * (weights[at] @ values) - 1 + alpha[i] * 0.5 / cost
            new = max(alpha[i] - slope / norms[i], 0.0)
            weights[at] += (new - alpha[i]) * signs[i] * values
            alpha[i] = new
    return weights


@dataclass
class LanguageModel:
    """Weights of all pairs, one column each, and the pairs of the two steps as (column, first, second)."""

    weights: np.ndarray
    family_pairs: list[tuple[int, str, str]]
    language_pairs: dict[str, list[tuple[int, str, str]]]
    languages: dict[str, list[str]]

    def winner(self, names: list[str], pairs: list[tuple[int, str, str]], margins: np.ndarray) -> tuple[str, float]:
        """The name that wins most pairs (ties: by the sum of its margins), and how sure its weakest win is."""
        won = {name: [] for name in names}
        for column, first, second in pairs:
            won[first].append(margins[column])
            won[second].append(-margins[column])
        best = max(names, key=lambda name: (sum(m > 0 for m in won[name]), sum(won[name])))
        return best, 1 / (1 + np.exp(-4 * min(won[best], default=25.0)))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not has_letter(text):
            return UNKNOWN, 0.0
        found = features(text)
        margins = np.bincount(found, minlength=len(self.weights)) @ self.weights / np.sqrt(len(found)) \
            if len(found) > len(self.weights) else self.weights[found].sum(0) / np.sqrt(len(found))
        margins = margins / np.sqrt(len(found))
        family, sure = self.winner(list(self.languages), self.family_pairs, margins)
        language, also = self.winner(self.languages[family], self.language_pairs[family], margins)
        return language, float(sure * also)


def train(samples: list[tuple[str, str]]) -> LanguageModel:
    """Train from (language, text) samples; texts without letters are left out."""
    family_of = {code: family for family, codes in FAMILIES.items() for code in codes}
    rows, labels = [], []
    for language, text in samples:
        if has_letter(text):
            at, counts = np.unique(features(text), return_counts=True)
            rows.append((at, counts * (SCALE / counts.sum())))
            labels.append(language)
    codes = np.array(labels, object)
    families = np.array([family_of.get(c, OTHER) for c in labels], object)
    columns: list[np.ndarray] = []

    def pairs(names: np.ndarray, within: np.ndarray) -> list[tuple[int, str, str]]:
        found = []
        for first, second in combinations(sorted(set(names[within])), 2):
            chosen = np.flatnonzero(within & ((names == first) | (names == second)))
            columns.append(SCALE * support_vector_machine([rows[i] for i in chosen], np.where(names[chosen] == first, 1.0, -1.0)))
            found.append((len(columns) - 1, first, second))
        return found

    family_pairs = pairs(families, np.ones(len(rows), bool))
    language_pairs = {f: pairs(codes, families == f) for f in sorted(set(families))}
    languages = {f: sorted(set(codes[families == f])) for f in sorted(set(families))}
    weights = np.stack(columns, 1) if columns else np.zeros((1 << FEATURE_BITS, 0))
    return LanguageModel(weights.astype(np.float32), family_pairs, language_pairs, languages)


#: Rows of training data sum to this, which gives machines of cost 1 enough room.
SCALE = 10.0


def training_samples(labelled: DataFrame, per_language: int = 400, pieces: int = 4, piece_chars: int = 160) -> list[tuple[str, str]]:
    """A bounded sample of (lang, text) pieces: about ``per_language`` documents, evenly spaced pieces of each.

    Documents are drawn by a hash of their text, so the same table always gives
    the same sample.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    drawn = F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1_000_000)) / 1_000_000
    size = F.char_length("text")
    starts = F.array(*[F.floor(size * i / pieces).cast("int") + 1 for i in range(pieces)])
    cut = F.array_distinct(F.transform(starts, lambda s: F.substring(F.col("text"), s, F.lit(piece_chars))))
    chosen = usable.where(drawn < F.element_at(share, F.col("lang"))).select("lang", F.explode(cut).alias("text")).distinct()
    return sorted((r.lang, r.text) for r in chosen.collect())


def predictor(labelled: DataFrame, per_language: int = 400) -> Column:
    """A column (lang, score) predicted from ``text``, learned from the text and lang of ``labelled``.

    Null texts and texts without a letter get ``und`` with score 0, and so does
    everything when ``labelled`` is empty.
    """
    return predicted_by(labelled.sparkSession, train(training_samples(labelled, per_language)))


def predicted_by(spark: SparkSession, trained: LanguageModel) -> Column:
    model = spark.sparkContext.broadcast(trained)

    @F.pandas_udf(PREDICTION)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        empty = (UNKNOWN, 0.0)
        rows = [model.value.predict(t) if model.value.languages else empty for t in texts]
        return pd.DataFrame(rows, columns=["lang", "score"])

    return predicted("text")


def keep_identified(docs: DataFrame, per_language: int = 400, languages: Collection[str] | None = None,
                    least_score: float = CHANCE) -> DataFrame:
    """The rows of ``docs`` whose language can be told and, if given, is one of ``languages``; columns stay as they are.

    Rejected are texts that are null or have no letter, and predictions that
    score below ``least_score``, whatever the label of the row says.  If no row has
    a label to learn from, all texts with a letter are kept.
    """
    samples = training_samples(docs, per_language)
    if not samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_by(docs.sparkSession, train(samples))
    wanted = (found["lang"] != UNKNOWN) & (found["score"] >= least_score)
    return docs.where(wanted if languages is None else wanted & found["lang"].isin(*languages))
