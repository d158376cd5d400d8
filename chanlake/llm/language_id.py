"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For each bit a naive Bayes classifier over byte
trigrams tells the languages with a 1 from those with a 0. The codeword with the least
loss over all bits wins; bits that separate their languages better weigh more. When the
runner-up is about as near, the answer is marked ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.words import text_buffers

FEATURES = 1 << 13
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[ord("A"):ord("Z") + 1] += 32
_LOWER[[*range(0x09, 0x0E), *range(0x30, 0x3A)]] = 0x20  # white space and digits as a space


def trigram_batches(texts: pa.Array, max_bytes: int = 2_000_000):
    """(first document, end document, trigram features, offset of each document's first
    one). Every document has at least one, if only of the text around it."""
    data, offsets = text_buffers(texts)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = min(n, max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1))
        here = offsets[at:to + 1] - offsets[at] + np.arange(to - at + 1)
        codes = np.full(here[-1] + 2, 0x20, np.uint32)
        letters = np.ones(here[-1], bool)
        letters[here[1:] - 1] = False  # a space after each document
        codes[1:-1][letters] = _LOWER[data[offsets[at]:offsets[to]]]
        grams = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA77)) ^ (codes[2:] * np.uint32(0xC2B2AE3D))
        yield at, to, ((grams * np.uint32(0x27D4EB2F)) >> np.uint32(32 - 13)).astype(np.int64), here[:-1]
        at = to


def codewords(n: int) -> np.ndarray:
    """A row of bits for each of n languages: one column for each language against the
    rest, then the parities of its number's bits. Two rows differ in at least two columns,
    and from four languages in four."""
    numbers = np.arange(n)
    masks = np.arange(1, 1 << max(1, (n - 1).bit_length()))
    parity = np.array([[bin(i & m).count("1") % 2 for m in masks] for i in numbers]).reshape(n, len(masks))
    bits = np.hstack([np.eye(n, dtype=int), parity]) if n > 2 else parity
    return bits[:, (bits.min(0, initial=1) == 0) & (bits.max(0, initial=0) == 1)].astype(bool)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # features x bits: log odds of a 1
    trust: np.ndarray  # by bit

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the language, its probability and whether the answer is ambiguous."""
        best, score, unsure = [], [], []
        for at, to, grams, first in trigram_batches(texts):
            odds = np.add.reduceat(self.weights[grams], first, axis=0, dtype=np.float64)
            n = np.diff(np.append(first, len(grams)))[:, None]
            margin = odds / n * np.minimum(n, 60)  # trigrams of a long text aren't independent
            loss = np.stack([(np.logaddexp(0, np.where(code, -margin, margin)) * self.trust).sum(1) for code in self.codes], 1)
            chance = np.exp(loss.min(1, keepdims=True) - loss)
            chance /= chance.sum(1, keepdims=True)
            best.append(loss.argmin(1))
            score.append(chance.max(1))
            unsure.append(chance.max(1) < 0.55 if len(self.languages) > 1 else np.zeros(to - at, bool))
        return tuple(np.concatenate(x) if x else np.zeros(0) for x in (best, score, unsure))


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of labelled (text, lang) with a lang. Trigrams are counted on
    the cluster; the driver sees at most FEATURES counts for each language."""
    def count(batches):
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                total = np.zeros(FEATURES, np.int64)
                for _, _, grams, _ in trigram_batches(batch.column("text").filter(pa.array(langs == lang))):
                    total += np.bincount(grams, minlength=FEATURES)
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(seen), "feature": seen, "n": total[seen]})

    counts = (labelled.select("text", "lang").filter("lang is not null").mapInArrow(count, "lang string, feature long, n long")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    share = np.full((len(languages), FEATURES), 0.5)
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        share[i, own["feature"].to_numpy(int)] += own["n"].to_numpy(float)
    share /= share.sum(1, keepdims=True)
    codes = codewords(len(languages))
    ones, zeros = (np.stack([share[side].mean(0) for side in sides.T], 1) if sides.size else np.ones((FEATURES, 0))
                   for sides in (codes, ~codes))
    weights = np.log(ones / zeros)
    apart = ((ones - zeros) * weights).sum(0)  # divergence of the two sides
    return LanguageModel(languages, codes, weights.astype(np.float32), apart / apart.mean() if apart.size else apart)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """docs with the columns lang_pred, score (0 to 1) and ambiguous, from the whole text.
    A text that is null or has no letter, and any text if the model knows no language, is
    ``und`` with score 0. Columns of docs with these names are replaced."""
    languages = np.array([*model.languages, UNKNOWN], object)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "ambiguous")
    names, model_known = kept.columns, bool(model.languages)

    def predict(batches):
        for batch in batches:
            best, score, unsure = shared.value.predict(batch.column("text")) if model_known else (np.zeros(len(batch)),) * 3
            known = np.asarray(batch.column("_letter").to_numpy(zero_copy_only=False), bool) & model_known
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(languages[np.where(known, best, -1).astype(int)], pa.string()),
                 pa.array(np.where(known, score, 0.0)), pa.array(known & (unsure > 0))],
                [*names, "lang_pred", "score", "ambiguous"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("_letter")
    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")).schema
    return kept.select("*", letter).mapInArrow(predict, schema)
