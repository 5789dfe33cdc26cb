"""Quality scores from a support vector machine on naive Bayes features.

The presence of each n-gram counts with the log ratio of its frequencies in
good and bad texts; on these a linear hinge-loss model is fitted by dual
coordinate descent. N-grams are taken over words, over word endings and over
whether a word repeats the one before, so that junk shows by its form too.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import hashing
from reelstats.llm.models import distinct_pairs, fit_in_one_task, fold_of, labelled_sample, presence, rows_of, sigmoid
from reelstats.llm.tables import read_table

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 8_000

#: N-grams are hashed to so many features; those in fewer sample texts than MIN_TEXTS are ignored.
FEATURES = 1 << 20
MIN_TEXTS = 5

#: Weight of the hinge loss against the penalty, and passes over the sample.
COST = 1.0
EPOCHS = 15

#: Documents that score less are rejected.
THRESHOLD = 0.7


def _grams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every n-gram: single words, one to three endings, two to four repeats."""
    (words, endings), starts = hashing.word_part_hashes(texts, [0, -2])
    text, found = rows_of(starts), [words, hashing.mix(endings, 1)]
    texts_of = [text, text]
    repeats = np.concatenate([np.zeros(1, np.uint64), (words[1:] == words[:-1]).astype(np.uint64)])[: len(words)]
    for items, size, seed in ((endings, 2, 2), (endings, 3, 3), (repeats, 2, 4), (repeats, 4, 5)):
        grams = hashing.gram_hashes(items, size, seed)
        inside = text[: len(grams)] == text[size - 1 :] if len(grams) else np.zeros(0, bool)
        found.append(grams[inside])
        texts_of.append(text[: len(grams)][inside])
    return np.concatenate(texts_of), (np.concatenate(found) % np.uint64(FEATURES)).astype(np.int64)


class QualityModel:
    """Linear classifier over naive Bayes scaled n-gram indicators, with calibrated scores."""

    def __init__(self) -> None:
        self.ratio, self.weights = np.zeros(FEATURES, np.float32), np.zeros(FEATURES, np.float32)
        self.bias, self.slope, self.shift = 0.0, 1.0, 0.0

    def _margins(self, text: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        length = np.sqrt(np.bincount(text, self.ratio[feature].astype(float) ** 2, n)) + 1e-9
        return np.bincount(text, self.weights[feature].astype(float), n) / length + self.bias

    def fit(self, texts: Sequence[str | None], labels: np.ndarray) -> QualityModel:
        if len(set(labels.tolist())) < 2:
            self.shift = float(len(labels) > 0 and labels[0] > 0) * 60 - 30 if len(labels) else 0.0
            return self
        text, feature = presence(_grams, hashing.encode(texts), FEATURES)
        good = np.bincount(feature, labels[text] > 0, FEATURES)
        bad = np.bincount(feature, minlength=FEATURES) - good
        ratio = np.log((good + 1) / (good + 1).sum()) - np.log((bad + 1) / (bad + 1).sum())
        self.ratio = np.where(good + bad >= MIN_TEXTS, ratio, 0).astype(np.float32)
        used = self.ratio[feature] != 0
        text, feature = text[used], feature[used]
        y, edges = np.where(labels > 0, 1.0, -1.0), np.searchsorted(text, np.arange(len(texts) + 1))
        value = self.ratio[feature].astype(float)
        value /= np.sqrt(np.bincount(text, value**2, len(texts)) + 1e-18)[text]
        w, alpha, rng = np.zeros(FEATURES), np.zeros(len(texts)), np.random.default_rng(2)
        # Both labels weigh the same together; each text's vector has length 1, and the bias adds another 1.
        most = COST * np.where(y > 0, len(y) / (2 * (y > 0).sum()), len(y) / (2 * (y < 0).sum()))
        for _ in range(EPOCHS):
            for i in rng.permutation(len(texts)):
                f, v = feature[edges[i] : edges[i + 1]], value[edges[i] : edges[i + 1]]
                gradient = y[i] * (w[f] @ v + self.bias) - 1
                new = min(max(alpha[i] - gradient / 2, 0.0), most[i])
                change = (new - alpha[i]) * y[i]
                if change:
                    w[f] += change * v
                    self.bias += change
                    alpha[i] = new
        self.weights = (w * self.ratio).astype(np.float32)
        self._calibrate(self._margins(text, feature, len(texts)), labels > 0)
        return self

    def _calibrate(self, margin: np.ndarray, good: np.ndarray) -> None:
        """Logistic curve over the margins, by Newton steps with a small penalty."""
        x, theta = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
        target = np.where(good, 1 - 1 / (good.sum() + 2), 1 / ((~good).sum() + 2))
        for _ in range(50):
            p = sigmoid(x @ theta)
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            theta -= np.clip(np.linalg.solve(hessian, x.T @ (p - target) + 1e-3 * theta), -2, 2)
        self.slope, self.shift = max(float(theta[0]), 1e-3), float(theta[1])

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        out, encoded = np.zeros(len(texts)), hashing.encode(texts)
        for first, last in hashing.text_groups(encoded):
            text, feature = _grams(encoded[first:last])
            used = self.ratio[feature] != 0
            margin = self._margins(*distinct_pairs(text[used], feature[used], FEATURES), last - first)
            out[first:last] = sigmoid(self.slope * margin + self.shift)
        return out


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 of a text column; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)


def fit_quality(documents: DataFrame, labels: DataFrame, learnable: Column, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` documents that ``labels`` (doc_id, quality) marks and ``learnable`` admits.

    Without any such row every text scores 0.5; with one kind of label alone
    every text gets that label.
    """
    return fit_in_one_task(labelled_sample(documents, labels, "quality", learnable, rows), lambda t, y: QualityModel().fit(t, y))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept back for measuring; so are rows without an id."""
    return F.coalesce(fold_of(doc_id, 4) == 2, F.lit(True))


def drop_poor_documents(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without the rows whose text scores below ``threshold``."""
    model = fit_quality(documents, labels, ~held_out(F.col("doc_id")))
    return documents.where(quality_score(documents["text"], model) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out for measuring."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(documents, read_table(spark, data_dir, "labels"), ~held_out(F.col("doc_id")))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
