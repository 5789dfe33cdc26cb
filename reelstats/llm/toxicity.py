"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the model learns a short vector for each, and
adds the products of the vectors of all pairs of terms in a text. So it can
tell an insult beside the mention of a group from either of them alone.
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
SAMPLE_ROWS = 20_000

#: Terms are hashed to so many features. A term gets a weight of its own if its presence in the
#: sample texts depends on the label (chi-squared of one degree of freedom, 0.1 percent level), and
#: a vector also if it is in this share of the texts, whatever it tells by itself.
FEATURES = 1 << 20
MIN_CHI_SQUARED = 10.8
MIN_SHARE = 0.01
RANK = 4
EPOCHS = 20
BATCH = 128


def _terms(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text and feature of every word and of every word's first five bytes."""
    (words, heads), starts = hashing.word_part_hashes(texts, [0, 5], fold=True, between=hashing.NOT_ALPHANUMERIC)
    text = rows_of(starts)
    features = np.concatenate([words, hashing.mix(heads, 5)]) % np.uint64(FEATURES)
    return np.concatenate([text, text]), features.astype(np.int64)


def _chi_squared(text: np.ndarray, feature: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How strongly each feature's presence depends on the texts' labels."""
    n, marked = len(labels), labels.sum()
    here = np.bincount(feature, minlength=FEATURES)
    both = np.bincount(feature, labels[text], FEATURES)
    spread = here * (n - here) * float(marked) * float(n - marked)
    return np.divide(n * (both * n - here * marked) ** 2, spread, out=np.zeros(FEATURES), where=spread > 0)


class FactorizationMachine:
    """Logistic factorization machine over the presence of terms."""

    def __init__(self) -> None:
        self.index = np.full(FEATURES, -1, np.int32)
        self.bias, self.weights, self.vectors = 0.0, np.zeros(0), np.zeros((0, RANK))

    def _present(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text, feature = _terms(texts)
        feature = self.index[feature]
        return distinct_pairs(text[feature >= 0], feature[feature >= 0], FEATURES)

    def _margins(self, text: np.ndarray, feature: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        own = self.vectors[feature]
        sums = np.stack([np.bincount(text, own[:, k], n) for k in range(RANK)], axis=1)
        pairs = ((sums**2).sum(1) - np.bincount(text, (own**2).sum(1), n)) / 2
        return self.bias + np.bincount(text, self.weights[feature], n) + pairs, sums

    def fit(self, texts: Sequence[str | None], labels: np.ndarray) -> FactorizationMachine:
        """Logistic loss, adaptive gradient steps and a small quadratic penalty."""
        if len(texts) == 0:
            return self
        text, feature = presence(_terms, hashing.encode(texts), FEATURES)
        telling = _chi_squared(text, feature, labels) >= MIN_CHI_SQUARED
        kept = np.flatnonzero(telling | (np.bincount(feature, minlength=FEATURES) >= max(2, MIN_SHARE * len(labels))))
        telling = telling[kept]
        self.index[kept] = np.arange(len(kept))
        feature = self.index[feature]
        text, feature = text[feature >= 0], feature[feature >= 0]
        rng, y = np.random.default_rng(1), labels.astype(float)
        share = (y.sum() + 1) / (len(y) + 2)
        self.bias = float(np.log(share / (1 - share)))
        self.weights, self.vectors = np.zeros(len(kept)), rng.normal(0, 0.01, (len(kept), RANK))
        seen_w, seen_v = np.full(len(kept), 1e-2), np.full((len(kept), RANK), 1.0)
        edges = np.searchsorted(text, np.arange(len(texts) + 1))
        for _ in range(EPOCHS):
            for first in rng.permutation(np.arange(0, len(texts), BATCH)):
                last = min(first + BATCH, len(texts))
                t, f = text[edges[first] : edges[last]] - first, feature[edges[first] : edges[last]]
                margin, sums = self._margins(t, f, last - first)
                error = (sigmoid(margin) - y[first:last]) / np.sqrt(last - first)
                used, at = np.unique(f, return_inverse=True)
                step_w = np.bincount(at, error[t], len(used)) + 1e-3 * self.weights[used]
                pull = error[t][:, None] * (sums[t] - self.vectors[f])
                step_v = np.stack([np.bincount(at, pull[:, k], len(used)) for k in range(RANK)], axis=1) + 1e-2 * self.vectors[used]
                seen_w[used] += step_w**2
                seen_v[used] += step_v**2
                self.weights[used] -= telling[used] * 0.2 * step_w / np.sqrt(seen_w[used])
                self.vectors[used] -= 0.02 * step_v / np.sqrt(seen_v[used])
                self.bias -= 0.01 * float(error.sum())
        return self

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        out, encoded = np.zeros(len(texts)), hashing.encode(texts)
        for first, last in hashing.text_groups(encoded):
            out[first:last] = sigmoid(self._margins(*self._present(encoded[first:last]), last - first)[0])
        return out


def toxicity_score(text: Column, model: FactorizationMachine) -> Column:
    """Score from 0 to 1 of a text column; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)


def fit_toxicity(documents: DataFrame, labels: DataFrame, learnable: Column, rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``rows`` documents that ``labels`` (doc_id, toxic) marks and ``learnable`` admits.

    Without any such row every text scores 0.5.
    """
    return fit_in_one_task(labelled_sample(documents, labels, "toxic", learnable, rows), lambda t, y: FactorizationMachine().fit(t, y))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 5) == 0, F.lit(True))
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels"), ~held_out)
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
