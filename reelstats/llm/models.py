"""Fitting small text models on a bounded sample and scoring every text.

A model is fitted in one task from at most ``rows`` labelled texts, the ones
whose ids hash lowest, and comes back as one small pickled value that the
scoring tasks receive. Everything that is scored stays distributed.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm import hashing
from reelstats.llm.tables import texts_of


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold from 0 to ``folds`` - 1 of a document; null without an id."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learnable: Column, rows: int) -> DataFrame:
    """Columns text and label of at most ``rows`` labelled documents.

    Labels of an id that contradict each other are left out; ``learnable``
    says of which ids (column doc_id) labels may be read.
    """
    agreed = (
        labels.where(learnable & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("other"))
        .where("label = other")
    )
    chosen = agreed.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return texts_of(documents).join(F.broadcast(chosen), "doc_id").select("text", "label")


def fit_in_one_task(sample: DataFrame, fit: Callable[[Sequence[str | None], np.ndarray], object]) -> object:
    """``fit(texts, labels)`` over all rows of a bounded ``sample``, in an order that is always the same."""

    def run(batches):
        texts, labels = [], []
        for batch in batches:
            texts += batch["text"].tolist()
            labels += batch["label"].tolist()
        order = sorted(range(len(texts)), key=lambda i: (str(labels[i]), texts[i] or ""))
        order = np.random.default_rng(0).permutation(np.array(order, dtype=np.int64))
        model = fit([texts[i] for i in order], np.array([labels[i] for i in order]))
        import pandas as pd

        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    fitted = sample.repartition(1).mapInPandas(run, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit([], np.array([]))


def rows_of(starts: np.ndarray) -> np.ndarray:
    """For each item of a batch the index of its text, from word_hashes' second result."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def distinct_pairs(text: np.ndarray, feature: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of text and feature below ``width`` once, by text."""
    keys = np.unique(text * width + feature)
    return keys // width, keys % width


def presence(extract: Callable, texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """distinct_pairs of what ``extract`` finds in ``texts``, made in small groups of texts."""
    parts = [(np.zeros(0, np.int32), np.zeros(0, np.int32))]
    for first, last in hashing.text_groups(texts):
        text, feature = distinct_pairs(*extract(texts[first:last]), width)
        parts.append(((text + first).astype(np.int32), feature.astype(np.int32)))
    text, feature = zip(*parts, strict=True)
    return np.concatenate(text), np.concatenate(feature)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
