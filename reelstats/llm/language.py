"""Language identification with a string kernel.

Two texts are alike by the byte n-grams of one to three bytes that occur in
both (a blended-spectrum presence kernel, normalised). The kernel is taken
against a few landmark texts only (Nyström), and one ridge regression for
each language on these values decides. Scoring is one matrix product for a
batch of texts.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.models import fit_in_one_task, fold_of, labelled_sample
from reelstats.llm.tables import read_table

#: Documents that the model is fitted on, and landmarks among them, at most.
SAMPLE_ROWS = 4_000
LANDMARKS = 256

LONGEST_GRAM = 3
FEATURES = 1 << 14
PENALTY = 1e-3
BATCH = 128

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")


def _presence(texts: Sequence[str | None]) -> np.ndarray:
    """A row for each text with 1 over the root of their number where an n-gram occurs."""
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts, strict=True):
        data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        code = data
        for size in range(1, LONGEST_GRAM + 1):
            row[(code * np.uint32(2654435761) + np.uint32(size * 40503)) >> np.uint32(18)] = 1
            code = code[:-1] * np.uint32(257) + data[size:] if len(data) > size else data[:0]
        row /= np.sqrt(max(row.sum(), 1))
    return out


class LanguageModel:
    """Kernel ridge regression, one versus the rest, over landmark texts."""

    def __init__(self) -> None:
        self.languages: list[str] = []
        self.projection = np.zeros((FEATURES, 0), np.float32)

    def fit(self, texts: Sequence[str | None], languages: np.ndarray) -> LanguageModel:
        usable = [i for i, t in enumerate(texts) if t and _LETTER.search(t)]
        if not usable:
            return self
        texts, languages = [texts[i] for i in usable], languages[usable]
        self.languages = sorted(set(languages.tolist()))
        # Landmarks take turns among the languages, so that a rare one has some too.
        turn = pd.Series(languages).groupby(languages).cumcount().to_numpy()
        landmarks = _presence([texts[i] for i in np.argsort(turn, kind="stable")[:LANDMARKS]])
        kernel = np.concatenate([_presence(texts[i : i + BATCH]) @ landmarks.T for i in range(0, len(texts), BATCH)]).astype(float)
        among = (landmarks @ landmarks.T).astype(float)
        target = np.where(languages[:, None] == np.array(self.languages), 1.0, -1.0)
        ridge = kernel.T @ kernel + PENALTY * len(texts) * among + 1e-6 * len(texts) * np.eye(len(landmarks))
        self.projection = (landmarks.T @ np.linalg.solve(ridge, kernel.T @ target)).astype(np.float32)
        return self

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and score from 0 to 1 of each text; ``und`` and 0 for one without letters."""
        names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        for first in range(0, len(texts), BATCH):
            batch = texts[first : first + BATCH]
            values = _presence(batch) @ self.projection
            best = values.argmax(1)
            for i, text in enumerate(batch):
                if text and _LETTER.search(text):
                    names[first + i] = self.languages[best[i]]
                    scores[first + i] = min(max((float(values[i, best[i]]) + 1) / 2, 0.0), 1.0)
        return names, scores


def detect_language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return detect(text)


def fit_language(documents: DataFrame, learnable: Column, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` documents with a lang that ``learnable`` admits.

    Without any such row every text is undetermined.
    """
    labels = documents.select("doc_id", "lang")
    return fit_in_one_task(labelled_sample(documents, labels, "lang", learnable, rows), lambda t, y: LanguageModel().fit(t, y))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out for measuring."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold_of(F.col("doc_id"), 4) == 2, F.lit(True))
    model = fit_language(documents, ~held_out)
    return documents.select("doc_id", held_out.alias("held_out"), detect_language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
