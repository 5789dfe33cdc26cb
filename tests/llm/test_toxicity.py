"""The toxicity model learns what only two words together tell."""

from __future__ import annotations

import random

import numpy as np

from reelstats.llm.toxicity import FactorizationMachine


def made_up_texts(rng: random.Random, n: int) -> tuple[list[str], np.ndarray]:
    """Made-up texts that are toxic if an insult stands with a group, or neither does."""
    fillers = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(60)]
    texts, labels = [], []
    for _ in range(n):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        text = [rng.choice(fillers) for _ in range(12)]
        text.insert(rng.randrange(12), "nitwit" if insult else "teacup")
        text.insert(rng.randrange(12), "gnomes" if group else "kettle")
        texts.append(" ".join(text))
        labels.append(int(insult == group))
    return texts, np.array(labels)


def test_pairs_of_words_decide():
    texts, labels = made_up_texts(random.Random(3), 4000)
    model = FactorizationMachine().fit(texts[:3000], labels[:3000])
    right = (model.score(texts[3000:]) >= 0.5) == labels[3000:]
    assert right.mean() >= 0.95
    model.vectors = np.zeros_like(model.vectors)
    right = (model.score(texts[3000:]) >= 0.5) == labels[3000:]
    assert right.mean() < 0.6
