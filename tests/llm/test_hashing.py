"""Word hashes of texts far longer than the pieces they are hashed in."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelstats.llm import hashing


@pytest.mark.parametrize("fold", [False, True])
def test_long_texts(fold):
    rng = random.Random(2)
    known = ["".join(rng.choice("abXYé") for _ in range(rng.randint(1, 9))) for _ in range(500)]
    known.append("long" * hashing.PIECE_BYTES)
    found = [[rng.choice(known[:-1]) for _ in range(n)] for n in (0, 3, 300_000, 0, 70_000, 1)]
    found[2][150_000] = known[-1]
    texts = hashing.encode([rng.choice([" ", "\n\t "]).join(words) for words in found])
    hashes, starts = hashing.word_hashes(texts, fold)
    alone = {word: hashing.word_hashes([word.encode()], fold)[0][0] for word in known}
    assert np.diff(starts).tolist() == [len(words) for words in found]
    assert (hashes == np.array([alone[word] for words in found for word in words])).all()
    spellings = {"".join(c.lower() if fold and c.isascii() else c for c in word) for word in known}
    assert len(set(alone.values())) == len(spellings)
