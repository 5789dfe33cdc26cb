"""The sketch never misses a repeated hash, wherever its copies lie, and passes few single ones."""

from __future__ import annotations

import numpy as np

from reelstats.llm.hashing import mix
from reelstats.llm.sketch import sketch_repeats


def test_repeated_hashes_pass(spark):
    # Numbers below 50 come 400 times, those below 1000 five times, others once.
    numbers = [*range(50)] * 400 + [*range(50, 1000)] * 5 + [*range(1000, 40_000)]
    rows = spark.createDataFrame([(n,) for n in numbers], "n long").repartition(7)

    def hashes_of(batch):
        yield mix(batch["n"].to_numpy(np.uint64))

    sketch = sketch_repeats(rows, hashes_of, len(numbers), (2, 300))
    hashes = mix(np.arange(40_000, dtype=np.uint64))
    twice, often = sketch.may_repeat(hashes), sketch.may_repeat(hashes, 300)
    assert twice[:1000].all() and twice[1000:].mean() < 0.1
    assert often[:50].all() and not often[50:].any()
