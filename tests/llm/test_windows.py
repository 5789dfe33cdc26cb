"""Documents are dealt evenly to buckets, and their marks to the same ones."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.llm.windows import bucket_of, by_bucket, unpacked


@pytest.mark.parametrize("step", [1, 7, 1024, 1000, 2**20, 10**10])
def test_ids_with_a_common_divisor_spread(spark, step):
    ids = np.arange(-500, 3500, dtype=np.int64) * step
    rows = spark.createDataFrame([(int(i), "x") for i in ids], "doc_id long, text string")
    dealt = {r.doc_id: r.bucket for r in rows.select("doc_id", bucket_of(F.col("doc_id"), F.col("text"), 64).alias("bucket")).collect()}
    sizes = np.bincount(list(dealt.values()), minlength=64)
    assert len(sizes) == 64 and sizes.max() < 3 * len(ids) / 64
    none = np.zeros(len(ids), np.uint8), np.zeros(len(ids), np.uint32), np.zeros(len(ids), np.uint32)
    marks = by_bucket((ids, *none), 64)
    for _, row in marks.iterrows():
        assert all(dealt[i] == row["bucket"] for i in unpacked(marks[marks["bucket"] == row["bucket"]])[0].tolist())
