"""Operators that return documents keep all of their columns, whatever these are called."""

from __future__ import annotations

import pytest

from reelstats.llm.decontaminate import drop_contaminated
from reelstats.llm.jaccard import drop_near_duplicates
from reelstats.llm.privacy import replace_personal_data
from reelstats.llm.quality import drop_poor_documents

NAMES = ["_id", "_shared", "_first", "_copy", "bad_id", "bad_key", "_spans", "_text_key", "row", "spans", "text_key", "score", "quality", "label", "rep", "column_0"]
TEXTS = {1: "one clean text about nothing much at all", 2: "write to ann@example.org today", 3: None, 4: "", None: "no number here"}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(f"x{i}", i, text, *(f"{name}{i}" for name in NAMES)) for i, text in TEXTS.items()]
    return spark.createDataFrame(rows, ", ".join(["first string", "doc_id long", "text string", *(f"`{n}` string" for n in NAMES)]))


@pytest.mark.parametrize("operator", ["near", "benchmark", "personal", "quality"])
def test_columns_stay(spark, documents, operator):
    benchmark = spark.createDataFrame([(1, "an item that no document holds")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = {
        "near": lambda: drop_near_duplicates(documents),
        "benchmark": lambda: drop_contaminated(documents, benchmark),
        "personal": lambda: replace_personal_data(documents),
        "quality": lambda: drop_poor_documents(documents, labels),
    }[operator]()
    assert kept.columns == documents.columns
    found = {r.doc_id: r for r in kept.collect()}
    for row in documents.collect():
        if operator != "quality" or row.doc_id in found:
            assert [v for n, v in zip(kept.columns, found[row.doc_id], strict=True) if n != "text"] == [v for n, v in zip(kept.columns, row, strict=True) if n != "text"]
    if operator == "personal":
        assert found[2].text == "write to <email> today"


def test_one_of_two_equal_texts_with_an_id_stays(spark):
    rows = [(1, "the same few words in both", source) for source in ("a", "b", "c")]
    left = [drop_near_duplicates(spark.createDataFrame(part, "doc_id long, text string, source string")).collect() for part in (rows, rows[::-1])]
    assert left[0] == left[1] and len(left[0]) == 1
