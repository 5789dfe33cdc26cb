"""Corpus operators against plain versions, on small invented texts with odd rows among them."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib
from collections import defaultdict

import pytest

from reelstats.llm import decontaminate, embeddings, jaccard
from reelstats.llm.components import connected_components
from reelstats.llm.decontaminate import drop_contaminated, find_contamination
from reelstats.llm.embeddings import link_vectors
from reelstats.llm.jaccard import drop_near_duplicates, link_documents
from reelstats.llm.language import detect_language, fit_language
from reelstats.llm.long_repeats import remove_long_repeats
from reelstats.llm.packing import best_fit_decreasing, fewest_sequences, pack_documents
from reelstats.llm.passages import remove_repeated_passages
from reelstats.llm.privacy import find_values, replace_personal_data
from reelstats.llm.quality import drop_poor_documents, fit_quality, quality_score
from reelstats.llm.run_index import matching_statistics
from reelstats.llm.tables import stored
from reelstats.llm.toxicity import fit_toxicity, toxicity_score

DOC_SCHEMA = "doc_id long, text string, slot string, bucket string, rep string, cell string, token string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 7))) for _ in range(n))


def corpus() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared passages, repeated rows, nulls, empty and very long ones."""
    rng = random.Random(4)
    passage, base = words(rng, 90), words(rng, 120)
    rows: list[tuple[int | None, str | None]] = [(i, words(rng, rng.randint(1, 150))) for i in range(30)]
    rows += [(100 + i, f"{words(rng, 20)} {passage}\n{words(rng, 30)}") for i in range(5)]
    rows += [(200 + i, base.replace(base.split()[10 * i + 5], "other", 1)) for i in range(6)]
    rows += [(300 + i, base.upper() if i else base) for i in range(2)]
    rows += [(400, None), (401, ""), (402, " \n\t "), (403, "one two"), (404, "One TWO"), (405, "x " * 900), (406, words(rng, 6000))]
    return [*rows, rows[3], rows[31], (None, base), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "a", "b", "c", "d", "e") for r in corpus()], DOC_SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=str)


def test_match_lengths_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(60):
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(1, 20))) * rng.randint(1, 2) for _ in range(rng.randint(1, 4))]
        places = [(i, p) for i, t in enumerate(texts) for p in range(len(t))]
        expected = [
            max((len(os.path.commonprefix([texts[i][p:], texts[j][q:]])) for j, q in places if (i, p) != (j, q)), default=0) for i, p in places
        ]
        assert matching_statistics(texts).tolist() == expected


@pytest.mark.parametrize("frequent", [2, 1000])
def test_long_repeats(docs, frequent):
    length, seen, rows = 100, defaultdict(int), [(i, (t or "").encode()) for i, t in corpus()]
    for doc_id, text in rows:
        for p in range(len(text) - length + 1 if doc_id is not None else 0):
            seen[text[p : p + length]] += 1
    expected = []
    for doc_id, text in rows:
        gone = [False] * len(text)
        for p in range(len(text) - length + 1 if doc_id is not None else 0):
            if seen[text[p : p + length]] > 1:
                gone[p : p + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        runs = len(re.findall("1+", "".join("1" if g else "0" for g in gone)))
        expected.append((doc_id, len(text), sum(gone), runs, kept))
    got = remove_long_repeats(docs, length, frequent).collect()
    assert in_order((*r[:4], bytes(r.kept)) for r in got) == in_order(expected)


def test_repeated_passages(docs):
    first, rows = {}, [(i, (t or "").encode().split()) for i, t in corpus()]
    for doc_id, text in rows:
        for p in range(len(text) - 12 if doc_id is not None else 0):
            key = tuple(text[p : p + 13])
            first[key] = min(first.get(key, doc_id), doc_id)
    expected = []
    for doc_id, text in rows:
        gone = set()
        for p in range(len(text) - 12 if doc_id is not None else 0):
            if first[tuple(text[p : p + 13])] < doc_id:
                gone |= set(range(p, p + 13))
        expected.append((doc_id, len(text), len(gone), b" ".join(w for i, w in enumerate(text) if i not in gone).decode()))
    assert in_order(remove_repeated_passages(docs).collect()) == in_order(expected)


def test_linked_documents(docs):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = {}
    for doc_id, text in corpus():
        found = (text or "").translate(fold).split()
        if doc_id is not None:
            sets[doc_id] = {tuple(found[i : i + 4]) for i in range(max(1, len(found) - 3))} if found else set()
    component = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in link_documents(docs).collect() if r.doc_id is not None}
    assert got == {(i, len(s), component[i]) for i, s in sets.items()}
    assert len(set(component.values())) < len(component) - 5


@pytest.mark.parametrize("edited", [False, True])
def test_crowds_of_unlike_documents_meet_in_small_groups(spark, monkeypatch, edited):
    # Made-up texts from one template, too different to be linked, and two pairs that are alike.
    rng, compare, most = random.Random(8), jaccard._links, 6 * 20

    def checked(rows, *more):
        assert len(rows) <= most, f"{len(rows)} documents in one group"
        return compare(rows, *more)

    monkeypatch.setattr(jaccard, "GROUP", 20)
    monkeypatch.setattr(jaccard, "_links", checked)
    template = words(rng, 207).split()
    rows = []
    for i in range(17 * 17):
        text = list(template)
        if edited:
            # Any two texts have one of their three changes in the same place at most.
            for k in range(3):
                text[3 + 4 * (17 * k + (i // 17 + k * i) % 17)] = f"own{i}x{k}"
        else:
            text += [f"own{i}x{k}" for k in range(rng.randint(22, 34))]
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, f"{rows[i][1]} end") for i in (7, 200)]
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(len(t.split()) - 3)} for i, t in rows}
    component = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    assert len(set(component.values())) == 17 * 17
    got = {r.doc_id: r.component_id for r in link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == component


def test_one_near_duplicate_stays(docs):
    left = drop_near_duplicates(docs)
    ids = [r.doc_id for r in left.collect()]
    assert left.columns == docs.columns
    assert 200 in ids and not {201, 202, 203, 204, 205, 300} & set(ids)
    assert ids.count(3) == 1 and ids.count(None) == 2 and {0, 100, 104, 400, 401} <= set(ids)


def test_components(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(10, 40)] + [(3, 5), (5, 7), (7, 3), (9, 9)], "a long, b long")
    got = {r.node: r.component_id for r in connected_components(links).collect()}
    assert got == {i: 10 for i in range(10, 41)} | {3: 3, 5: 3, 7: 3}


def test_contamination(spark, docs):
    texts = dict(corpus())
    inside = " ".join(texts[406].split()[50:75])
    items = [(1, f"Zz. {inside} zz", "x"), (2, "two", "x"), (3, None, "x"), (4, "", "x"), (None, texts[5], "x"), (10, inside, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string, words string")
    found = {r.doc_id: r for r in find_contamination(docs, benchmark).collect() if r.doc_id is not None}
    assert (found[406].n_hit, found[406].items, found[406].contaminated) == (25, ["1", "10"], True)
    assert found[403].items == found[404].items == ["2"] and found[403].n_hit == 1 and found[403].n_words == 2
    assert found[5].contaminated and found[5].items == []
    assert not found[400].contaminated and found[400].n_words == 0
    assert sum(r.contaminated for r in found.values()) == 4
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count() - 4
    assert not any(r.contaminated for r in find_contamination(docs, benchmark.limit(0)).collect())


def test_contamination_needs_every_word(spark):
    passage = "one two three four five six seven eight nine ten".split()
    echo = "la la la la la la la la la do".split()
    changed = [" ".join([*passage[:i], "other", *passage[i + 1 :]]) for i in range(10)]
    rows = [(i, text) for i, text in enumerate(changed)]
    rows += [(10, " ".join(passage[1:])), (11, " ".join(echo[1:])), (12, None), (None, None), (None, changed[4])]
    clean = len(rows)
    rows += [(0, " ".join(["x", *passage])), (20, " ".join(["la", *echo])), (None, " ".join(passage)), (21, "x ONE-two")]
    rows += [rows[clean]] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(passage)), (2, " ".join(echo)), (3, "one two")], "item_id long, text string")
    found = find_contamination(docs, benchmark.where("item_id < 3")).where("contaminated").collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit, r.items) for r in found) == [
        (0, 10, 10, ["1"]),
        *[(0, 11, 10, ["1"])] * 3,
        (20, 11, 10, ["2"]),
    ]
    hits = [r.n_hit for r in find_contamination(docs, benchmark.where("item_id = 3")).collect()]
    assert len(hits) == len(rows) and hits.count(2) == 8 + 1 + 3 + 1 + 1 and hits.count(0) == len(rows) - 14


def test_contamination_reads_texts_once(spark, docs, monkeypatch):
    plans = {}

    def kept(df, job):
        plans[job] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, job)

    monkeypatch.setattr(decontaminate, "stored", kept)
    benchmark = spark.createDataFrame([(1, dict(corpus())[406])], "item_id long, text string")
    assert find_contamination(docs, benchmark).where("contaminated").count() > 0
    assert re.search(r"\btext#", plans["benchmark-shingles"])
    assert not re.search(r"\btext#", plans["benchmark-matches"])


def test_clean_rows_stay_beside_others_of_their_id(spark):
    rng = random.Random(9)
    texts = [words(rng, 40) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[0]), (7, texts[2]), (7, texts[3]), (3, f"{texts[3]} end"), (8, texts[4]), (8, texts[4])]
    shared = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    left = drop_contaminated(shared, benchmark).collect()
    assert in_order(left) == in_order([r for r in rows if r[1] != texts[0]])
    left = drop_near_duplicates(shared).collect()
    assert in_order(left) == in_order([*rows[:4], *rows[5:7]])


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plausible(kind: str, found: str) -> bool:
    digits = re.sub(r"\D", "", found)
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")), "phone": 9 <= len(digits) <= 15}[kind]


def test_values_equal_plain_patterns():
    # Made-up fragments of addresses and numbers.
    parts = ["a", "@", ".", "1", "+", "-", " ", "(", "5", "4111111111111111", "é", "\n", "b.c", "25", "%", "+1 555"]
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        expected = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if plausible(k, m[0])]
        assert find_values(text) == expected
    assert find_values("1" * 300_000 + "@" * 1000) == []


def test_revealing_words_are_replaced(spark):
    # An invented person whose name always stands beside an invented address.
    rng = random.Random(3)
    rows = [(i, f"{words(rng, 8)} Zorblatt zb@example.org {words(rng, 8)}", 1) for i in range(12)]
    rows += [(50 + i, words(rng, 200), 1) for i in range(20)] + [(98, None, 1), (99, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, value int")
    left = {r.doc_id: r for r in replace_personal_data(docs).collect()}
    assert len(left) == len(rows) and left[0].value == 1
    assert all("<term> <email>" in left[i].text and "orblatt" not in left[i].text for i in range(12))
    assert all(left[i].text == text for i, text, _ in rows[12:])


def test_revealing_words_are_replaced_everywhere(spark):
    # Invented people, each beside an invented address, and in other places without it.
    rng = random.Random(5)
    rows = [(i, f"{words(rng, 8)} Zorblatt zb@example.org {words(rng, 8)}\n{words(rng, 30)} zorblatt's {words(rng, 5)}") for i in range(12)]
    rows += [(50 + i, words(rng, 200)) for i in range(20)] + [(90, f"{words(rng, 20)} (ZORBLATT) {words(rng, 9)}")]
    left = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("zorblatt" in text.lower() for text in left.values())
    assert "(<term>)" in left[90] and "<term>'s" in left[0] and all(left[i] == text for i, text in rows[12:-1])


def test_revealing_words_with_inner_punctuation(spark):
    # Invented people beside invented addresses.
    rng, names = random.Random(6), ["O'Zorblatt", "Smith-Quux", "j.dorf"]
    rows = [(100 * k + i, f"{words(rng, 8)} {name}, p{k}@example.org {words(rng, 8)}") for k, name in enumerate(names) for i in range(12)]
    rows += [(1000 + i, words(rng, 200)) for i in range(20)]
    left = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("<term>, <email>" in left[i] for i, _ in rows[:36])


@pytest.mark.parametrize("changed", [False, True])
def test_copies_hide_no_revealing_word(spark, changed):
    # An invented person beside an invented address; one text is there many times, also with another ending.
    rng = random.Random(7)
    rows = [(i, f"{words(rng, 8)} Zorblatt zb@example.org {words(rng, 8)}") for i in range(10)]
    rows += [(100 + i, rows[0][1] + (f"\n{words(rng, 3)}" if changed else "")) for i in range(300)]
    rows += [(1000 + i, words(rng, 200)) for i in range(20)]
    left = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(left) == len(rows) and not any("Zorblatt" in text for text in left.values())


@pytest.mark.parametrize("block", [embeddings.BLOCK, 15])
def test_linked_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = random.Random(5)
    unit = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + rng.gauss(0, 0.1) for x in unit[i % 12]]) for i in range(200)] + [(300, unit[0]), (301, unit[0])]
    odd = [(400, None), (401, [0.0] * 8), (402, [math.nan] + [1.0] * 7), (403, [None] + [1.0] * 7), (404, []), (None, unit[0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, size string")

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b)

    linked = {i: {j for j, w in rows if i != j and cosine(v, w) >= 0.95} for i, v in rows}
    got = {r.vec_id: r for r in link_vectors(vectors).collect()}
    assert {i: got[i].n_links for i in linked} == {i: len(x) for i, x in linked.items()}
    component = {i: i for i in linked}
    for _ in range(20):
        component = {i: min([component[i], *(component[j] for j in linked[i])]) for i in linked}
    assert {i: got[i].component_id for i in linked} == component
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)


def test_packing_bounds_and_places():
    import numpy as np

    rng = np.random.default_rng(6)
    for n in (1, 5, 300):
        lengths = rng.integers(1, 101, n)
        place = best_fit_decreasing(lengths, 100)
        assert np.bincount(place, lengths).max() <= 100
        assert fewest_sequences(lengths, 100) <= place.max() + 1
    assert fewest_sequences(np.array([51, 51, 51]), 100) == 3


def test_packed_documents(docs):
    import numpy as np
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    packed = pack_documents(docs, folder, 256, with_ids=True).collect()
    expected = []
    for doc_id, text in corpus():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        first = (len(ids) - 1) % 256 + 1
        edges = [0, *range(first, len(ids) + 1, 256)]
        for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
            expected.append((doc_id, piece, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()), ids[a:b]))
    assert in_order((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, r.ids) for r in packed) == in_order(expected)
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up texts with labels: insults make a text toxic, and doubled words a poor one."""
    rng, rows = random.Random(8), []
    for i in range(600):
        text = words(rng, rng.randint(20, 60))
        toxic, poor = i % 4 == 0, i % 5 == 0
        text = f"{text} {rng.choice(['nitwit', 'oaf'])} {words(rng, 9)}" if toxic else text
        rows.append((i, " ".join(f"{w} {w}" for w in text.split()) if poor else text, int(not poor), int(toxic), "en" if i % 3 else "xx"))
        if i % 3 == 0:
            rows[-1] = (i, rows[-1][1].replace("a", "ж").replace("b", "щ"), *rows[-1][2:])
    rows += [(1000, None, None, None, None), (1001, "", 1, None, "en"), (1002, "... 123", None, 0, "en")]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, lang string")


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_classifiers_on_texts_held_out(spark, marked, label):
    from pyspark.sql import functions as F

    fit, score = (fit_quality, quality_score) if label == "quality" else (fit_toxicity, toxicity_score)
    labels = marked.select("doc_id", "quality", "toxic")
    model = fit(marked, labels, F.col("doc_id") % 3 != 0)
    rows = marked.select("*", score(F.col("text"), model).alias("score")).where("doc_id % 3 = 1").collect()
    rows = [r for r in rows if r[label] is not None and r.text]
    assert sum((r.score >= 0.5) == (r[label] == 1) for r in rows) >= 0.97 * len(rows)
    unfitted = fit(marked, labels.limit(0), F.lit(True))
    assert {round(r[0], 6) for r in marked.select(score(F.col("text"), unfitted)).collect()} == {0.5}


def test_poor_documents_go(marked):
    left = drop_poor_documents(marked, marked.select("doc_id", "quality"))
    assert left.columns == marked.columns
    ids = {r.doc_id for r in left.collect()}
    assert sum(i % 5 == 0 for i in ids if i < 600) <= 3 and sum(i % 5 != 0 for i in ids if i < 600) >= 470


def test_language(marked):
    from pyspark.sql import functions as F

    model = fit_language(marked, F.col("doc_id") % 4 != 2)
    rows = marked.select("doc_id", "lang", detect_language(F.col("text"), model).alias("found")).collect()
    held_out = [r for r in rows if r.doc_id < 600 and r.doc_id % 4 == 2]
    assert {r.lang for r in held_out} == {"en", "xx"}
    assert all(r.found.lang_pred == r.lang and 0 <= r.found.score <= 1 for r in held_out)
    assert {r.found.lang_pred for r in rows if r.doc_id >= 1000} == {"und"}


def test_empty_tables(spark, no_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        remove_long_repeats(no_docs),
        remove_repeated_passages(no_docs),
        link_documents(no_docs),
        find_contamination(no_docs, nothing),
        replace_personal_data(no_docs),
        link_vectors(vectors),
        pack_documents(no_docs, os.environ["TOKENIZER_DIR"]),
    ):
        assert result.collect() == []


def test_classifiers_without_documents(spark):
    from pyspark.sql import functions as F

    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    text, every = F.lit("some words"), F.lit(True)
    one = spark.range(1)
    assert one.select(quality_score(text, fit_quality(docs, labels, every))).first()[0] == pytest.approx(0.5)
    assert one.select(toxicity_score(text, fit_toxicity(docs, labels, every))).first()[0] == pytest.approx(0.5)
    assert one.select(detect_language(text, fit_language(docs, every)).alias("found")).first().found.lang_pred == "und"
    assert drop_poor_documents(docs, labels).collect() == []
