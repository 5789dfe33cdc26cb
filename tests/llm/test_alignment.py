"""Token alignment against a plain version over sets of byte offsets."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from reelstats.llm import alignment


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["the", "Naïve", "文字", "don't", "x", "12345", "🙂", "<|endoftext|>", "</s>", "repetition", "\t", "e.g.,"]
    rows = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(40)]
    odd = [None, "", " ", "  two  blanks ", "line\nbreak\r\n", "▁", "a▁b", " x", "ﬁ", "é", "\x00a", "a" * 9000, "ha" * 4000]
    return [*rows, *odd, rows[0], rows[0]]


def plain_alignment(rows: list[str | None]) -> list[tuple]:
    """For each text: n_a, n_b, n_groups, n_links, n_best, count_sum and the digest of its groups."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = dict(zip(map(chr, printable), printable, strict=True))
    symbols |= {chr(256 + i): byte for i, byte in enumerate(sorted(set(range(256)) - set(printable)))}
    found = []
    for text in rows:
        raw = f" {text or ''}".encode()
        tokens_a = [(i, bytes(symbols[c] for c in a.id_to_token(i))) for i in a.encode(raw.decode(), add_special_tokens=False).ids]
        tokens_b = [
            (i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")
        ]
        if not text or any(b"".join(t for _, t in tokens) != raw for tokens in (tokens_a, tokens_b)):
            found.append((0, 0, [], Counter()))
            continue
        ends = [np.cumsum([len(t) for _, t in tokens]).tolist() for tokens in (tokens_a, tokens_b)]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(tokens, side, strict=True) if start < e <= end] for tokens, side in zip((tokens_a, tokens_b), ends, strict=True)])
            start = end
        links = Counter()
        for mine, theirs in groups:
            links.update(product(mine, theirs))
        found.append((len(tokens_a), len(tokens_b), groups, links))
    documents = Counter(pair for *_, links in found for pair in links)
    most = Counter()
    for (mine, _), n in documents.items():
        most[mine] = max(most[mine], n)
    out = []
    for n_a, n_b, groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(n for pair, n in links.items() if documents[pair] == most[pair[0]])
        total = sum(n * documents[pair] for pair, n in links.items())
        out.append((n_a, n_b, len(groups), links.total(), best, total, sha256(written.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("frequent", [50, 1_000_000])
def test_alignment_equals_a_plain_version(spark, scratch_dir, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    rows = texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, pairs string")
    table.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r[0]: tuple(r[1:]) for r in alignment.token_alignment(spark, scratch_dir).collect()}
    assert got == dict(enumerate(plain_alignment(rows)))
    assert sum(r[0] > 0 for r in got.values()) > 45


def test_pieces_of_a_merge_give_the_same_groups():
    rng = np.random.default_rng(2)
    for _ in range(200):
        n = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(n) < share), n) for share in rng.random(2))
        common = np.intersect1d(a, b)
        for piece in (1, 2, 7, 1000):
            groups = alignment.common_groups(a, b, piece)
            assert [g.tolist() for g in groups] == [np.searchsorted(common, side).tolist() for side in (a, b)]
            cuts = alignment.cut_merge(a, b, piece)
            assert all(np.diff(cuts[0] + cuts[1]) <= piece + 1)


def test_empty_tables_and_missing_ids(spark):
    table = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment.align_tokens(table, folder).collect()
    assert [r.doc_id for r in found] == [None, None] and sorted(r.n_a for r in found)[0] == 0 < max(r.n_a for r in found)
    assert alignment.align_tokens(table.limit(0), folder).count() == 0
