"""The words beside personal data are read whole, however long they are."""

from __future__ import annotations

import random
import re
import time

import pytest

from reelstats.llm.privacy import find_values, replace_personal_data, words_beside

# Invented people, addresses and numbers.
PIECES = ["Zorblatt", "o'quux", "(smith-dorf)", "a@b.org", "<zb@example.org>,", "10.0.0.1", "x@y.zz;c@d.ee", "42", "-", "https://h.example/" + "p" * 300]


def plain_words_beside(text: str, values: list[tuple[str, int, int]]) -> list[tuple[str, str, int]]:
    """Value, word and place, from each line's pieces between white space and values."""
    covered = [any(s <= i < e for _, s, e in values) for i in range(len(text))]
    pieces = [(m.start(), m.end(), m[0][0] == "v") for m in re.finditer(r"v+|w+|\n", "".join("v" if c else "\n" if t == "\n" else " " if t.isspace() else "w" for t, c in zip(text, covered, strict=True)))]
    out = []
    for _, start, end in values:
        at = next(i for i, (s, e, _) in enumerate(pieces) if s <= start < e)
        for step in (-1, 1):
            for i in range(at + step, at + 6 * step, step):
                if not 0 <= i < len(pieces) or text[pieces[i][0]] == "\n":
                    break
                s, e, is_value = pieces[i]
                core = re.sub(r"^[^\w]+|[^\w]+$", "", text[s:e])
                if not is_value and len(core) > 2 and core[0].isalpha():
                    out.append((text[start:end], core.lower(), text.index(core, s)))
    return out


def test_equals_a_plain_version():
    rng = random.Random(4)
    for _ in range(400):
        text = "".join(rng.choice(PIECES) + rng.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(rng.randrange(1, 40)))
        values = find_values(text)
        if values:
            assert sorted(w[:3] for w in words_beside(text, values)) == sorted(plain_words_beside(text, values))


def test_one_long_word_full_of_values_takes_linear_time():
    text = "x@y.zz;" * 100_000
    values, begin = find_values(text), time.monotonic()
    assert len(values) == 100_000 and words_beside(text, values) == [] and time.monotonic() - begin < 20


@pytest.mark.parametrize("long_word", ["https://h.example/" + "q" * 300, "https://h.example/" + "a/b-" * 100 + "end"])
def test_a_name_behind_a_long_address(spark, long_word):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]

    def some(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    rows = [(i, f"{some(8)} Zorblatt {long_word} zb@example.org {some(8)}") for i in range(12)] + [(50 + i, some(300)) for i in range(20)]
    left = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("<term> <term> <email>" in left[i] for i in range(12))
    assert all(left[i] == text for i, text in rows[12:])
