"""Find personal data, and the words that would reveal it.

Patterns find e-mail and IP addresses, card and phone numbers. Replacing
those alone can leave a word beside them that stands for the same person, so
the corpus is asked how much each nearby word discloses: its pointwise mutual
information with the value, as a share of the value's own information
content. Words above a threshold are terms, which are found and replaced
wherever they stand, in whatever text.
"""

from __future__ import annotations

import re
import string
import zlib
from bisect import bisect_right
from collections import defaultdict
from itertools import islice

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.tables import plain_names, read_table, stored, texts_of

KINDS = ("email", "ip", "card", "phone")
TERM = "term"

#: Words looked at on either side of a value.
NEARBY = 5

#: A word is a term if it discloses so much of a value's information, in so many different surroundings.
DISCLOSURE = 0.8
MIN_SURROUNDINGS = 5

_LOCAL_CHARACTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive, and tried at the first digit of a run only: the same matches in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_START = re.compile(r"\+[0-9]")
_PHONE_REST = re.compile(r"[ ().0-9-]*+")
_DIGITS = re.compile(r"[0-9]")
_WORD = re.compile(r"\S+")

#: Words begin and end beside white space or one of these, and may hold some: o'brien, smith-jones.
_PUNCTUATION = string.punctuation + "\u00a1\u00ab\u00b7\u00bb\u00bf\u2010\u2011\u2012\u2013\u2014\u2018\u2019\u201c\u201d\u201e\u2022\u2026\u3001\u3002\uff0c"
_PART = re.compile(rf"[^\s{re.escape(_PUNCTUATION)}]+")
_LONGEST = 200

#: Slots of the table that tells which words are worth a closer look.
_SLOTS = 1 << 20


def _emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        if domain:
            start = free + len(text[free:at].rstrip(_LOCAL_CHARACTERS))
            if start < at:
                found.append((start, domain.end()))
                free = domain.end()
        at = text.find("@", at + 1)
    return found


def _phones(text: str) -> list[tuple[int, int]]:
    found, start = [], _PHONE_START.search(text)
    while start:
        rest = _PHONE_REST.match(text, start.end())
        end = start.end() + len(rest[0].rstrip(" ().-"))
        if end - start.end() < 2:
            start = _PHONE_START.search(text, start.end())
            continue
        if 9 <= len(_DIGITS.findall(text, start.start(), end)) <= 15:
            found.append((start.start(), end))
        start = _PHONE_START.search(text, end)
    return found


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_values(text: str | None) -> list[tuple[str, int, int]]:
    """Kind, start and end (in characters, end exclusive) of all personal data, by kind and start."""
    if not text:
        return []
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() <= 37 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _passes_luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *span) for span in _phones(text)]


def _fold(text: str) -> str:
    """``text`` in lower case, every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def _crc(text: str, before: int = 0) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass"), before)


def _slot(word: str) -> int:
    return _crc(word) % _SLOTS


def _merged(values: list[tuple[str, int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that values cover, those that overlap or touch in one."""
    starts, ends = [], []
    for start, end in sorted((start, end) for _, start, end in values):
        if ends and start <= ends[-1]:
            ends[-1] = max(end, ends[-1])
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _outside(places: dict[str, list[int]], values: list[tuple[str, int, int]]) -> dict[str, list[int]]:
    """``places`` (starts by word) without those that overlap a value."""
    starts, ends = _merged(values)

    def free(start: int, end: int) -> bool:
        i = bisect_right(starts, end - 1)
        return i == 0 or ends[i - 1] <= start

    left = {w: [s for s in at if free(s, s + len(w))] for w, at in places.items()}
    return {w: at for w, at in left.items() if at}


def _begins_word(text: str, start: int) -> bool:
    """Whether only punctuation stands between ``start`` and the white space before it."""
    while start and text[start - 1] in _PUNCTUATION:
        start -= 1
    return not start or text[start - 1].isspace()


def _places(text: str | None, table: bytes) -> dict[str, list[int]]:
    """Where words stand in ``text`` that ``table`` marks: 1 for a word, 2 for the first part of a longer one.

    Words of more than _LONGEST characters are found where they stand alone, shorter ones within others too.
    """
    found, text = defaultdict(list), _fold(text or "")
    for m in _PART.finditer(text):
        mark, start = table[_slot(m[0])], m.start()
        if mark & 1:
            found[m[0]].append(start)
        if mark & 2:
            end, crc = m.end(), _crc(m[0])
            limit = len(text) if _begins_word(text, start) else start + _LONGEST
            for more in _PART.finditer(text, end, limit + 1):
                if more.end() > limit or any(c.isspace() for c in text[end : more.start()]):
                    break
                crc, end = _crc(text[end : more.end()], crc), more.end()
                if table[crc % _SLOTS] & 1:
                    found[text[start:end]].append(start)
    return found


def _words_between(text: str, low: int, high: int) -> list[tuple[int, str] | None]:
    """Place and text of the first and the last NEARBY words of ``text[low:high]``; None where a line ends."""
    first_end, last_start = text.find("\n", low, high), text.rfind("\n", low, high) + 1
    first = [(m.start(), m[0]) for m in islice(_WORD.finditer(text, low, high if first_end < 0 else first_end), NEARBY)]
    last_start = last_start or low
    parts = text[last_start:high].rsplit(None, NEARBY)
    skipped = len(parts[0]) if len(parts) > NEARBY else 0
    last = [(m.start(), m[0]) for m in _WORD.finditer(text, last_start + skipped, high)]
    if first_end >= 0:
        return [*first, None, *last]
    return first + [w for w in last if w[0] > first[-1][0]]


def words_beside(text: str, values: list[tuple[str, int, int]]) -> list[tuple[str, str, int, int]]:
    """Value, word, its place, and a hash of the surroundings, for the words beside each value.

    A value counts as one word, whatever it touches. So no word is cut, and
    each is looked at for a few values only.
    """
    starts, ends = _merged(values)
    words, own = [], []
    for start, end, before in zip(starts, ends, [0, *ends], strict=False):
        words += _words_between(text, before, start)
        own.append(len(words))
        words.append((start, text[start:end]))
    words += _words_between(text, ends[-1], len(text))
    hashes, cores = [w and _crc(w[1]) for w in words], [None] * len(words)
    for i in set(range(len(words))).difference(own):
        core = words[i] and words[i][1].strip(_PUNCTUATION)
        if core and len(core) > 2 and core[0].isalpha():
            cores[i] = (_fold(core), words[i][0] + words[i][1].find(core))
    out = []
    for _, start, end in values:
        at = own[bisect_right(starts, start) - 1]
        low = high = at
        while at - low < NEARBY and low and words[low - 1]:
            low -= 1
        while high - at < NEARBY and high + 1 < len(words) and words[high + 1]:
            high += 1
        surroundings = hash((*hashes[low:at], *hashes[at + 1 : high + 1]))
        out += [(text[start:end], *core, surroundings) for core in cores[low : high + 1] if core]
    return out


_SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))
_NEAR = T.StructType().add("value", T.StringType()).add("word", T.StringType()).add("start", T.IntegerType()).add("surroundings", T.LongType())


@F.pandas_udf(T.StructType().add("values", _SPANS).add("near", T.ArrayType(_NEAR)))
def _search(texts: pd.Series) -> pd.DataFrame:
    values = [find_values(t) for t in texts]
    return pd.DataFrame({"values": values, "near": [words_beside(t, v) if v else [] for t, v in zip(texts, values, strict=True)]})


def find_words(documents: DataFrame, words: DataFrame) -> DataFrame:
    """Columns text_key, word and starts: where the ``words`` (column word, each once) stand in each text, outside of values."""
    first = F.substring_index(F.translate("word", _PUNCTUATION, " " * len(_PUNCTUATION)), " ", 1)
    marks = words.select(F.explode(F.array(F.struct(F.col("word").alias("of"), F.lit(1).alias("mark")), F.struct(first.alias("of"), F.lit(2).alias("mark")))).alias("m"), "word")
    marks = marks.where("m.mark = 1 or m.of <> word").select((F.crc32("m.of") % _SLOTS).alias("slot"), "m.mark").distinct()
    table = bytearray(_SLOTS)
    for row in marks.toLocalIterator():
        table[row.slot] |= row.mark
    table = documents.sparkSession.sparkContext.broadcast(bytes(table))

    @F.pandas_udf("array<struct<word string, starts array<int>>>")
    def search(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            places = _places(text, table.value)
            out.append(list((_outside(places, find_values(text)) if places else places).items()))
        return pd.Series(out, dtype=object)

    found = documents.select(F.xxhash64("text").alias("text_key"), F.explode(search("text")).alias("at"))
    return found.select("text_key", "at.*").join(words, "word")


def revealing_terms(near: DataFrame, documents: DataFrame, total: int) -> DataFrame:
    """Column word: words that disclose a value they stand beside.

    ``near`` has text_key, value, word, start and surroundings, a row for
    each time a word stands beside a value in ``documents``; ``total`` is the
    number of words in all different texts. Copies of a text, or of a value's
    surroundings, count once.
    """
    pairs = stored(near.groupBy("value", "word").agg(F.countDistinct("surroundings").alias("both")), "words-beside-values")
    of_value = pairs.groupBy("value").agg(F.sum("both").alias("of_value"))
    beside = near.groupBy("word").agg(F.countDistinct("text_key", "start").alias("beside"), F.countDistinct("surroundings").alias("different"))
    beside = beside.select("word", "beside", F.least("beside", "different").alias("different"))

    def discloses(of_word: Column) -> Column:
        information = F.log(F.lit(float(total)) / F.col("of_value"))
        shared = F.log(F.col("both") * F.lit(float(total)) / (F.col("of_value") * F.greatest(of_word, F.col("both"))))
        return (information > 0) & (shared >= DISCLOSURE * information)

    # A word is at least as frequent as it is beside values, which rules out most before the texts are searched.
    together = pairs.where(F.col("both") >= MIN_SURROUNDINGS).join(of_value, "value").join(beside, "word")
    together = stored(together.where(discloses(F.col("different"))), "revealing-candidates")
    candidates = together.select("word").distinct()
    if together.isEmpty():
        return candidates
    of_text = find_words(documents, candidates).groupBy("text_key", "word").agg(F.max(F.size("starts")).alias("n"))
    anywhere = of_text.groupBy("word").agg(F.sum("n").alias("n"))
    return together.join(anywhere, "word").where(discloses(F.col("n") - F.col("beside") + F.col("different"))).select("word").distinct()


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Columns doc_id, text_key and spans: all that has to be replaced in each text.

    One row for each input row; a null or empty text has no spans. Each span
    has a kind (one of KINDS, or ``term``), a start and an end in characters,
    end exclusive, and they come by kind and start. ``text_key`` is the
    text's xxhash64. Other columns are ignored.
    """
    documents = texts_of(documents)
    # One search serves the statistics and the result.
    n_words = F.coalesce(F.size(F.split("text", " ")), F.lit(0)).alias("n_words")
    searched = stored(
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), n_words, _search("text").alias("found")).select("doc_id", "text_key", "n_words", "found.*"),
        "personal-data",
    )
    near = searched.select("text_key", F.explode("near").alias("at")).select("text_key", "at.*")
    total = searched.groupBy("text_key").agg(F.max("n_words").alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)) + 1).first()[0]
    terms = stored(revealing_terms(near, documents, total), "revealing-terms")
    if terms.isEmpty():
        return searched.select("doc_id", "text_key", F.col("values").alias("spans"))
    places = find_words(documents, terms).select("text_key", F.length("word").alias("length"), F.explode("starts").alias("start"))
    span = F.struct(F.lit(TERM).alias("kind"), "start", (F.col("start") + F.col("length")).alias("end"))
    found = places.groupBy("text_key").agg(F.sort_array(F.collect_set(span)).alias("terms"))
    return searched.join(found, "text_key", "left").select(
        "doc_id", "text_key", F.concat("values", F.coalesce("terms", F.array().cast(_SPANS))).alias("spans")
    )


@F.pandas_udf(T.StringType())
def _replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans, strict=True):
        if text is not None and found is not None and len(found):
            parts, at = [], 0
            for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
                if s["end"] > at:
                    parts += [text[at : s["start"]], f"<{s['kind']}>"] if s["start"] >= at else []
                    at = s["end"]
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pd.Series(out, dtype=object)


def replace_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with each span in ``text`` replaced by its kind in angle brackets.

    All rows and columns stay, and texts without personal data stay as they
    are. Where spans overlap, the first one names the whole.
    """
    names, documents = documents.columns, plain_names(documents)
    found = find_personal_data(documents).where(F.size("spans") > 0).select("text_key", "spans")
    found = found.groupBy("text_key").agg(F.first("spans").alias("spans")).withColumnsRenamed({"text_key": "_text_key", "spans": "_spans"})
    joined = documents.join(found, F.xxhash64(documents["text"]) == F.col("_text_key"), "left")
    changed = F.when(F.col("_spans").isNotNull(), _replace(documents["text"], F.col("_spans"))).otherwise(documents["text"])
    return joined.select(*(changed.alias(c) if c == "text" else documents[c] for c in documents.columns)).toDF(*names)


def _number_of(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != TERM)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
