"""Find benchmark passages in documents with a prefix-filtered join.

A benchmark item is cut into windows of ``WINDOW`` consecutive words (a
shorter item is one window). A window can only occur where all its shingles
occur, so it is enough to join on its rarest one; length and position bounds
drop impossible places, and the window's other shingles, 64-bit hashes of their
words, must follow at their places. So texts are read once and never shuffled.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import plain_names, read_table, stored

WINDOW = 10
SHINGLE = 3

#: Words are runs of digits, letters a to z and characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: One of the numbers below this stands before the shingles of every document, so that each has a
#: row after the join. There are many of them, so that no task gets all documents.
_HEADS = 4096

#: Takes the place of a missing doc_id in joins.
_NO_ID = -(2**63)


def _words(text: Column) -> Column:
    """Words of ``text`` with A to Z as a to z; other letters keep their case."""
    folded = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(folded, SEPARATORS), lambda w: w != "")


def _shingles(words: Column, size: int) -> Column:
    """For each place: the hash of ``size`` words from there on."""
    places = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.lit(size), *(F.get(words, i + k) for k in range(size))))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Columns item (the item's id), words (array) and n (their number): each item's different windows."""
    items = benchmark.select(F.col("item_id").alias("item"), _words(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (window - 1), F.lit(1)))
    return (
        items.select("item", "all", F.explode(starts).alias("start"))
        .select("item", F.slice("all", F.col("start"), window).alias("words"))
        .distinct()
        .withColumn("n", F.size("words"))
    )


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document: how many of its words lie in a benchmark window, and of which items.

    Returns one row for each input row with doc_id, text_key (the text's xxhash64), n_words, n_hit, n_items,
    items (sorted ids as text) and contaminated. A null text has no words; a
    null text in ``benchmark`` gives no window, and an item without an id
    counts for n_hit alone. Rows that share a doc_id are told apart by their
    text. Other columns of either table are ignored.
    """
    windows = stored(benchmark_windows(benchmark, window).withColumn("window", F.xxhash64("words")), "benchmark-windows")
    sizes = [r.size for r in windows.select(F.least("n", F.lit(SHINGLE)).alias("size")).distinct().collect()] or [SHINGLE]
    own_size = F.least("n", F.lit(SHINGLE))
    of_window = F.coalesce(*(F.when(own_size == s, _shingles(F.col("words"), s)) for s in sizes))
    shingles = windows.select("window", "n", "words").distinct().select("window", "n", F.posexplode(of_window).alias("offset", "shingle"))

    # The lambda binds the words, which are then cut once for each text.
    of_text = F.transform(
        F.array(_words(F.col("text"))),
        lambda w: F.struct(F.size(w).alias("n_words"), F.array(F.array(F.pmod(F.xxhash64("doc_id", "text"), F.lit(_HEADS))), *(_shingles(w, s) for s in sizes)).alias("shingles")),
    )
    places = (
        documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(of_text).alias("of"))
        .select("doc_id", "text_key", "of.n_words", F.explode("of.shingles").alias("shingles"))
        .select("doc_id", "text_key", "n_words", F.posexplode("shingles").alias("place", "shingle"))
    )
    wanted = shingles.select("shingle").union(documents.sparkSession.range(_HEADS)).distinct()
    known = stored(places.join(stored(wanted, "benchmark-wanted"), "shingle"), "benchmark-shingles")
    is_head = F.col("shingle").between(0, _HEADS - 1)
    docs, known = known.where(is_head), known.where(~is_head)

    rarest = (
        shingles.join(known.groupBy("shingle").count(), "shingle", "left")
        .groupBy("window", "n")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "shingle", "offset")).alias("rare"))
        .where("rare.count > 0")
        .select("window", "n", "rare.shingle", "rare.offset")
    )
    # Stored, so that Spark knows its size and can leave the documents' shingles where they are.
    rarest = stored(rarest, "benchmark-rarest")
    key = ["doc_id", "text_key"]
    known = known.withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    candidates = (
        known.join(rarest, "shingle")
        .withColumn("start", F.col("place") - F.col("offset"))
        .where("start >= 0 and start + n <= n_words")
        .select(*key, "window", "start", "n")
        .distinct()
    )
    # Every SHINGLE-th shingle and the last one together hold all words of a window.
    needed = shingles.where((F.col("offset") % SHINGLE == 0) | (F.col("offset") == F.col("n") - own_size))
    # What comes from the documents grows with them, so it is merged and never broadcast.
    missing = (
        candidates.join(needed.select("window", "offset", "shingle"), "window")
        .withColumn("place", F.col("start") + F.col("offset"))
        .join(known.select(*key, "place", "shingle").hint("merge"), [*key, "place", "shingle"], "left_anti")
    )
    found = candidates.join(missing.select(candidates.columns).hint("merge"), candidates.columns, "left_anti")
    found = stored(found, "benchmark-matches")
    hit_words = (
        found.select(*key, F.explode(F.sequence("start", F.col("start") + F.col("n") - 1)).alias("place"))
        .distinct()
        .groupBy(*key)
        .agg(F.count("*").alias("n_hit"))
    )
    hit_items = (
        found.select(*key, "window")
        .distinct()
        .join(windows.select("window", "item"), "window")
        .groupBy(*key)
        .agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    )
    no_items = F.array().cast("array<string>")
    return (
        docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
        .join(hit_words.join(hit_items, key), key, "left")
        .select(
            F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"),
            "text_key",
            F.col("n_words").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.size(F.coalesce("items", no_items)).cast("long").alias("n_items"),
            F.coalesce("items", no_items).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``documents`` without the rows whose text holds a benchmark window, whatever other rows share their doc_id."""
    names, documents = documents.columns, plain_names(documents)
    bad = find_contamination(documents, benchmark, window).where("contaminated")
    bad = bad.select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct()
    same = documents["doc_id"].eqNullSafe(F.col("bad_id")) & (F.xxhash64(documents["text"]) == F.col("bad_key"))
    return documents.join(bad, same, "left_anti").toDF(*names)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document, with a digest of the items' ids."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
