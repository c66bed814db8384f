"""Benchmark passages in documents: exact containment of item windows, found through each window's rarest word.

All words of a window must occur for the window to occur, so one of them is enough to find every candidate, and the
rarest one finds the fewest. Its place in the window says where the window would begin; there the words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hacienda.llm.storage import saved

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a document part; parts overlap, so that no window is cut.
PART_WORDS = 1000
#: Windows sent to every task at once; more are taken in turns.
WINDOWS_AT_ONCE = 20_000


SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def folded(text: Column | str) -> Column:
    """A-Z in lower case, and nothing else changed."""
    return F.translate(text, CAPITALS, SMALL)


def words_of(text: Column) -> Column:
    """Words of ASCII letters and digits and all characters beyond ASCII, in their own spelling.

    A text that begins or ends with a separator has an empty word there, which no window holds.
    """
    return F.split(text, SEPARATORS)


def word_count(words: Column) -> Column:
    first_empty, last_empty = F.element_at(words, 1) == "", F.element_at(words, -1) == ""
    return F.size(words) - first_empty.cast("int") - ((F.size(words) > 1) & last_empty).cast("int")


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """`item_id`, `window` (its words, joined by blanks) and `size`; an item of fewer words is one window."""
    words = F.filter(words_of(folded("text")), lambda word: word != "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    return (
        items.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, window_words).alias("words"))
        .select("item_id", F.array_join("words", " ").alias("window"), F.size("words").alias("size"))
        .distinct()
    )


def _parts(documents: DataFrame, overlap: int) -> DataFrame:
    """`doc_key`, `first` (the part's first word in the text) and `words`, with `overlap` words of the next part."""
    words = documents.select("doc_key", words_of(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.size("all") - 1, F.lit(PART_WORDS))
    return words.select("doc_key", "all", F.explode(starts).alias("first")).select(
        "doc_key", "first", F.slice("all", F.col("first") + 1, PART_WORDS + overlap).alias("words")
    )


def _by_rarest_word(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """`windows` with `word`, the one that is rarest in all documents, and its `place` in the window.

    Words are counted and looked up in Unicode lower case, which is quick and never parts equal words.
    """
    placed = windows.select("window", "size", F.posexplode(F.split(F.lower("window"), " ")).alias("place", "word"))
    asked = placed.select("word").distinct()
    counts = (
        documents.select(F.explode(words_of(F.col("text"))).alias("word"))
        .select(F.lower("word").alias("word"))
        .join(F.broadcast(asked), "word")
        .groupBy("word")
        .count()
    )
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "place")
    return (
        placed.join(counts, "word", "left")
        .groupBy("window", "size")
        .agg(F.min(rarity).alias("rarest"))
        .select("window", "size", "rarest.word", "rarest.place")
    )


def occurrences(documents: DataFrame, windows: DataFrame, window_words: int) -> DataFrame:
    """`doc_key`, `start` and `size` in words, and `window`, for every place where a window stands in a text."""
    keys = _by_rarest_word(documents, windows)
    parts = _parts(documents, window_words - 1)
    # Each part finds the windows that begin in it; their later words, the rarest one too, may lie in the overlap.
    looked_up = parts.select("doc_key", "first", "words", F.posexplode("words").alias("at", "spelt")).withColumn("word", F.lower("spelt"))
    start = F.col("at") - F.col("place")
    return (
        looked_up.join(F.broadcast(keys), "word")
        .where((start >= 0) & (start < PART_WORDS) & (start + F.col("size") <= F.size("words")))
        .where(folded(F.array_join(F.slice("words", start + 1, F.col("size")), " ")) == F.col("window"))
        .select("doc_key", (F.col("first") + start).alias("start"), "size", "window")
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """One row for each document: how many of its words lie in passages shared with benchmark items, and which items.

    Returns `doc_id`, `n_words`, `n_hit`, `n_items`, `items_sha256` (digest of the item ids, sorted as text and joined
    by commas) and `contaminated`. A passage is a window of `window_words` consecutive words of an item; a shorter
    item is one window. NULL texts have no words. Items with a NULL id are matched but not named. Repeated rows of
    either table stay apart or count once, as documents or as items. An empty benchmark hits nothing.
    """
    keyed = documents.select("doc_id", "text", F.struct("doc_id", F.xxhash64("text")).alias("doc_key"))
    windows = saved(item_windows(benchmark, window_words))
    distinct = windows.select("window", "size").distinct()
    turns = -(-distinct.count() // WINDOWS_AT_ONCE) or 1
    found = None
    for turn in range(turns):
        some = distinct.where(F.pmod(F.xxhash64("window"), F.lit(turns)) == turn)
        part = occurrences(keyed, some, window_words)
        found = part if found is None else found.union(part)
    found = saved(found.distinct())
    before = Window.partitionBy("doc_key").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("size")
    spans = found.groupBy("doc_key", "start").agg(F.max("size").alias("size"))
    hits = (
        spans.withColumn("covered", F.coalesce(F.max(end).over(before), F.lit(0)))
        .groupBy("doc_key")
        .agg(F.sum(F.greatest(end - F.greatest("start", "covered"), F.lit(0))).alias("n_hit"))
    )
    items = (
        found.select("doc_key", "window")
        .distinct()
        .join(windows.select("item_id", "window"), "window")
        .groupBy("doc_key")
        .agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    result = keyed.select("doc_id", "doc_key", word_count(words_of(F.coalesce("text", F.lit("")))).cast("bigint").alias("n_words"))
    none = F.array().cast("array<string>")
    return (
        result.join(hits.join(items, "doc_key", "left"), "doc_key", "left")
        .withColumn("items", F.coalesce("items", none))
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.size("items").cast("bigint").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )
