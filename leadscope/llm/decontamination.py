"""Benchmark decontamination: find test-item n-grams in training documents and cut them out.

Everything runs as DataFrame expressions.  The distinct windows of the test
items form a broadcast hash table; documents stream past it once.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import ROW_KEY, keyed

WINDOW = 10
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A word of the text as written, with the separators before it.
WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Windows per broadcast table (about 200 bytes each); a larger benchmark is scanned in several passes.
BROADCAST_WINDOWS = 500_000


def ascii_lower(text: Column) -> Column:
    """A-Z become a-z; letters outside ASCII stay as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def normalised_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, in lower case; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def window_hash(words: Column, start: Column, size: Column, most: int = WINDOW) -> Column:
    """Hash of the ``size`` consecutive words, ``most`` or fewer, that follow ``start``."""
    return F.xxhash64(size, *[F.get(words, start + F.lit(i)) for i in range(most)])


def item_windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of all items: ``hash``, ``size``, ``window`` (its words) and ``items`` that hold it.

    An item of fewer than ten words is one window; an item without words has none.
    """
    size = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - size + 1))
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), normalised_words(F.col("text")).alias("words"))
        .where((F.size("words") > 0) & F.col("item").isNotNull())
        .select("item", "words", size.alias("size"), starts.alias("start"))
        .select("item", "size", F.slice("words", F.col("start"), F.col("size")).alias("window"))
        .groupBy("size", "window")
        .agg(F.collect_set("item").alias("items"))
        .select(window_hash(F.col("window"), F.lit(0), F.col("size")).alias("hash"), "size", "window", "items")
    )


def window_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``copies`` (repeated rows) and ``hits``, its benchmark windows.

    Each hit holds the zero-based word ``at`` which the window starts, its
    ``size`` and ``items``.  A hash hit counts only if the words are equal.
    Only hits and one row per document are shuffled.
    """
    sizes = [r["size"] for r in windows.select("size").distinct().collect()] or [WINDOW]
    parts = -(-windows.count() // BROADCAST_WINDOWS) or 1
    words = docs.select("doc_id", *ROW_KEY, normalised_words(F.col("text")).alias("words"))
    starts = words.select("*", F.posexplode_outer("words").alias("pos", "word"))
    hashes = F.array(
        *[
            F.struct(F.lit(s).alias("size"), window_hash(F.col("words"), F.col("pos"), F.lit(s), s).alias("hash"))
            for s in sizes
        ]
    )
    scanned = starts.select("doc_id", *ROW_KEY, "words", F.coalesce("pos", F.lit(0)).alias("at"), F.inline(hashes))

    def matched(part: int) -> DataFrame:
        chosen = windows if parts == 1 else windows.where(F.pmod("hash", F.lit(parts)) == part)
        chosen = chosen.select(F.col("hash").alias("item_hash"), "window", "items")
        same_words = F.slice("words", F.col("at") + 1, F.col("size")) == F.col("window")
        same = (F.col("hash") == F.col("item_hash")) & same_words
        marker = F.lit(part == 0) & (F.col("at") == 0) & (F.col("size") == sizes[0])
        hit = F.when(F.col("items").isNotNull(), F.struct("at", "size", "items"))
        return (
            scanned.join(F.broadcast(chosen), same, "left")
            .where(marker | F.col("items").isNotNull())
            .select("doc_id", *ROW_KEY, F.size("words").alias("n_words"), marker.cast("int").alias("marker"), hit.alias("hit"))
        )

    return (
        reduce(DataFrame.unionAll, [matched(part) for part in range(parts)])
        .groupBy("doc_id", *ROW_KEY, "n_words")
        .agg(F.sum("marker").alias("copies"), F.collect_set("hit").alias("hits"))
    )


def covered_words(hits: Column) -> Column:
    """Number of words inside at least one hit."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(acc: Column, hit: Column) -> Column:
        end = F.greatest(acc["end"], hit["at"] + hit["size"])
        return F.struct(end.alias("end"), (acc["total"] + end - F.greatest(acc["end"], hit["at"])).alias("total"))

    return F.aggregate(F.array_sort(hits), start, add)["total"]


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items`` (sorted ids of the items it holds windows of).

    Null and empty texts have no words and no hits; repeated rows each get a row.
    An empty benchmark leaves every document clean.
    """
    found = window_hits(keyed(docs), item_windows(benchmark))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))))
    return found.select(
        F.explode(F.array_repeat("doc_id", F.col("copies").cast("int"))).alias("doc_id"),
        F.col("n_words").cast("bigint").alias("n_words"),
        covered_words(F.col("hits")).cast("bigint").alias("n_hit"),
        items.alias("items"),
    )


def without_words(text: Column, hits: Column) -> Column:
    """``text`` without the words inside ``hits``; null if no word is left."""
    covered = F.flatten(F.transform(hits, lambda hit: F.sequence(hit["at"], hit["at"] + hit["size"] - 1)))

    def left(words: Column) -> Column:
        stay = F.array_except(F.sequence(F.lit(0), F.size(words) - 1), covered)
        return F.when(F.size(stay) > 0, F.array_join(F.transform(stay, lambda i: F.get(words, i)), ""))

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), left)[0]


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without benchmark passages, with all other columns unchanged.

    A document that holds ten words in a row of an item goes.  Items of fewer words
    also turn up by chance, so they are cut out of the text and the rest stays; a
    document that consists of them goes.
    """
    documents = keyed(docs)
    found = window_hits(documents, item_windows(benchmark)).where(F.size("hits") > 0).select(*ROW_KEY, "hits")
    cleaned = F.when(F.col("hits").isNull(), F.col("text")).otherwise(without_words(F.col("text"), F.col("hits")))
    return (
        documents.join(found, ROW_KEY, "left")
        .where(F.col("hits").isNull() | ~F.exists("hits", lambda hit: hit["size"] == WINDOW))
        .select("hits", F.col("row").withField("text", cleaned).alias("row"))
        .where(F.col("hits").isNull() | F.col("row.text").isNotNull())
        .select("row.*")
    )
