"""Line dedup: remove multi-line passages that stand earlier in the corpus.

Texts are cut into content-defined chunks of lines.  A rolling hash runs over the
hashes of each two neighbouring lines (blank lines don't count as neighbours), and it
alone chooses the boundaries: a chunk ends at a line where the rolling hashes before
and after it don't always come together in the corpus, and where the hash has a chosen
remainder, so that long copies fall into pieces of moderate length.  A copied passage is
therefore cut at the same lines wherever it stands, and forms chunks of its own from two
lines on.  A chunk found more than once is removed, except at its first place (smallest
``doc_id``), once its lines equal the first ones byte by byte.  All steps are DataFrame
expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import ROW_KEY, WorkFolder, keyed, work_folder

PAIR = ["pair_a", "pair_b"]
# One rolling hash in this many ends a chunk whatever surrounds it.
CUT_EVERY = 64
# Copies of a chunk that are compared with one copy of its first place.
COPIES_PER_PART = 10_000


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, even when ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def line_pairs(text: Column) -> Column:
    """Rolling hashes over the lines: 128 bits for each two neighbours, their line numbers ``at`` and ``to``, and the hashes next to it."""

    def hashed(line: Column, i: Column) -> Column:
        one, two = F.xxhash64(line), F.xxhash64(F.lit(7), line)
        return F.struct(i.alias("at"), one.alias("one"), two.alias("two"), line.rlike(r"\S").alias("filled"))

    def pairs(lines: Column) -> Column:
        n = F.greatest(F.size(lines) - 1, F.lit(0))
        return F.zip_with(
            F.slice(lines, F.lit(1), n),
            F.slice(lines, F.lit(2), n),
            lambda a, b: F.struct(
                a["at"].alias("at"),
                b["at"].alias("to"),
                F.xxhash64(a["one"], b["one"]).alias("pair_a"),
                F.xxhash64(a["two"], b["two"]).alias("pair_b"),
            ),
        )

    def with_neighbours(found: Column) -> Column:
        beside = lambda i: F.coalesce(F.get(found, i)["pair_a"], F.lit(0))
        return F.transform(
            found,
            lambda pair, i: F.struct(
                *[pair[c].alias(c) for c in ("at", "to", *PAIR)], beside(i - 1).alias("before"), beside(i + 1).alias("after")
            ),
        )

    return let(let(F.filter(F.transform(F.split(text, "\n"), hashed), lambda line: line["filled"]), pairs), with_neighbours)


def chunks_of(pairs: Column) -> Column:
    """Join a document's repeated pairs, in order, to chunks: line numbers ``at`` and ``to``, and what the first pair tells."""

    def opens(found: Column, pair: Column, i: Column) -> Column:
        last = F.get(found, i - 1)
        return F.coalesce((last["to"] != pair["at"]) | last["ends"] | pair["starts"], F.lit(True))

    def cut(found: Column) -> Column:
        numbers = F.transform(found, lambda pair, i: F.when(opens(found, pair, i), i))
        return let(F.array_compact(numbers), lambda first: F.transform(first, lambda number, k: chunk(found, first, number, k)))

    def chunk(found: Column, first: Column, number: Column, k: Column) -> Column:
        pair, end = F.get(found, number), F.coalesce(F.get(first, k + 1), F.size(found)) - 1
        return F.struct(
            pair["at"].alias("at"), F.get(found, end)["to"].alias("to"), *[pair[c].alias(c) for c in (*PAIR, "copy", "parts")]
        )

    return let(pairs, cut)


def repeated_chunks(documents: DataFrame, work: WorkFolder) -> DataFrame:
    """Chunks found more than once, one row for each place: row key, ``at``, ``to``, pair, ``copy``, ``parts`` and their ``lines``.

    ``copy`` is false at the first place.  ``parts`` grows with the number of places.
    """
    place = F.struct("doc_id", *ROW_KEY, "at")
    pairs = work.save(documents.select("doc_id", *ROW_KEY, F.inline(line_pairs(F.col("text")))), "pairs")
    cut = F.pmod("pair_b", F.lit(CUT_EVERY)) == 0
    repeated = work.save(
        pairs.groupBy(*PAIR).agg(
            F.min(place).alias("first"),
            F.max(place).alias("last"),
            (F.min("before") != F.max("before")).alias("starts"),
            (F.min("after") != F.max("after")).alias("ends"),
            F.ceil(F.count("*") / COPIES_PER_PART).cast("int").alias("parts"),
        )
        .where(F.col("first") < F.col("last"))
        .select(*PAIR, "first", "starts", (F.col("ends") | cut).alias("ends"), "parts"),
        "repeated",
    )
    found = F.struct("at", "to", *PAIR, "starts", "ends", (place > F.col("first")).alias("copy"), "parts")
    chunks = pairs.join(repeated, PAIR).groupBy(*ROW_KEY).agg(chunks_of(F.array_sort(F.collect_set(found))).alias("chunks"))

    def with_lines(lines: Column) -> Column:
        inside = lambda c: F.filter(F.slice(lines, c["at"] + 1, c["to"] - c["at"] + 1), lambda line: line.rlike(r"\S"))
        return F.transform("chunks", lambda c: c.withField("lines", F.array_join(inside(c), "\n")))

    texts = documents.select(*ROW_KEY, "text").join(chunks, ROW_KEY)
    return work.save(texts.select(*ROW_KEY, F.inline(let(F.split("text", "\n"), with_lines))), "chunks")


def repeated_lines(documents: DataFrame, work: WorkFolder) -> DataFrame:
    """Lines to remove: row key and ``removed``, the chunks' line numbers ``at`` and ``to`` in order.

    Every chunk is compared with the lines of its first place.  A chunk with very many
    copies is dealt out in parts, each with the first place's lines.
    """
    chunks = repeated_chunks(documents, work)
    first = chunks.where(~F.col("copy")).select(*PAIR, "lines", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    copies = chunks.where("copy").withColumn("part", F.pmod("key_a", "parts").cast("int"))
    equal = copies.join(first, [*PAIR, "part", "lines"], "left_semi")
    return equal.groupBy(*ROW_KEY).agg(F.array_sort(F.collect_set(F.struct("at", "to"))).alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines from ``at`` to ``to`` of each removed chunk."""

    def gaps(lines: Column) -> Column:
        ends = F.concat(F.array(F.lit(-1)), F.transform(removed, lambda chunk: chunk["to"]))
        starts = F.concat(F.transform(removed, lambda chunk: chunk["at"]), F.array(F.size(lines)))
        return F.zip_with(ends, starts, lambda end, start: F.slice(lines, end + 2, F.greatest(start - end - 1, F.lit(0))))

    return F.array_join(F.flatten(let(F.split(text, "\n"), gaps)), "\n")


def drop_repeated_chunks(docs: DataFrame, keep_emptied: bool = True) -> DataFrame:
    """Documents without the multi-line passages that stand earlier in the corpus.

    All columns stay; only ``text`` changes.  A document made wholly of repeats
    keeps its row with a blank text, or goes unless ``keep_emptied``; documents
    that had no words stay either way.  Null texts stay null, and rows repeated
    in id and text keep or lose the same lines.
    """
    documents = keyed(docs)
    with work_folder(docs.sparkSession, "line-dedup") as work:
        removed = repeated_lines(documents, work).checkpoint()
    cleaned = F.when(F.col("removed").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("removed")))
    left = documents.join(removed, ROW_KEY, "left").select("removed", F.col("row").withField("text", cleaned).alias("row"))
    if not keep_emptied:
        left = left.where(F.col("removed").isNull() | F.col("row.text").rlike(r"\S"))
    return left.select("row.*")
