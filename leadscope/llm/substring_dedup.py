"""Substring dedup: relative Lempel-Ziv parsing of documents against the corpus itself.

The reference is cut into blocks at content-defined anchors: all windows of 50
words whose smallest 8-word hash is the same lie in one block, wherever they
stand.  Every distinct block is indexed once, with the smallest ``doc_id`` that
holds it.  A document is parsed greedily from left to right against the index:
consecutive blocks that an earlier document holds form one factor, which may run
across any number of reference blocks.  Where a factor ends, the block at the
boundary equals no indexed block, yet may share windows with some; these windows
are compared one by one with those of the indexed blocks at the same anchor.  A
factor of 50 words or more becomes a duplicate span.

So only blocks (one per twenty words or so) and boundary windows are shuffled,
and copies collapse before they meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import WorkFolder, keyed, work_folder
from leadscope.llm.words import SpanHash, split_words, text_slices

WINDOW = 50
ANCHOR = 8
DOC = ["doc_id", "key_a"]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def reference_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of each document: anchor and content hashes, and the first words of its first and last window."""
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        at = words.windows(WINDOW)
        if not len(at):
            continue
        span = SpanHash(words.hashes())
        grams = np.arange(len(words.start) - ANCHOR + 1)
        anchor = sliding_minimum(span(grams, grams + ANCHOR), WINDOW - ANCHOR + 1)[at]
        new = np.ones(len(at), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (at[1:] != at[:-1] + 1)
        start, last = at[new], at[np.append(np.flatnonzero(new)[1:], len(at)) - 1]
        row = words.row[start]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor[new].view(np.int64)),
                pa.array(span(start, last + WINDOW).view(np.int64)),
                batch["doc_id"].cast(pa.int64()).take(pa.array(row)),
                batch["key_a"].take(pa.array(row)),
                pa.array((start - words.first[row]).astype(np.int32)),
                pa.array((last - words.first[row]).astype(np.int32)),
            ],
            ["anchor", "content", *DOC, "start", "last"],
        )


def boundary_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every window inside the given blocks."""
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        blocks = batch["blocks"]
        parts = blocks.flatten()
        row = np.repeat(np.arange(batch.num_rows), np.diff(blocks.offsets.to_numpy()))
        start, last = (parts.field(name).to_numpy().astype(np.int64) for name in ("start", "last"))
        count = last - start + 1
        row = np.repeat(row, count)
        local = np.repeat(start, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = words.first[row] + local
        value = SpanHash(words.hashes())(at, at + WINDOW)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(value.view(np.int64)),
                batch["doc_id"].take(pa.array(row)),
                batch["key_a"].take(pa.array(row)),
                pa.array(local.astype(np.int32)),
            ],
            ["window", *DOC, "start"],
        )


def factors(matches: list[dict], shortest: int = WINDOW) -> list[tuple[int, int]]:
    """Greedy parse: join matched runs of window starts into the longest factors, as word spans."""
    spans: list[tuple[int, int]] = []
    for start, last in sorted((m["start"], m["last"]) for m in matches):
        end = last + shortest
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's words without the duplicate spans."""
    for batch in text_slices(batches):
        totals, removed, kept = [], [], []
        for text, matches in zip(batch["text"].to_pylist(), batch["matches"].to_pylist(), strict=True):
            words = (text or "").encode().split()
            totals.append(len(words))
            for start, end in reversed(factors(matches or [])):
                del words[start:end]
            removed.append(totals[-1] - len(words))
            kept.append(b" ".join(words).decode())
        columns = [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_text"])


def repeated_windows(documents: DataFrame, work: WorkFolder) -> DataFrame:
    """Per document, the runs of windows that a document with a smaller id holds too."""
    blocks = work.save(
        documents.where("doc_id is not null").select("doc_id", "text", "key_a").mapInArrow(
            reference_blocks, "anchor bigint, content bigint, doc_id bigint, key_a bigint, start int, last int"
        ),
        "blocks",
    )
    shared = blocks.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = work.save(shared.where("low < high").select("anchor"), "shared")
    blocks = work.save(blocks.join(shared, "anchor"), "shared-blocks")
    index = work.save(blocks.groupBy("anchor", "content").agg(F.min("doc_id").alias("first")), "index")
    varied = index.groupBy("anchor").agg(F.count("*").alias("kinds"))
    index = work.save(index.join(varied, "anchor").select("anchor", "content", "first", (F.col("kinds") > 1).alias("varied")), "varied")
    found = blocks.join(index, ["anchor", "content"])
    found = work.save(found.select(*DOC, "start", "last", (F.col("first") < F.col("doc_id")).alias("known"), "varied"), "found")

    open_blocks = found.where("varied and not known").groupBy(*DOC).agg(F.collect_list(F.struct("start", "last")).alias("blocks"))
    windows = work.save(
        documents.select("doc_id", "text", "key_a").join(open_blocks, DOC)
        .mapInArrow(boundary_windows, "window bigint, doc_id bigint, key_a bigint, start int"),
        "windows",
    )
    earlier = windows.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    earlier = work.save(earlier.where("low < high").select("window", "low"), "earlier")
    partial = windows.join(earlier, "window").where("doc_id > low").select(*DOC, "start", F.col("start").alias("last"))
    return found.where("known").select(*DOC, "start", "last").union(partial)


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_words, n_removed, kept_text``, the kept words joined by one space.

    A word goes if a window of 50 words around it also starts in a document with
    a smaller ``doc_id``.  Null and empty texts have no words.  Repeated rows lose
    the same words, and rows without ``doc_id`` lose none.
    """
    documents = keyed(docs)
    with work_folder(docs.sparkSession, "substring-dedup") as work:
        matches = (
            repeated_windows(documents, work)
            .distinct()
            .groupBy(*DOC)
            .agg(F.collect_list(F.struct("start", "last")).alias("matches"))
            .checkpoint()
        )
    return (
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "key_a")
        .join(matches, DOC, "left")
        .mapInArrow(cut_spans, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    )
