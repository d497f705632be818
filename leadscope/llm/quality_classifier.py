"""Quality classifier: a linear support-vector machine over Naive Bayes features.

A document's features are indicators of its hashed byte n-grams, and of runs of
three words by which of them repeat the word before.  Each is scaled by the log
ratio of its rates in good and bad documents.  The ratios come from a bounded
sample of the labels.  The hinge-loss model is fitted by dual coordinate descent on
a part of it, and its margins are turned into probabilities on rows it wasn't
fitted on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.llm.tables import work_folder
from leadscope.llm.words import split_words, text_bytes, text_slices

GRAM = 3
SPACE_BITS = 18
SPACE = (1 << SPACE_BITS) + 8
# Labels, about, that are used at all; so many are small enough to send to every task.
LABELS = 50_000
# Labelled rows, and n-grams in them, about, that the support-vector machine is fitted and calibrated on.
FIT_ROWS = 6_000
FIT_GRAMS = 20_000_000
PENALTY = 1.0
EPOCHS = 12
SMOOTHING = 1.0


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram numbers of each text, and the texts' numbers, in text order."""
    data, offsets = text_bytes(texts)
    if len(data) < GRAM:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    wide = data.astype(np.uint32)
    value = sum(wide[i : len(wide) - GRAM + 1 + i] << np.uint32(8 * i) for i in range(GRAM))
    value = (value * np.uint32(2654435761)) >> np.uint32(32 - SPACE_BITS)
    inside = row[: len(value)] == row[GRAM - 1 :]
    words = split_words(texts)
    hashes, run = words.hashes(), words.windows(4)
    repeats = (hashes[1:] == hashes[:-1]).astype(np.int64)
    pattern = repeats[run] + 2 * repeats[run + 1] + 4 * repeats[run + 2] + (1 << SPACE_BITS)
    both = np.unique(
        np.concatenate(
            (row[: len(value)][inside] * SPACE + value[inside].astype(np.int64), words.row[run] * SPACE + pattern)
        )
    )
    return both % SPACE, both // SPACE


def class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Good and bad documents of one task that hold each n-gram."""
    counts = np.zeros((2, SPACE), np.int64)
    for batch in text_slices(batches):
        gram, row = indicators(batch["text"])
        good = batch["label"].to_numpy()[row] == 1
        for side in (0, 1):
            counts[side] += np.bincount(gram[good == side], minlength=SPACE)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["gram", "bad", "good"])


def log_count_ratios(counts: pa.Table) -> np.ndarray:
    good, bad = np.full(SPACE, SMOOTHING), np.full(SPACE, SMOOTHING)
    gram = counts["gram"].to_numpy()
    good[gram] += counts["good"].to_numpy()
    bad[gram] += counts["bad"].to_numpy()
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int) -> np.ndarray:
    """Weights of the hinge-loss model by dual coordinate descent; rows are (positions, values) of unit length."""
    weights, dual = np.zeros(size), np.zeros(len(rows))
    share = np.bincount((labels > 0).astype(int), minlength=2) / max(1, len(labels))
    bound = PENALTY / np.maximum(2 * share[(labels > 0).astype(int)], 1e-9)
    order = np.random.default_rng(3)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, value = rows[i]
            step = 1 - labels[i] * (weights[at] @ value)
            new = min(max(dual[i] + step, 0.0), bound[i])
            if new != dual[i]:
                weights[at] += (new - dual[i]) * labels[i] * value
                dual[i] = new
    return weights


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns margins into probabilities."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    design, line = np.stack([margins, np.ones(len(margins))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ line, -30, 30)))
        slope = design.T @ (p - target) + 1e-3 * (line - [1.0, 0.0])
        line = line - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), slope)
    return float(max(line[0], 1e-3)), float(line[1])


def scaled_row(gram: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    value = ratios[gram]
    return gram, value / max(np.sqrt(value @ value), 1e-9)


def fit(ratios: np.ndarray, rows: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float, float]:
    """N-gram weights with the ratios folded in, and the calibration from every fifth row."""
    scaled = [scaled_row(gram, ratios) for gram in rows]
    held = np.arange(len(rows)) % 5 == 0
    weights = fit_hinge([r for r, h in zip(scaled, held, strict=True) if not h], np.where(good[~held], 1.0, -1.0), len(ratios))
    margins = np.array([weights[at] @ value for (at, value), h in zip(scaled, held, strict=True) if h])
    return weights * ratios, *(calibrate(margins, good[held]) if len(margins) else (1.0, 0.0))


def hashed_share(share: float, *columns: str) -> Column:
    """True for about ``share`` of all rows, the same ones in every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a document is good, for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``label`` (1 good, 0 bad); null labels are
    ignored, and several labels of one document count as its smallest.  Null and
    empty texts have no features and get the score of the offset alone.  Without
    labelled documents every score is 0.5.  The fit uses about ``LABELS`` labels at most.
    """
    labels = labels.where("label is not null").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    with work_folder(docs.sparkSession, "quality-classifier") as work:
        labels = work.save(labels, "labels")
        used = labels.where(hashed_share(LABELS / max(1, labels.count()), "doc_id"))
        labelled = work.save(docs.select("doc_id", "text").join(F.broadcast(used), "doc_id"), "labelled")
        total = labelled.count()
        counts = labelled.select("text", "label").mapInArrow(class_counts, "gram bigint, bad bigint, good bigint")
        counts = counts.groupBy("gram").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
        ratios = log_count_ratios(counts)
        grams = counts["bad"].to_numpy().sum() + counts["good"].to_numpy().sum()
        chosen = hashed_share(min(FIT_ROWS / max(1, total), FIT_GRAMS / max(1, grams)), "doc_id", "text")

        def sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                gram, row = indicators(batch["text"])
                offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                grams = pa.ListArray.from_arrays(pa.array(offsets), pa.array(gram.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["label"], grams], ["doc_id", "label", "grams"])

        sample = labelled.where(chosen).mapInArrow(sample_rows, "doc_id bigint, label int, grams array<int>").toArrow()
        sample = sample.sort_by("doc_id")
    good = sample["label"].to_numpy() == 1
    rows = [np.asarray(x.values) for x in sample["grams"]]
    model = docs.sparkSession.sparkContext.broadcast((ratios, *fit(ratios, rows, good)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ratios, weights, slope, offset = model.value
        for batch in text_slices(batches):
            gram, row = indicators(batch["text"])
            n = batch.num_rows
            length = np.sqrt(np.bincount(row, ratios[gram] ** 2, n))
            margin = np.bincount(row, weights[gram], n) / np.maximum(length, 1e-9)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-(slope * margin + offset))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(score, "doc_id bigint, score double")
