"""Periodic runs: stretches of words that repeat with one period at least three times.

Two places of a text whose following words agree for a while, but whose words
before and after that differ, are a maximal pair.  If they agree for at least
twice their distance, the text between and after them is a run, and it is already
complete at both ends.  All maximal pairs come from the tree of LCP intervals of
the text's sorted suffixes, taken from the leaves to the root.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.words import SpanHash, split_words, text_slices

SHORTEST = 24
REPEATS = 3
# Places that begin a run and its second repeat agree for at least this many words:
# for a period p that is max(SHORTEST - p, (REPEATS - 1) * p).
AGREE = min(max(SHORTEST - p, (REPEATS - 1) * p) for p in range(1, SHORTEST))


def repeated_places(words: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Places whose next ``AGREE`` words come again in the same text."""
    at = np.arange(max(0, len(words) - AGREE + 1))
    at = at[row[at] == row[at + AGREE - 1]]
    window = SpanHash(words)(at, at + AGREE) ^ (row[at].astype(np.uint64) << np.uint64(40))
    _, which, count = np.unique(window, return_inverse=True, return_counts=True)
    return at[count[which] > 1]


def suffix_ranks(words: np.ndarray, row: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """For every power of two, ranks of the stretches of that many words, until those at ``places`` all differ.

    Equal ranks mean equal words in one text.  Stretches that reach past the end
    of their text are cut there and rank before longer ones.
    """
    _, word = np.unique(words, return_inverse=True)
    _, rank = np.unique(row * np.int64(len(words) + 1) + word, return_inverse=True)
    ranks, size = [rank + 1], 1
    end = np.searchsorted(row, row, "right")
    while len(np.unique(ranks[-1][places])) < len(places):
        after = np.arange(len(words)) + size
        inside = after < end
        following = np.where(inside, ranks[-1][np.where(inside, after, 0)], 0)
        _, rank = np.unique(ranks[-1] * np.int64(len(words) + 2) + following, return_inverse=True)
        ranks.append(rank + 1)
        size *= 2
    return ranks


def common_lengths(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many words agree from the places ``a`` and ``b`` on, ``end`` being the end of the text of each pair."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    for power in range(len(ranks) - 1, -1, -1):
        size = 1 << power
        fits = np.maximum(a, b) + size <= end
        same = fits & (ranks[power][np.where(fits, a, 0)] == ranks[power][np.where(fits, b, 0)])
        for x in (a, b, length):
            x[same] += size
    return length


def maximal_pairs(places: list[int], common: list[int], left: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of every run among suffixes sorted by their words.

    ``common[i]`` words agree between the suffixes at ``places[i - 1]`` and
    ``places[i]``; ``left`` holds the word before each place.  Intervals are joined
    from the longest agreement to the shortest, the smaller list of places into the
    larger.  Each list keeps its places in text order with their left words
    beside them: places of a run lie one period apart with none between, so only
    neighbours whose left words differ can start one.
    """
    first, last = list(range(len(places))), list(range(len(places)))
    lists = [[p] for p in places]
    for edge in sorted(range(1, len(places)), key=lambda i: -common[i]):
        length = common[edge]
        if length < AGREE:
            return
        low, high = first[edge - 1], last[edge]
        small, large = lists[low], lists[edge]
        if len(small) > len(large):
            small, large = large, small
        spots = [bisect(large, p) for p in small]
        for k, (p, spot) in enumerate(zip(small, spots, strict=True)):
            if spot and (not k or spots[k - 1] < spot):
                q = large[spot - 1]
                if left[p] != left[q] and (REPEATS - 1) * (p - q) <= length and length + p - q >= SHORTEST:
                    yield q, length + p - q, p - q
            if spot < len(large) and (k + 1 == len(small) or spots[k + 1] > spot):
                q = large[spot]
                if left[p] != left[q] and (REPEATS - 1) * (q - p) <= length and length + q - p >= SHORTEST:
                    yield p, length + q - p, q - p
        if len(small) > 8:
            large += small
            large.sort()
        else:
            for k, (p, spot) in enumerate(zip(small, spots, strict=True)):
                large.insert(spot + k, p)
        first[high], last[low] = low, high
        lists[low] = large


def runs_of(words: np.ndarray, row: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of several texts, whose word hashes follow each other in ``words``; ``row`` numbers the texts."""
    repeated = repeated_places(words, row)
    chosen = np.isin(row, row[repeated])
    back = np.flatnonzero(chosen)
    words, row, places = words[chosen], row[chosen], np.searchsorted(back, repeated)
    if not len(places):
        return []
    ranks = suffix_ranks(words, row, places)
    places = places[np.argsort(ranks[-1][places], kind="stable")]
    common = np.zeros(len(places), np.int64)
    common[1:] = common_lengths(ranks, places[:-1], places[1:], np.searchsorted(row, row[places[1:]], "right"))
    common[1:][row[places[1:]] != row[places[:-1]]] = 0
    before = np.where((places > 0) & (row[places - 1] == row[places]), ranks[0][places - 1], 0)
    found: list[tuple[int, int, int]] = []
    cuts = [0, *np.flatnonzero(common[1:] < AGREE) + 1, len(places)]
    left = dict(zip(places.tolist(), before.tolist(), strict=True))
    for a, b in zip(cuts, cuts[1:]):
        if b > a + 1:
            found += maximal_pairs(places[a:b].tolist(), common[a:b].tolist(), left)
    return [(int(back[start]), length, period) for start, length, period in found]


def runs_and_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text, and its words without the repeats."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    for batch in text_slices(batches):
        words = split_words(batch["text"])
        row, first = words.row, words.first
        runs: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        change = np.zeros(len(row) + 1, np.int64)
        for start, length, period in sorted(runs_of(words.hashes(), row), key=lambda run: (run[0], run[2])):
            text = row[start]
            runs[text].append({"start": start - int(first[text]), "length": length, "period": period})
            change[start + period] += 1
            change[start + length] -= 1
        kept = np.cumsum(change[:-1]) == 0
        columns = [batch["doc_id"], pa.array(runs, kind), joined(words.data, words.start[kept], words.end[kept], np.bincount(row[kept], minlength=batch.num_rows))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])


def joined(data: np.ndarray, start: np.ndarray, end: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Texts of ``counts`` words each, the words being the bytes ``start:end`` of ``data``, joined by one space."""
    size = end - start + 1
    offsets = np.concatenate(([0], np.cumsum(size)))
    source = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)
    text = np.where(source < len(data), data[np.minimum(source, max(0, len(data) - 1))], 32).astype(np.uint8) if len(data) else np.zeros(0, np.uint8)
    text[offsets[1:] - 1] = 32
    last = np.cumsum(counts)
    keep = np.ones(len(text), bool)
    keep[offsets[last[counts > 0]] - 1] = False
    sizes = np.diff(np.concatenate(([0], offsets[last]))) - (counts > 0)
    ends = np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(counts), pa.py_buffer(ends), pa.py_buffer(text[keep])).cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, its ``runs`` (start, length, period) and ``collapsed``, the text with each run cut to one period.

    Words are numbered from 0.  A run has at least 24 words and three repeats of
    its smallest period, and no neighbouring word continues it.  Collapsed words
    are joined by one space.  Null and empty texts have no runs and an empty
    text; repeated rows get equal results.
    """
    kind = f"{docs.schema['doc_id'].dataType.simpleString()}"
    return docs.select("doc_id", "text").mapInArrow(
        runs_and_rest, f"doc_id {kind}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most repeats, and digests of all runs and of the collapsed text.

    Of equally many repeats the earliest run counts, then the one of the smallest
    period.  Without a run its four columns are null.
    """
    run = "named_struct('start', r.start, 'length', r.length, 'period', r.period)"
    better = "r.length * best.period > best.length * r.period"
    best = F.expr(f"aggregate(slice(runs, 2, size(runs)), runs[0], (best, r) -> if({better}, {run}, best))")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = collapse_runs(docs).withColumn("best", F.when(F.size("runs") > 0, best))
    return found.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
