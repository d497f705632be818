"""Periodic runs against a search over all periods, on words made up for the test."""

import hashlib
import random
from fractions import Fraction

from leadscope.llm.periodic_runs import collapse_runs, run_digests

SCHEMA = "doc_id bigint, text string, runs int, collapsed int"


def all_runs(words):
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, period))
            if end > start and length >= max(24, 3 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_texts():
    pick = random.Random(8)
    texts = [None, "", " \n\t", "one", "a " * 23, "a " * 24, "x " + "a\n" * 500, "a b " * 12, "a b c d e f g h i " * 3]
    for _ in range(250):
        words = []
        while len(words) < pick.choice([20, 60, 200]):
            letters = pick.choice(["a", "ab", "abc", "abcdefghijkl"])
            words += pick.choices(letters, k=pick.randint(1, 14)) * pick.choice([1, 1, 3, 4, 15])
        texts.append(pick.choice([" ", "\n", "  \t"]).join(words))
    passage = " ".join(f"w{i}" for i in range(40))
    return [*texts, f"start {passage} middle {passage} more {passage}", texts[6]]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_runs_and_digests(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], SCHEMA)
    found = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    digests = {r["doc_id"]: r for r in run_digests(docs).collect()}
    with_runs = 0
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = all_runs(words)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == kept
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        top = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(digests[i]) == (i, len(runs), *top, sha(lines), sha(kept))
        with_runs += bool(runs)
    assert with_runs > 100


def test_empty_table(spark):
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
