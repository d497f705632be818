"""Tables kept current by upserts, and the daily score table built on them."""

import random

import pytest
from leadscope.operators.sketches import heavy_hitters
from leadscope.operators.traffic import segment_cooccurrence
from leadscope.sources.keyed_table import read_keyed, upsert

SCHEMA = "k int, day int, v string"


def test_upserts_keep_one_row_per_key(spark, tmp_path):
    path, pick, want = str(tmp_path / "table"), random.Random(1), {}
    for _ in range(5):
        rows = {k: (pick.randint(0, 9), str(pick.random())) for k in pick.sample(range(60), 12)}
        for _ in range(2):
            upsert(spark.createDataFrame([(k, *r) for k, r in rows.items()], SCHEMA), path, ["k"], newest="day", buckets=8)
        want |= {k: r for k, r in rows.items() if k not in want or r[0] >= want[k][0]}
        got = read_keyed(spark, path).collect()
        assert len(got) == len(want) and {r["k"]: (r["day"], r["v"]) for r in got} == want


def test_an_upsert_touches_only_its_buckets_and_counts_when_complete(spark, tmp_path):
    path = str(tmp_path / "table")
    upsert(spark.createDataFrame([(k, 0, "old") for k in range(40)], SCHEMA), path, ["k"], buckets=8)
    before = {f: f.stat().st_mtime_ns for f in (tmp_path / "table" / "data").rglob("*.parquet")}
    upsert(spark.createDataFrame([(3, 0, "new")], SCHEMA), path, ["k"])
    after = {f: f.stat().st_mtime_ns for f in (tmp_path / "table" / "data").rglob("*.parquet")}
    assert before.items() <= after.items() and len(after) == len(before) + 1
    (tmp_path / "table" / "state" / "upsert=2" / "_SUCCESS").unlink()
    assert {r["v"] for r in read_keyed(spark, path).collect()} == {"old"}


def test_an_empty_upsert_changes_nothing(spark, tmp_path):
    upsert(spark.createDataFrame([], SCHEMA), str(tmp_path / "table"), ["k"])
    with pytest.raises(FileNotFoundError):
        read_keyed(spark, str(tmp_path / "table"))


def test_pairs_of_many_segments(spark):
    pick = random.Random(6)
    profiles = [[str(s) for s in pick.sample(range(0, 60_000, 7), pick.choice([0, 1, 5, 60]))] + ["unknown"] for _ in range(50)]
    want = {}
    for tokens in profiles:
        ids = sorted(int(t) for t in tokens[:-1])
        for i, a in enumerate(ids):
            for b in ids[i + 1 :]:
                want[a, b] = want.get((a, b), 0) + 1
    table = spark.createDataFrame([(p,) for p in profiles], "segments array<string>")
    ids = spark.createDataFrame([(i,) for i in range(60_000)], "segment_id bigint")
    assert {(r[0], r[1]): r[2] for r in segment_cooccurrence(table, ids).collect()} == want


def test_heavy_hitters_stay_within_their_bounds(spark):
    # Made-up visitors: two hold 5 % and 1.2 % of all rows, one 0.4 %, and the rest one row each.
    visitors = ["a"] * 5000 + ["b"] * 1200 + ["c"] * 400 + [""] * 20_000 + [f"v{i}" for i in range(73_400)]
    random.Random(2).shuffle(visitors)
    rows = spark.createDataFrame([(f"jy={v}",) for v in visitors], "custom_targeting string").repartition(9)
    got = {r["user_id"]: r["est_rows"] for r in heavy_hitters(rows).collect()}
    assert got.keys() == {"a", "b"}
    assert abs(got["a"] - 5000) <= 100 and abs(got["b"] - 1200) <= 100
