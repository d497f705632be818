import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from leadscope.operators.joins import broadcast_bounded
from leadscope.operators.metros import metro_name_conflicts
from leadscope.functions import segment_tokens, user_id
from leadscope.operators import profiles as prof
from leadscope.operators import scoring as sc
from leadscope.streaming import jobs


def test_visitor_id_rules(spark):
    # Made-up targeting strings covering the tag rules.
    cases = [
        ("a=1;jy=u1;jy=u2", "u1"),
        ("xjy=a=b", "a"),
        (None, ""),
        ("jy=", ""),
        ("pos=top", ""),
        ("JY=x;jy=y", "y"),
        ("jy=u5=x", "u5"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(user_id("t")).collect()]
    assert got == [w for _, w in cases]


def test_segment_token_rules(spark):
    cases = [
        ("101,102", ["101", "102"]),
        ("102|901", ["102", "901"]),
        ("101|102,104", ["101|102", "104"]),
        ("902, 101", [" 101", "902"]),
        ("", []),
        (None, []),
        ("7,7,,031", ["031", "7"]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [list(r[0]) for r in df.select(segment_tokens("s")).collect()]
    assert got == [w for _, w in cases]


def test_profiles_ignore_order_and_repeats(spark):
    rows = [("jy=a", "1", "5,6"), ("jy=a", "1", "6|7"), ("jy=a", "1", "6|7"), ("jy=a", "2", None), (None, "1", "9")]
    df = spark.createDataFrame(rows, "custom_targeting string, metro_id string, audience_segment_ids string")
    got = {(r["user_id"], r["metro_id"]): list(r["segments"]) for r in prof.user_segment_profiles(df).collect()}
    assert got == {("a", "1"): ["5", "6", "7"], ("a", "2"): [], ("", "1"): ["9"]}


def test_score_counts_a_shared_slot_once(spark):
    weights = spark.createDataFrame(
        [(0, 1, 10, 0.5), (0, 1, 11, 0.5), (0, 2, 12, -2.0), (0, 3, 99, 7.0)],
        "model_id int, slot int, segment_id bigint, weight double",
    )
    roles = spark.createDataFrame([(99, "lead", "n")], "segment_id bigint, role string, note string")
    profiles = spark.createDataFrame(
        [("a", "1", ["10", "11"], 0), ("b", "1", ["012", "99"], 0), ("c", "1", ["10", "12"], 0)],
        "user_id string, metro_id string, segments array<string>, model_id int",
    )
    got = {r["user_id"]: r["score"] for r in sc.score_routed(profiles, sc.token_weights(weights, roles)).collect()}
    assert abs(got["a"] - 1 / (1 + 2.718281828459045 ** -0.5)) < 1e-12
    assert got["b"] == 0.5
    assert abs(got["c"] - 1 / (1 + 2.718281828459045 ** 1.5)) < 1e-12


def test_hourly_stream_drops_rows_beyond_lateness(spark, tmp_path):
    # Made-up delivery files: the third carries one row far older than the lateness limit allows.
    landing = tmp_path / "landing"
    landing.mkdir()
    t0 = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    files = [
        ("imp_20260302_10.log.gz", [t0, t0 + dt.timedelta(minutes=5)]),
        ("imp_20260306_10.log.gz", [t0 + dt.timedelta(days=4)]),
        ("imp_20260306_11.log.gz", [t0 + dt.timedelta(hours=1), t0 + dt.timedelta(days=4, hours=1)]),
    ]
    schema = pa.schema([("event_time", pa.timestamp("us", tz="UTC")), ("file_name", pa.string()), ("metro_id", pa.string())])
    for i, (name, times) in enumerate(files):
        path = landing / f"{i:03d}.parquet"
        pq.write_table(pa.table({"event_time": times, "file_name": [name] * len(times), "metro_id": ["7"] * len(times)}, schema=schema), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    out = str(tmp_path / "out")
    spark_schema = spark.read.parquet(str(landing)).schema
    jobs.stream_hourly(spark, str(landing), spark_schema, str(tmp_path / "ckpt"), out, files_per_batch=1)
    counts = {(r["hour"].replace(tzinfo=None), r["n_rows"]) for r in jobs.hourly_counts(spark, out).collect()}
    dropped = {r["file_name"]: r["dropped_rows"] for r in jobs.dropped_rows(spark, out).collect()}
    assert dropped == {"imp_20260306_11.log.gz": 1}
    assert sum(n for _, n in counts) == 4


def test_catalog_csv_reader(spark, tmp_path):
    # Made-up catalog export: a quoted name with a comma, a retired row, and a header repeated mid-file.
    text = (
        "slot,segment_id,segment_name\n"
        '1,101,Condo\n2,102,"Luxury, waterfront"\n3,NULL,Retired\n'
        "slot,segment_id,segment_name\n"
        "4,104,Renter\n4,104,Renter\n"
    )
    path = tmp_path / "catalog.csv"
    path.write_text(text)
    from leadscope.operators.catalog import clean_segment_catalog
    from leadscope.sources.catalog_files import read_segment_catalog

    raw = read_segment_catalog(spark, str(path))
    assert raw.count() == 5
    clean = {tuple(r) for r in clean_segment_catalog(raw).collect()}
    assert clean == {(1, 101, "Condo"), (2, 102, "Luxury, waterfront"), (4, 104, "Renter")}


def test_raw_log_files_round_trip(spark, tmp_path):
    # Made-up delivery file: '^' delimited, a repeated header, a short line and an empty line.
    header = "Time^LineItemId^CreativeId^AdUnitId^CustomTargeting^Metro^MetroId^DeviceCategory^Browser^AudienceSegmentIds"
    lines = [
        header,
        "2026-03-09-01:02:03^1^2^3^jy=u1^Portland OR^11^Desktop^Chrome^101,102",
        header,
        "2026-03-09-01:05:00^^2^3^^Austin TX^12^^^",
        "short^line",
        "",
    ]
    path = tmp_path / "imp_20260309_01_s000.log"
    path.write_text("\n".join(lines) + "\n")
    from leadscope.sources import log_files as lf

    raw = lf.read_log_files(spark, str(path))
    assert [r["line_no"] for r in raw.orderBy("line_no").collect()] == [1, 2, 3, 4, 5, 6]
    classified = lf.classify_lines(raw)
    rows = lf.parsed_rows(classified).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [2, 4]
    assert rows[1]["line_item_id"] is None and rows[1]["custom_targeting"] == ""
    assert rows[0]["event_time"].replace(tzinfo=None) == dt.datetime(2026, 3, 9, 1, 2, 3)
    q = {r["line_no"]: (r["reason"], r["n_fields"]) for r in lf.quarantine(classified).collect()}
    assert q == {5: ("field_count", 2), 6: ("empty", 0)}


def test_files_of_the_same_name_keep_their_own_rows(spark, tmp_path):
    from leadscope.sources import log_files as lf

    for folder in ("a", "b"):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "part-0.log").write_text(f"Time^LineItemId\n2026-03-09-01:02:03^{len(folder)}\n")
    lines = lf.read_log_files(spark, str(tmp_path / "*"))
    assert lf.parsed_rows(lf.classify_lines(lines)).count() == 2


def test_lookups_follow_their_table(spark, tmp_path):
    path = str(tmp_path / "lookup")
    spark.range(1).write.parquet(path)
    assert broadcast_bounded(spark.read.parquet(path)).count() == 1
    spark.range(3).write.mode("overwrite").parquet(path)
    assert broadcast_bounded(spark.read.parquet(path)).count() == 3


def test_metro_names_and_ids_in_conflict(spark):
    rows = spark.createDataFrame([("A", "1"), ("A", "1"), ("B", "1"), ("B", "2"), ("C", "3")], "metro string, metro_id string")
    got = {tuple(r[:2]): (r["others"], r["n_rows"]) for r in metro_name_conflicts(rows).collect()}
    assert got == {("id_with_many_names", "1"): (["A", "B"], 3), ("name_with_many_ids", "B"): (["1", "2"], 2)}
