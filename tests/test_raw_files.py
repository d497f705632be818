"""Training from raw files, and model stores that keep runs apart."""

import pytest
from pyspark.sql import functions as F

from leadscope.functions import parse_log_time
from leadscope.operators.metros import resolve_metro_ids
from leadscope.operators.sampling import NoPositivesError
from leadscope.plans import training
from leadscope.plans.inputs import Inputs
from leadscope.sources.log_files import read_log_files
from leadscope.sources.model_store import publish_run, read_models

HEADER = "Time^CustomTargeting^Metro^MetroId^AudienceSegmentIds"


def test_large_files_are_read_in_splits(spark, tmp_path):
    for name, n in (("a", 5000), ("b", 1), ("c", 2500)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.log").write_text("".join(f"{name} line {i + 1}\r\n" for i in range(n)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        landed = str(tmp_path / "landed")
        lines = read_log_files(spark, str(tmp_path / "[abc]"), landed).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert spark.read.parquet(landed).select("file_name", "split").distinct().count() > 8
    assert len(lines) == 7501
    assert all(r["line"] == f"{r['file_name'].split('/')[-2]} line {r['line_no']}" for r in lines)


def write_day(folder, leads=True):
    """Made-up delivery files: visitors with segment 101 submit leads (900), those with 102 don't."""
    for part in range(2):
        rows = [HEADER]
        for i in range(part, 60, 2):
            segments = "101,900" if leads and i % 3 == 0 else "102" if i % 2 else "102|103"
            rows.append(f"2026-03-09-01:{i:02}:00^jy=u{i}^{'Austin TX' if i % 4 else 'Boise ID'}^{12 if i % 4 else 13}^{segments}")
        (folder / f"{part}").mkdir(parents=True)
        (folder / f"{part}" / "day.log").write_text("\n".join([*rows[:9], HEADER, "short^line", *rows[9:]]) + "\n")


@pytest.fixture
def parameters(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text(
        'slot,id,name\n1,101,"Buyers, new"\n2,102,Renters\n3,103,Owners\nx,104,Bad slot\n5,1o5,Bad id\n6,NULL,Retired\n'
    )
    metros = spark.createDataFrame([("Austin",), ("Boise",), ("Nowhere",)], "metro_name string")
    return str(tmp_path / "catalog.csv"), metros, spark.createDataFrame([(900, "lead", "")], "segment_id bigint, role string, note string")


def test_training_from_files(spark, tmp_path, parameters):
    write_day(tmp_path / "logs")
    out = str(tmp_path / "out")
    models = training.train_from_log_files(spark, str(tmp_path / "logs" / "*"), *parameters, output=out)
    weight = {(r["model_id"], r["segment_id"]): r["weight"] for r in models.collect()}
    assert set(weight) == {(m, s) for m in (0, 12, 13) for s in (101, 102, 103)}
    assert weight[0, 101] > 0 > weight[0, 102]
    assert {r["reason"] for r in spark.read.parquet(f"{out}/quarantine").collect()} == {"field_count"}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/catalog_quarantine").collect()} == {
        ("x", "104", "Bad slot", "bad_slot"), ("5", "1o5", "Bad id", "bad_id"),
    }


def test_training_without_leads_fails(spark, tmp_path, parameters):
    write_day(tmp_path / "logs", leads=False)
    with pytest.raises(NoPositivesError):
        training.train_from_log_files(spark, str(tmp_path / "logs" / "*"), *parameters)


def test_a_new_run_replaces_all_models(spark, tmp_path):
    store = str(tmp_path / "models")
    models = spark.createDataFrame([(0, 1, 5, 0.1), (7, 1, 5, 0.2)], "model_id int, slot int, segment_id bigint, weight double")
    publish_run(models, store)
    assert {r["model_id"] for r in read_models(spark, store).collect()} == {0, 7}
    publish_run(models.where("model_id = 0").withColumn("weight", F.lit(0.3)), store)
    assert [(r["model_id"], r["weight"]) for r in read_models(spark, store).collect()] == [(0, 0.3)]
    (tmp_path / "models" / "run=00000009-broken-off").mkdir()
    assert read_models(spark, store).count() == 1


def test_retraining_without_a_metro_equals_a_first_run(spark, small_dir, tmp_path):
    full = Inputs(spark, small_dir)
    used, fresh = str(tmp_path / "used"), str(tmp_path / "fresh")
    first = training.fit_and_store(training.TrainingData(full), used, iterations=2)
    metro = max(r["model_id"] for r in first.select("model_id").distinct().collect())
    rest = {"impressions": full.impressions.where(F.col("metro_id") != str(metro))}
    again, alone = (
        {tuple(r) for r in training.fit_and_store(training.TrainingData(Inputs(spark, small_dir, tables=rest)), out, iterations=2).collect()}
        for out in (used, fresh)
    )
    assert metro > 0 and again == alone and metro not in {r[0] for r in again}


def test_metro_ids_beyond_an_integer_are_no_candidates(spark):
    rows = spark.createDataFrame([("Austin TX", "99999999999"), ("Boise ID", "13")], "metro string, metro_id string")
    names = spark.createDataFrame([("Austin",), ("Boise",)], "metro_name string")
    assert [tuple(r) for r in resolve_metro_ids(rows, names).collect()] == [("Boise", 13)]


def test_times_that_do_not_exist(spark):
    texts = ["2026-03-09-01:02:59", "2026-03-09-01:02:60", "2026-02-30-01:02:03", "2026-03-09-24:00:00", "2026-03-09 01:02:03", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_log_time("t").alias("t")).collect()
    assert [r["t"] is None for r in rows] == [False] + [True] * 5
