import math

from pyspark.sql import functions as F

from leadscope.operators import sampling as smp
from tests.oracle import rows_of, spark_rows


def _examples(spark):
    # Made-up examples: 400 visitors, every seventh one a lead, plus an anonymous profile.
    rows = [(f"u{i}", str(600 + i % 5), 1 if i % 7 == 0 else 0, [i % 11]) for i in range(400)]
    rows.append(("", "601", 0, []))
    return spark.createDataFrame(rows, "user_id string, metro_id string, label int, feature_idx array<int>")


def test_rebalance_ignores_partitioning(spark):
    ex = _examples(spark)
    a = smp.rebalance_classes(ex, 3.5, 0.5)
    b = smp.rebalance_classes(ex.repartition(7, "metro_id").sortWithinPartitions(F.rand(3)), 3.5, 0.5)
    assert rows_of(spark_rows(a)) == rows_of(spark_rows(b))


def test_rebalance_copies_follow_rate(spark):
    out = smp.rebalance_classes(_examples(spark), 3.5, 0.5).collect()
    assert all(r["copies"] in (3, 4) for r in out if r["label"] == 1)
    assert all(r["copies"] == 1 for r in out if r["label"] == 0)


def test_poisson_sampling_matches_distribution(spark):
    ex = _examples(spark)
    rate_p, rate_n = 3.5, 0.5
    a = smp.rebalance_classes_sampled(ex, rate_p, rate_n, seed=5)
    b = smp.rebalance_classes_sampled(ex.repartition(5), rate_p, rate_n, seed=5)
    c = smp.rebalance_classes_sampled(ex, rate_p, rate_n, seed=6)
    assert rows_of(spark_rows(a)) == rows_of(spark_rows(b))
    assert rows_of(spark_rows(a)) != rows_of(spark_rows(c))
    for label, rate in ((1, rate_p), (0, rate_n)):
        m = ex.where(F.col("label") == label).count()
        got = a.where(F.col("label") == label)
        copies = got.agg(F.sum("copies")).first()[0]
        q = 1 - math.exp(-rate)
        assert abs(copies - m * rate) <= 5 * math.sqrt(m * rate)
        assert abs(got.count() - m * q) <= 5 * math.sqrt(m * q * (1 - q))


def test_split_keeps_visitor_on_one_side(spark):
    ex = _examples(spark).unionByName(
        spark.createDataFrame([("u3", "699", 0, [1])], "user_id string, metro_id string, label int, feature_idx array<int>")
    )
    out = smp.train_test_split(smp.rebalance_classes(ex, 3.5, 1.0))
    sides = out.groupBy("user_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count()
    assert sides == 0
    share = out.where("split = 'train'").count() / out.count()
    assert 0.7 < share < 0.9


def test_no_positive_fails_clearly():
    import pytest

    with pytest.raises(smp.NoPositivesError):
        smp.class_rates(10, 0)


def test_poisson_copies_keep_mean_and_variance_at_every_rate(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("user_id"), F.lit("1").alias("metro_id"), F.lit(1).alias("label"))
    for rate in (5.0, 500.0, 5_000.0):
        got = smp.rebalance_classes_sampled(rows, rate, 0.5).agg(F.avg("copies").alias("m"), F.variance("copies").alias("v")).first()
        assert abs(got["m"] - rate) < 5 * (rate / 20_000) ** 0.5
        assert abs(got["v"] / rate - 1) < 0.06
