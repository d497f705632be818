"""Named jobs: class balance, resampling, split, model fits, holdout checks and the training job."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.operators import cross_validation as cv
from leadscope.operators import metros as met
from leadscope.operators import models as mdl
from leadscope.operators import sampling as smp
from leadscope.operators import scoring as sc
from leadscope.operators import training as trn
from leadscope.operators.catalog import check_catalog_for_training, quarantine_segment_catalog
from leadscope.operators.joins import broadcast_bounded
from leadscope.operators.profiles import KEY
from leadscope.plans.inputs import CURRENT_VERSION, TRAINED_VERSION, Inputs
from leadscope.plans.logs import ingest_lines, score_new_log_files
from leadscope.plans.scoring import score_visitors
from leadscope.sources.catalog_files import read_segment_catalog
from leadscope.sources.log_files import read_log_files
from leadscope.sources.model_store import publish_run, read_models
from leadscope.sources.tables import fresh_path, write_table


class TrainingData:
    """Examples stored once as a table, then rates, copies and split sides.

    Storing the examples cuts the lineage back to the impression log: the
    count, the resampling and every fit iteration read the stored table, and
    a lost executor only recomputes from it.  ``examples`` takes the place of the
    log's profiles, one example each.
    """

    def __init__(self, inp: Inputs, seed: int = smp.SEED, examples: DataFrame | None = None):
        self.inp = inp
        self.spark = inp.spark
        self.seed = seed
        path = fresh_path(self.spark, "examples")
        if examples is None:
            examples = inp.profiles().select(*KEY, "label", "feature_idx", "segments")
        write_table(examples, path)
        self.examples = self.spark.read.parquet(path)
        self.n, self.p = smp.class_counts(self.examples)

    @property
    def rates(self) -> tuple[float, float]:
        return smp.class_rates(self.n, self.p)

    def rebalanced(self) -> DataFrame:
        return smp.rebalance_classes(self.examples, *self.rates, seed=self.seed)

    def split(self) -> DataFrame:
        return smp.train_test_split(self.rebalanced(), seed=self.seed)

    def model_rows(self, *, global_model: bool = True, metros: bool = True) -> DataFrame:
        """Train rows tagged with model_id: 0 for all, plus the metro's id for major metros.

        A row trains metro model m when its metro_id text is m's decimal text.
        Warns of catalog slots that several segment ids share.
        """
        check_catalog_for_training(self.inp.raw_catalog)
        train = self.split().where(F.col("split") == "train").select("metro_id", "feature_idx", "label", "copies")
        parts = []
        if global_model:
            parts.append(train.withColumn("model_id", F.lit(0)))
        if metros:
            ids = broadcast_bounded(
                self.inp.resolved().select(
                    F.col("metro_id").alias("model_id"), F.col("metro_id").cast("string").alias("_mtext")
                ).distinct()
            )
            parts.append(train.join(ids, F.col("metro_id") == F.col("_mtext")).drop("_mtext"))
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        path = fresh_path(self.spark, "train_rows")
        write_table(rows.select("model_id", "feature_idx", "label", "copies"), path)
        return self.spark.read.parquet(path)


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Examples, positives and the per-class resampling rates (fails without positives)."""
    n, p = smp.class_counts(Inputs(spark, folder).profiles())
    return spark.createDataFrame(
        [(n, p, *smp.class_rates(n, p))], "n bigint, p bigint, positive_rate double, negative_rate double"
    )


def rebalance_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Examples with reproducible hash-based copy counts."""
    data = TrainingData(Inputs(spark, folder))
    return data.rebalanced().select(*KEY, "label", "feature_idx", "copies")


def rebalance_classes_sampled(spark: SparkSession, folder: str, seed: int = smp.SEED) -> DataFrame:
    """Examples with Poisson-drawn copy counts at the class rates."""
    data = TrainingData(Inputs(spark, folder))
    return smp.rebalance_classes_sampled(data.examples, *data.rates, seed=seed).select(
        *KEY, "label", "feature_idx", "copies"
    )


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rebalanced examples split 80/20 by visitor."""
    data = TrainingData(Inputs(spark, folder))
    return data.split().select(*KEY, "label", "feature_idx", "copies", "split")


def _fit(spark: SparkSession, folder: str, *, global_model: bool, metros: bool, state_path: str | None = None,
         stop_after: int | None = None, store_path: str | None = None) -> DataFrame:
    inp = Inputs(spark, folder)
    data = TrainingData(inp)
    rows = data.model_rows(global_model=global_model, metros=metros)
    weights = trn.fit_l1_logistic(
        rows, inp.vector_size, state_path=state_path or fresh_path(spark, "fit_state"), stop_after=stop_after
    )
    table = trn.weights_table(spark, weights, inp.slot_index)
    store = store_path or fresh_path(spark, "models")
    write_table(table, store, partition_by=["model_id"])
    return read_models(spark, store).select("model_id", "slot", "segment_id", "weight")


def fit_global_model(spark: SparkSession, folder: str, state_path: str | None = None,
                     stop_after: int | None = None) -> DataFrame:
    """National model: 100 proximal-gradient steps on all train rows, stored as model 0."""
    return _fit(spark, folder, global_model=True, metros=False, state_path=state_path, stop_after=stop_after)


def fit_metro_models(spark: SparkSession, folder: str, report_path: str | None = None) -> DataFrame:
    """One model per resolved major metro, each on its own metro's train rows.

    The metros left without a model are written as a table to ``report_path``, and
    a warning names their number.
    """
    models = _fit(spark, folder, global_model=False, metros=True)
    report = report_path or fresh_path(spark, "metros-without-model")
    write_table(metros_without_model(spark, folder, models), report)
    missing = spark.read.parquet(report).count()
    if missing:
        warnings.warn(f"{missing} major metros have no model of their own; see {report}", stacklevel=2)
    return models


def metros_without_model(spark: SparkSession, folder: str, models: DataFrame) -> DataFrame:
    """Resolved major metros that got no fitted model (they fall back to model 0)."""
    inp = Inputs(spark, folder)
    return inp.resolved().join(
        models.select(F.col("model_id").alias("metro_id")).distinct(), "metro_id", "left_anti"
    )


def choose_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each lead model should be penalised, by cross-validation over visitors."""
    inp = Inputs(spark, folder)
    data = TrainingData(inp)
    ids = inp.resolved().select(F.col("metro_id").alias("model_id"), F.col("metro_id").cast("string").alias("metro_id")).distinct()
    rows = data.rebalanced().withColumn("fold", cv.visitor_fold(data.seed)).join(broadcast_bounded(ids), "metro_id", "left")
    own = F.array_compact(F.array(F.lit(0), F.col("model_id")))
    path = fresh_path(spark, "penalty-rows")
    write_table(rows.select(F.explode(F.array_distinct(own)).alias("model_id"), "fold", "feature_idx", "label", "copies"), path)
    return cv.compare_penalties(spark.read.parquet(path), inp.vector_size)


def fit_global_model_converged(spark: SparkSession, folder: str) -> DataFrame:
    """National model fitted to the optimum of the same L1 objective."""
    inp = Inputs(spark, folder)
    data = TrainingData(inp)
    rows = data.model_rows(global_model=True, metros=False)
    w = trn.fit_converged(rows, inp.vector_size)
    return trn.weights_table(spark, {0: w}, inp.slot_index)


def _prediction_pairs(inp: Inputs, test: DataFrame, version: str) -> DataFrame:
    """Each test row with model 0 and, when routable, with its metro's stored model."""
    routable = met.routable_models(inp.resolved(), inp.model_weights, version)
    routed = met.route_model(test, routable)
    return routed.withColumn("model_id", F.explode(F.array_distinct(F.array(F.lit(0), F.col("model_id")))))


def predict_class(spark: SparkSession, folder: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Lead / no lead for every holdout example under model 0 and its metro's model."""
    inp = Inputs(spark, folder)
    data = TrainingData(inp)
    test = data.split().where(F.col("split") == "test")
    pairs = _prediction_pairs(inp, test, version)
    scored = sc.score_routed(
        pairs.select("model_id", *KEY, "label", "copies", "segments"),
        sc.token_weights(inp.model_set(version), inp.roles),
    )
    return scored.select("model_id", *KEY, "label", "copies", (F.col("score") > 0.5).cast("int").alias("predicted"))


def accuracy_by_model(predictions: DataFrame) -> DataFrame:
    """Copy-weighted share of correct predictions per model."""
    return predictions.groupBy("model_id").agg(
        F.sum("copies").cast("bigint").alias("test_copies"),
        (F.sum(F.when(F.col("predicted") == F.col("label"), F.col("copies")).otherwise(0)) / F.sum("copies")).alias(
            "accuracy"
        ),
    )


def holdout_accuracy(spark: SparkSession, folder: str, version: str = CURRENT_VERSION) -> DataFrame:
    """Per stored model, its copy-weighted accuracy on the holdout examples."""
    return accuracy_by_model(predict_class(spark, folder, version))


def fit_and_store(data: TrainingData, out: str, iterations: int = trn.ITERATIONS) -> DataFrame:
    """Fit the national and every major metro's model together and store them as one run in ``<out>/models``.

    Models of earlier runs in that store are no longer read, also those of metros
    that this run has no training rows for.
    """
    inp = data.inp
    weights = trn.fit_l1_logistic(data.model_rows(), inp.vector_size, iterations=iterations, state_path=f"{out}/fit_state")
    table = trn.weights_table(inp.spark, weights, inp.slot_index)
    publish_run(table.withColumn("version", F.lit(TRAINED_VERSION)).withColumn("trained_at", F.current_timestamp()),
                f"{out}/models")
    return read_models(inp.spark, f"{out}/models").select("model_id", "slot", "segment_id", "weight")


def own_predictions(data: TrainingData, models: DataFrame) -> DataFrame:
    """Every example of the split under model 0 and, if fitted, its own metro's model: ``model_id, split, copies, label, predicted``."""
    fitted = broadcast_bounded(models.select("model_id", F.col("model_id").cast("string").alias("_m")).distinct())
    own = data.split().withColumn("_m", F.col("metro_id")).join(fitted, "_m", "left")
    pairs = own.withColumn("model_id", F.explode(F.array_distinct(F.array(F.lit(0), F.coalesce("model_id", F.lit(0))))))
    weights = sc.token_weights(models, data.inp.roles)
    scored = sc.score_routed(pairs.select("model_id", *KEY, "split", "label", "copies", "segments"), weights)
    return scored.select("model_id", "split", "label", "copies", (F.col("score") > 0.5).cast("int").alias("predicted"))


def train_lead_models(spark: SparkSession, folder: str, output: str | None = None,
                      iterations: int = trn.ITERATIONS) -> DataFrame:
    """Whole training job.

    From the impression log and catalog: examples, resampling, an 80/20 split
    by visitor, then the global and every major-metro model fitted together.
    Written under ``output``: ``models`` (a model store with this run's models),
    ``accuracy`` (holdout accuracy per model), ``top_segments``
    (strongest fifteen named weights per model) and ``json`` (one
    coefficient document per model).  Returns the accuracy report joined
    with each model's size.
    """
    return _train_and_report(TrainingData(Inputs(spark, folder)), output or fresh_path(spark, "training"), iterations)


def _train_and_report(data: TrainingData, out: str, iterations: int = trn.ITERATIONS) -> DataFrame:
    models = fit_and_store(data, out, iterations)
    write_table(accuracy_by_model(own_predictions(data, models).where("split = 'test'")), f"{out}/accuracy")
    named = mdl.name_coefficients(models, data.inp.clean_catalog)
    write_table(mdl.top_segments(named), f"{out}/top_segments")
    mdl.write_json_exports(mdl.export_coefficients_json(models, data.inp.slot_index), f"{out}/json")
    sizes = models.groupBy("model_id").agg(F.count(F.when(F.col("weight") != 0, 1)).alias("nonzero"))
    return data.spark.read.parquet(f"{out}/accuracy").join(sizes, "model_id", "right")


def train_lead_models_report(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train all lead models; each one's training size, holdout accuracy and fifteen strongest segments.

    Weights are ordered as rounded to 6 decimals.  A model without weights gets one
    row of rank 0.  ``output`` receives the models and their JSON documents.
    """
    out = output or fresh_path(spark, "training")
    data = TrainingData(Inputs(spark, folder))
    models = fit_and_store(data, out)
    mdl.write_json_exports(mdl.export_coefficients_json(models, data.inp.slot_index), f"{out}/json")
    right = F.when(F.col("predicted") == F.col("label"), F.col("copies")).otherwise(0)
    test = F.col("split") == "test"
    sizes = own_predictions(data, models).groupBy("model_id").agg(
        F.sum(F.when(test, 0).otherwise(F.col("copies"))).cast("bigint").alias("train_copies"),
        F.sum(F.when(test, F.col("copies")).otherwise(0)).cast("bigint").alias("test_copies"),
        F.try_divide(F.sum(F.when(test, right)), F.sum(F.when(test, F.col("copies")))).alias("accuracy"),
    )
    names = data.inp.clean_catalog.groupBy("segment_id", "slot").agg(F.min("segment_name").alias("segment_name"))
    order = Window.partitionBy("model_id").orderBy(F.round("weight", 6).desc(), "slot", "segment_id")
    top = models.where(F.round("weight", 6) != 0).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= mdl.TOP_K)
    return sizes.join(top.join(names, ["segment_id", "slot"], "left"), "model_id", "left").select(
        "model_id", F.coalesce("rank", F.lit(0)).alias("rank"), "slot", "segment_id", "segment_name", "weight",
        "train_copies", "test_copies", "accuracy",
    )


def train_from_log_files(spark: SparkSession, logs: str, catalog: str, metros: DataFrame, roles: DataFrame,
                         output: str | None = None) -> DataFrame:
    """Whole training job from raw files: delivery logs under a path pattern and a catalog export.

    Under ``output``: ``lines`` (the log as it was read), ``rows`` (its impressions),
    ``quarantine`` (log lines that can't be parsed), ``catalog_quarantine`` (catalog
    rows with an unreadable slot or id), and the stored ``models``, which are
    returned.  Fails if no visitor has a lead.
    """
    out = output or fresh_path(spark, "training-from-files")
    rows, _ = ingest_lines(spark, read_log_files(spark, logs, f"{out}/lines"), out)
    entries = read_segment_catalog(spark, catalog)
    write_table(quarantine_segment_catalog(entries), f"{out}/catalog_quarantine")
    tables = {"impressions": rows, "segment_catalog": entries, "metros": metros, "segment_roles": roles}
    return fit_and_store(TrainingData(Inputs(spark, tables=tables)), out)


def retrain_and_score_new_day(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Nightly run: retrain every lead model on the stored log, then score the new day's raw lines with these models.

    Under ``output``: the ``models`` of every run, of which only this one's are used,
    the new day's ``rows`` and ``quarantine``, and the ``scores``, which are returned.
    """
    out = output or fresh_path(spark, "nightly")
    fit_and_store(TrainingData(Inputs(spark, folder)), out)
    return score_new_log_files(spark, folder, TRAINED_VERSION, out, models=f"{out}/models")


def train_and_score_visitors(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Train every lead model, then score each visitor profile with the models just stored.

    ``output`` receives what the training job writes, and the scores as ``scores``.
    The profiles stored for training are scored, so the log's segments are gathered once.
    """
    out = output or fresh_path(spark, "train_and_score")
    data = TrainingData(Inputs(spark, folder))
    _train_and_report(data, out)
    return score_visitors(spark, folder, TRAINED_VERSION, f"{out}/scores", models=f"{out}/models",
                          profiles=data.examples.select(*KEY, "segments"))
