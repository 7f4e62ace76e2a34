"""Visit prediction jobs: grids, examples, metrics, per-segment models and resume."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import MultilayerPerceptronClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.functions.times import local_time
from nextbasket.operators import visits
from nextbasket.plans import common
from nextbasket.sources import partitioned
from nextbasket.sources.storage import materialize, run_folder, write_table

CUTOFF = dt.datetime(2025, 12, 1)
DAYS = 28
BUCKETS = 30
HORIZON_DAYS = 7
MIN_ACTIVE_DAYS = 8
THRESHOLD = 0.5
EPOCHS = 50


def activity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """28-day x 30-bucket spend grid per customer active before the cutoff."""
    tx = common.purchases_between(spark, data_dir, CUTOFF - dt.timedelta(days=DAYS), CUTOFF)
    return visits.activity_grid(tx, CUTOFF, DAYS, BUCKETS).withColumnRenamed("user_key", "customer_key")


def _around_cutoffs(spark: SparkSession, data_dir: str, first: dt.datetime = CUTOFF) -> DataFrame:
    """Purchases of all windows and horizons from the cutoff ``first`` to the latest one."""
    return common.purchases_between(spark, data_dir, first - dt.timedelta(days=DAYS), CUTOFF + dt.timedelta(days=HORIZON_DAYS))


def _examples(tx: DataFrame) -> DataFrame:
    return visits.visit_examples(tx, CUTOFF, DAYS, BUCKETS, HORIZON_DAYS, MIN_ACTIVE_DAYS)


def visit_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples with segment, active days, return label, train/test side and grid."""
    return _examples(_around_cutoffs(spark, data_dir)).withColumnRenamed("user_key", "customer_key")


def binary_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.25) -> DataFrame:
    """Metrics per segment of the baseline score active_days / 28 (all splits)."""
    return visits.binary_metrics(_activity_scores(_examples(_around_cutoffs(spark, data_dir))), threshold)


def _activity_scores(examples: DataFrame) -> DataFrame:
    """The baseline that every model has to beat: the share of active days."""
    return examples.select("segment", "label", (F.col("active_days") / F.lit(float(DAYS))).alias("score"))


def _partition_examples(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Store purchases by month, read back only the months the job covers, build examples."""
    store = f"{out_dir}/transactions"
    partitioned.write_by_month(common.clean(spark, data_dir), store)
    months = partitioned.months_between(CUTOFF - dt.timedelta(days=DAYS),
                                        CUTOFF + dt.timedelta(days=HORIZON_DAYS))
    lines = partitioned.read_months(spark, store, months)
    tx = lines.select(F.col("customer_key").alias("user_key"), F.col("group_id").alias("item_key"),
                      "ts", "amount", F.col("line_id").alias("seq"))
    return write_table(_examples(tx), f"{out_dir}/examples")


def _segment_metrics(scored: DataFrame, counts: DataFrame) -> DataFrame:
    metrics = visits.binary_metrics(scored.select("segment", "label", F.col("probability").alias("score")),
                                    THRESHOLD)
    return counts.join(metrics.drop("n", "tp", "fp", "tn", "fn"), "segment", "left").select(
        "segment", "n_train", "n_test", "n_test_positive", "accuracy", "precision", "recall", "f1", "auc")


def _counts(examples: DataFrame) -> DataFrame:
    return examples.groupBy("segment").agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test"),
        F.count_if((F.col("split") == "test") & (F.col("label") == 1.0)).alias("n_test_positive"))


def _fit_segment(train: DataFrame, initial_weights=None):
    mlp = visits.perceptron(DAYS, EPOCHS, initial_weights=initial_weights)
    return mlp.fit(visits.model_input(train, DAYS, BUCKETS))


def _has_both_labels(train: DataFrame) -> bool:
    return train.select("label").distinct().count() == 2


def _constant_probability(train: DataFrame, test: DataFrame) -> DataFrame:
    """Test rows of a segment that no network can be trained for, with the share of returns in its train rows."""
    share = train.agg(F.avg("label")).first()[0]
    return test.withColumn("probability", F.lit(0.5 if share is None else share))


def visit_prediction_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train one network per segment on its train rows, store models and test metrics.

    A segment whose train rows all have one label has no model; that label is its prediction.
    """
    out_dir = out_dir or run_folder(spark, "visit_prediction_job")
    examples = materialize(_partition_examples(spark, data_dir, out_dir))
    scored = []
    for segment in visits.SEGMENTS:
        seg = examples.where(F.col("segment") == segment)
        train, test = seg.where(F.col("split") == "train"), seg.where(F.col("split") == "test")
        if not _has_both_labels(train):
            scored.append(_constant_probability(train, test))
            continue
        model = _fit_segment(train)
        model.write().overwrite().save(f"{out_dir}/models/{segment}")
        scored.append(visits.probability(model, test))
    return _store_metrics(examples, scored, out_dir)


def _store_metrics(examples: DataFrame, scored: list[DataFrame], out_dir: str) -> DataFrame:
    out = _segment_metrics(reduce(DataFrame.unionByName, scored), _counts(examples))
    return write_table(out.coalesce(1), f"{out_dir}/metrics")


def resume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Continue each stored segment model for more epochs from its own weights.

    The regular model resumes on regular train rows and the irregular model
    on irregular ones; updated models overwrite the stored ones, metrics are
    rewritten, and the test rows' new probabilities are returned.
    """
    examples = spark.read.parquet(f"{out_dir}/examples")
    scored = []
    for segment in visits.SEGMENTS:
        path = f"{out_dir}/models/{segment}"
        seg = examples.where(F.col("segment") == segment)
        train, test = seg.where(F.col("split") == "train"), seg.where(F.col("split") == "test")
        if not _has_both_labels(train):
            scored.append(_constant_probability(train, test))
            continue
        stored = MultilayerPerceptronClassificationModel.load(path)
        model = _fit_segment(train, initial_weights=stored.weights)
        model.write().overwrite().save(path)
        scored.append(materialize(visits.probability(model, test)))
    _store_metrics(examples, scored, out_dir)
    return reduce(DataFrame.unionByName, scored).select(F.col("user_key").alias("customer_key"), "segment", "label", "probability")


def visit_prediction_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the visit job into a folder (unless it holds stored models), then resume it."""
    out_dir = out_dir or run_folder(spark, "visit_prediction_resume")
    try:
        spark.read.parquet(f"{out_dir}/metrics")
    except Exception:
        visit_prediction_job(spark, data_dir, out_dir)
    return resume(spark, out_dir)


def visit_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_earlier: int = 10) -> DataFrame:
    """Train on ``n_earlier`` earlier cutoffs, test on every customer of the latest one, compare with counting active days.

    Cutoffs lie one window apart, so every purchase belongs to one window. Models and metrics are stored per segment;
    a segment without test rows has no row.
    """
    out_dir = out_dir or run_folder(spark, "visit_backtest")
    cutoffs = [CUTOFF - dt.timedelta(days=DAYS * i) for i in range(n_earlier + 1)]
    tx = _around_cutoffs(spark, data_dir, cutoffs[-1])
    examples = write_table(visits.visit_examples_at(tx, cutoffs, DAYS, BUCKETS, HORIZON_DAYS, MIN_ACTIVE_DAYS),
                           f"{out_dir}/examples", partition_by=["segment"])
    latest = F.col("cutoff") == local_time(CUTOFF)
    scored = []
    for segment in visits.SEGMENTS:
        rows = examples.where(F.col("segment") == segment)
        train, test = rows.where(~latest), rows.where(latest)
        if not _has_both_labels(train):
            scored.append(_constant_probability(train, test))
            continue
        model = _fit_segment(train)
        model.write().overwrite().save(f"{out_dir}/models/{segment}")
        scored.append(visits.probability(model, test))
    tested = reduce(DataFrame.unionByName, scored).select("segment", "label", F.col("probability").alias("score"))
    counts = examples.groupBy("segment").agg(
        F.count_if(~latest).alias("n_train"), F.count_if(latest).alias("n_test"),
        F.count_if(latest & (F.col("label") == 1.0)).alias("n_test_positive")).where("n_test > 0")
    baseline = visits.rank_sum_auc(_activity_scores(examples.where(latest))).withColumnRenamed("auc", "baseline_auc")
    metrics = counts.join(baseline, "segment").join(visits.rank_sum_auc(tested), "segment")
    return write_table(metrics.withColumn("gap", F.col("auc") - F.col("baseline_auc")).coalesce(1), f"{out_dir}/metrics")
