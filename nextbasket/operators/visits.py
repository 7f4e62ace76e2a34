"""Visit prediction: activity grids before a cutoff, segments, labels, metrics, models.

An example is a customer active in the ``days`` days before a cutoff. Its
features are a days x buckets grid of summed spend (bucket = item id modulo
``buckets``), flattened row by row into one array. The label says whether the
customer buys anything within ``horizon_days`` after the cutoff. Customers
with at least ``min_active_days`` active days are "regular", the others
"irregular"; each segment gets its own model.

Every step is a per-customer aggregation: a grid has at most days x buckets
cells however many lines the customer has, so the busiest card is bounded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextbasket.functions.hashing import seeded_unit_hash
from nextbasket.functions.ranking_keys import ratio
from nextbasket.functions.times import local_time
from nextbasket.sources.storage import materialize

REGULAR, IRREGULAR = "regular", "irregular"
SEGMENTS = [REGULAR, IRREGULAR]
# Number of the grid cell that holds the purchases after a cutoff.
RETURNED = -1


def between(tx: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``start <= ts < end``."""
    return tx.where((F.col("ts") >= local_time(start)) & (F.col("ts") < local_time(end)))


def window_cells(tx: DataFrame, cutoffs: list[dt.datetime], days: int, buckets: int, horizon_days: int) -> DataFrame:
    """``(user_key, cutoff, _cells)``: spend by grid cell around every cutoff, from one pass over the rows.

    A row counts for each cutoff whose window or horizon it falls into. Cell
    ``RETURNED`` stands for all rows of the horizon. Cutoffs are midnights.
    """
    rows = between(tx, min(cutoffs) - dt.timedelta(days=days), max(cutoffs) + dt.timedelta(days=horizon_days))
    # Whole days from the row to each cutoff: 1 to ``days`` inside the window, 0 or less after the cutoff.
    near = F.filter(F.array(*[local_time(c) for c in cutoffs]),
                    lambda c: F.datediff(c, "ts").between(1 - horizon_days, days))
    placed = rows.withColumn("cutoff", F.explode(near)).withColumn("_ahead", F.datediff("cutoff", "ts"))
    cell = F.when(F.col("_ahead") <= 0, RETURNED).otherwise(
        (days - F.col("_ahead")) * buckets + F.pmod(F.col("item_key"), F.lit(buckets)))
    cells = placed.groupBy("user_key", "cutoff", cell.cast("int").alias("_cell")) \
        .agg(F.sum("amount").cast("double").alias("_v"))
    per_user = cells.groupBy("user_key", "cutoff").agg(
        F.map_from_entries(F.collect_list(F.struct("_cell", "_v"))).alias("_cells"))
    # Customers seen only after the cutoff are no examples.
    return per_user.where(F.exists(F.map_keys("_cells"), lambda c: c != RETURNED))


def _grid(days: int, buckets: int):
    return F.transform(F.sequence(F.lit(0), F.lit(days * buckets - 1)),
                       lambda i: F.coalesce(F.element_at("_cells", i), F.lit(0.0)))


def activity_grid(tx: DataFrame, cutoff: dt.datetime, days: int = 28, buckets: int = 30) -> DataFrame:
    """``(user_key, features array<double>)``: spend per (day, bucket), 0.0 where none."""
    return window_cells(tx, [cutoff], days, buckets, 0).select("user_key", _grid(days, buckets).alias("features"))


def visit_examples_at(tx: DataFrame, cutoffs: list[dt.datetime], days: int = 28, buckets: int = 30,
                      horizon_days: int = 7, min_active_days: int = 8) -> DataFrame:
    """``(user_key, cutoff, segment, active_days, label, features)``: one row per customer and cutoff they were active before."""
    window = F.filter(F.map_keys("_cells"), lambda c: c != RETURNED)
    active = F.size(F.array_distinct(F.transform(window, lambda c: F.floor(c / buckets))))
    examples = window_cells(tx, cutoffs, days, buckets, horizon_days).withColumn("active_days", active)
    return examples.select(
        "user_key", "cutoff", F.when(F.col("active_days") >= min_active_days, REGULAR).otherwise(IRREGULAR).alias("segment"),
        "active_days", F.map_contains_key("_cells", F.lit(RETURNED)).cast("double").alias("label"),
        _grid(days, buckets).alias("features"))


def visit_examples(tx: DataFrame, cutoff: dt.datetime, days: int = 28, buckets: int = 30,
                   horizon_days: int = 7, min_active_days: int = 8, split: float = 0.1,
                   seed: int = 42) -> DataFrame:
    """``(user_key, segment, active_days, label, split, features)`` per example customer."""
    examples = visit_examples_at(tx, [cutoff], days, buckets, horizon_days, min_active_days)
    side = F.when(seeded_unit_hash(seed, "user_key") < F.lit(1.0 - split), "train").otherwise("test")
    return examples.select("user_key", "segment", "active_days", "label", side.alias("split"), "features")


def rank_sum_auc(scored: DataFrame, group: str = "segment") -> DataFrame:
    """``(group, auc)``: the chance that a random positive scores above a random negative, ties counting one half.

    Null where a group lacks either label. Examples are counted per distinct
    score and the scores sorted over all tasks by range; each range starts
    from the number of negatives in the ranges before it, so no task holds a
    whole group.
    """
    pos = F.col("label") == 1.0
    levels = scored.groupBy(group, "score").agg(F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_q"))
    ranges = materialize(levels.repartitionByRange(group, "score").withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy(group, "_range").agg(F.sum("_q").alias("_n")) \
        .select(group, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    below = Window.partitionBy(group, "_range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("_inside", F.coalesce(F.sum("_q").over(below), F.lit(0))).join(starts, [group, "_range"])
    wins = F.col("_p") * (F.col("_start") + F.col("_inside") + F.lit(0.5) * F.col("_q"))
    sums = placed.groupBy(group).agg(F.sum(wins).alias("_wins"), F.sum("_p").alias("_np"), F.sum("_q").alias("_nq"))
    return sums.select(group, ratio("_wins", F.col("_np") * F.col("_nq")).alias("auc"))


def binary_metrics(scored: DataFrame, threshold: float, group: str = "segment") -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC per ``group``.

    ``scored``: ``(group, label 0/1, score)``. A ratio is null when its
    denominator is 0.
    """
    pos = F.col("label") == 1.0
    pred = F.col("score") >= F.lit(threshold)
    counts = scored.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos & pred).alias("tp"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(~pos & ~pred).alias("tn"), F.count_if(pos & ~pred).alias("fn"))
    out = counts.join(rank_sum_auc(scored, group), group).select(
        group, "n", "tp", "fp", "tn", "fn",
        ratio(F.col("tp") + F.col("tn"), "n").alias("accuracy"),
        ratio("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio("tp", F.col("tp") + F.col("fn")).alias("recall"), "auc")
    f1 = F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                      F.col("precision") + F.col("recall"))
    return out.select(group, "n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall",
                      f1.alias("f1"), "auc")


def day_pooling(grid, days: int, buckets: int):
    """The network's fixed first layer: one activity flag per day, and their mean.

    A day is active when any of its bucket cells is non-zero. This max-pool
    over each day's row of the grid plays the part of the convolution and
    pooling layers of a grid network, which MLlib's perceptron lacks.
    """
    flags = F.transform(F.sequence(F.lit(0), F.lit(days - 1)),
                        lambda d: F.when(F.exists(F.slice(grid, d * buckets + 1, buckets),
                                                  lambda v: v != 0), F.lit(1.0)).otherwise(F.lit(0.0)))
    mean = F.aggregate(flags, F.lit(0.0), lambda acc, v: acc + v) / F.lit(float(days))
    return F.concat(flags, F.array(mean))


def model_input(examples: DataFrame, days: int = 28, buckets: int = 30) -> DataFrame:
    """The grid pooled per day, as an MLlib vector in ``_features``."""
    return examples.withColumn("_features", array_to_vector(day_pooling(F.col("features"), days, buckets)))


def perceptron(days: int = 28, max_iter: int = 50, seed: int = 42, hidden: tuple[int, ...] = (2,),
               initial_weights=None) -> MultilayerPerceptronClassifier:
    """A dense network over the pooled grid, trained on binary cross-entropy.

    The inputs are the ``days`` activity flags and their mean; with few
    examples per segment a narrow hidden layer generalizes best.
    """
    mlp = MultilayerPerceptronClassifier(featuresCol="_features", labelCol="label",
                                         layers=[days + 1, *hidden, 2], maxIter=max_iter,
                                         seed=seed, blockSize=128)
    if initial_weights is not None:
        mlp = mlp.setInitialWeights(initial_weights)
    return mlp


def probability(model, examples: DataFrame) -> DataFrame:
    out = model.transform(model_input(examples))
    return out.withColumn("probability", vector_to_array("probability")[1]) \
        .drop("_features", "rawPrediction", "prediction")
