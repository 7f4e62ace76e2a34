"""Per-item binary classifiers on next-basket examples, trained with MLlib.

Each target item gets its own binary model predicting "the item is in the
next basket" from the 0/1 purchase indicators of the whole catalog. The
examples are one feature vector per user (a catalog-length dense vector
built JVM-side from the user's item ids), cached once and shared by every
target's fit. Any probabilistic ``pyspark.ml`` classifier can be used; the
default is L2-regularized logistic regression on the raw indicators.

Fits are independent Spark jobs. They are submitted from a small thread pool
so several targets train at once, and the list of targets must be bounded.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextbasket.operators.bounded import checked_size

MAX_TARGETS = 1_000
MAX_FEATURES = 100_000


def feature_vectors(pairs: DataFrame, catalog: DataFrame, users: DataFrame) -> DataFrame:
    """``(user_key, features vector)``: 1.0 at the ids of the user's items, 0.0 elsewhere.

    ``pairs``: ``(user_key, item_key)`` that count as bought; ``catalog``:
    ``(item_key, item_id)`` with dense ids; every user of ``users`` gets a
    row, an all-zero vector when they have no pair.
    """
    n = checked_size(catalog, MAX_FEATURES, "feature catalog")
    ids = pairs.join(F.broadcast(catalog.select("item_key", "item_id")), "item_key") \
        .groupBy("user_key").agg(F.collect_set("item_id").alias("_ids"))
    with_ids = users.select("user_key").join(ids, "user_key", "left") \
        .withColumn("_ids", F.coalesce("_ids", F.array().cast("array<int>")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                        lambda i: F.when(F.array_contains("_ids", i), F.lit(1.0)).otherwise(F.lit(0.0)))
    return with_ids.select("user_key", array_to_vector(dense).alias("features"))


def logistic(reg: float = 0.01, max_iter: int = 500, tol: float = 1e-10) -> LogisticRegression:
    """Logistic regression minimizing mean log-loss + reg / 2 * |w|^2 (intercept free)."""
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=max_iter, tol=tol)


def positive_probability(model, features: DataFrame) -> DataFrame:
    """The model's probability of the positive class, as a double column ``probability``."""
    out = model.transform(features)
    return out.withColumn("probability", vector_to_array("probability")[1])


def fit_score(examples: DataFrame, to_score: DataFrame, estimator=None) -> DataFrame:
    """Fit on ``examples (features, label)`` and score ``to_score (…, features)``.

    A label with one class needs no model: the probability is that class.
    """
    stats = examples.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("pos")).first()
    if not stats["pos"]:
        return to_score.withColumn("probability", F.lit(0.0))
    if stats["pos"] == stats["n"]:
        return to_score.withColumn("probability", F.lit(1.0))
    model = (estimator or logistic()).fit(examples)
    return positive_probability(model, to_score).drop("rawPrediction", "prediction")


def per_item_scores(features: DataFrame, labels: DataFrame, targets: list, to_score: DataFrame,
                    estimator_for=None, parallelism: int = 4) -> DataFrame:
    """``(user_key, item_key, probability)`` of every scored user for every target.

    ``features``: ``(user_key, features)`` of the training examples;
    ``labels``: ``(user_key, item_key)`` true next-basket pairs;
    ``to_score``: ``(user_key, features)``; ``estimator_for(target)``
    chooses each target's classifier (default: :func:`logistic`).
    """
    if len(targets) > MAX_TARGETS:
        raise ValueError(f"more than {MAX_TARGETS} targets; pass a bounded list")
    features = features.cache()
    to_score = to_score.cache()

    def one(target):
        positives = labels.where(F.col("item_key") == F.lit(target)).select("user_key", F.lit(1.0).alias("label"))
        examples = features.join(positives, "user_key", "left") \
            .withColumn("label", F.coalesce("label", F.lit(0.0)))
        estimator = estimator_for(target) if estimator_for else None
        scored = fit_score(examples, to_score, estimator)
        return scored.select("user_key", F.lit(target).alias("item_key"), "probability")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        parts = list(pool.map(one, targets))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
