"""The recommenders as ``pyspark.ml`` Estimators and Models.

With these a recommender is a stage of the stock ``pyspark.ml.Pipeline``:
``fit`` takes transactions ``(user_key, item_key, ts, amount)`` and returns a
model whose ``transform`` finds the ``k`` best items for every user of its
input. Fitted pipelines are saved and loaded whole, like MLlib's own.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.operators import encoding, factorization, features, naive_bayes, product_search, ranking
from nextbasket.sources.storage import materialize

MIN_SESSIONS_FIT = 3


class _ModelWriter(MLWriter):
    def __init__(self, model: "_StoredModel"):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.save_fitted(f"{path}/fitted")


class _ModelReader(MLReader):
    def __init__(self, kind: type):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> "_StoredModel":
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = self.kind(self.kind.load_fitted(self.sparkSession, f"{path}/fitted"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class _StoredModel(Model, MLWritable, MLReadable):
    """A model with tables, ``fitted``, that are stored beside its parameters."""

    def __init__(self, fitted=None):
        super().__init__()
        self.fitted = fitted

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _TopK(Params):
    k = Param(Params._dummy(), "k", "number of items kept per user", typeConverter=TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(k=5)


class _BayesParams(_TopK):
    smoothing = Param(Params._dummy(), "smoothing", "additive smoothing of the likelihoods",
                      typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(smoothing=1.0)


class NaiveBayesRecommender(Estimator, _BayesParams, DefaultParamsWritable, DefaultParamsReadable):
    """Fits one Bernoulli Naive Bayes model per item on next-basket examples."""

    @keyword_only
    def __init__(self, *, k: int = 5, smoothing: float = 1.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "NaiveBayesRecommenderModel":
        catalog = materialize(encoding.item_dictionary(dataset))
        sets = materialize(features.next_session_sets(dataset, MIN_SESSIONS_FIT))
        fitted = naive_bayes.fit(sets, catalog, smoothing=self.getOrDefault("smoothing")).materialize()
        return self._copyValues(NaiveBayesRecommenderModel(fitted))


class NaiveBayesRecommenderModel(_StoredModel, _BayesParams):
    """Scores users from their whole history and keeps the best ``k`` items each."""

    def save_fitted(self, path: str) -> None:
        naive_bayes.save(self.fitted, path)

    @staticmethod
    def load_fitted(spark: SparkSession, path: str) -> naive_bayes.NaiveBayesModel:
        return naive_bayes.load(spark, path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        users = dataset.select("user_key").distinct()
        scored = naive_bayes.score(self.fitted, users, features.any_line_bought(dataset))
        top = ranking.rank_within(scored, "user_key", "sort_key", "item_key", k=self.getOrDefault("k"))
        return top.select("user_key", "item_key", F.round("score", 6).alias("score"),
                          F.col("rank").cast("int"))


class LineCounts(Transformer, DefaultParamsWritable, DefaultParamsReadable):
    """Transactions to ``(user_key, item_key, n)``, the lines of every user and item."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return features.interaction_counts(dataset).select("user_key", "item_key", F.col("n_lines").alias("n"))


class _FactorParams(_TopK):
    factors = Param(Params._dummy(), "factors", "length of the factors", typeConverter=TypeConverters.toInt)
    penalty = Param(Params._dummy(), "penalty", "weight of the squared factors", typeConverter=TypeConverters.toFloat)
    iterations = Param(Params._dummy(), "iterations", "alternating iterations", typeConverter=TypeConverters.toInt)
    startScale = Param(Params._dummy(), "startScale", "range of the starting factors", typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(factors=8, penalty=0.01, iterations=30, startScale=1.0)


class FactorizationRecommender(Estimator, _FactorParams, DefaultParamsWritable, DefaultParamsReadable):
    """Factorizes ``(user_key, item_key, n)`` and keeps the item factors."""

    @keyword_only
    def __init__(self, *, k: int = 5, factors: int = 8, penalty: float = 0.01, iterations: int = 30, startScale: float = 1.0):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FactorizationRecommenderModel":
        _, items = factorization.als_fit(materialize(dataset), self.getOrDefault("factors"), self.getOrDefault("penalty"),
                                         self.getOrDefault("iterations"), start_scale=self.getOrDefault("startScale"))
        return self._copyValues(FactorizationRecommenderModel(items))


class FactorizationRecommenderModel(_StoredModel, _FactorParams):
    """Works out factors for the users of ``(user_key, item_key, n)``, known or not, and finds their best items."""

    def save_fitted(self, path: str) -> None:
        self.fitted.write.mode("overwrite").parquet(path)

    @staticmethod
    def load_fitted(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        users = materialize(factorization.fold_in(dataset, self.fitted, self.getOrDefault("factors"), self.getOrDefault("penalty")))
        return product_search.top_products(users, self.fitted, self.getOrDefault("k"), exact=True).withColumn("rank", F.col("rank").cast("int"))
