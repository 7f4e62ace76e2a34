"""Readers for the product catalog, product groups, stores and group vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("sku_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("list_price", T.DecimalType(10, 2)),
    T.StructField("ean", T.StringType()),
    T.StructField("launched_on", T.DateType()),
])

PRODUCT_GROUPS_SCHEMA = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("group_code", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("restricted", T.BooleanType()),
])

STORES_SCHEMA = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
])

GROUP_VECTORS_SCHEMA = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("vector", T.ArrayType(T.FloatType())),
    T.StructField("model_version", T.StringType()),
    T.StructField("trained_on", T.DateType()),
])


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCTS_SCHEMA).parquet(path)


def read_product_groups(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCT_GROUPS_SCHEMA).parquet(path)


def read_stores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORES_SCHEMA).parquet(path)


def read_group_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Pretrained group vectors as ``(item_key, vector array<double>)``."""
    df = spark.read.schema(GROUP_VECTORS_SCHEMA).parquet(path)
    return df.selectExpr("group_id AS item_key", "CAST(vector AS array<double>) AS vector")


def read_sku_factors(spark: SparkSession, path: str) -> DataFrame:
    """Trained SKU factors as ``(key, factors array<double>)``."""
    return spark.read.parquet(path).select(F.col("sku_id").alias("key"), F.col("factors").cast("array<double>").alias("factors"))
