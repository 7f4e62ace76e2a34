"""Clean a document corpus for language-model training.

Each stage takes ``(spark, docs, data_dir)`` and returns documents for the next
one, in the columns of ``documents``; the last returns their piece ids. Between
stages the documents are written as Parquet, so a stage starts from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.llm import decontaminate, language, near_copies, pieces, repeated_passages
from nextbasket.llm.graph import stored
from nextbasket.llm.members import split_by_membership
from nextbasket.llm.queries import tokenizer_file


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``."""
    dropped = stored(dropped.select(F.col("doc_id").alias("_dropped")), "dropped")
    maybe, others = split_by_membership(docs, "doc_id", dropped)
    return others.union(maybe.join(dropped, F.col("doc_id").cast("long") == F.col("_dropped"), "left_anti"))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told from their text."""
    judged = language.identify(docs, language.learn_languages(docs))
    return judged.where("NOT lang_rejected").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies, and one row of those that repeat a doc_id."""
    kept = _without(docs, near_copies.near_copies(docs).where("NOT kept").select("doc_id"))
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return kept
    maybe, others = split_by_membership(kept, "doc_id", repeated)
    return others.union(maybe.dropDuplicates(["doc_id"]))


def without_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out of texts where an earlier document holds them too."""
    cut = repeated_passages.without_repeats(docs, repeated_passages.repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return _without(docs, decontaminate.leaks(docs, benchmark).select("doc_id").distinct())


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every text, and whether decoding gives the text back."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.encode_and_decode(docs, model) \
        .withColumn("round_trip", F.coalesce("text", F.lit("")) == F.col("decoded")).drop("decoded")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("shared passages", without_shared_passages),
    ("benchmark", without_benchmark),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "stage")
    return docs
