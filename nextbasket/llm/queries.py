"""The operations of this subpackage applied to the tables of a data folder.

Every function takes ``(spark, data_dir)``, runs one operation over a whole
table with its normal parameters and returns one row for each row or entity.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextbasket.llm import (
    archives, chat_format, decontaminate, language, near_copies, pieces, repeated_lines, repeated_passages, token_counts, top_k, toxicity)
from nextbasket.llm.graph import stored
from nextbasket.sources.storage import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(by: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(by))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product for every hundredth vector, in steps of 1/1024."""
    vectors = _table(spark, data_dir, "embeddings").where("vec_id IS NOT NULL AND embedding IS NOT NULL")
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = vectors.where(whole).select(F.col("vec_id").cast("long"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_k.exact_top_k(steps, steps.where("vec_id % 100 = 0"), 10)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all turns and of all trainable replies of each conversation, read back from its training examples."""
    examples = chat_format.training_examples(conversations)
    by_talk = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("whole"), F.col("text"))).alias("text"),
        F.sort_array(F.collect_list(F.struct("example", chat_format.trainable_text().alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    turns = chat_format.read_turns(F.col("text"))
    read = by_talk.select("conv_id", turns.alias("turns"), F.array_join("replies.reply", "").alias("loss"), "formatted_chars")
    shown = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(shown, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def token_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 512).alias("over_limit"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic").where(_remainder(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from web archives, revisits with the payload facts of the page they refer to."""
    path = run_folder(spark, "archives")
    archives.write_archives(_table(spark, data_dir, "pages"), path)
    page = lambda name: F.regexp_extract(name, r"(-?\d+)>", 1).cast("long").alias("page_id" if name == "record_id" else name)
    read = stored(archives.read_archives(spark, path).select(
        page("record_id"), "type", page("refers_to"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")), "pages")
    facts = read.where("type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    revisits = read.where("type = 'revisit'").select("page_id", "type", "refers_to").join(facts, "refers_to")
    columns = ["page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"]
    return read.where("type = 'response'").select(columns).union(revisits.select(columns))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-copy group of every document, at a similarity of 0.85."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), 0.85)


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that an earlier document holds too."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents"))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many of them an earlier document holds, and a digest of the text without these."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's piece ids and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    return pieces.encode_and_decode(_table(spark, data_dir, "documents").select("doc_id", "text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    learned = language.learn_languages(docs.where(_remainder(4) != 2))
    return language.identify(docs.select("doc_id", "text"), learned).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))
