"""The package's jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import decontaminate, language, main_text, mixing, neighbours, packed_tokens, repeats, similar_sets, simhash, toxicity, url_rules, whitening
from commentlens.llm.tables import fold, read
from commentlens.session import run_dir

#: Host, path prefix and verdict of the URL rules applied to pages.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from two of three folds."""
    docs = read(spark, data_dir, "documents")
    model = language.train_language_model(docs.where(fold(F.col("doc_id")) != 1))
    return (language.predict_language(docs, model)
            .select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "lang_pred", "score", "reliable"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(PAGE_RULES, url_rules.RULE_SCHEMA)
    return url_rules.judge_urls(read(spark, data_dir, "pages"), rules)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from two of three folds."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id")) != 1)
    return (toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
            .select("doc_id", (fold(F.col("doc_id")) == 1).alias("held_out"), "score", "predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and in which."""
    found = decontaminate.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into packed token files and read back from them."""
    return pack_and_read(read(spark, data_dir, "documents"))


def pack_and_read(docs: DataFrame) -> DataFrame:
    """Packs ``docs`` into files below the shared run folder; one row per document read from them."""
    folder = run_dir(docs.sparkSession, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed_tokens.write_packed(docs, tokenizer, folder)
    return packed_tokens.read_packed(docs.sparkSession, folder).withColumnRenamed("key", "doc_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix of its sources, and how many copies that takes."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicate_components(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    return neighbours.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read(spark, data_dir, "pages"), main_text.train_main_text())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return repeats.remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in the 32 directions of largest variance, scaled to variance one."""
    return whitening.whiten(read(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of shingles and group of documents with similar sets of them."""
    return similar_sets.similar_components(read(spark, data_dir, "documents"))
