"""Prepares a corpus of documents for training, stage by stage.

Toxic documents go, one document of each group of near-duplicates stays,
documents that hold benchmark passages go, sources are mixed to their target
amounts, and the result is written as packed token files. Each stage's result
is written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.llm import decontaminate, mixing, simhash, toxicity
from commentlens.llm.queries import pack_and_read
from commentlens.llm.tables import fold, read
from commentlens.session import stored


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without those in ``ids``, a list stored first so that the planner knows its size."""
    return docs.join(stored(ids.select("doc_id"), "pipeline"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the toxicity model, learnt from two folds of the labels, predicts as toxic."""
    labels = read(spark, data_dir, "labels").where(fold(F.col("doc_id")) != 1)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels))
    return _without(docs, scored.where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates, and one row of each id.

    Documents without an id can't be told apart afterwards, so they all stay.
    """
    groups = simhash.near_duplicate_components(docs)
    kept = _without(docs, groups.where("doc_id != component_id"))
    again = stored(kept.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "pipeline")
    if again.isEmpty():
        return kept
    return _without(kept, again).unionByName(kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = decontaminate.find_leaks(docs, read(spark, data_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that every source has its target amount of words.

    Rows that share an id, or have none, are repeated equally often.
    """
    copies = (mixing.mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").alias("_copies")))
    return (docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]))
            .select(*(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy"))


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the documents as packed token files; one row per document as read from them."""
    return pack_and_read(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixing", mix_to_targets),
    ("packed_tokens", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
