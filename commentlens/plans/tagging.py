"""Jobs over the message log: acceptance, tagging and the analysis rows they feed.

Each job takes the session and the folder holding the input tables and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import dictionary as D
from commentlens.operators import messages as M
from commentlens.operators import sequence
from commentlens.operators import store as S
from commentlens.operators.tagging import Tagger
from commentlens.session import stored
from commentlens.sources import tables


def tagger(spark: SparkSession, data_dir: str) -> Tagger:
    return Tagger(tables.dictionary(spark, data_dir))


def tag_accepted(accepted: DataFrame, tg: Tagger, text: str = "lowered") -> DataFrame:
    """Accepted messages with ``matches`` over ``text`` (the whole lower-cased value
    by default)."""
    return tg.tag(accepted, text)


def tagged_messages(spark: SparkSession, data_dir: str, by_body: bool = False) -> DataFrame:
    acc = M.accepted(tables.messages(spark, data_dir))
    if by_body:
        acc = acc.withColumn("body_text", F.col("comment.body"))
    return tag_accepted(acc, tagger(spark, data_dir), "body_text" if by_body else "lowered")


def explode_matches(tagged: DataFrame) -> DataFrame:
    """One row per message and match, numbered from 1 in match order."""
    # Every message has at least the fallback match, so the outer form changes
    # nothing but keeps the optimizer from adding a filter on the array's size.
    return tagged.select("*", F.posexplode_outer("matches").alias("_pos", "_m")).select(
        "partition", "offset", (F.col("_pos") + 1).cast("int").alias("match_pos"),
        F.col("key").alias("comment_id"), F.col("comment.author").alias("username"),
        F.col("_m.category").alias("category"), F.col("_m.keyword").alias("keyword"),
        F.col("comment.timestamp").alias("timestamp"),
        F.col("comment.community").alias("forum"))


def keyword_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each accepted message with every dictionary term in its lower-cased text."""
    return explode_matches(tagged_messages(spark, data_dir)).drop("forum")


def body_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag accepted messages by their parsed body alone."""
    return explode_matches(tagged_messages(spark, data_dir, by_body=True)).select(
        "partition", "offset", "match_pos", "category", "keyword")


def message_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.parse(tables.messages(spark, data_dir))


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rejects(tables.messages(spark, data_dir)).drop("published_at")


def message_fragments(spark: SparkSession, data_dir: str, delimiter: str = "rt") -> DataFrame:
    return M.fragments(tables.messages(spark, data_dir), delimiter)


def key_runs(spark: SparkSession, data_dir: str, block_size: int = sequence.BLOCK_SIZE) -> DataFrame:
    return sequence.key_runs(tables.messages(spark, data_dir), block_size)


def dictionary_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.terms(tables.dictionary(spark, data_dir))


def dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.merge(tables.dictionary(spark, data_dir))


def analysis_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored analysis rows of the message log, ordered by key, then partition and offset."""
    return S.analysis_rows(tagged_messages(spark, data_dir)).orderBy("key", "partition", "offset")


def row_keys(spark: SparkSession, data_dir: str, block_size: int = sequence.BLOCK_SIZE) -> DataFrame:
    acc = stored(M.accepted(tables.messages(spark, data_dir)).select("partition", "offset"), "row_keys")
    return S.with_row_keys(acc, tables.cells(spark, data_dir), block_size).select(
        "partition", "offset", "row_key")


def new_store_rows(spark: SparkSession, data_dir: str, cells: DataFrame | None = None,
                   block_size: int = sequence.BLOCK_SIZE) -> DataFrame:
    """Analysis rows of the message log, numbered after the highest row key of the
    store's ``cells`` (by default those in ``data_dir``)."""
    rows = stored(S.analysis_rows(tagged_messages(spark, data_dir)), "store_rows")
    return S.with_row_keys(rows, tables.cells(spark, data_dir) if cells is None else cells, block_size)


def rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rows_to_cells(new_store_rows(spark, data_dir))


def comment_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.dedup_first_delivery(tables.messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str, threshold: float = 600.0) -> DataFrame:
    return M.late(tables.messages(spark, data_dir), threshold)


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.reject_summary(tables.messages(spark, data_dir))


def stream_resume(spark: SparkSession, data_dir: str, group: str = "tagger-main") -> DataFrame:
    return M.remaining(tables.messages(spark, data_dir), tables.commits(spark, data_dir), group)
