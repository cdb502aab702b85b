"""Analyses of tagged messages: who discusses what, when, and how keywords relate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import analytics as A
from commentlens.operators import dictionary as D
from commentlens.operators import graph as G
from commentlens.plans import tagging as TG
from commentlens.session import stored
from commentlens.sources import tables


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return TG.explode_matches(TG.tagged_messages(spark, data_dir))


def forum_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.forum_category_counts(_tags(spark, data_dir))


def author_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.author_keyword_counts(_tags(spark, data_dir))


def top_authors_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return A.top_authors_per_category(_tags(spark, data_dir), k)


def hourly_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_category_share(_tags(spark, data_dir))


def keyword_trend_by_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.keyword_trend_by_forum(_tags(spark, data_dir))


def keyword_bursts(spark: SparkSession, data_dir: str, min_count: int = 5, factor: float = 3.0,
                   lookback_minutes: int = 60) -> DataFrame:
    return A.keyword_bursts(_tags(spark, data_dir), min_count, factor, lookback_minutes)


def forum_trend_alerts(spark: SparkSession, data_dir: str, min_count: int = 3, factor: float = 3.0,
                       lookback_minutes: int = 60) -> DataFrame:
    return A.forum_trend_alerts(_tags(spark, data_dir), min_count, factor, lookback_minutes)


def vote_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.vote_stats_by_category(TG.tagged_messages(spark, data_dir))


def general_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.general_share(TG.tagged_messages(spark, data_dir))


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dictionary_coverage(D.terms(tables.dictionary(spark, data_dir)),
                                 TG.tagged_messages(spark, data_dir))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.keyword_cooccurrence(TG.tagged_messages(spark, data_dir))


def approx_top_keywords(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return A.approx_top_keywords(_tags(spark, data_dir), k)


def _keyword_nodes(tagged: DataFrame) -> DataFrame:
    from commentlens.operators.tagging import real_matches
    return (tagged.select(F.explode(real_matches(F.col("matches"))).alias("m"))
            .select(F.col("m.keyword").alias("node")).distinct())


def keyword_graph_components(spark: SparkSession, data_dir: str, min_count: int = 3) -> DataFrame:
    tagged = stored(TG.tagged_messages(spark, data_dir).select("matches"), "keyword_graph")
    edges = (A.keyword_cooccurrence(tagged).where(F.col("message_count") >= min_count)
             .select(F.col("keyword_a").alias("src"), F.col("keyword_b").alias("dst")))
    cc = G.connected_components(_keyword_nodes(tagged), edges)
    return cc.select(F.col("node").alias("keyword"), "component")


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = stored(TG.tagged_messages(spark, data_dir).select("matches"), "keyword_graph")
    edges = A.keyword_cooccurrence(tagged).select(
        F.col("keyword_a").alias("src"), F.col("keyword_b").alias("dst"),
        F.col("message_count").cast("double").alias("weight"))
    ranks = G.pagerank(_keyword_nodes(tagged), edges)
    return ranks.select(F.col("node").alias("keyword"), "rank")
