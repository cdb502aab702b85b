"""Jobs over the raw comment feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentlens.operators import feed as FD
from commentlens.operators import graph as G
from commentlens.operators import messages as M
from commentlens.operators import quantiles as Q
from commentlens.operators import sessions as SS
from commentlens.sources import tables


def comment_project(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.comment_project(tables.feed(spark, data_dir))


def community_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.community_filter(tables.feed(spark, data_dir), tables.forums(spark, data_dir))


def new_comments(spark: SparkSession, data_dir: str, since: float = FD.COLLECTION_START) -> DataFrame:
    return FD.new_comments(tables.feed(spark, data_dir), since)


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_union(tables.feed(spark, data_dir), M.parse(tables.messages(spark, data_dir)))


def latest_comment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.latest_comment_state(tables.feed(spark, data_dir))


def comment_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.comment_edit_history(tables.feed(spark, data_dir))


def feed_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = Q.lower_median(FD.delays(tables.feed(spark, data_dir)), ["forum"], "delay")
    return stats.select("forum", "row_count", F.col("min_value").alias("min_delay"),
                        F.col("median_value").alias("median_delay"), F.col("max_value").alias("max_delay"))


def daily_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.daily_active_authors(tables.feed(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.approx_distinct_authors(tables.feed(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.approx_delay_quantiles(tables.feed(spark, data_dir))


def ticker_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.ticker_mentions(latest_comment_state(spark, data_dir))


def over18_share_by_forum(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.over18_share_by_forum(latest_comment_state(spark, data_dir))


def author_sessions(spark: SparkSession, data_dir: str, gap: float = 1800.0) -> DataFrame:
    """Activity sessions of each author over distinct (id, author, created_utc)."""
    comments = (tables.feed(spark, data_dir).where(F.col("author").isNotNull())
                .select("id", F.col("author.name").alias("author"), "created_utc").distinct()
                .where(F.col("author").isNotNull()))
    return SS.sessions(comments, "author", "created_utc", gap)


def forum_links(feed: DataFrame) -> DataFrame:
    """Forum pairs (src < dst) with the number of distinct authors who posted in both.

    Authors are grouped by their set of forums first, so pairs are produced once
    per distinct forum set, weighted by its author count, and one row each.
    """
    per_author = (feed.where(F.col("author.name").isNotNull())
                  .groupBy(F.col("author.name").alias("a"))
                  .agg(F.array_sort(F.collect_set(F.col("community.display_name"))).alias("fs")))
    sets = per_author.where(F.size("fs") >= 2).groupBy("fs").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("fs", "n", F.explode("fs").alias("src"))
             .select("src", "n", F.explode("fs").alias("dst")).where("src < dst"))
    return pairs.groupBy("src", "dst").agg(F.sum("n").alias("shared"))


def forum_author_components(spark: SparkSession, data_dir: str, min_shared: int = 20) -> DataFrame:
    feed = tables.feed(spark, data_dir)
    nodes = feed.select(F.col("community.display_name").alias("node")).where(F.col("node").isNotNull())
    edges = forum_links(feed).where(F.col("shared") >= min_shared)
    cc = G.connected_components(nodes, edges)
    return cc.select(F.col("node").alias("forum"), "component")
