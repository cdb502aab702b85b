"""Reports over the stored analysis rows: the result table, category counts, the
per-minute keyword trend and the dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions import lists as L
from commentlens.functions import timefmt


def comment_results(view: DataFrame) -> DataFrame:
    """One row per stored comment and keyword item (empty items kept), each with the
    comment's whole category list and the timestamp text read as a double."""
    return view.select(
        F.col("key").alias("comment_id"),
        F.col("user").alias("username"),
        F.col("comment_analysis").alias("category"),
        F.explode(L.split_all(F.col("keyword"))).alias("tags"),
        F.col("timestamp").try_cast("double").alias("timestamp"))


def category_counts(view: DataFrame) -> DataFrame:
    """Matches per category: every item of each row's category list counts once.

    Partial counts are combined before the shuffle, so the shuffle carries one row
    per category and map task, whatever the skew of categories.
    """
    items = view.select(F.explode(L.split_all(F.col("comment_analysis"))).alias("category"))
    return items.groupBy("category").agg(F.count(F.lit(1)).alias("comment_count"))


def ranked_counts(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc("comment_count"), F.asc("category"))


def top_categories(counts: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` largest category counts (ties by category), planned as a top-k."""
    return ranked_counts(counts).limit(n)


def keyword_trend(results: DataFrame) -> DataFrame:
    """Result rows per UTC minute and keyword; minutes without rows are absent."""
    return (results.groupBy(timefmt.minute_of(F.col("timestamp")).alias("time"), "tags")
            .agg(F.count(F.lit(1)).alias("comment_count")))


def ordered_trend(trend: DataFrame) -> DataFrame:
    return trend.orderBy(F.asc_nulls_first("time"), "tags")


def result_preview(results: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` result rows in a stable order (a top-k, no full sort)."""
    return results.orderBy(*[F.asc_nulls_first(c) for c in
                             ("comment_id", "tags", "category", "username", "timestamp")]).limit(n)
