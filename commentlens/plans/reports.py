"""Jobs over the tag store: reassembly, the result and count tables, dashboard panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentlens.operators import reports as R
from commentlens.operators import store as S
from commentlens.sources import tables


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cells_to_rows(tables.cells(spark, data_dir))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.tag_pairs(cells_to_rows(spark, data_dir))


def analysis_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.analysis_view(cells_to_rows(spark, data_dir))


def summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.summary_lines(cells_to_rows(spark, data_dir))


def comment_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.comment_results(analysis_view(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category match counts, largest first."""
    return R.ranked_counts(R.category_counts(analysis_view(spark, data_dir)))


def top_categories(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return R.top_categories(R.category_counts(analysis_view(spark, data_dir)), n)


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows per UTC minute and keyword, oldest minute first."""
    return R.ordered_trend(R.keyword_trend(comment_results(spark, data_dir)))


def result_preview(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return R.result_preview(comment_results(spark, data_dir), n)
