"""The keyword dictionary: match terms and per-category keyword lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def terms(dictionary: DataFrame) -> DataFrame:
    """One row per match term: each row's keywords (null as '') split at every comma,
    numbered from 1, empty items dropped, kept untrimmed and in their case."""
    items = dictionary.select(
        "ord", "category",
        F.posexplode(F.split(F.coalesce("keywords", F.lit("")), ",", -1)).alias("pos", "term"))
    return (items.where(F.col("term") != "")
            .select("ord", "category", (F.col("pos") + 1).cast("int").alias("term_pos"), "term"))


def merge(dictionary: DataFrame) -> DataFrame:
    """One row per distinct category (exact text): its rows' keywords joined with ','
    in ``ord`` order, empty items and repeats kept, and the number of rows merged."""
    ordered = F.array_sort(F.collect_list(F.struct("ord", F.coalesce("keywords", F.lit("")).alias("k"))))
    return (dictionary.groupBy("category")
            .agg(ordered.alias("rows"), F.count(F.lit(1)).alias("row_count"))
            .select("category", F.array_join(F.col("rows.k"), ",").alias("keywords"), "row_count"))
