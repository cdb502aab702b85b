"""Exact order statistics per group without gathering a group in one place.

A group's values are first counted in fine, order-preserving logarithmic bins
(one partial aggregation). The running count over the bins of each group (a
window over bin counts, not values) locates the bin holding the wanted rank. That
bin is cut into even bins in the same way, and only the distinct values of the one
that holds the rank are counted and ranked. No task ever holds a whole group,
however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS_PER_OCTAVE = 64
EVEN_BINS = 4096


def _bin(v: Column) -> Column:
    sign = F.signum(v).cast("int")
    mag = F.floor(F.log2(F.abs(v)) * BINS_PER_OCTAVE)
    return F.struct(sign.alias("s"),
                    F.when(sign == 0, F.lit(0)).otherwise(sign * mag).cast("long").alias("m"))


def _locate(counts: DataFrame, group: list[str], order: str, rank: str) -> DataFrame:
    # Rows of ``counts`` (group, order, n) whose running-count span holds ``rank``.
    w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    spans = counts.withColumn("_end", F.sum("n").over(w)).withColumn("_start", F.col("_end") - F.col("n"))
    return spans.where((F.col("_start") < F.col(rank)) & (F.col(rank) <= F.col("_end")))


def kth_smallest(values: DataFrame, group: list[str], value: str, ranks: DataFrame,
                 rank: str = "k") -> DataFrame:
    """For each row of ``ranks`` (group columns and a 1-based ``rank``), the value of
    that rank among the group's ``value``s in ascending order."""
    binned = values.where(F.col(value).isNotNull()).withColumn("_bin", _bin(F.col(value)))
    hist = binned.groupBy(*group, "_bin").agg(F.count(F.lit(1)).alias("n")).join(ranks, group)
    target = _locate(hist, group, "_bin", rank).select(
        *group, "_bin", (F.col(rank) - F.col("_start")).alias("_k"))
    inside = binned.join(target, [*group, "_bin"]).drop("_bin")
    edges = inside.groupBy(*group).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    width = F.greatest(F.col("_high") - F.col("_low"), F.lit(1e-300))
    even = inside.join(edges, group).withColumn(
        "_even", F.floor((F.col(value) - F.col("_low")) / width * EVEN_BINS))
    counts = even.groupBy(*group, "_k", "_even").agg(F.count(F.lit(1)).alias("n"))
    narrow = _locate(counts, group, "_even", "_k").select(
        *group, "_even", (F.col("_k") - F.col("_start")).alias("_k"))
    distinct = (even.drop("_k").join(narrow, [*group, "_even"])
                .groupBy(*group, "_k", value).agg(F.count(F.lit(1)).alias("n")))
    return _locate(distinct, group, value, "_k").select(*group, value)


def lower_median(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Group, row count, min, lower median (rank ceil(n/2)) and max of ``value``."""
    stats = values.groupBy(*group).agg(F.count(value).alias("row_count"),
                                       F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    ranks = stats.select(*group, F.ceil(F.col("row_count") / 2).alias("k"))
    med = kth_smallest(values, group, value, ranks).withColumnRenamed(value, "median_value")
    return stats.join(med, group, "left")
