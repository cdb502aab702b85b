"""Order-dependent scans over the topic log, split into bounded blocks.

A topic partition may hold a large share of all messages, so no computation here
puts a whole topic partition into one task. Each partition's offsets are cut into
blocks of ``block_size`` offsets; the scan runs inside each block with a window,
and what crosses block boundaries (running counts, the last key seen) is carried
through a small per-block summary table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.session import stored

BLOCK_SIZE = 1 << 20


def _blocked(df: DataFrame, block_size: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(block_size)))


def _before(col: str, order: list[str], partition: list[str] | None = None) -> Column:
    # Sum of ``col`` over the earlier rows of a small per-block summary table.
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(col).over(w), F.lit(0))


def number_in_order(df: DataFrame, base: Column, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``row_no``: base+1, base+2, ... over ``df`` ordered by (partition, offset),
    without gaps. ``(partition, offset)`` must be unique.

    Rows are numbered inside each (partition, block) group, and each group starts
    after the row counts of all earlier groups, taken from the per-block summary.
    """
    blocked = _blocked(df, block_size)
    counts = blocked.groupBy("partition", "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("partition", "_block",
                           _before("_n", ["partition", "_block"]).alias("_start"))
    local = Window.partitionBy("partition", "_block").orderBy("offset")
    numbered = blocked.withColumn("_i", F.row_number().over(local))
    return (numbered.join(starts, ["partition", "_block"])
            .withColumn("row_no", base + F.col("_start") + F.col("_i"))
            .drop("_block", "_start", "_i"))


def number_sorted(df: DataFrame, order: list[str], base: Column) -> DataFrame:
    """Add ``row_no``: base+1, base+2, ... over ``df`` in the order of the columns ``order``, without gaps.

    Rows are dealt over tasks by ranges of that order and numbered within each range.
    """
    ranged = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "sequence")
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_range", _before("_n", ["_range"]).alias("_start"))
    numbered = ranged.withColumn("_i", F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return (numbered.join(starts, "_range").withColumn("row_no", base + F.col("_start") + F.col("_i"))
            .drop("_range", "_start", "_i"))


def key_runs(messages: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Runs of consecutive messages of a partition whose keys are equal ignoring case.

    Messages with a null key are skipped. A run starts at a partition's first keyed
    message and wherever the lower-cased key differs from the previous keyed
    message's. ``run_no`` counts runs from 1 per partition, ``run_key`` is the
    stored key of the run's first message and ``run_size`` its message count.
    """
    keyed = _blocked(messages.where(F.col("key").isNotNull())
                     .select("partition", "offset", "key", F.lower("key").alias("_lk")), block_size)
    in_block = Window.partitionBy("partition", "_block").orderBy("offset")
    scanned = (keyed.withColumn("_prev", F.lag("_lk").over(in_block))
               .withColumn("_inner_start", F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_lk"))))
    summary = (scanned.groupBy("partition", "_block")
               .agg(F.min_by("_lk", "offset").alias("_first_lk"),
                    F.min_by("key", "offset").alias("_first_key"),
                    F.max_by("_lk", "offset").alias("_last_lk"),
                    F.sum(F.col("_inner_start").cast("long")).alias("_inner_starts"),
                    F.max_by(F.when(F.col("_inner_start"), F.col("key")),
                             F.when(F.col("_inner_start"), F.col("offset"))).alias("_last_inner_key")))
    by_block = Window.partitionBy("partition").orderBy("_block")
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    summary = (summary
               .withColumn("_first_start",
                           F.coalesce(F.lag("_last_lk").over(by_block) != F.col("_first_lk"), F.lit(True)))
               .withColumn("_starts", F.col("_inner_starts") + F.col("_first_start").cast("long"))
               .withColumn("_last_start_key",
                           F.coalesce("_last_inner_key",
                                      F.when(F.col("_first_start"), F.col("_first_key"))))
               .withColumn("_runs_before", F.coalesce(F.sum("_starts").over(earlier), F.lit(0)))
               .withColumn("_carry_key", F.last("_last_start_key", ignorenulls=True).over(earlier))
               .select("partition", "_block", "_first_start", "_runs_before", "_carry_key"))
    joined = scanned.join(summary, ["partition", "_block"])
    start = F.when(F.col("_prev").isNull(), F.col("_first_start")).otherwise(F.col("_inner_start"))
    running = in_block.rowsBetween(Window.unboundedPreceding, 0)
    runs = (joined.withColumn("_start", start)
            .withColumn("run_no", F.col("_runs_before")
                        + F.sum(F.col("_start").cast("long")).over(running))
            .withColumn("run_key", F.coalesce(
                F.last(F.when(F.col("_start"), F.col("key")), ignorenulls=True).over(running),
                F.col("_carry_key")))
            .select("partition", "offset", "run_no", "run_key"))
    sizes = runs.groupBy("partition", "run_no").agg(F.count(F.lit(1)).alias("run_size"))
    return runs.join(sizes, ["partition", "run_no"]).select(
        "partition", "offset", "run_no", "run_key", "run_size")
