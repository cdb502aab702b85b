"""Category counts of the tag store, kept current while its cells are written and replaced.

The stream's state holds each row's cells. When cells arrive, the row's old
history is taken back and its new one added, as changes per hour and category.
Changes only add up, so cells may come late, in any order and in any batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentlens.functions import lists as L
from commentlens.operators import store as S

CHANGES = "hour timestamp, category string, change long, batch_id long"
#: The UTC hour of a cell, whose version is its write time in milliseconds.
HOUR = "timestamp_seconds(version div 3600000 * 3600)"


def changes(cells: DataFrame) -> DataFrame:
    """What each hour's cells change in the counts: ``hour``, ``category``, ``change``.

    ``cells`` has a column ``sign``: 1 for a row's history that is added, -1 for one that is taken back.
    """
    newest = S.newest_cells(cells.withColumn("hour", F.expr(HOUR)), ("row_key", "sign", "hour"))
    so_far = Window.partitionBy("row_key", "sign").orderBy("hour")
    value = lambda name: F.coalesce(F.max(name).over(so_far)["value"], F.lit(""))
    rows = newest.select("row_key", "sign", "hour", *(value(name).alias(name) for name in S.ROW_FIELDS))
    categories = L.split_all(S.category_list(L.repair_pairs(F.col("comment_analysis"), F.col("keyword"))))
    listed = rows.select("row_key", "sign", "hour", F.when((F.col("key") != "") & (F.col("user") != ""), categories).alias("now"))
    both = listed.withColumn("before", F.lag("now").over(so_far))
    item = lambda name, sign: both.select("hour", F.explode(name).alias("category"), (F.col("sign") * sign).alias("change"))
    return (item("now", 1).unionByName(item("before", -1)).groupBy("hour", "category")
            .agg(F.sum("change").alias("change")).where("change != 0"))


def start_history(cells: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Follow a stream of cells until it has caught up, adding each batch's changes below ``out_dir``.

    A batch repeated after a stop replaces its own changes.
    """
    # All cells of a batch carry its time, which a repeated batch keeps.
    rows = (cells.withColumn("seen", F.current_timestamp()).groupBy("row_key")
            .agg(F.collect_list(F.struct("seen", "family", "qualifier", "value", "version")).alias("cells")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        known = (batch.select("row_key", F.array_max("cells.seen").alias("last"), F.explode("cells").alias("c"))
                 .select("row_key", "c.*", (F.col("c.seen") == F.col("last")).alias("new")))
        signed = known.withColumn("sign", F.explode(F.when(F.col("new"), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1)))))
        # An hour counts as written whatever its cells hold; a row without category says so.
        hours = known.where("new").select(F.expr(HOUR).alias("hour"), F.lit(None).cast("string").alias("category"), F.lit(0).cast("long").alias("change"))
        changes(signed).unionByName(hours.distinct()).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    query = (rows.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The store's category counts after the last batch."""
    return (spark.read.schema(CHANGES).parquet(out_dir).where("category IS NOT NULL")
            .groupBy("category").agg(F.sum("change").alias("comment_count")).where("comment_count > 0"))


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The category counts at the end of every hour in which cells were written."""
    found = spark.read.schema(CHANGES).parquet(out_dir)
    hours = found.where("category IS NULL").select("hour").distinct()
    by_hour = Window.partitionBy("category").orderBy("hour")
    steps = (found.where("category IS NOT NULL").groupBy("hour", "category").agg(F.sum("change").alias("change"))
             .withColumn("comment_count", F.sum("change").over(by_hour)).withColumn("next", F.lead("hour").over(by_hour))
             .where("comment_count > 0"))
    # A count holds until the hour before its next change, the last one to the end.
    until = F.coalesce(F.col("next") - F.expr("INTERVAL 1 HOUR"), hours.select(F.max("hour")).scalar())
    return (steps.select(F.explode(F.sequence("hour", until, F.expr("INTERVAL 1 HOUR"))).alias("hour"), "category", "comment_count")
            .join(hours, "hour", "left_semi"))
