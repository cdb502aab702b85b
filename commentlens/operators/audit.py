"""Checks of the tag store against the message log that it was written from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions import lists as L
from commentlens.operators import store as S
from commentlens.session import stored


def store_audit(committed: DataFrame, rows: DataFrame) -> DataFrame:
    """Comments that don't have one stored row per accepted and committed message.

    ``committed`` holds those messages, ``rows`` the store's rows. Both sides are counted in one
    aggregation by comment, so neither needs a join.
    """
    side = lambda df, name, other: df.select(F.lower("key").alias("comment_key"), F.lit(1).alias(name), F.lit(0).alias(other))
    both = side(committed, "deliveries", "stored_rows").unionByName(side(rows.where("key != ''"), "stored_rows", "deliveries"))
    return (both.groupBy("comment_key").agg(F.sum("deliveries").alias("deliveries"), F.sum("stored_rows").alias("stored_rows"))
            .where("deliveries != stored_rows"))


def tag_drift(view: DataFrame, tagged: DataFrame) -> DataFrame:
    """How often, and with what share, each category was stored and is found by tagging the same comments again.

    ``view`` holds the store's complete rows and ``tagged`` the message log with its ``matches``. Messages
    are reduced to their category list before they are shuffled. Of several deliveries the first counts.
    """
    pairs = L.repair_pairs(L.joined(F.col("matches"), "category"), L.joined(F.col("matches"), "keyword"))
    fresh = (tagged.select(F.lower("key").alias("comment_key"), F.struct("published_at", "partition", "offset").alias("at"),
                           S.category_list(pairs).alias("fresh"))
             .groupBy("comment_key").agg(F.min_by("fresh", "at").alias("fresh")))
    both = view.select(F.lower("key").alias("comment_key"), F.col("comment_analysis").alias("stored")).join(fresh, "comment_key")
    lists = F.array(*(F.struct(F.lit(name).alias("side"), L.split_all(F.col(name)).alias("items")) for name in ("stored", "fresh")))
    items = both.select(F.explode(lists).alias("l")).select("l.side", F.explode("l.items").alias("category"))
    counts = stored(items.groupBy("category").agg(*(F.count_if(F.col("side") == name).alias(f"{name}_matches") for name in ("stored", "fresh"))), "tag_drift")
    share = {f"{name}_share": F.col(f"{name}_matches") / counts.select(F.sum(f"{name}_matches")).scalar() for name in ("stored", "fresh")}
    return counts.withColumns(share).withColumn("drift", F.col("fresh_share") - F.col("stored_share"))
