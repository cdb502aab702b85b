"""Aggregate analyses over tagged messages.

``tags`` below is one row per accepted message and match (``keyword_tags`` plus
the parsed forum); ``tagged`` is one row per accepted message with its
``matches`` array. Every analysis is a grouped aggregation with partial
aggregation before its shuffle; windows run only over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions import timefmt
from commentlens.operators.tagging import real_matches


def forum_category_counts(tags: DataFrame) -> DataFrame:
    return tags.groupBy("forum", "category").agg(F.count(F.lit(1)).alias("match_count"))


def author_keyword_counts(tags: DataFrame) -> DataFrame:
    return tags.groupBy("username", "keyword").agg(F.count(F.lit(1)).alias("match_count"))


def top_authors_per_category(tags: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most matches per category.

    The rank filter is planned as a window group limit, which keeps only the top
    ``k`` per category in each task before the window's shuffle.
    """
    counts = tags.groupBy("category", "username").agg(F.count(F.lit(1)).alias("match_count"))
    w = Window.partitionBy("category").orderBy(F.desc("match_count"), F.asc("username"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "username", "match_count"))


def hourly_category_share(tags: DataFrame) -> DataFrame:
    counts = (tags.groupBy(timefmt.hour_of(F.col("timestamp")).alias("hour"), "category")
              .agg(F.count(F.lit(1)).alias("match_count")))
    total = F.sum("match_count").over(Window.partitionBy("hour"))
    return counts.withColumn("share", F.col("match_count") / total)


def keyword_trend_by_forum(tags: DataFrame) -> DataFrame:
    return (tags.groupBy(timefmt.minute_of(F.col("timestamp")).alias("minute"), "forum", "keyword")
            .agg(F.count(F.lit(1)).alias("match_count")))


def keyword_minute_counts(tags: DataFrame) -> DataFrame:
    return (tags.groupBy("keyword", timefmt.minute_of(F.col("timestamp")).alias("minute"))
            .agg(F.count(F.lit(1)).alias("match_count")))


def keyword_bursts(tags: DataFrame, min_count: int = 5, factor: float = 3.0,
                   lookback_minutes: int = 60) -> DataFrame:
    """Minutes where a keyword's count is at least ``min_count`` and at least
    ``factor`` times its mean count over the preceding ``lookback_minutes``
    (minutes without rows counting 0).

    The window runs over per-(keyword, minute) counts, not over matches, with a
    range frame on the minute number.
    """
    return _bursts(keyword_minute_counts(tags), ["keyword"], "match_count", min_count, factor, lookback_minutes)


def _bursts(counts: DataFrame, keys: list[str], count: str, min_count: int, factor: float,
            lookback_minutes: int) -> DataFrame:
    w = (Window.partitionBy(*keys).orderBy(F.floor(F.unix_seconds("minute") / 60))
         .rangeBetween(-lookback_minutes, -1))
    base = F.coalesce(F.sum(count).over(w), F.lit(0)) / F.lit(float(lookback_minutes))
    return (counts.withColumn("baseline", base)
            .where((F.col(count) >= min_count) & (F.col(count) >= factor * F.col("baseline")))
            .select(*keys, "minute", count, "baseline"))


def forum_trend_alerts(tags: DataFrame, min_count: int = 3, factor: float = 3.0,
                       lookback_minutes: int = 60) -> DataFrame:
    """Bursts per forum, counting each comment once however often it was delivered."""
    comments = tags.select("forum", "keyword", timefmt.minute_of(F.col("timestamp")).alias("minute"),
                           F.lower("comment_id").alias("comment")).distinct()
    counts = comments.groupBy("forum", "keyword", "minute").agg(F.count(F.lit(1)).alias("comment_count"))
    return _bursts(counts, ["forum", "keyword"], "comment_count", min_count, factor, lookback_minutes)


def vote_stats_by_category(tagged: DataFrame) -> DataFrame:
    """Per category: messages with it, and their mean votes, each message once."""
    per_message = tagged.select(
        F.explode(F.array_distinct(F.transform("matches", lambda m: m["category"]))).alias("category"),
        F.col("comment.upvotes").alias("upvotes"), F.col("comment.downvotes").alias("downvotes"))
    return per_message.groupBy("category").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("upvotes").alias("avg_upvotes"),
        F.avg("downvotes").alias("avg_downvotes"))


def general_share(tagged: DataFrame) -> DataFrame:
    is_general = F.size(real_matches(F.col("matches"))) == 0
    return (tagged.groupBy(timefmt.utc_date_of(F.col("comment.timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"), F.count(F.when(is_general, F.lit(1))).alias("general"))
            .withColumn("share", F.col("general") / F.col("messages")))


def dictionary_coverage(terms: DataFrame, tagged: DataFrame) -> DataFrame:
    """Accepted messages matched by each dictionary term; 0 for terms that never match."""
    hits = (tagged.select(F.explode(real_matches(F.col("matches"))).alias("m"))
            .groupBy(F.col("m.ord").alias("ord"), F.col("m.term_pos").alias("term_pos"))
            .agg(F.count(F.lit(1)).alias("message_count")))
    return (terms.join(hits, ["ord", "term_pos"], "left")
            .select("ord", "term_pos", "category", "term",
                    F.coalesce("message_count", F.lit(0).cast("long")).alias("message_count")))


def keyword_cooccurrence(tagged: DataFrame) -> DataFrame:
    """Messages in which two different keywords are both found.

    Messages are first grouped by their distinct keyword set, so pairs are
    generated once per distinct set (weighted by its message count), not once
    per message.
    """
    # The one-element explode keeps the optimizer from repeating the term tests.
    sets = tagged.select(F.explode(F.array(F.array_sort(F.array_distinct(
        F.transform(real_matches(F.col("matches")), lambda m: m["keyword"]))))).alias("kw"))
    weighted = (sets.where(F.size("kw") >= 2).groupBy("kw").agg(F.count(F.lit(1)).alias("n")))
    # Two generators over the same small set, kept when a < b: code-generated, and
    # bounded by the square of the set size (at most the dictionary's term count).
    pairs = (weighted.select("kw", "n", F.explode("kw").alias("keyword_a"))
             .select("keyword_a", "n", F.explode("kw").alias("keyword_b"))
             .where(F.col("keyword_a") < F.col("keyword_b")))
    return pairs.groupBy("keyword_a", "keyword_b").agg(F.sum("n").alias("message_count"))


def approx_top_keywords(tags: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` heavy-hitter keywords per UTC hour with their counts.

    Counts per (hour, keyword) are exact and cheap (the keyword set is the
    dictionary's), so the heavy hitters are exact too; the top ``k`` per hour
    is a window group limit.
    """
    counts = (tags.groupBy(timefmt.hour_of(F.col("timestamp")).alias("hour"), "keyword")
              .agg(F.count(F.lit(1)).alias("count_approx")))
    w = Window.partitionBy("hour").orderBy(F.desc("count_approx"), F.asc("keyword"))
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
            .select("hour", "keyword", "count_approx"))
