"""Operators over the raw comment feed: projection, filters, upserts and feed health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentlens.functions import timefmt

COLLECTION_START = 1777852800.0  # 2026-05-04 00:00:00 UTC, the start of collection


def comment_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with author and forum flattened; nothing filtered."""
    return feed.select("id", "name", F.col("author.name").alias("author_name"), "body",
                       F.col("community.display_name").alias("forum"), "ups", "downs", "over_18",
                       "created_utc", "permalink", "fetched_at")


def comment_project(feed: DataFrame) -> DataFrame:
    """The ten published fields of every comment whose author is not deleted."""
    return feed.where(F.col("author").isNotNull()).select(
        "id", "name", F.col("author.name").alias("author"), "body",
        F.col("community.display_name").alias("community"),
        F.col("ups").alias("upvotes"), F.col("downs").alias("downvotes"), "over_18",
        F.col("created_utc").alias("timestamp"), "permalink")


def watched(feed: DataFrame, forums: DataFrame) -> DataFrame:
    """Feed rows whose forum is on the allow-list, ignoring case.

    A semi join: a row is kept once however many list entries match it. The list
    side is tiny, so the planner broadcasts it by its measured size.
    """
    allow = forums.select(F.lower("forum").alias("_forum"))
    return feed.join(allow, F.lower(F.col("community.display_name")) == F.col("_forum"), "left_semi")


def community_filter(feed: DataFrame, forums: DataFrame) -> DataFrame:
    return watched(feed, forums).select(
        "id", F.col("community.display_name").alias("forum"), "created_utc", "fetched_at")


def new_comments(feed: DataFrame, since: float = COLLECTION_START) -> DataFrame:
    return feed.where(F.col("created_utc") >= since).select("id", "created_utc", "fetched_at")


def feed_union(feed: DataFrame, parsed_messages: DataFrame) -> DataFrame:
    """Feed comments and the topic's parsed comments as one set, duplicates kept."""
    from_feed = feed.where(F.col("author").isNotNull()).select(
        F.lit("feed").alias("source"), "id", F.col("author.name").alias("author"),
        F.col("community.display_name").alias("forum"), F.col("created_utc").alias("timestamp"))
    from_topic = parsed_messages.select(
        F.lit("topic").alias("source"), "id", "author", F.col("community").alias("forum"), "timestamp")
    return from_feed.unionByName(from_topic)


# Columns of the comment table kept by the upsert, and the fetch count.
STATE_COLUMNS = ("id", "forum", "author", "body", "ups", "over_18", "created_utc", "fetched_at")


def as_state_rows(feed: DataFrame) -> DataFrame:
    """Feed rows in the comment-table layout, each counting as one fetch."""
    return feed.select("id", F.col("community.display_name").alias("forum"),
                       F.col("author.name").alias("author"), "body", "ups", "over_18",
                       "created_utc", "fetched_at", F.lit(1).cast("long").alias("fetches"))


def merge_state(rows: DataFrame) -> DataFrame:
    """Resolve comment-table rows to one per id: the latest fetch wins (ties: larger
    ups, then body in binary order with null first); fetch counts add up.

    The rule is associative and commutative, so applying the feed in any batch
    split and order, merging each batch into the table, gives the same table.
    One aggregation keyed by id; the winner is picked with ``min_by`` over an
    ordering struct, so no sort is needed.
    """
    # Rows still tied after body are ordered by the remaining columns, so the
    # winner never depends on input order.
    order = F.struct((-F.unix_micros("fetched_at")).alias("f"), (-F.col("ups").cast("long")).alias("u"),
                     F.col("body").alias("b"), F.col("author").alias("a"), F.col("forum").alias("c"),
                     F.col("over_18").alias("o"), F.col("created_utc").alias("t"))
    winner = F.min_by(F.struct(*[c for c in STATE_COLUMNS if c != "id"]), order)
    return (rows.groupBy("id").agg(winner.alias("w"), F.sum("fetches").alias("fetches"))
            .select("id", "w.*", "fetches"))


def upsert_state(table: DataFrame, feed_batch: DataFrame) -> DataFrame:
    """The comment table after merging one feed batch into it."""
    return merge_state(table.unionByName(as_state_rows(feed_batch)))


def latest_comment_state(feed: DataFrame) -> DataFrame:
    return merge_state(as_state_rows(feed))


def comment_edit_history(feed: DataFrame) -> DataFrame:
    """Distinct bodies of comments whose text changed between fetches, numbered by
    first fetch (ties: body in binary order, null first)."""
    versions = feed.groupBy("id", "body").agg(F.min("fetched_at").alias("first_fetched_at"))
    per_id = Window.partitionBy("id")
    ordered = per_id.orderBy("first_fetched_at", F.asc_nulls_first("body"))
    return (versions.withColumn("_n", F.count(F.lit(1)).over(per_id)).where(F.col("_n") > 1)
            .select("id", F.row_number().over(ordered).cast("int").alias("version_no"), "body",
                    "first_fetched_at"))


def delays(feed: DataFrame) -> DataFrame:
    """Seconds from a comment's creation to its fetch, per feed row."""
    return feed.select(F.col("community.display_name").alias("forum"),
                       (timefmt.epoch_seconds(F.col("fetched_at")) - F.col("created_utc")).alias("delay"))


def daily_active_authors(feed: DataFrame) -> DataFrame:
    """Exact distinct authors and all rows per forum and UTC day of creation."""
    return (feed.groupBy(F.col("community.display_name").alias("forum"),
                         timefmt.utc_date_of(F.col("created_utc")).alias("day"))
            .agg(F.count_distinct("author.name").alias("authors"), F.count(F.lit(1)).alias("row_count")))


def approx_distinct_authors(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct authors per forum and day estimated with HyperLogLog++: a fixed-size
    sketch per group, merged across tasks."""
    return (feed.groupBy(F.col("community.display_name").alias("forum"),
                         timefmt.utc_date_of(F.col("created_utc")).alias("day"))
            .agg(F.approx_count_distinct("author.name", rsd).alias("authors_approx")))


def approx_delay_quantiles(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of feed delay per forum from a mergeable quantile sketch."""
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (delays(feed).groupBy("forum").agg(q.alias("q"))
            .select("forum", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def over18_share_by_forum(state: DataFrame) -> DataFrame:
    return (state.groupBy("forum")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count(F.when(F.col("over_18"), F.lit(1))).alias("flagged"))
            .withColumn("share", F.col("flagged") / F.col("comments")))


#: A dollar sign and 1 to 5 letters, standing alone.
TICKER = r"(?<![\p{L}\p{N}$])\$([A-Za-z]{1,5})(?![\p{L}\p{N}])"


def tickers(body: Column) -> Column:
    """The different stock tickers that a text mentions, in upper case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(body, F.lit(TICKER), 1), F.upper))


def ticker_mentions(state: DataFrame) -> DataFrame:
    """Comments and authors per UTC day and stock ticker mentioned, and the change in
    comments from the calendar day before (0 there if it had none)."""
    daily = (state.select(timefmt.utc_date_of(F.col("created_utc")).alias("day"), "author",
                          F.explode(tickers(F.col("body"))).alias("ticker"))
             .groupBy("day", "ticker").agg(F.count(F.lit(1)).alias("comments"),
                                           F.count_distinct("author").alias("authors")))
    before = Window.partitionBy("ticker").orderBy(F.unix_date("day")).rangeBetween(-1, -1)
    return daily.withColumn("change", F.col("comments") - F.coalesce(F.sum("comments").over(before), F.lit(0)))


def ticker_echoes(state: DataFrame, window: float = 600.0, min_echoes: int = 3, block: float = 3600.0) -> DataFrame:
    """Pairs of authors of whom one keeps mentioning the other's stock tickers within ``window`` seconds.

    A comment echoes the last comment on the ticker by another author before it. Each ticker's comments
    are cut into ``block`` seconds, so that a popular one is spread over many tasks; what was written up
    to ``window`` seconds before a block is at hand there as well.
    """
    number = F.floor(F.col("created_utc") / block)
    # A second more than needed, since times are floating-point numbers.
    blocks = F.sequence(number, F.floor((F.col("created_utc") + window + 1) / block))
    mentions = (state.where("author IS NOT NULL")
                .select("id", "author", "created_utc", number.alias("own"), F.explode(tickers(F.col("body"))).alias("ticker"), blocks.alias("blocks"))
                .withColumn("block", F.explode("blocks")))
    order = Window.partitionBy("ticker", "block").orderBy("created_utc", "id")
    before = F.lag(F.struct("author", "created_utc")).over(order)
    # Where the author changes, the comment just before is the last one by somebody else.
    turn = mentions.withColumn("before", before).withColumn("before", F.when(F.col("before.author") != F.col("author"), F.col("before")))
    echoes = (turn.withColumn("first", F.last("before", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("delay", F.col("created_utc") - F.col("first.created_utc"))
              .where((F.col("block") == F.col("own")) & (F.col("delay") <= window)))
    return (echoes.groupBy(F.col("first.author").alias("leader"), F.col("author").alias("follower"))
            .agg(F.count(F.lit(1)).alias("echoes"), F.count_distinct("ticker").alias("tickers"), F.avg("delay").alias("mean_delay"))
            .where(F.col("echoes") >= min_echoes))
