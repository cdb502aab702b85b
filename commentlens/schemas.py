"""Declared schemas for every table the engine reads or writes.

Schemas are never inferred: each source is read with the type it is promised to
have, so a malformed file fails loudly instead of silently changing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed: one row per fetch of a forum comment.
API_COMMENTS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("body", T.StringType()),
    T.StructField("community", T.StructType([T.StructField("display_name", T.StringType())])),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# Keyed topic log: one row per record; (partition, offset) identifies a record.
MESSAGES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
])

OFFSET_COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# The tag store kept as versioned cells, one row per (row key, family, qualifier, version).
ANALYSIS_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

KEYWORD_DICTIONARY = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("keywords", T.StringType()),
])

WATCHED_FORUMS = T.StructType([
    T.StructField("forum", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

TABLES = {
    "api_comments": API_COMMENTS,
    "messages": MESSAGES,
    "offset_commits": OFFSET_COMMITS,
    "analysis_cells": ANALYSIS_CELLS,
    "tagged_cells": ANALYSIS_CELLS,
    "keyword_dictionary": KEYWORD_DICTIONARY,
    "watched_forums": WATCHED_FORUMS,
}

# The ten fields of a published comment, in publication order.
COMMENT_FIELDS = (
    "id", "name", "author", "body", "community",
    "upvotes", "downvotes", "over_18", "timestamp", "permalink",
)

COMMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("community", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("downvotes", T.IntegerType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("permalink", T.StringType()),
])

# Result table: one row per stored comment and matched keyword (the delimited export).
RESULT = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
])

# Count table: one row per category (the second export).
COUNT = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("comment_count", T.LongType()),
])

# Analysis rows as kept by the tagging stream and the backfill.
TAGGED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("comment_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.DoubleType()),
])

# The serving count table keeps counts as 32-bit integers.
SERVING_COUNT = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("comment_count", T.IntegerType()),
])
