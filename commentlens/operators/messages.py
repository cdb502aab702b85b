"""Operators over the keyed message log: acceptance, parsing and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.functions import json as J


def classify(messages: DataFrame) -> DataFrame:
    """Add ``lowered`` (the lower-cased value), ``reason`` (null when accepted) and
    ``comment`` (the ten typed fields) to every message, from a single parse.

    The checks and fields are produced by a one-row generator over the parsed
    value, so a later filter on ``reason`` is evaluated on the generator's output
    and never re-expanded into repeated parses below it. Works on batch and
    streaming DataFrames alike.
    """
    lowered = messages.withColumn("lowered", F.lower("value"))
    parsed = lowered.withColumn("_parsed", J.parse_lowered(F.col("lowered")))
    info = (f"inline(array(named_struct('reason', {J.reject_reason_sql('key', 'lowered', '_parsed')}, "
            f"'comment', {J.comment_fields_sql('_parsed')})))")
    keep = [f"`{c}`" for c in parsed.columns if c != "_parsed"]
    return parsed.selectExpr(*keep, info)


def repaired(messages: DataFrame) -> DataFrame:
    """Rejected messages that are acceptable once unknown fields are ignored and a null ``key`` is replaced
    by the comment's id; with ``lowered``, ``comment`` and the ``reason`` of their rejection."""
    parsed = (messages.withColumn("lowered", F.lower("value")).withColumn("_parsed", J.parse_lowered(F.col("lowered"))))
    key = J.key_or_id_sql("key", "_parsed")
    info = (f"inline(array(named_struct('reason', {J.reject_reason_sql('key', 'lowered', '_parsed')}, "
            f"'_left', {J.reject_reason_sql(key, 'lowered', '_parsed', any_field=True)}, "
            f"'_key', {key}, 'comment', {J.comment_fields_sql('_parsed')})))")
    found = parsed.selectExpr(*[f"`{c}`" for c in parsed.columns if c != "_parsed"], info)
    return found.where("reason IS NOT NULL AND _left IS NULL").withColumn("key", F.col("_key")).drop("_left", "_key")


def accepted(messages: DataFrame) -> DataFrame:
    """Accepted messages with their lower-cased text and typed comment struct."""
    return classify(messages).where(F.col("reason").isNull()).drop("reason")


def rejects(messages: DataFrame) -> DataFrame:
    """Every message that cannot be accepted, with the first reason that applies."""
    return (classify(messages).where(F.col("reason").isNotNull())
            .select("partition", "offset", "key", "reason", "published_at"))


def parse(messages: DataFrame) -> DataFrame:
    """Accepted messages as the ten typed comment fields, keyed by (partition, offset)."""
    return accepted(messages).select("partition", "offset", "comment.*")


def fragments(messages: DataFrame, delimiter: str = "rt") -> DataFrame:
    """The legacy cut of each lower-cased message at every ``delimiter``.

    Pieces are numbered from 1 before empty pieces are dropped; pieces of white
    space stay. The delimiter is literal.
    """
    pattern = "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    pieces = (messages.where(F.col("value").isNotNull())
              .select("partition", "offset",
                      F.posexplode(F.split(F.lower("value"), pattern, -1)).alias("pos", "fragment")))
    return (pieces.where(F.col("fragment") != "")
            .select("partition", "offset", (F.col("pos") + 1).cast("int").alias("piece_no"),
                    "fragment"))


def late(messages: DataFrame, threshold_seconds: float = 600.0) -> DataFrame:
    """Accepted messages published more than ``threshold_seconds`` after the comment time."""
    acc = accepted(messages)
    lateness = F.unix_micros("published_at") / F.lit(1_000_000.0) - F.col("comment.timestamp")
    return (acc.where(F.col("comment.timestamp") > 0)
            .select("partition", "offset", lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > threshold_seconds))


def reject_summary(messages: DataFrame) -> DataFrame:
    """Rejected messages per UTC hour of publication and reason."""
    hour = F.timestamp_micros(F.floor(F.unix_micros("published_at") / 3_600_000_000) * 3_600_000_000)
    return (rejects(messages).groupBy(hour.alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("reject_count")))


def dedup_first_delivery(messages: DataFrame) -> DataFrame:
    """One row per comment (lower-cased key): the earliest delivery and the delivery count.

    A single aggregation keyed by the comment; the earliest delivery is picked
    with ``min_by`` over (published_at, partition, offset), so no sort is needed.
    """
    acc = accepted(messages).withColumn("comment_key", F.lower("key"))
    order = F.struct("published_at", "partition", "offset")
    first = F.min_by(F.struct("partition", "offset"), order)
    return (acc.groupBy("comment_key")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("deliveries"))
            .select("comment_key", "first.partition", "first.offset", "deliveries"))


def resume_positions(commits: DataFrame, group: str = "tagger-main") -> DataFrame:
    """Per partition, the offset a consumer group resumes from: the committed offset
    of its latest commit (ties: the larger offset)."""
    latest = F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
    return (commits.where(F.col("group_id") == group)
            .groupBy("partition").agg(latest.alias("resume_offset")))


def committed(messages: DataFrame, commits: DataFrame, group: str = "tagger-main") -> DataFrame:
    """Messages before the offset from which a consumer group resumes."""
    return messages.join(resume_positions(commits, group), "partition").where("offset < resume_offset").drop("resume_offset")


def remaining(messages: DataFrame, commits: DataFrame, group: str = "tagger-main") -> DataFrame:
    """Messages a consumer group must still process after a restart.

    The resume table has one row per topic partition, so the join is planned as a
    broadcast when its measured size allows and as a shuffle join otherwise.
    """
    pos = resume_positions(commits, group)
    joined = messages.join(pos, "partition", "left")
    return (joined.where(F.col("offset") >= F.coalesce(F.col("resume_offset"), F.lit(0)))
            .select("partition", "offset", "key"))
