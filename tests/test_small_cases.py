"""Jobs on a few rows made up for the tests, with results worked out by hand."""

import datetime as dt
import json

import pytest

from commentlens import schemas
from commentlens.operators import messages as M
from commentlens.operators import reports as R
from commentlens.plans import analytics, feed, pipeline, reports, tagging
from commentlens.session import run_dir
from commentlens.sources import tables

START = 1777852800  # 2026-05-04 00:00:00 UTC


def at(seconds):
    return dt.datetime.fromtimestamp(START + seconds, dt.timezone.utc)


def message(offset, key, body, forum="Bonds", author="Ann", after=0, **other):
    fields = {"id": key, "name": f"t1_{key}", "author": author, "body": body, "community": forum, "upvotes": 1,
              "downvotes": 0, "over_18": False, "timestamp": float(START + after), "permalink": "/x/"} | other
    return key, json.dumps(fields), "forum-comments", 0, offset, at(after + 1)


def comment(id_, author, forum, body, created=0, fetched=None, ups=1, over_18=False):
    return (id_, f"t1_{id_}", author and (author,), body, (forum,), ups, 0, over_18, float(START + created),
            f"/r/{forum}/", at(created + 5 if fetched is None else fetched))


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    """A folder with all tables; the dictionary has three terms in two categories."""
    folder = str(tmp_path_factory.mktemp("small"))
    rows = {
        "keyword_dictionary": [(1, "Money", "gold,Tax"), (2, "Cars", "car")],
        "messages": [message(0, "a", "Gold and tax"), message(1, "b", "my CAR start", "Cars", "Bob", 60),
                     message(2, "B", "my CAR start", "Cars", "Bob", 60), message(3, "c", "nothing", "Other", "Ann", 86400),
                     (None, "{}", "forum-comments", 0, 4, at(0)), ("d", '{"author":"x"} y }', "other", 1, 0, at(0))],
        "api_comments": [comment("p", "Ann", "Bonds", "$GME and $gme, not US$AB or $TOOLONG"),
                         comment("q", "Bob", "bonds", "$GME", 86400), comment("q", "Bob", "bonds", "($TSLA)", 86400, 90000),
                         comment("r", None, "Bonds", None), comment("s", "Ann", "Cars", "$5 x", 10, over_18=True),
                         comment("t", "Bob", "Cars", "old", -90)],
        "analysis_cells": [("7", f, q, v, 5) for f, q, v in (
            ("key_family", "key", "k"), ("key_family", "user", "u"), ("key_family", "timestamp", f"{START}.0"),
            ("comment_family", "comment_analysis", "Money,Money"), ("comment_family", "keyword", "gold,tax"))],
        "offset_commits": [("tagger-main", "forum-comments", 0, 1, at(0))],
        "watched_forums": [("BONDS", 1)],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def found(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_body_tags_and_fragments(spark, small):
    assert found(tagging.body_tags(spark, small), "offset", "match_pos", "keyword") == [
        (0, 1, "gold"), (0, 2, "Tax"), (1, 1, "car"), (2, 1, "car"), (3, 1, "general")]
    pieces = tagging.message_fragments(spark, small).where("offset = 1 and partition = 0").orderBy("piece_no").collect()
    assert [p["piece_no"] for p in pieces] == [1, 2] and pieces[0]["fragment"].endswith("my car sta")


def test_analysis_rows_are_ordered_and_aligned(spark, small):
    rows = [tuple(r) for r in tagging.analysis_rows(spark, small).select("key", "comment_analysis", "keyword").collect()]
    assert rows == [("B", "Cars", "car"), ("a", "Money,Money", "gold,Tax"), ("b", "Cars", "car"), ("c", "General", "general")]


def test_text_after_the_object_is_rejected(spark):
    # Deliberately broken values.
    values = {'{"author":"bob"}{"author":"eve"}': "bad_json", '{"author":"bob"} trailing }': "bad_json",
              '{"author":"bob"}],[{"author":"x"}': "bad_json", '{"author":"b}ob"} ': None}
    df = spark.createDataFrame([("k", v, 0, i, None) for i, v in enumerate(values)],
                               "key string, value string, partition int, offset long, published_at timestamp")
    assert {r["value"]: r["reason"] for r in M.classify(df).collect()} == values


def test_message_log_analyses(spark, small):
    assert found(analytics.hourly_category_share(spark, small), "category", "match_count", "share") == [
        ("Cars", 2, 0.5), ("General", 1, 1.0), ("Money", 2, 0.5)]
    assert found(analytics.keyword_trend_by_forum(spark, small), "forum", "keyword", "match_count") == [
        ("bonds", "Tax", 1), ("bonds", "gold", 1), ("cars", "car", 2), ("other", "general", 1)]
    assert found(analytics.general_share(spark, small), "messages", "general", "share") == [(1, 1, 1.0), (3, 0, 0.0)]
    assert found(analytics.keyword_bursts(spark, small, min_count=2), "keyword", "match_count", "baseline") == [("car", 2, 0.0)]
    assert found(analytics.forum_trend_alerts(spark, small, min_count=1), "forum", "keyword", "comment_count") == [
        ("bonds", "Tax", 1), ("bonds", "gold", 1), ("cars", "car", 1), ("other", "general", 1)]
    assert found(analytics.approx_top_keywords(spark, small, 1), "keyword", "count_approx") == [("car", 2), ("general", 1)]


def test_burst_needs_more_than_the_hour_before(spark):
    tags = spark.createDataFrame([("k", float(START + 60 * m)) for m in [0] * 30 + [61] * 5 + [59] * 1],
                                 "keyword string, timestamp double")
    from commentlens.operators.analytics import keyword_bursts
    assert found(keyword_bursts(tags), "match_count", "baseline") == [(5, 1 / 60), (30, 0.0)]


def test_feed_jobs(spark, small):
    assert found(feed.feed_union(spark, small).groupBy("source").count()) == [("feed", 5), ("topic", 4)]
    assert found(feed.over18_share_by_forum(spark, small)) == [("Bonds", 2, 0, 0.0), ("Cars", 2, 1, 0.5), ("bonds", 1, 0, 0.0)]
    assert found(feed.forum_author_components(spark, small, min_shared=1)) == [
        ("Bonds", "Bonds"), ("Cars", "Bonds"), ("bonds", "Bonds")]
    assert found(feed.ticker_mentions(spark, small)) == [
        (dt.date(2026, 5, 4), "GME", 1, 1, 1), (dt.date(2026, 5, 5), "TSLA", 1, 1, 1)]
    assert [r["id"] for r in pipeline.comment_feed(spark, small).collect()][-1] == "q"
    assert pipeline.comment_feed(spark, small).count() == 6


def test_publishing_and_reading_topics(spark, small):
    published = pipeline.feed_to_topic(spark, small)
    assert found(published, "message_key", "community", "body") == [
        ("p", "Bonds", "$GME and $gme, not US$AB or $TOOLONG"), ("q", "bonds", "$GME"), ("q", "bonds", "($TSLA)")]
    assert json.loads(published.where("message_key = 'p'").first()["value"])["author"] == "Ann"
    assert found(pipeline.feed_publish_stream(spark, small), "message_key", "forum") == [
        ("p", "Bonds"), ("q", "bonds"), ("q", "bonds")]
    back = pipeline.message_roundtrip(spark, small)
    assert found(back.drop("key")) == found(feed.comment_project(spark, small))


def test_topic_lands_once_across_restarts(spark, small):
    out = run_dir(spark, "test_topic")
    for _ in range(2):
        landed = pipeline.topic_ingest(spark, small, out=out, max_files_per_trigger=1)
    log = tables.messages(spark, small).where("topic = 'forum-comments'")
    assert landed.count() == 5 and landed.exceptAll(log.select(*landed.columns)).isEmpty()


def test_retag_twice_keeps_one_copy(spark, small):
    out = run_dir(spark, "test_retag")
    first = found(pipeline.batch_retag(spark, small, out), "offset", "event_date")
    assert found(pipeline.batch_retag(spark, small, out), "offset", "event_date") == first
    assert [r[0] for r in first] == [0, 1, 2, 3]


def test_store_continues_its_row_keys(spark, small):
    store = f"{run_dir(spark, 'test_store')}/cells"
    assert [r[0] for r in found(pipeline.analysis_store(spark, small, store), "row_key")] == ["10", "11", "7", "8", "9"]
    again = found(pipeline.analysis_store(spark, small, store), "row_key", "key")
    assert sorted(int(r[0]) for r in again) == list(range(7, 16)) and dict(again)["7"] == "k"


def test_row_keys_continue_after_very_long_numbers(spark, small):
    from commentlens.operators import store as S
    cells = spark.createDataFrame([("99999999999999999999", "f", "q", "v", 1), ("x9", "f", "q", "v", 1)], schemas.TABLES["analysis_cells"])
    rows = S.with_row_keys(spark.createDataFrame([(0, 0)], "partition int, offset long"), cells)
    assert rows.first()["row_key"] == "100000000000000000000"


def test_reports_and_their_order(spark, small):
    expected = [("k", "u", "Money,Money", "gold", float(START)), ("k", "u", "Money,Money", "tax", float(START))]
    for job in (reports.result_preview, pipeline.analysis_report, pipeline.csv_roundtrip):
        assert found(job(spark, small)) == expected
    counts = spark.createDataFrame([("b", 2), ("a", 2), ("c", 9), ("d", 1)], schemas.COUNT)
    assert [r[0] for r in R.ranked_counts(counts).collect()] == ["c", "a", "b", "d"]
    assert [r[0] for r in R.top_categories(counts, 2).collect()] == ["c", "a"]


def test_serving_table_is_kept_between_runs(spark, small):
    pipeline.jdbc_refresh(spark, small)
    made = spark.sql("DESCRIBE EXTENDED serving_category_counts").where("col_name = 'Created Time'").first()[1]
    assert found(pipeline.jdbc_refresh(spark, small)) == [("Money", 2)]
    assert spark.sql("DESCRIBE EXTENDED serving_category_counts").where("col_name = 'Created Time'").first()[1] == made


def test_count_merge_equals_one_count(spark, small):
    merged = found(pipeline.count_table_merge(spark, small, "2026-05-04 12:00:00"))
    assert merged == [("Cars", 2), ("General", 1), ("Money", 2)]
