"""Jobs that watch and repair the tagger, on small rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commentlens import schemas
from commentlens.functions import lists
from commentlens.operators import lag
from commentlens.operators import store as S
from commentlens.plans import operations
from commentlens.session import run_dir
from commentlens.sources import snapshots, tables
from commentlens.streaming import sessions


def at(hour, minute=0):
    return dt.datetime(2026, 5, 4, hour, minute, tzinfo=dt.timezone.utc)


def test_lag_with_commits_that_move_backwards(spark):
    messages = spark.createDataFrame([("k", "v", "t", 0, 0, at(1, 10)), ("k", "v", "t", 0, 1, at(1, 50)), (None, None, "t", 0, 2, at(3, 5))],
                                     schemas.MESSAGES)
    commits = spark.createDataFrame([("g", "t", 0, 1, at(0, 5)), ("g", "t", 0, 3, at(3, 10)), ("g", "t", 0, 0, at(3, 20)), ("h", "t", 9, 4, at(1))],
                                    schemas.OFFSET_COMMITS)
    spark_time = lambda c: F.date_format(c, "HH:mm").alias(c)
    for block in (2, 1000):
        got = lag.consumer_lag(messages, commits, block).select("group_id", spark_time("hour"), "end_offset", "committed_offset", "lag",
                                                                spark_time("waiting_since"))
        assert sorted(map(tuple, got.collect())) == [
            ("g", "01:00", 2, 1, 1, "01:50"), ("g", "02:00", 2, 1, 1, "01:50"), ("g", "03:00", 3, 0, 3, "01:10"),
            ("h", "01:00", 2, 0, 2, "01:10"), ("h", "02:00", 2, 0, 2, "01:10"), ("h", "03:00", 3, 0, 3, "01:10")]


def cells(row_key, version, key, user="ann"):
    values = {"key": key, "user": user, "timestamp": "1.0", "comment_analysis": "Stock", "keyword": "stock"}
    return [(row_key, *S.FIELDS[name], value, version) for name, value in values.items()]


def test_overwritten_comments_come_back_once(spark, tmp_path):
    rows = (cells("1", 10, "old1") + cells("2", 11, "old2") + cells("3", 12, "kept") + cells("1", 20, "new1") + cells("2", 21, "new2")
            + cells("4", 5, "nobody", "") + cells("4", 30, "new3") + cells("5", 9, "old1"))[:-5] + cells("6", 9, "old2") + cells("6", 22, "kept2")
    spark.createDataFrame(rows, schemas.ANALYSIS_CELLS).write.parquet(str(tmp_path / "analysis_cells.parquet"))
    store = f"{run_dir(spark, 'test')}/cells"
    lost = operations.store_recovery(spark, str(tmp_path), store)
    assert sorted((r.row_key, r.key, r.old_row_key, r.version) for r in lost.collect()) == [("7", "old1", "1", 10), ("8", "old2", "2", 11)]
    held = {r.row_key: r.key for r in S.cells_to_rows(spark.read.parquet(store)).collect()}
    assert held == {"1": "new1", "2": "new2", "3": "kept", "4": "new3", "6": "kept2", "7": "old1", "8": "old2"}
    assert operations.store_recovery(spark, str(tmp_path), store).count() == 0


def test_live_sessions_do_not_depend_on_batches(spark, sf_small, tmp_path):
    feed = tables.feed(spark, sf_small).orderBy("fetched_at").collect()
    folder = tmp_path / "api_comments.parquet"
    whole = None
    for parts in (1, 4):
        out, size = run_dir(spark, "test"), -(-len(feed) // parts)
        folder = tmp_path / str(parts)
        for k in range(parts):  # each part lands and is read before the next: a restart every time
            spark.createDataFrame(feed[k * size:(k + 1) * size], schemas.API_COMMENTS).coalesce(1).write.mode("append").parquet(str(folder))
            sessions.start_sessions(spark.readStream.schema(schemas.API_COMMENTS).parquet(str(folder)), out, f"{out}/_checkpoint")
        found = sorted(map(tuple, sessions.read_sessions(spark, out).collect()))
        assert whole is None or found == whole
        whole = found
    held = spark.read.parquet(f"{out}/comments/batch=3").count()
    assert 0 < held < len(feed) / 2


def test_a_gap_of_exactly_the_limit_stays_one_session(spark):
    parts = spark.createDataFrame([("a", 0.0, 10.0, 2), ("a", 1810.0, 1810.0, 1), ("a", 3610.5, 3611.0, 1)], sessions.SESSIONS)
    assert sorted(map(tuple, sessions.merge_sessions(parts, 1800.0).collect())) == [("a", 0.0, 1810.0, 3), ("a", 3610.5, 3611.0, 1)]


def test_panels_of_a_small_feed(spark, tmp_path):
    start = 1777852800.0
    def comment(id_, author, body, forum="Stocks", seconds=0):
        return (id_, f"t1_{id_}", {"name": author} if author != "deleted" else None, body, {"display_name": forum}, 1, 0, False,
                start + seconds, "/p/", at(1))
    feed = [comment("a", "Ann", "Buy GOLD, then gold"), comment("b", "", "gold"), comment("c", "deleted", "gold"), comment("d", "Bo", None, seconds=61),
            comment("e", "Cy", "gold", "Unwatched"), comment("", "Di", "gold"), comment("f", "Ed", 'say "oil\nup"')]
    for name, rows, schema in (("api_comments", feed, schemas.API_COMMENTS), ("watched_forums", [("stocks", 1)], schemas.WATCHED_FORUMS),
                               ("keyword_dictionary", [(1, "Metal", "Gold,old"), (2, "Energy", 'oil\nup,"oil')], schemas.KEYWORD_DICTIONARY)):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = operations.feed_dashboard(spark, str(tmp_path)).select("panel", F.unix_seconds("time") - int(start), "label", "comment_count").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("trend", 0, "Gold", 1), ("trend", 0, "old", 1), ("trend", 60, "general", 1), ("trend", 0, "oil\nup", 1), ("trend", 0, '"oil', 1),
        ("distribution", None, "Metal", 2), ("distribution", None, "General", 1), ("distribution", None, "Energy", 2)], key=str)


def test_a_stop_between_two_tables_keeps_the_old_pair(spark):
    path = run_dir(spark, "test")
    assert snapshots.read(spark, path, "a") is None
    snapshots.replace(spark, path, {"a": spark.range(1), "b": spark.range(2)})
    broken = spark.range(1).select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        snapshots.replace(spark, path, {"a": spark.range(5), "b": broken})
    assert [snapshots.read(spark, path, n).count() for n in "ab"] == [1, 2]
    snapshots.replace(spark, path, {"a": spark.range(3), "b": spark.range(4)})
    assert [snapshots.read(spark, path, n).count() for n in "ab"] == [3, 4]


def test_a_comma_before_a_line_end_is_kept(spark):
    df = spark.createDataFrame([("A,\n",), ("A,,",), (",",)], "t string")
    assert [r[0] for r in df.select(lists.split_dropping_trailing(F.col("t"))).collect()] == [["A", "\n"], ["A"], []]
