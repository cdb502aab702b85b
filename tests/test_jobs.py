"""Jobs without reference SQL, checked against brute-force versions, exact round
trips, invariants and held-out accuracy."""

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from commentlens import schemas
from commentlens.operators import feed as FD
from commentlens.operators import graph as G
from commentlens.operators import messages as M
from commentlens.operators import quantiles as Q
from commentlens.operators import sequence
from commentlens.operators import store as S
from commentlens.plans import analytics, feed, pipeline, reports, tagging
from commentlens.session import run_dir
from commentlens.sources import export, tables


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def test_every_message_is_accepted_or_rejected_once(spark, odd_dir):
    msgs = tables.messages(spark, odd_dir)
    acc = M.accepted(msgs).select("partition", "offset")
    rej = M.rejects(msgs).select("partition", "offset")
    assert acc.count() + rej.count() == msgs.count()
    assert acc.join(rej, ["partition", "offset"]).count() == 0


def test_key_runs_do_not_depend_on_block_size(spark, odd_dir):
    msgs = tables.messages(spark, odd_dir)
    assert rows(sequence.key_runs(msgs, block_size=7)) == rows(sequence.key_runs(msgs))


def test_key_runs_example(spark):
    # Made-up keys a, A, b, a in one partition, with a null key in between.
    df = spark.createDataFrame([("a", 0), ("A", 1), (None, 2), ("b", 3), ("a", 4)],
                               "key string, offset long").withColumn("partition", F.lit(0))
    got = [(r.offset, r.run_no, r.run_key, r.run_size)
           for r in sequence.key_runs(df, block_size=2).orderBy("offset").collect()]
    assert got == [(0, 1, "a", 2), (1, 1, "a", 2), (3, 2, "b", 1), (4, 3, "a", 1)]


def test_row_keys_continue_without_gaps(spark, odd_dir):
    got = tagging.row_keys(spark, odd_dir, block_size=5).collect()
    base = (tables.cells(spark, odd_dir).where(F.col("row_key").rlike("^[0-9]+$"))
            .agg(F.max(F.col("row_key").cast("long"))).first()[0] or 0)
    ordered = sorted(got, key=lambda r: (r.partition, r.offset))
    assert [int(r.row_key) for r in ordered] == list(range(base + 1, base + 1 + len(ordered)))


def test_cells_round_trip(spark, sf_small):
    new_rows = tagging.new_store_rows(spark, sf_small)
    back = S.cells_to_rows(S.rows_to_cells(new_rows).withColumn("version", F.lit(1).cast("long")))
    cols = ["row_key", *S.ROW_FIELDS]
    assert rows(back.select(*cols)) == rows(new_rows.select(*cols))


def test_pairs_rejoin_to_stored_lists(spark, odd_dir):
    stored = reports.cells_to_rows(spark, odd_dir)
    pairs = reports.tag_pairs(spark, odd_dir)
    joined = (pairs.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("pair_no", "category", "keyword"))).alias("p"))
              .select("row_key", F.array_join("p.category", ",").alias("c"), F.array_join("p.keyword", ",").alias("k")))
    got = {r.row_key: (r.c, r.k) for r in joined.collect()}
    for r in stored.collect():
        if r.comment_analysis == "" or r.keyword == "":
            assert r.row_key not in got
            continue
        c, k = got.get(r.row_key, ("", ""))
        assert c.rstrip(",") == r.comment_analysis.rstrip(",") or len(c.split(",")) > len(r.comment_analysis.rstrip(",").split(","))
        assert k.rstrip(",") == r.keyword.rstrip(",") or len(k.split(",")) > len(r.keyword.rstrip(",").split(","))


def test_counts_sum_to_result_rows_when_lists_align(spark, sf_small):
    view = reports.analysis_view(spark, sf_small)
    aligned = view.where(F.size(F.split("comment_analysis", ",", -1)) == F.size(F.split("keyword", ",", -1)))
    from commentlens.operators import reports as R
    assert (R.category_counts(aligned).agg(F.sum("comment_count")).first()[0]
            == R.comment_results(aligned).count())


def test_csv_round_trip_keeps_odd_values(spark):
    # Made-up rows holding separators, quotes, empty strings, nulls, spaces and line ends.
    data = [("a;b", "", None, ' p ', 1.704067207e9), ("a\rb", "x\r\ny", "\r", "\n", 1.0), ('q"uote', "x\ny", "\\", "", None),
            (None, "tab\there", "é😀", "end\\", 0.1)]
    df = spark.createDataFrame(data, schemas.RESULT)
    path = f"{run_dir(spark, 'test_csv')}/out"
    export.write_delimited(df, path)
    export.write_delimited(df, path)
    assert rows(export.read_delimited(spark, path, schemas.RESULT)) == rows(df)


def test_serving_refresh_loads_once(spark, sf_small):
    served = pipeline.serving_refresh(spark, sf_small)
    assert rows(served) == rows(reports.comment_results(spark, sf_small))


def test_jdbc_refresh_counts(spark, sf_small):
    got = {r.category: r.comment_count for r in pipeline.jdbc_refresh(spark, sf_small).collect()}
    want = {r.category: r.comment_count for r in reports.category_counts(spark, sf_small).collect()}
    assert got == want


def test_the_stream_keeps_no_texts_between_its_sinks(spark, sf_small, monkeypatch):
    kept, frame = [], type(spark.range(1))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    assert pipeline.written_rows(spark, sf_small).first()[0] == pipeline.batch_retag(spark, sf_small).count()
    assert kept and not any({"value", "lowered", "comment"} & set(columns) for columns in kept)


def test_stream_counts_equal_batch(spark, sf_small):
    tags = tagging.keyword_tags(spark, sf_small)
    want = rows(tags.groupBy("category").agg(F.count(F.lit(1)).alias("n")))
    assert rows(pipeline.stream_category_counts(spark, sf_small)) == want
    trend = tags.groupBy(F.timestamp_seconds(F.floor(F.col("timestamp") / 60) * 60).alias("m"),
                         "keyword").agg(F.count(F.lit(1)))
    assert rows(pipeline.stream_keyword_trend(spark, sf_small)) == rows(trend)


def test_stream_dedup_keeps_one_accepted_delivery(spark, odd_dir):
    got = pipeline.stream_dedup(spark, odd_dir)
    acc = M.accepted(tables.messages(spark, odd_dir)).select(
        F.lower("key").alias("comment_key"), "partition", "offset")
    assert got.count() == acc.select("comment_key").distinct().count()
    assert got.join(acc, ["comment_key", "partition", "offset"], "left_anti").count() == 0


def test_comment_state_does_not_depend_on_batch_split(spark, odd_dir):
    fd = tables.feed(spark, odd_dir)
    whole = FD.latest_comment_state(fd)
    first = fd.where(F.col("fetched_at") < F.lit("2026-05-10").cast("timestamp"))
    rest = fd.where(F.col("fetched_at") >= F.lit("2026-05-10").cast("timestamp"))
    merged = FD.upsert_state(FD.latest_comment_state(rest), first)
    assert rows(merged) == rows(whole)


def test_sessions_match_brute_force(spark, odd_dir):
    got = rows(feed.author_sessions(spark, odd_dir))
    pdf = (tables.feed(spark, odd_dir).where(F.col("author").isNotNull())
           .select("id", F.col("author.name").alias("a"), "created_utc").distinct()
           .where(F.col("a").isNotNull()).toPandas())
    want = []
    for a, g in pdf.groupby("a"):
        ts = sorted(g.created_utc)
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev > 1800:
                want.append((a, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.append((a, start, prev, n))
    assert got == sorted(want)


def test_kth_smallest_matches_sorting(spark):
    # Made-up skewed values: one large group with many repeats and negatives.
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.exponential(50, 3000), -rng.exponential(5, 200), np.zeros(300),
                           np.full(500, 7.25)])
    pdf = pd.DataFrame({"g": ["big"] * len(vals) + ["one"], "v": list(vals) + [3.0]})
    df = spark.createDataFrame(pdf)
    got = {r.g: r.median_value for r in Q.lower_median(df, ["g"], "v").collect()}
    s = np.sort(vals)
    assert got["big"] == s[math.ceil(len(s) / 2) - 1]
    assert got["one"] == 3.0


def test_approximations_within_bounds(spark, sf_mid):
    exact = {(r.forum, r.day): r.authors for r in feed.daily_active_authors(spark, sf_mid).collect()}
    for r in feed.approx_distinct_authors(spark, sf_mid).collect():
        e = exact[(r.forum, r.day)]
        assert abs(r.authors_approx - e) <= (0.05 * e if e >= 100 else 5)
    delays = FD.delays(tables.feed(spark, sf_mid)).toPandas()
    for r in feed.approx_delay_quantiles(spark, sf_mid).collect():
        d = np.sort(delays[delays.forum == r.forum].delay.values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert (d < v).mean() <= q + 0.01 and (d <= v).mean() >= q - 0.01


def test_components_match_union_find(spark, odd_dir):
    got = {r.keyword: r.component for r in analytics.keyword_graph_components(spark, odd_dir).collect()}
    edges = [(r.keyword_a, r.keyword_b) for r in analytics.keyword_cooccurrence(spark, odd_dir).collect()
             if r.message_count >= 3]
    parent = {k: k for k in got}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {k: find(k) for k in got}


def test_pagerank_matches_power_iteration(spark):
    # A made-up weighted graph with an isolated node.
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node string")
    edges = spark.createDataFrame([("a", "b", 3.0), ("b", "c", 1.0), ("a", "c", 2.0), ("c", "d", 1.0)],
                                  "src string, dst string, weight double")
    got = {r.node: r.rank for r in G.pagerank(nodes, edges).collect()}
    idx = {n: i for i, n in enumerate("abcde")}
    w = np.zeros((5, 5))
    for s, d, x in [("a", "b", 3.0), ("b", "c", 1.0), ("a", "c", 2.0), ("c", "d", 1.0)]:
        w[idx[s], idx[d]] += x
        w[idx[d], idx[s]] += x
    r = np.full(5, 0.2)
    for _ in range(1000):
        out = w.sum(axis=1)
        nxt = np.full(5, 0.15 / 5) + 0.85 * (
            sum(r[i] * w[i] / out[i] for i in range(5) if out[i] > 0) + r[out == 0].sum() / 5)
        r = nxt
    for n, i in idx.items():
        assert abs(got[n] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9
