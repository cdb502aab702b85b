"""Jobs that keep the tag store right, and phrases of the feed, on small rows made up for the tests."""

import datetime as dt
import json
import re
import time
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from commentlens import schemas
from commentlens.operators import audit, phrases
from commentlens.operators import feed as FD
from commentlens.operators import store as S
from commentlens.plans import feed, tagging


def brute_phrases(comments, least=0.005):
    """Phrases by day with share and rise, counted in plain Python from (day, body) pairs."""
    held, totals = defaultdict(Counter), Counter()
    for day, body in comments:
        totals[day] += 1
        found = set()
        words = list(re.finditer(r"[^\W_]+", body or ""))
        for a, b in zip(words, words[1:]):
            if body[a.end():b.start()].isspace():
                found.add(f"{a[0].lower()} {b[0].lower()}")
        held[day].update(found)
    out = []
    for day, counts in held.items():
        week = [day - dt.timedelta(k) for k in range(1, 8)]
        before = sum(totals[d] for d in week if d in totals)
        for phrase, n in counts.items():
            if n >= least * totals[day]:
                earlier = sum(held[d][phrase] for d in week if d in held) / before if before else 0
                out.append((day, phrase, round(n / totals[day], 6), round(n / totals[day] - earlier, 6)))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, sf_small):
    state = feed.latest_comment_state(spark, sf_small)
    days = state.select(F.date_from_unix_date(F.floor(F.col("created_utc") / 86400).cast("int")), "body").collect()
    for least in (0.005, 0.05):
        got = [(r.day, r.phrase, round(r.share, 6), round(r.rise, 6)) for r in phrases.emerging_phrases(state, least).collect()]
        assert got and sorted(got) == brute_phrases([tuple(r) for r in days], least)


def test_phrases_of_odd_texts(spark):
    day = 86400.0 * 20_000
    rows = [("a", "Buy the DIP, the dip!", day), ("b", "buy\n\tthe dip", day + 5), ("c", None, day + 6), ("d", "", day + 7),
            ("e", "Buy the", day + 86400 * 7), ("f", "été 12", day + 86400 * 8)]
    got = phrases.emerging_phrases(spark.createDataFrame(rows, "id string, body string, created_utc double"))
    assert sorted((r.day.toordinal() - 719163 - 20_000, r.phrase, r.share, r.rise) for r in got.collect()) == [
        (0, "buy the", 0.5, 0.5), (0, "the dip", 0.5, 0.5), (7, "buy the", 1.0, 0.5), (8, "été 12", 1.0, 1.0)]


def test_a_long_text_takes_time_in_proportion(spark):
    text = " ".join(f"w{k}" for k in range(60_000))
    start = time.monotonic()
    pairs = spark.createDataFrame([(text + ", " + text,)], "body string").select(phrases.word_pairs(F.col("body")).alias("p"))
    assert pairs.select(F.size("p")).first()[0] == 59_999
    assert time.monotonic() - start < 20


def test_echoes_across_blocks_and_ties(spark):
    rows = [("a", "ann", 3000.0), ("b", "ann", 3590.0), ("c", "bob", 3600.0), ("d", "bob", 4190.0), ("e", "bob", 4190.5),
            ("f", "ann", 4190.5), ("g", "cat", 4790.5), ("h", "dan", 5391.0)]
    comments = spark.createDataFrame([(i, a, t, "$MX $mx") for i, a, t in rows], "id string, author string, created_utc double, body string")
    want = [("ann", "bob", 2, 1, (10 + 600) / 2), ("ann", "cat", 1, 1, 600.0), ("bob", "ann", 1, 1, 0.0)]
    for block in (600.0, 3600.0, 1e6):
        assert sorted(map(tuple, FD.ticker_echoes(comments, min_echoes=1, block=block).collect())) == want
    assert FD.ticker_echoes(comments).count() == 0


def write_cells(spark, rows, folder, name):
    spark.createDataFrame(rows, schemas.ANALYSIS_CELLS).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_tagging_again_with_the_same_dictionary_shows_no_drift(spark, sf_small):
    tagged = tagging.tagged_messages(spark, sf_small)
    rows = S.analysis_rows(tagged.dropDuplicates(["key"])).withColumn("row_key", F.col("key"))
    first = tagging.comment_dedup(spark, sf_small).select("partition", "offset")
    view = S.analysis_view(rows.join(first, ["partition", "offset"], "left_semi"))
    drift = audit.tag_drift(view, tagged).collect()
    assert drift and all(r.drift == 0 and r.stored_matches == r.fresh_matches for r in drift)
