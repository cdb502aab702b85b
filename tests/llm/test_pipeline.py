"""The corpus pipeline on documents made up for the test."""

import random

import corpus_pipeline
from commentlens.session import stored


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    text = "one text that stands in four equal rows and is as long as it has to be"
    rows = [(7, text, "en", "s", 1)] * 4 + [(None, "a text without an id", "en", "s", 1)] + [(k, f"{k} " * (k + 9), "en", "s", 1) for k in range(20, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies long")
    kept = stored(corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)), "test")
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(7) == 1 and ids.count(None) == 1
    mixed = corpus_pipeline.mix_to_targets(spark, kept, str(tmp_path))
    assert mixed.columns == docs.columns
    counts = [r["doc_id"] for r in mixed.collect()]
    assert max(counts.count(k) for k in set(counts)) <= 2
    packed = corpus_pipeline.pack_tokens(spark, docs, str(tmp_path)).orderBy("start").collect()
    assert [r["doc_id"] for r in packed][:5] == [None, 7, 7, 7, 7] and len(packed) == len(rows)


def test_stages_take_effect(spark, tmp_path):
    draw = random.Random(1)
    text = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    leak = text(12)
    rows = [(k, text(60), "en", f"s{k % 2}", 0) for k in range(60)]
    rows += [(100, rows[0][1], "en", "s0", 0), (101, text(5) + " " + leak, "en", "s1", 0), (102, None, None, None, None),
             (103, "you idiot, you stupid worthless scum, you moron", "en", "s1", 0)]  # a made-up insult
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(k, 0) for k in range(50)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), "test")
        assert name == "packed_tokens" or docs.columns == columns
        left[name] = {r["doc_id"] for r in docs.collect()}
    everything = {r[0] for r in rows}
    assert left["toxicity"] == everything - {103}
    assert left["near_duplicates"] == everything - {103, 100}
    assert left["benchmark_leaks"] == everything - {103, 100, 101}
    assert left["packed_tokens"] == left["source_mixing"] <= left["benchmark_leaks"]
