"""Similar sets of shingles, compared with all pairs. Texts are made up for the tests."""

import random
import re

from commentlens.llm import similar_sets
from commentlens.operators import graph


def brute_force(texts, shingle=4, percent=85):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return {k: (len(s), g) for k, (s, g) in enumerate(zip(sets, group))}


def made_up_texts():
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n", "One", "one", "ONE\ttwo", "one two", "one two three four", "Ünd so", "ünd so"]
    for _ in range(12):
        base = [draw.choice(vocabulary) for _ in range(draw.choice([12, 40, 150]))]
        for _ in range(draw.choice([1, 3, 9])):
            words = list(base)
            for _ in range(draw.randint(0, 3)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words + ["tail"] * draw.randint(0, 2)))
    line = " ".join(f"notice{k}" for k in range(30))
    texts += [line + " " + " ".join(draw.choice(vocabulary) for _ in range(10)) for _ in range(30)]
    return texts


def test_components_equal_those_of_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, size long, node long")
    expected = brute_force(texts)
    for page, frequent in ((128, 5), (3, 1000)):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"])
                 for r in similar_sets.similar_components(docs, page=page, frequent=frequent).collect()}
        assert found == expected


def test_repeated_rows_and_missing_keys(spark):
    text = " ".join(f"word{k}" for k in range(40))
    rows = [(7, text), (7, text), (None, text), (None, "alone here"), (None, None), (3, text + " end"), (9, None)]
    found = similar_sets.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(7, 37, 3), (7, 37, 3), (None, 37, 3), (None, 1, None), (None, 0, None), (3, 38, 3), (9, 0, 9)], key=str)
    assert similar_sets.similar_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_do_not_depend_on_neighbours():
    texts = [t.encode() if t is not None else None for t in made_up_texts()]
    alone = [similar_sets.shingle_sets([t])[0].tolist() for t in texts]
    assert [s.tolist() for s in similar_sets.shingle_sets(texts)] == alone


def test_sets_are_made_only_where_counts_leave_a_link_open(spark, monkeypatch):
    draw, base = random.Random(5), [f"w{k}" for k in range(400)]
    texts = [" ".join(f"own{n}x{k}" if k in changed else w for k, w in enumerate(base))
             for n in range(20) for changed in [set(draw.sample(range(400), 8))]]
    frames = []
    keep = similar_sets.stored
    monkeypatch.setattr(similar_sets, "stored", lambda df, job: frames.append(keep(df, job)) or frames[-1])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.similar_components(docs).collect()}
    assert found == brute_force(texts)
    assert {group for _, group in found.values()} == set(range(20))
    assert not any("set" in f.columns and f.count() for f in frames)
    assert not any("points" in f.columns and "value" in f.schema["points"].dataType.elementType.names for f in frames)


def test_small_graphs_are_kept_in_few_files(spark, monkeypatch):
    files, keep = [], graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, job: (out := keep(df, job), files.append(len(out.inputFiles())))[0])
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for name, value in zip(before, ("12", "false")):
            spark.conf.set(name, value)
        edges = spark.createDataFrame([(k, k + 1) for k in range(0, 400, 2)], "src long, dst long")
        got = graph.connected_components(spark.range(400).withColumnRenamed("id", "node"), edges).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert {r["node"]: r["component"] for r in got} == {k: k - k % 2 for k in range(400)}
    assert max(files) <= spark.sparkContext.defaultParallelism
