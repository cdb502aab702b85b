"""Page and vector operators on small rows made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from commentlens.llm import labelled_pages, main_text, neighbours, url_rules

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
         ("org", "/fr/", "allow"), ("tie.org", "/fr", "block"), ("tie.org", "/fr", "allow"), ("", "/", "block")]
URLS = {
    "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "https://EXAMPLE.net/en": ("example.net", "/en", "net/", "block"),
    "https://x.net": ("x.net", "", None, "allow"),
    "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
    "https://example.com/de/?q=/en/": ("example.com", "/de/", "example.com/de/", "block"),
    "http://www.tie.org/french#x": ("www.tie.org", "/french", "tie.org/fr", "block"),
    "http://a.org/fr/x/y": ("a.org", "/fr/x/y", "org/fr/", "allow"),
    "/relative/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_url_rules_by_trie_and_by_join(spark):
    pages = spark.createDataFrame([(k, u, "x", "y") for k, u in enumerate([*URLS, "http://a.example.net/en/1"])],
                                  "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, url_rules.RULE_SCHEMA)
    for most in (100, 0):
        rows = url_rules.judge_urls(pages, rules, max_trie_rules=most).orderBy("page_id").collect()
        assert [tuple(r[1:]) for r in rows] == [*URLS.values(), URLS["http://a.example.net/en/1"]]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0


def test_main_text_on_unseen_fillings():
    model = main_text.train_main_text(labelled_pages.labelled_pages(20))
    for page in labelled_pages.labelled_pages(5, seed=99):
        found = main_text.blocks(page)
        assert model.decode(found) == [main_text._label(b.path) == 1 for b in found]


def test_main_text_of_pages(spark):
    article = "<article><h1>A  title</h1><p>First &amp; <b>bold\n text</b><p>Second&nbsp;one.<br>More.</article>"
    pages = {
        1: f"<title>t</title><script>var t='</p>';</script><nav><a href=x>Menu</a></nav>{article}<footer>Foot</footer>",
        2: None, 3: "", 4: "<nav>only</nav><!-- never closed", 5: f"<body>{article[:40]}",
        6: article.replace("</article>", '<div class="ad">Buy</div></article><div class="comments"><p>Nice text</p></div>'),
    }
    df = spark.createDataFrame([(k, "u", h, "x") for k, h in pages.items()], "page_id long, url string, html string, text string")
    rows = {r["page_id"]: r for r in main_text.extract_main_text(df, main_text.train_main_text()).collect()}
    whole = "A title\nFirst & bold text\nSecond one. More."
    assert [rows[k]["text"] for k in range(1, 7)] == [whole, "", "", "", "A title\nFirst &", whole]
    assert all(r["n_chars"] == len(r["text"]) for r in rows.values())
    formula = "<article><p>Area <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds.</p><object>Not shown</object></article>"
    assert [b.text for b in main_text.blocks(formula)] == ["Area a=1 holds.", "Not shown"]


def test_viterbi_finds_the_best_labelling():
    draw = np.random.default_rng(1)
    block = lambda k: main_text.Block("x", (("div", f"class={'abcdefgh'[k]}"),), 0)
    for _ in range(30):
        scores, steps = draw.normal(size=6), draw.normal(size=(2, 2))
        model = main_text.MainTextModel({f"name {'abcdefgh'[k]}": s for k, s in enumerate(scores)}, steps)
        value = lambda y: sum(s for s, v in zip(scores, y) if v) + sum(steps[a][b] for a, b in zip(y, y[1:]))
        best = max(([n >> k & 1 for k in range(6)] for n in range(64)), key=value)
        assert model.decode([block(k) for k in range(6)]) == [bool(v) for v in best]


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = cells[np.argsort(neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def brute_force(vectors, queries, k):
    for q in queries:
        scores = sorted((-round(float(np.dot(vectors[q], v)), 9), i) for i, v in vectors.items() if i != q)
        yield q, [i for _, i in scores[:k]]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = {k: (draw.normal(size=6) * draw.choice((1, 3))).tolist() for k in range(400)}
    vectors |= {k: vectors[5] for k in range(400, 460)}
    odd = {500: None, 501: [0.0] * 6, 502: [float("nan")] + [1.0] * 5, 503: [None] + [1.0] * 5, 504: [1.0], 520: None}
    df = spark.createDataFrame([(k, v, 7) for k, v in (vectors | odd).items()], "vec_id long, embedding array<double>, rank int")
    for options in ({}, {"slab_rows": 120}):
        found = {}
        for r in neighbours.nearest_vectors(df, F.col("vec_id") % 20 == 0, neighbours=7, **options).orderBy("query_id", "rank").collect():
            assert r["score"] == float((np.array(vectors[r["query_id"]]) * np.array(vectors[r["vec_id"]])).sum())
            found.setdefault(r["query_id"], []).append(r["vec_id"])
        expected = dict(brute_force(vectors, [k for k in vectors if k % 20 == 0], 7))
        assert found.keys() == expected.keys()
        hits = np.mean([len(set(found[q]) & set(expected[q])) / 7 for q in expected])
        assert found == expected if not options else hits >= 0.9


def test_nearest_of_few_and_none(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (20, [1.0, 0.0])], "vec_id long, embedding array<float>")
    rows = neighbours.nearest_vectors(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in rows] == [(0, 1, 20, 1.0), (0, 2, 1, 0.5), (20, 1, 0, 1.0), (20, 2, 1, 0.5)]
    assert neighbours.nearest_vectors(df.limit(0), F.lit(True)).count() == 0
