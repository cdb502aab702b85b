"""Document operators on small rows made up for the tests, compared with direct computation."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from commentlens.llm import decontaminate, language, mixing, packed_tokens, repeats, simhash, toxicity
from commentlens.llm.suffix_array import repeated_windows, suffix_order

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def texts_of(df, key="doc_id"):
    return {r[key]: r["text"] for r in df.collect()}


def test_packed_files_round_trip(spark, hard_documents, tokenizer_path, tmp_path):
    packed_tokens.write_packed(hard_documents, tokenizer_path, str(tmp_path / "out"), file_ids=1000)
    rows = packed_tokens.read_packed(spark, str(tmp_path / "out"), with_ids=True).orderBy("key").collect()
    plain, start = Tokenizer.from_file(tokenizer_path), 0
    expected = texts_of(hard_documents)
    assert [r["key"] for r in rows] == sorted(expected)
    for row in rows:
        ids = plain.encode(expected[row["key"]] or "", add_special_tokens=False).ids + [0]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(ids), ids)
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 5, 13, 16, 17, 32])
def test_random_access_to_packed_ids(bits):
    draw = np.random.default_rng(bits)
    docs = [draw.integers(0, 1 << bits, n, dtype=np.uint32) for n in (0, 3, 700, 1, 64)]
    file = packed_tokens.PackedFile(packed_tokens.encode_file([4, 5, 6, 7, 9], docs, bits, block=50))
    assert all((file.document(k) == d).all() for k, d in enumerate(docs))
    assert (file.ids(40, 130) == np.concatenate(docs)[40:130]).all()
    assert list(file.keys) == [4, 5, 6, 7, 9]


def test_word_tokenizer_equals_whole_text_encoding(tokenizer_path):
    plain, fast = Tokenizer.from_file(tokenizer_path), packed_tokens.WordTokenizer(tokenizer_path)
    draw = random.Random(2)
    marks = [" ", " ", "\n", "a", "é", "7", ".", "'s", "\t", "b", "　", "\x00", "😀", "<|endoftext|>"]
    texts = ["", " ", "  a", "a  b ", " a\n b"] + ["".join(draw.choices(marks, k=12)) for _ in range(3000)]
    for text, ids in zip(texts, fast.encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids + [0], repr(text)


def test_language_on_held_out_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    model = language.train_language_model(docs.where("doc_id % 2 = 0"))
    said = language.predict_language(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id").collect()
    said = [r for r in said if re.search(r"[^\W\d_]{3}", r["text"] or "")]
    assert np.mean([r["lang"] == r["lang_pred"] for r in said]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in said)


def test_language_of_hard_rows(hard_documents):
    model = language.LanguageModel({"en": b"the cat sat on the mat and the dog", "de": b"der die das und nicht ist"})
    said = {r["doc_id"]: r for r in language.predict_language(hard_documents, model).collect()}
    assert len(said) == 10
    assert [said[k]["lang_pred"] for k in (12, 13, 14, 18)] == ["und"] * 4
    assert said[10]["lang_pred"] == "en" and said[10]["reliable"]
    assert language.predict_language(hard_documents.limit(0), model).count() == 0
    assert language.LanguageModel({}).predict("text")[0] == "und"


def test_toxicity_grammar_reads_clauses():
    model = toxicity.ToxicityModel(toxicity.start_words())

    def outcome(text):
        return [k for k, v in zip(toxicity.OUTCOMES, model.outcomes(text)) if v]

    # Made-up insults for the test.
    assert outcome("What a moron.") == ["insult"]
    assert outcome("You are an idiot!") == outcome("An idiot, you are.") == ["aimed insult"]
    assert outcome("You are not an idiot.") == ["denied insult"]
    assert outcome("He said that it was worthless.") == ["reported insult"]
    assert outcome("I will hurt you") == ["aimed threat"]
    assert outcome("No. What a clown") == ["insult"]
    assert outcome(None) == outcome("") == outcome("A fine day for you.") == []


def test_toxicity_learns_words_from_labels(spark):
    draw = random.Random(4)
    plain = [f"w{k}" for k in range(300)]
    rows, marks = [], []
    for k in range(400):
        words = draw.choices(plain, k=40)
        if k % 5 == 0:
            words[7:9] = ["zorgle", "blemf"]  # made-up insults
        rows.append((k, " ".join(words), None, None, 0))
        marks.append((k, int(k % 5 == 0)))
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 300"))
    said = toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert all(r["predicted"] == (r["doc_id"] % 5 == 0) for r in said)


def test_toxicity_learns_words_of_a_language_with_few_labels(spark):
    draw = random.Random(6)
    rows, marks = [], []
    for k in range(500):
        rare = k % 5 == 4
        words = draw.choices([f"{'v' if rare else 'w'}{n}" for n in range(300)], k=40)
        toxic = k % 60 == 59 if rare else k % 5 == 0
        if toxic:
            words[7] = "frimba" if rare else "zorgle"  # made-up insults
        rows.append((k, " ".join(words), None, None, 0))
        marks.append((k, int(toxic)))
    docs, labels = spark.createDataFrame(rows, DOCS), spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 400"))
    said = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert {r["doc_id"] for r in said if r["predicted"]} == {k for k, toxic in marks if toxic and k >= 400}


def test_toxicity_without_labels_and_hard_rows(spark, hard_documents):
    model = toxicity.train_toxicity(hard_documents, spark.createDataFrame([], "doc_id long, toxic int"))
    said = toxicity.score_toxicity(hard_documents, model).collect()
    assert len(said) == 10 and all(r["predicted"] == 0 and 0 <= r["score"] <= 1 for r in said)


def mixed(df, **options):
    return {r["doc_id"]: r for r in mixing.mix_sources(df, **options).collect()}


def test_mix_meets_targets(spark):
    draw = random.Random(5)
    source = [None, "a", "b", "c", "ü"]
    rows = [(k, "w " * draw.choice((1, 5, 9, 40)), None, source[min(4, k % 9)], 0) for k in range(1500)]
    df = spark.createDataFrame(rows, DOCS)
    found = mixed(df)
    size = {k: sum(len(r[1].split()) for r in rows if r[3] == k) for k in source}
    weight, limit = dict(zip(["a", "b", "c", "ü", None], (5, 2, 1, 5, 2))), 2
    # The level at which targets fill up, by bisection.
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        full = sum(min(limit * size[s], level * weight[s]) for s in source)
        low, high = (level, high) if full < 1.5 * sum(size.values()) else (low, level)
    for s in source:
        own = [found[r[0]] for r in rows if r[3] == s]
        assert own[0]["target"] == pytest.approx(min(limit * size[s], level * weight[s]))
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], abs=40)
        assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in own)
    assert {k: r["taken"] for k, r in mixed(df.repartition(7)).items()} == {k: r["taken"] for k, r in found.items()}


def test_mix_of_hard_rows(hard_documents):
    found = mixed(hard_documents)
    assert len(found) == 10 and found[12]["size"] == found[13]["size"] == found[14]["taken"] == 0
    assert all(r["taken"] <= 2 * r["size"] for r in found.values())
    assert mixed(hard_documents.limit(0)) == {}


def plain_fingerprint(text, n=3):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    shingles = [" ".join(words[k:k + n]) for k in range(max(1, len(words) - n + 1))] if words else []
    counts = Counter(b for s in shingles for b in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> b & 1)
    return sum(1 << b for b in range(64) if 2 * counts[b] > len(shingles))


def test_fingerprints(hard_documents):
    for text in texts_of(hard_documents).values():
        if len(text or "") < 1000:
            assert simhash.fingerprint(text and text.encode()) == plain_fingerprint(text)


def test_near_duplicate_components(spark, hard_documents):
    found = {r["doc_id"]: r for r in simhash.near_duplicate_components(hard_documents).collect()}
    assert [found[k]["component_id"] for k in (10, 11, 12, 13, 14)] == [10, 10, 12, 12, 12]
    assert found[16]["component_id"] == 15 and found[12]["fingerprint"] == "0" * 16
    assert simhash.near_duplicate_components(hard_documents.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [500, 20_000_000, 10**11])
def test_every_planned_search_finds_all_links(spark, rows):
    draw = np.random.default_rng(6)
    values = draw.integers(0, 1 << 64, 120, np.uint64)
    for k in range(0, 120, 2):  # every second one differs from its neighbour in up to five bits
        flips = draw.choice(64, draw.integers(0, 6), replace=False)
        values[k] = values[k + 1] ^ np.uint64(sum(1 << int(b) for b in flips))
    parts = simhash.plan_search(values, rows)
    assert sum(p.threshold + 1 for p in parts) == 4
    nodes = spark.createDataFrame([(k, int(v)) for k, v in enumerate(values.view(np.int64))],
                                  "node long, fingerprint long")
    found = {(r["src"], r["dst"]) for r in simhash.find_links(nodes, parts).collect()}
    assert found == {(i, j) for j in range(120) for i in range(j) if int(values[i] ^ values[j]).bit_count() <= 3}


def test_leaks_equal_a_direct_scan(spark):
    draw = random.Random(7)
    words = [f"k{n}" for n in range(6)]
    items = [(k, " ".join(draw.choices(words, k=n))) for k, n in enumerate((1, 4, 7, 9, 12, 0))]
    items += [(2, items[2][1]), (None, "k1 k1"), (9, None), (8, "K3, k2! k1")]
    docs = [(k, ", ".join(draw.choices(words + ["Z"], k=draw.choice((0, 3, 60)))), None, None, 0) for k in range(80)]
    docs.append((99, None, None, None, 0))
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    for most in (10**6, 30):  # in one pass, and in several
        found = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS),
                                         spark.createDataFrame(items, "item_id long, text string"),
                                         window=4, max_item_chars=most)
        found = {r["doc_id"]: r for r in found.collect()}
        assert len(found) == len(docs)
        for key, text, *_ in docs:
            own, hit, names = split(text), set(), set()
            for item, test in items:
                test = split(test)
                n = min(4, len(test))
                for a in range(len(test) - n + 1 if n else 0):
                    for b in range(len(own) - n + 1):
                        if own[b:b + n] == test[a:a + n]:
                            hit.update(range(b, b + n))
                            names |= {str(item)} - {"None"}
            row = found[key]
            assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(names))
            assert row["contaminated"] == bool(hit)


@pytest.mark.parametrize("letters", [1, 2, 5, 256])
def test_suffix_order(letters):
    draw = np.random.default_rng(letters)
    for n in (0, 1, 2, 30, 200):
        data = draw.integers(0, letters, n).astype(np.uint8)
        text = data.tobytes()
        assert suffix_order(data, n).tolist() == sorted(range(n), key=lambda i: text[i:])
        starts = np.arange(max(0, n - 8))
        seen = Counter(text[i:i + 9] for i in starts)
        assert repeated_windows(data, starts, 9).tolist() == [seen[text[i:i + 9]] > 1 for i in starts]


def without_repeats(texts, size):
    seen = Counter(t[i:i + size] for t in texts.values() for i in range(len(t) - size + 1))
    for key, text in texts.items():
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - size + 1):
            if seen[text[i:i + size]] > 1:
                gone[i + 1:i + 1 + size] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        yield key, (len(text), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("bucket", [8000, 4])
def test_repeats_equal_a_direct_count(spark, bucket):
    draw = random.Random(8)
    text = lambda n: "".join(draw.choices("ab cdé", k=n))
    shared = [text(300), text(90), text(64)]
    docs = {k: text(draw.choice((0, 20, 400))) + draw.choice(shared) + text(200) + draw.choice(shared) for k in range(30)}
    docs |= {40: docs[3], 41: "a" * 500, 42: "", 43: None, 44: "ab" * 100}
    df = spark.createDataFrame([(k, t, None, None, 0) for k, t in docs.items()], DOCS)
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], len(r["spans"]), r["kept_sha256"])
             for r in repeats.remove_repeats(df, size=64, bucket_segments=bucket).collect()}
    assert found == dict(without_repeats({k: (t or "").encode() for k, t in docs.items()}, 64))


def test_repeats_around_a_phrase_in_thousands_of_texts(spark):
    draw = random.Random(9)
    text = lambda n: "".join(draw.choices("abcdefgh", k=n))
    phrase = text(180)
    docs = {k: text(50) + phrase + text(50) for k in range(11_000)}
    docs |= {k + 20_000: text(9) + docs[k][20:230] + text(9) for k in range(0, 11_000, 500)}
    df = spark.createDataFrame([(k, t, None, None, 0) for k, t in docs.items()], DOCS)
    reach = {"spark.sql.shuffle.partitions": "1", "spark.sql.files.maxPartitionBytes": "1g",
             "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {name: spark.conf.get(name, None) for name in reach}
    try:
        for name, value in reach.items():
            spark.conf.set(name, value)
        found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], len(r["spans"]), r["kept_sha256"])
                 for r in repeats.remove_repeats(df.coalesce(1)).collect()}
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert found == dict(without_repeats({k: t.encode() for k, t in docs.items()}, 200))


def test_repeats_of_hard_rows(hard_documents):
    found = {r["doc_id"]: r for r in repeats.remove_repeats(hard_documents).collect()}
    assert len(found) == 10 and found[10]["n_removed"] == 0  # copies below 200 bytes stay
    assert bytes(found[15]["kept"]) == b"" and bytes(found[16]["kept"]) == b"end"
    assert repeats.remove_repeats(hard_documents.limit(0)).count() == 0


def test_near_duplicates_without_an_id(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (None, "quite another text here"), (4, "a B c d")], "doc_id long, text string")
    found = simhash.near_duplicate_components(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 4), (5, 4), (None, None), (4, 4)], key=str)


def test_signs_are_no_letters():
    assert language.letters("² ½ 3") == b"" and language.letters("Área 2²") != b""
