"""Finds passages of held-out test items in training documents.

Test items and documents are cut into the same normalised words. Every run of
``window`` words of an item is a test n-gram; the n-grams are hashed into a set
that is broadcast, document windows are scanned against it, and every hash hit
is verified word for word. Words inside a found window are hit words, from which
documents can be dropped or spans removed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
#: Characters of test items that one broadcast set is built from; more items take more passes.
MAX_ITEM_CHARS = 20_000_000
#: Document bytes scanned at once in a task.
BLOCK_BYTES = 8_000_000

#: ASCII letters and digits and every byte above ASCII belong to words; A-Z is lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122
                   else 32 for b in range(256))
UNKNOWN, FACTOR = -1, np.uint64(0x9E3779B97F4A7C15)

RESULT = "_key {key}, n_words long, spans array<struct<first:long,last:long>>, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split(b" ") if text else []


def split_words(text: bytes | None) -> list[bytes]:
    """Normalised words of UTF-8 ``text``; null has none."""
    return [w for w in words_of(text) if w]


def _hashes(ids: np.ndarray, n: int) -> np.ndarray:
    """A hash of every window of ``n`` consecutive word ids."""
    out = np.zeros(len(ids) - n + 1, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(n):
            out = out * FACTOR + ids[k:len(out) + k].astype(np.uint64)
    return out


class TestGrams:
    """The word ids and hashed n-grams of test items."""

    def __init__(self, items: Iterable[tuple[str | None, bytes | None]], window: int = WINDOW):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            ids = [self.words.setdefault(w, len(self.words)) for w in split_words(text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[k:k + window])].add(item)
        self.grams: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for gram, items_ in owners.items():
            key = int(_hashes(np.array(gram), len(gram))[0])
            self.grams[len(gram)][key].append((gram, sorted(i for i in items_ if i is not None)))
        self.grams = {n: dict(g) for n, g in self.grams.items()}
        self.hashes = {n: np.sort(np.fromiter(g, np.uint64, len(g))) for n, g in self.grams.items()}

    def find(self, ids: np.ndarray) -> list[tuple[int, int, list[str]]]:
        """(first word, past last word, items) of every window in ``ids`` that is a test n-gram."""
        found = []
        unknown = np.flatnonzero(ids == UNKNOWN)
        edges = np.concatenate(([-1], unknown, [len(ids)]))
        runs = np.diff(edges) - 1
        for n, known in self.hashes.items():
            for k in np.flatnonzero(runs >= n):  # windows of known words only
                at = edges[k] + 1
                part = ids[at:at + runs[k]]
                hashed = _hashes(part, n)
                spot = np.minimum(np.searchsorted(known, hashed), len(known) - 1)
                for i in np.flatnonzero(known[spot] == hashed):
                    gram = tuple(part[i:i + n].tolist())
                    found += [(int(at + i), int(at + i + n), owners)
                              for test, owners in self.grams[n][int(hashed[i])] if test == gram]
        return found


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"]:
            out[-1]["last"] = max(last, out[-1]["last"])
        else:
            out.append({"first": first, "last": last})
    return out


def _scan(grams: TestGrams, texts: list[bytes | None]) -> tuple[list[int], list, list]:
    """Word counts, merged hit spans and item lists of ``texts``, scanned as one run of word ids."""
    get, ids, starts = grams.words.get, [], [0]
    for text in texts:
        ids += [get(w, UNKNOWN) for w in words_of(text) if w]
        ids.append(UNKNOWN)  # no window crosses from one document into the next
        starts.append(len(ids))
    at = np.array(starts)
    spans, items = [[] for _ in texts], [set() for _ in texts]
    for first, last, owners in grams.find(np.array(ids, np.int64)):
        doc = int(np.searchsorted(at, first, "right")) - 1
        spans[doc].append((first - starts[doc], last - starts[doc]))
        items[doc].update(owners)
    return (np.diff(at) - 1).tolist(), [_merged(s) for s in spans], [sorted(i) for i in items]


def find_leaks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", window: int = WINDOW,
               max_item_chars: int = MAX_ITEM_CHARS) -> DataFrame:
    """One row per document: key, ``n_words``, ``n_hit``, ``spans`` (word ranges found in test
    items, merged, last exclusive), ``items`` (ids as strings, sorted) and ``contaminated``.

    An item of fewer than ``window`` words is one window of its own length; an item without words
    never occurs. Null and empty texts have no words. Items without an id still mark words but are
    not listed; an item listed twice counts once. Keys must be unique; other columns are ignored.
    Items beyond ``max_item_chars`` are scanned in several passes whose spans are united.
    """
    spark = docs.sparkSession
    tests = items.select(F.col(item).cast("string").alias("item"),
                         F.col(item_text).alias("text")).where(F.length("text") > 0)
    passes = 1 + (tests.agg(F.sum(F.length("text"))).first()[0] or 0) // max_item_chars
    source = docs.select(F.col(key).alias("_key"), F.col(text).cast("binary").alias("_text"))
    schema = RESULT.format(key=source.schema["_key"].dataType.simpleString())
    found = None
    for k in range(passes):
        own = tests.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        grams = spark.sparkContext.broadcast(
            TestGrams([(r["item"], r["text"].encode()) for r in own], window))

        def scan(batches: Iterator[pa.RecordBatch], grams=grams) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, texts = batch.column(0), batch.column(1).to_pylist()
                first = size = 0
                for end, value in enumerate(texts, 1):
                    size += len(value or b"")
                    if size >= BLOCK_BYTES or end == len(texts):
                        n, spans, names = _scan(grams.value, texts[first:end])
                        yield pa.RecordBatch.from_arrays(
                            [keys.slice(first, end - first), pa.array(n, pa.int64()),
                             pa.array(spans, pa.list_(pa.struct([("first", pa.int64()),
                                                                ("last", pa.int64())]))),
                             pa.array(names, pa.list_(pa.string()))],
                            names=["_key", "n_words", "spans", "items"])
                        first, size = end, 0

        part = source.mapInArrow(scan, schema)
        found = part if found is None else found.unionByName(part)
    if passes > 1:
        found = (found.groupBy("_key").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .withColumn("spans", F.udf(_union_spans, found.schema["spans"].dataType)("spans")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return (found.withColumn("n_hit", n_hit)
            .select(F.col("_key").alias(key), "n_words", "n_hit", "spans", "items",
                    (F.col("n_hit") > 0).alias("contaminated")))


def _union_spans(spans):
    return _merged([(s["first"], s["last"]) for s in spans])
