"""Removes passages that occur more than once anywhere in a corpus.

Every window of ``size`` bytes that also begins elsewhere is repeated, and all
bytes under repeated windows are removed. Equal windows are brought together by
anchors: a window's anchor is the piece of ``ANCHOR`` bytes in it with the
smallest hash, which equal windows share. Neighbouring windows with one anchor
travel as a segment, so that the shuffle carries about one small row per hundred
bytes of text. Anchors met once are done. Segments equal to another are repeated
throughout. The others meet in buckets by anchor, where a suffix array built by
two-stage sorting finds their repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.suffix_array import repeated_windows
from commentlens.llm.tables import pieces
from commentlens.session import stored

SIZE, ANCHOR = 200, 32
#: Bytes hashed at once; longer texts are hashed in pieces that overlap.
BLOCK_BYTES = 1_000_000
#: Different segments per suffix array. Anchors with more are dealt out by window instead.
BUCKET_SEGMENTS = 8_000
MULTIPLIER = 0x5851F42D4C957F2D
PLACE_BITS = np.uint64(24)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte, and the multiplier's powers and their inverses modulo 2**64."""
    length = 2 * BLOCK_BYTES
    powers = [np.full(length, m, np.uint64) for m in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))]
    for p in powers:
        p[0] = 1
        np.multiply.accumulate(p, out=p)
    return np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64), *powers


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _sums(data: np.ndarray) -> np.ndarray:
    values, powers, _ = _powers()
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * powers[:len(data)], dtype=np.uint64)])


def _hash(sums: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges from ``first`` to ``last`` (exclusive)."""
    return _mix((sums[last] - sums[first]) * _powers()[2][first])


def segments(texts: list[bytes], size: int = SIZE) -> tuple[np.ndarray, ...]:
    """Cuts the windows of ``texts`` into segments with one anchor each.

    Returns per segment the text's index, the first window's start, the number of windows, the
    anchor's hash and a hash of the segment's bytes and the anchor's place in them.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    if len(data) < size:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums = _sums(data)
    places = np.arange(len(data) - ANCHOR + 1)
    hashes = _hash(sums, places, places + ANCHOR)
    least = hashes >> PLACE_BITS << PLACE_BITS | places.astype(np.uint64)
    reach, span = 1, size - ANCHOR + 1
    while 2 * reach <= span:  # the smallest over 2, 4, 8, ... neighbours
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(least) - (span - reach)], least[span - reach:])
    anchor = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int64)
    whole = ends - begins >= size
    np.add.at(inside, begins[whole], 1)
    np.add.at(inside, ends[whole] - size + 1, -1)
    windows = np.flatnonzero(np.cumsum(inside)[:len(anchor)])
    own = anchor[windows]
    fresh = np.ones(len(windows), bool)
    fresh[1:] = (own[1:] != own[:-1]) | (np.diff(windows) > 1)
    fresh |= np.isin(windows, begins)
    at = np.flatnonzero(fresh)
    first, count = windows[at], np.diff(np.append(at, len(windows)))
    text = np.searchsorted(ends, first, "right")
    content = _hash(sums, first, first + count - 1 + size)
    content = _mix(content + (count * 256 + (own[at] - first)).astype(np.uint64))
    return text, first - begins[text], count, hashes[own[at]].view(np.int64), content.view(np.int64)


def _blocks(keys: Iterable, texts: list[bytes | None], size: int) -> Iterator[tuple[list, list[int], list[bytes]]]:
    """Texts and their keys and offsets in groups of about ``BLOCK_BYTES``; long texts in overlapping pieces."""
    block: tuple[list, list[int], list[bytes]] = ([], [], [])
    total = 0
    for key, text in zip(keys, texts):
        for offset in range(0, max(0, len(text or b"") - size + 1), BLOCK_BYTES):
            piece = text[offset:offset + BLOCK_BYTES + size - 1]
            if total and total + len(piece) > BLOCK_BYTES:
                yield block
                block, total = ([], [], []), 0
            for column, value in zip(block, (key, offset, piece)):
                column.append(value)
            total += len(piece)
    if total:
        yield block


def _cut(size: int, kind: pa.DataType) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, offsets, texts in _blocks(batch.column(0).to_pylist(), batch.column(1).to_pylist(), size):
                text, first, count, anchor, content = segments(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, kind).take(pa.array(text)), pa.array(first + np.array(offsets)[text]),
                     pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(content)],
                    names=["key", "first", "count", "anchor", "content"])

    return cut


def _fetch(size: int, kind: pa.DataType) -> Callable:
    """The bytes of the segments listed with each text."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "first", "count", "anchor", "copies", "crowded", "bytes"]
        for batch in batches:
            for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("key", "text", "wanted"))):
                rows = [[w[n] for w in wanted] for n in names[1:-1]]
                parts = [text[w["first"]:w["first"] + w["count"] - 1 + size] for w in wanted]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key] * len(parts), kind), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int32()),
                     pa.array(rows[2], pa.int64()), pa.array(rows[3], pa.int64()), pa.array(rows[4], pa.bool_()),
                     pa.array(parts, pa.binary())], names=names)

    return fetch


def _search_bucket(size: int) -> Callable:
    """Runs of repeated windows in the segments of one bucket."""

    def search(table: pa.Table) -> pa.Table:
        texts = table.column("bytes").to_pylist()
        counts = table.column("count").to_numpy()
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        row = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        found = repeated_windows(np.frombuffer(b"".join(texts), np.uint8), begins[row] + place, size)
        # Segments with copies are known to be repeated; they only stand by for comparison.
        found &= (table.column("copies").to_numpy() == 1)[row]
        row, place = row[found], place[found]
        fresh = np.ones(len(row), bool)
        fresh[1:] = (np.diff(row) != 0) | (np.diff(place) != 1)
        at = np.flatnonzero(fresh)
        return pa.table([table.column("key").take(pa.array(row[at])),
                         pa.array(table.column("first").to_numpy()[row[at]] + place[at]),
                         pa.array(np.diff(np.append(at, len(row))).astype(np.int32))], names=["key", "first", "count"])

    return search


def _window_hashes(size: int) -> Callable:
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, texts in _blocks(range(batch.num_rows), batch.column("bytes").to_pylist(), size):
                part = batch.slice(rows[0], len(rows))
                counts = part.column("count").to_numpy()
                sums = _sums(np.frombuffer(b"".join(texts), np.uint8))
                row = np.repeat(np.arange(len(texts)), counts)
                place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = (np.cumsum([0, *map(len, texts)])[:-1])[row] + place
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(take), pa.array(part.column("first").to_numpy()[row] + place),
                     part.column("anchor").take(take), part.column("copies").take(take),
                     pa.array(_hash(sums, at, at + size).view(np.int64))],
                    names=["key", "first", "anchor", "copies", "window"])

    return hashes


def _find_runs(texts: DataFrame, size: int, bucket_segments: int) -> DataFrame:
    """``key``, ``first`` and ``count`` of runs of repeated windows in ``texts`` (``key``, ``text``)."""
    kind = texts.schema["key"].dataType.simpleString()
    arrow = pa.int64() if kind == "bigint" else pa.string()
    cut = stored(texts.mapInArrow(_cut(size, arrow), f"key {kind}, first long, count int, anchor long, content long"),
                 "repeats")
    met = cut.groupBy("anchor").agg(F.count("*").alias("met")).where("met > 1").select("anchor")
    shared = stored(cut.join(met, "anchor"), "repeats")
    # One row per different segment, with one place where it stands.
    different = stored(shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "count")).alias("at")), "repeats")
    copied = shared.join(different.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    variants = different.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    open_ = stored(different.join(variants, "anchor").select(
        "at.*", "anchor", "copies", (F.col("variants") > bucket_segments // 4).alias("crowded")), "repeats")
    wanted = open_.groupBy("key").agg(F.collect_list(F.struct("first", "count", "anchor", "copies", "crowded")).alias("wanted"))
    fetched = stored(texts.join(wanted, "key").mapInArrow(
        _fetch(size, arrow),
        f"key {kind}, first long, count int, anchor long, copies long, crowded boolean, bytes binary"), "repeats")
    buckets = pieces(fetched.where("not crowded").count(), bucket_segments)
    runs = f"key {kind}, first long, count int"
    sorted_ = (fetched.where("not crowded").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(buckets)).alias("bucket"))
               .applyInArrow(_search_bucket(size), runs))
    # Anchors around which thousands of different segments stand: their windows are counted one by one.
    windows = fetched.where("crowded").mapInArrow(
        _window_hashes(size), f"key {kind}, first long, anchor long, copies long, window long")
    again = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "window")
    single = (windows.where("copies = 1").join(again, ["anchor", "window"])
              .select("key", "first", F.lit(1).alias("count")))
    return copied.select("key", "first", "count").unionByName(sorted_).unionByName(single)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SIZE,
                   bucket_segments: int = BUCKET_SEGMENTS) -> DataFrame:
    """One row per document: key, ``n_bytes``, ``n_removed``, ``spans`` (removed byte ranges, last
    exclusive), ``kept`` (the remaining bytes) and ``kept_sha256``.

    Texts are UTF-8 bytes; null counts as empty, and texts below ``size`` bytes are kept whole. Copies
    of a text remove each other. Windows never cross documents. Keys must be unique long or string
    values; other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    runs = _find_runs(texts, size, bucket_segments).groupBy("key").agg(
        F.collect_list(F.struct("first", "count")).alias("runs"))
    kind = texts.schema["key"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, found in zip(batch.column("text"), batch.column("runs").to_pylist()):
                data, spans, kept, at = value.as_py(), [], [], 0
                for run in sorted(found or (), key=lambda r: r["first"]):
                    first, last = run["first"], run["first"] + run["count"] - 1 + size
                    if spans and first <= spans[-1]["last"]:
                        spans[-1]["last"] = max(last, spans[-1]["last"])
                    else:
                        spans.append({"first": first, "last": last})
                for span in spans:
                    kept.append(data[at:span["first"]])
                    at = span["last"]
                left = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(left), spans, left, hashlib.sha256(left).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])),
                     pa.binary(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *(pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds))],
                names=["key", "n_bytes", "n_removed", "spans", "kept", "kept_sha256"])

    return (texts.join(runs, "key", "left").select("key", "text", "runs")
            .mapInArrow(remove, f"key {kind}, n_bytes long, n_removed long, "
                                "spans array<struct<first:long,last:long>>, kept binary, kept_sha256 string")
            .withColumnRenamed("key", key))
