"""Token ids in a packed binary file format.

Each id takes the fewest bits that hold the vocabulary. A file holds many
documents one after another:

    magic      8 bytes   b"PACKTOK1"
    bits       uint32    bits per id
    block      uint32    ids per block
    documents  uint64
    ids        uint64
    keys       int64  x documents        document keys, ascending
    starts     uint64 x (documents + 1)  first id of each document, from 0
    offsets    uint64 x (blocks + 1)     byte at which each block begins
    blocks     packed ids, least significant bit first, each block padded to a whole byte

All numbers are little-endian. Block offsets let a reader unpack any range of
ids with numpy without touching the rest. Files are named by their place in key
order, so that the files of a folder hold all documents in ascending key order.
"""

from __future__ import annotations

import os
import posixpath
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAGIC, BLOCK, END_ID = b"PACKTOK1", 4096, 0
#: Stands for a missing document key; it sorts first, as null does.
NO_KEY = -(1 << 63)
#: Ids after which a task begins its next file; one document is never split.
FILE_IDS = 2_000_000
#: Characters of text per task when documents are dealt out by key.
TASK_CHARS = 32_000_000
#: Distinct words whose ids a worker remembers.
CACHED_WORDS = 600_000
#: Characters encoded at a time.
ENCODE_CHARS = 1_000_000


def bits_for(vocabulary: int) -> int:
    return max(1, int(vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive ``bits``-bit numbers, least significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    rows = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(rows[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes | memoryview, count: int, bits: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    rows = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    full = np.zeros((count, 32), np.uint8)
    full[:, :bits] = rows.reshape(count, bits)
    return np.packbits(full, axis=1, bitorder="little").view("<u4").ravel()


def encode_file(keys: list[int], documents: list[np.ndarray], bits: int, block: int = BLOCK) -> bytes:
    """The bytes of one file."""
    ids = np.concatenate([np.zeros(0, np.uint32), *documents])
    starts = np.cumsum([0, *map(len, documents)], dtype="<u8")
    blocks = [pack(ids[k:k + block], bits) for k in range(0, len(ids), block)]
    head = 32 + 8 * (len(keys) + len(starts) + len(blocks) + 1)
    offsets = head + np.cumsum([0, *map(len, blocks)], dtype="<u8")
    return b"".join([MAGIC, np.array([bits, block], "<u4").tobytes(),
                     np.array([len(keys), len(ids)], "<u8").tobytes(), np.array(keys, "<i8").tobytes(),
                     starts.tobytes(), offsets.tobytes(), *blocks])


class PackedFile:
    """Random access to the documents of one file's bytes."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a packed token file")
        self.data = memoryview(data)
        self.bits, self.block = (int(x) for x in np.frombuffer(data, "<u4", 2, 8))
        n, self.n_ids = (int(x) for x in np.frombuffer(data, "<u8", 2, 16))
        self.keys = np.frombuffer(data, "<i8", n, 32)
        self.starts = np.frombuffer(data, "<u8", n + 1, 32 + 8 * n).astype(np.int64)
        blocks = -(-self.n_ids // self.block)
        self.offsets = np.frombuffer(data, "<u8", blocks + 1, 40 + 16 * n).astype(np.int64)

    def ids(self, first: int, last: int) -> np.ndarray:
        """Ids ``first`` to ``last`` (exclusive); only their blocks are unpacked."""
        if first >= last:
            return np.zeros(0, "<u4")
        a, b = first // self.block, (last - 1) // self.block + 1
        parts = [unpack(self.data[self.offsets[k]:self.offsets[k + 1]],
                        min(self.block, self.n_ids - k * self.block), self.bits) for k in range(a, b)]
        return np.concatenate(parts)[first - a * self.block:last - a * self.block]

    def document(self, index: int) -> np.ndarray:
        return self.ids(int(self.starts[index]), int(self.starts[index + 1]))


class _Index(dict):
    """Numbers each new piece and remembers it until its ids are looked up."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, piece):
        self.new.append(piece)
        self[piece] = number = len(self)
        return number


class WordTokenizer:
    """Encodes texts with a byte-level tokenizer, each distinct piece once; ``end_id`` ends a text.

    Such a tokenizer never joins what stands before a space and a visible character with what comes
    after, nor a Latin word with a full stop, comma or line end, so the ids of a text are those of its
    pieces cut there. A piece stands for the text after a space, or begins with ``BARE`` where there was
    none. A text that spells one of the tokenizer's own marks, or holds ``BARE``, is one piece.
    """

    BARE = "\x01"
    CUT, LOOSE_SPACE = re.compile(r"(?= \S)"), re.compile(r"[ \n](?!\S)")
    WORD_END = re.compile(r"([.,])(?<=[A-Za-z0-9\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f].)(?=[ \n]|\Z)")

    def __init__(self, path: str, end_id: int = END_ID):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join(map(re.escape, [self.BARE, *marks])))
        self.end_id = end_id
        #: Whether a token begins with a space, by id; the byte-level alphabet writes it as U+0120.
        self.spaced = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.spaced[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "\u0120"]] = True
        self._forget()

    def _forget(self) -> None:
        """Piece 0 is the end of a text."""
        self.index = _Index()
        self.index[None] = 0
        self.flat, self.ends = np.array([self.end_id], np.uint32), np.array([0, 1])

    def _joined_ids(self, words: list[str]) -> list[np.ndarray]:
        """The ids of many pieces at once, told apart by the space that each begins with."""
        texts = ["".join(" " + w for w in words[k:k + 1000]) for k in range(0, len(words), 1000)]
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.zeros(0, np.uint32), *[np.array(e.ids, np.uint32) for e in found]])
        return np.split(ids, np.flatnonzero(self.spaced[ids])[1:]) if words else []

    def _learn(self) -> None:
        """Looks up the ids of new pieces."""
        new, self.index.new = self.index.new, []
        ids: list = [None] * len(new)
        joined, bare = [], []
        for k, piece in enumerate(new):
            if piece.isascii() and piece.isalpha():  # the model needs no preparation of plain words
                ids[k] = [t.id for t in self.model.tokenize("\u0120" + piece)]
            elif piece[:1] == self.BARE or not piece or " " in piece:
                bare.append(k)
            else:
                joined.append(k)
        for k, found in zip(joined, self._joined_ids([new[k] for k in joined])):
            ids[k] = found
        texts = [new[k][1:] if new[k][:1] == self.BARE else " " + new[k] for k in bare]
        for k, found in zip(bare, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids[k] = found.ids
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(ids), np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64)])

    def _pieces(self, text: str) -> list[str]:
        if self.whole.search(text):
            return [self.BARE + text]
        if self.LOOSE_SPACE.search(text):
            return [p[1:] if p[0] == " " and p[1:2].strip() else self.BARE + p for p in self.CUT.split(text) if p]
        text = self.WORD_END.sub(" \x01\\1", text).replace("\n", " \x01\n \x01")
        return (self.BARE + text).split(" ")

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text with its end id; null texts are empty."""
        if len(self.index) > CACHED_WORDS:
            self._forget()
        pieces, counts = [], [0]
        for text in texts:
            pieces += self._pieces(text or "")
            pieces.append(None)
            counts.append(len(pieces))
        numbers = np.fromiter(map(self.index.__getitem__, pieces), np.int64, len(pieces))
        self._learn()
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        after = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.ends[numbers] - after[:-1], sizes) + np.arange(after[-1])
        return np.split(self.flat[places], after[counts[1:-1]])


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def _save(folder: str, name: str, data: bytes) -> None:
    """Write under a name of this attempt's own and rename, so that a retried task leaves no part."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    context = TaskContext.get()
    own = posixpath.join(path, f".{name}.{context.taskAttemptId() if context else os.getpid()}")
    with store.open_output_stream(own) as out:
        out.write(data)
    store.move(own, posixpath.join(path, name))


def write_packed(docs: DataFrame, tokenizer: str, folder: str, key: str = "doc_id", text: str = "text",
                 file_ids: int = FILE_IDS, task_chars: int = TASK_CHARS) -> DataFrame:
    """Encode whole texts and write them to ``folder`` in ascending key order.

    ``tokenizer`` is the path of a byte-level tokenizer file, ``folder`` a URI or absolute path that
    every executor can write. Null texts count as empty; every document ends with the end id. Rows
    with the same key follow one another in text order, and those without a key come first. Returns the file list (``file``,
    ``documents``, ``ids``), which is also kept in the folder's ``index``.
    """
    source = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    chars = source.agg(F.sum(F.length("text"))).first()[0] or 0
    dealt = source.repartitionByRange(1 + chars // task_chars, "key").sortWithinPartitions("key", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks share the cores already; threads of the tokenizer's own only take memory and time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _tokenizer(tokenizer)
        bits = bits_for(words.tokenizer.get_vocab_size())
        part, files = TaskContext.get().partitionId(), []
        keys: list[int] = []
        encoded: list[np.ndarray] = []

        def close() -> None:
            name = f"part-{part:07d}-{len(files):05d}.tok"
            _save(folder, name, encode_file(keys, encoded, bits))
            files.append((name, len(keys), sum(map(len, encoded))))
            keys.clear()
            encoded.clear()

        for batch in batches:
            own, texts = batch.column(0).to_pylist(), batch.column(1)
            first = size = 0
            for end in range(1, len(own) + 1):
                size += len(texts[end - 1].as_py())
                if size >= ENCODE_CHARS or end == len(own):
                    keys += own[first:end]
                    encoded += words.encode(texts.slice(first, end - first).to_pylist())
                    first, size = end, 0
                    if sum(map(len, encoded)) >= file_ids:
                        close()
            pa.default_memory_pool().release_unused()  # else the pool keeps the room of long texts
        if keys:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in files], kind) for k, kind in
                                          enumerate((pa.string(), pa.int64(), pa.int64()))],
                                         names=["file", "documents", "ids"])

    index = posixpath.join(folder, "index")
    dealt.mapInArrow(write, "file string, documents long, ids long").write.parquet(index)
    return docs.sparkSession.read.parquet(index)


def read_packed(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """One row per document of a folder's files: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and, if asked for, ``ids``.
    """
    index = spark.read.parquet(posixpath.join(folder, "index"))
    # One row per file, not per document, is ordered in a single task here.
    before = F.sum("ids").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    places = index.select("file", F.coalesce(before, F.lit(0)).alias("before"))
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.tok").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content"))

    def unpack_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                file = PackedFile(content.as_py())
                for a in range(0, len(file.keys), 1000):
                    b = min(a + 1000, len(file.keys))
                    ids = file.ids(int(file.starts[a]), int(file.starts[b]))
                    each = np.split(ids, file.starts[a + 1:b] - file.starts[a])
                    arrays = [pa.array([name.as_py()] * (b - a)), pa.array(file.keys[a:b]),
                              pa.array(file.starts[a:b]), pa.array(np.diff(file.starts[a:b + 1])),
                              pa.array([zlib.crc32(x.tobytes()) for x in each], pa.int64())]
                    if with_ids:
                        arrays.append(pa.array(each, pa.list_(pa.int32())))
                    yield pa.RecordBatch.from_arrays(arrays, names=names)

    names = ["file", "key", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    schema = "file string, key long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return (files.mapInArrow(unpack_file, schema).join(places, "file")
            .select(F.when(F.col("key") != NO_KEY, F.col("key")).alias("key"), (F.col("start") + F.col("before")).alias("start"), *names[3:]))
