"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

A fingerprint has one bit per hash bit, set where more than half of a text's
word shingles have it set. Documents whose fingerprints differ in few bits are
linked, and linked documents form a component.

The search deals the 64 bits into parts. Two fingerprints within the distance
must agree almost everywhere in at least one part, so each part is looked up
with the few changes its threshold allows, and every candidate is verified. Which
bits go together and how much each part may differ is planned from a sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentlens.operators.graph import connected_components
from commentlens.session import stored

SEED, SHINGLE, MAX_DISTANCE = 42, 3, 3

#: A-Z is lower-cased; ASCII white space separates words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b in b"\t\n\v\f\r" else b for b in range(256))


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The 64-bit fingerprint of UTF-8 ``text``; 0 without words.

    Shingles are ``shingle`` consecutive words joined by a space, repeats included; fewer words make
    one shingle.
    """
    words = text.translate(FOLD).split(b" ") if text else []
    words = [w for w in words if w]
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        hashes = [digest(joined, SEED)]
    else:
        hashes = [digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends], ends[shingle - 1:])]
    bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 4096):
        part = np.array(hashes[k:k + 4096], "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``key`` and ``fingerprint`` (as a signed long) of every whole text."""
    source = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["key", "fingerprint"])

    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(compute, f"key {kind}, fingerprint long")


#: Fingerprints that reach the driver to plan the search, and the cost of comparing two candidates
#: next to that of shuffling one probe.
SAMPLE, COMPARE_COST = 2_000, 0.02


@dataclass(frozen=True)
class Part:
    """Some of the 64 bits, and how many of them may differ between candidates."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)

    def flips(self) -> list[int]:
        """Every pattern of at most ``threshold`` of the part's bits."""
        return [sum(1 << b for b in chosen) for k in range(self.threshold + 1)
                for chosen in combinations(self.bits, k)]


def group_bits(sample: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deals the 64 bits into groups of about equal size, keeping correlated bits together.

    Bits that say the same add little to one group's selectivity; spread out they would weaken all.
    """
    values = (sample[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).astype(float)
    values -= values.mean(axis=0)
    spread = np.sqrt((values ** 2).sum(axis=0)) + 1e-12
    alike = np.abs(values.T @ values / np.outer(spread, spread))
    left, groups = list(range(64)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [max(left, key=lambda b: alike[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: alike[b, group].sum()))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def _candidate_shares(sample: np.ndarray, bits: tuple[int, ...], most: int) -> np.ndarray:
    """The share of pairs that differ in at most t of ``bits``, for t up to ``most``.

    Counted on the sample, or if that is higher, computed as if bits were independent, since rare
    matches do not show in a sample.
    """
    mask = np.uint64(sum(1 << b for b in bits))
    differ = np.bitwise_count((sample[:, None] ^ sample[None, :]) & mask)[np.triu_indices(len(sample), 1)]
    counted = np.array([(differ <= t).mean() if len(differ) else 0.0 for t in range(most + 1)])
    ones = np.array([((sample >> np.uint64(b)) & np.uint64(1)).mean() if len(sample) else 0.5 for b in bits])
    chance = np.zeros(most + 2)
    chance[0] = 1.0
    for p in 2 * ones * (1 - ones):
        chance[1:] = chance[1:] * (1 - p) + chance[:-1] * p
        chance[0] *= 1 - p
    return np.maximum(counted, np.cumsum(chance[:most + 1]))


def plan_search(sample: np.ndarray, rows: int, distance: int = MAX_DISTANCE) -> list[Part]:
    """The cheapest complete search for pairs within ``distance`` among ``rows`` fingerprints.

    If the thresholds plus one sum to ``distance + 1``, any such pair is within the threshold of some
    part. For each number of parts, dynamic programming allots the thresholds by estimated cost; a
    part may be left out with threshold -1.
    """
    sample = sample if len(sample) else np.zeros(1, np.uint64)
    best: tuple[float, list[Part]] = (float("inf"), [])
    for parts in range(1, distance + 3):
        table: dict[int, tuple[float, list[Part]]] = {0: (0.0, [])}
        for bits in group_bits(sample, parts):
            shares = _candidate_shares(sample, bits, distance)
            after: dict[int, tuple[float, list[Part]]] = {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, distance - used + 1):
                    probes = sum(comb(len(bits), k) for k in range(t + 1))
                    more = rows * probes + COMPARE_COST * rows * rows / 2 * shares[t] if t >= 0 else 0.0
                    option = (cost + more, chosen + [Part(bits, t)] * (t >= 0))
                    if used + t + 1 not in after or option[0] < after[used + t + 1][0]:
                        after[used + t + 1] = option
            table = after
        best = min(best, table.get(distance + 1, best), key=lambda x: x[0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def find_links(nodes: DataFrame, parts: list[Part], distance: int = MAX_DISTANCE) -> DataFrame:
    """``src`` < ``dst`` for every two rows of ``nodes`` (``node``, ``fingerprint``) within ``distance``.

    A fingerprint has a bounded number of neighbours at so small a distance, however many rows there
    are, so links grow with the rows and not with their square.
    """
    value = F.col("fingerprint")

    def lookup(k: int, part: Part, flip: Column | None = None) -> Column:
        bits = value.bitwiseAND(F.lit(_signed(part.mask)))
        return F.struct(F.lit(k).alias("part"), (bits if flip is None else bits.bitwiseXOR(flip)).alias("bits"))

    def changed(k: int, part: Part) -> Column:
        return F.transform(F.array(*[F.lit(_signed(f)).cast("long") for f in part.flips()]),
                           lambda flip: lookup(k, part, flip))

    exact = F.array(*[lookup(k, p) for k, p in enumerate(parts)])
    probes = F.concat(*[changed(k, p) for k, p in enumerate(parts)])
    left = nodes.select(F.col("node").alias("src"), value.alias("_a"), F.inline(exact))
    right = nodes.select(F.col("node").alias("dst"), value.alias("_b"), F.inline(probes))
    near = (F.col("src") < F.col("dst")) & (F.bit_count(F.col("_a").bitwiseXOR(F.col("_b"))) <= distance)
    return (left.join(right, (left["part"] == right["part"]) & (left["bits"] == right["bits"]) & near)
            .select("src", "dst").distinct())


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE,
                              distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: key, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest key
    that a chain of links reaches, its own included. Documents without a key are linked like others; if no
    document with a key is linked to them, their ``component_id`` is null.

    Texts without words share fingerprint zero and are linked like any other; repeated rows repeat.
    Copies count once in the search, so their number does not matter. Other columns are ignored.
    """
    marked = stored(fingerprints(docs, key, text, shingle), "simhash")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("key").alias("least"))
                   .withColumn("node", F.col("fingerprint")), "simhash")
    rows = nodes.count()
    pick = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < (1 << 30) * min(1.0, SAMPLE / max(rows, 1))
    sample = np.array([r[0] for r in nodes.where(pick).select("fingerprint").collect()], np.int64).view(np.uint64)
    links = find_links(nodes, plan_search(np.sort(sample), rows, distance), distance)
    placed = stored(nodes.join(connected_components(nodes, links), "node").select("fingerprint", "component", "least"), "simhash")
    smallest = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    component = placed.join(smallest, "component").select("fingerprint", "component_id")
    return (marked.join(component, "fingerprint")
            .select(F.col("key").alias(key), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    "component_id"))
