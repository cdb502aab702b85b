"""Repairs the order of roles in conversations.

A sound conversation is one optional system turn followed by pairs of a user and
an assistant turn, or nothing at all. The turns of a conversation are aligned to
that grammar's alternating role string in every length that can still be the
cheapest (Wagner and Fischer's edit distance). What is known to be enough bounds
how far an alignment may stray from the diagonal (Ukkonen's band), and of equally
cheap alignments the one whose audit comes first in ASCII order is taken.

Long conversations are aligned in blocks of ``BLOCK`` turns, from each place in
the grammar to each other; a block's cheapest ways to get from one place to the
next are all that the rest of the conversation needs to know of it. So the
alignments of one conversation can be dealt over many tasks, and a task never
holds more of its texts than a block.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.session import stored

#: Turns aligned at once.
BLOCK = 32
RELABEL, DELETE, INSERT, CUT = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: Places in the grammar: nothing written yet, or after a system, user or assistant turn.
START = "-"
#: The role strings that can follow each place, repeated from the second letter on.
PATHS = {START: ("su", "ua"), "s": ("ua",), "u": ("au",), "a": ("ua",)}
#: What must still be inserted when a conversation ends there.
CLOSING = {START: "", "s": "ua", "u": "a", "a": ""}
NEVER = 1 << 60

#: A turn as the alignment sees it: its role's initial (upper case when the text is cut off), or
#: ``GONE`` when it has to be deleted.
GONE = "."
VISIBLE, LEGAL = re.compile(r"[^\x20\x09-\x0D]"), {"su", "ua", "au"}


def _target(path: str, length: int) -> str:
    if path[0] == "s":
        return ("s" + "ua" * length)[:length]
    return (path * length)[:length]


def align(turns: str, target: str, slack: int) -> tuple[int, str] | None:
    """The cheapest edits of ``turns`` into the roles of ``target``, and their first audit in ASCII order.

    ``slack`` is what may be spent besides deleting the turns that have to go; None if it isn't enough.
    No turn is inserted after the last of ``turns``.
    """
    deletes, inserts = slack // DELETE, slack // INSERT
    free = [0]
    for t in turns:
        free.append(free[-1] + (t != GONE))
    last = len(target)
    rows = [[NEVER] * (last + 2) for _ in range(len(turns) + 1)]
    rows[-1][last] = 0

    def keep(turn: str, role: str) -> int:
        return NEVER if turn.lower() != role else CUT * turn.isupper()

    def relabel(turn: str, role: str) -> int:
        return NEVER if turn == GONE or role == "s" else RELABEL + CUT * turn.isupper()

    for i in range(len(turns) - 1, -1, -1):
        row, below, turn = rows[i], rows[i + 1], turns[i]
        for j in range(min(last, free[i] + inserts), max(0, free[i] - deletes) - 1, -1):
            best = below[j] + DELETE
            if j < last:
                role = target[j]
                best = min(best, below[j + 1] + min(keep(turn, role), relabel(turn, role)))
                if role != "s":
                    best = min(best, row[j + 1] + INSERT)
            row[j] = best
    if rows[0][0] >= NEVER:
        return None
    i = j = 0
    audit = []
    while i < len(turns):  # edits are tried in the order of their letters
        left, turn = rows[i][j], turns[i]
        role = target[j] if j < last else ""
        if left == rows[i + 1][j] + DELETE:
            audit.append("D")
            i += 1
        elif role != "s" and left == rows[i][j + 1] + INSERT:
            audit.append("I")
            j += 1
        else:
            audit.append("K" if left == rows[i + 1][j + 1] + keep(turn, role) else "R")
            i, j = i + 1, j + 1
    return rows[0][0], "".join(audit)


@lru_cache(1 << 16)
def ways(turns: str, place: str) -> dict[str, tuple[int, str]]:
    """For each place in the grammar reachable from ``place`` over ``turns``: the least cost and its audit."""
    found: dict[str, tuple[int, str]] = {}
    usual = sum(t != GONE for t in turns)
    forced = DELETE * (len(turns) - usual)
    for path in PATHS[place]:
        # Lengths are tried from the number of usable turns outwards. The least that any alignment to
        # a length costs only grows on the way, so a direction ends when it can't improve any place.
        for step in (1, -1):
            length = usual if step == 1 else usual - 1
            while length >= 0:
                target = _target(path, length)
                end = target[-1] if target else place
                least = forced + (INSERT * (length - usual) if length > usual else DELETE * (usual - length))
                ends = set(target[-2:]) if length > 2 else {end, "u", "a"}
                if all(least > found.get(e, (NEVER,))[0] for e in ends) or length > 2 * len(turns) + 3:
                    break
                if least <= found.get(end, (NEVER,))[0]:
                    slack = min(found.get(end, (NEVER,))[0] - forced, (DELETE + INSERT) * (len(turns) + length))
                    if new := align(turns, target, slack):
                        found[end] = min(found.get(end, new), new)
                length += step
    return found


def _lines(block: list[tuple[str, str]], place: str, audit: str) -> list[str]:
    """The repaired turns of a block as ``role:text``."""
    out, rows = [], iter(block)
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        place = role[0] if edit == "K" else "a" if place == "u" else "u"
        out.append(f"{role if edit == 'K' else ROLES[place]}:{text}")
    return out


class Conversation:
    """Follows a conversation block by block, in bounded memory but for the audit itself.

    For each place in the grammar where the turns so far can end, it keeps the cheapest edits: their
    cost, their rank by audit, the audit's parts and a running hash of the repaired text.
    """

    def __init__(self):
        self.live = {START: (0, 0, None, hashlib.sha256())}
        self.block: list[tuple[str, str]] | None = None
        self.moves: dict[str, dict[str, tuple[int, str]]] = {}
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        self.turns, self.first, self.last, self.role = 0, None, None, None

    def add(self, rows: list[tuple], moves: dict | None = None) -> None:
        """The next rows (turn, role, text, whether seen before); ``moves`` are their ways, if known."""
        self._settle()
        symbols = []
        for turn, role, text, seen in rows:
            initial, fault = role[:1], ""
            if self.role is not None:
                self.counts["illegal"] += self.role + initial not in LEGAL
            self.role = initial
            if turn is not None and turn != self.last:
                self.turns += 1
                self.first, self.last = turn if self.first is None else self.first, turn
            symbol, fault = symbol_of(role, text, seen)
            if fault:
                self.counts[fault] += 1
            symbols.append(symbol)
        word = "".join(symbols)
        self.block = [(role, text) for _, role, text, _ in rows]
        self.moves = moves or {place: ways(word, place) for place in self.live}

    def _options(self) -> list[tuple[str, tuple[int, int, str], str]]:
        return [(end, (self.live[place][0] + cost, self.live[place][1], audit), place)
                for place in self.live for end, (cost, audit) in self.moves[place].items()]

    def _step(self, place: str, audit: str) -> tuple[tuple, "hashlib._Hash"]:
        _, _, parts, digest = self.live[place]
        digest = digest.copy()
        lines = _lines(self.block, place, audit)
        if lines:
            digest.update(("\n" * (place != START) + "\n".join(lines)).encode("utf-8", "surrogatepass"))
        return (parts, audit), digest

    def _settle(self) -> None:
        if self.block is None:
            return
        best: dict[str, tuple] = {}
        for end, value, place in self._options():
            best[end] = min(best.get(end, (value, place)), (value, place))
        # Audits of the same turns are never prefixes of one another, so their order is settled here.
        ranks = {end: k for k, end in enumerate(sorted(best, key=lambda e: best[e][0][1:]))}
        self.live = {end: (value[0], ranks[end], *self._step(place, value[2])) for end, (value, place) in best.items()}
        self.block = None

    def result(self) -> tuple:
        """gaps, blank, duplicate, truncated, illegal, cost, audit and the repaired text's SHA-256."""
        if self.block is None:
            self.block, self.moves = [], {place: {place: (0, "")} for place in self.live}
        (cost, _, _), place, end, audit = min(
            ((cost + INSERT * len(CLOSING[end]), rank, audit + "I" * len(CLOSING[end])), place, end, audit)
            for end, (cost, rank, audit), place in self._options())
        parts, digest = self._step(place, audit)
        if CLOSING[end]:
            digest.update("".join(f"\n{ROLES[r]}:" for r in CLOSING[end]).encode())
        audits = ["I" * len(CLOSING[end])]
        while parts:
            parts, own = parts
            audits.append(own)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), cost, "".join(reversed(audits)), digest.hexdigest()


def symbol_of(role: str, text: str, seen: bool) -> tuple[str, str]:
    """A turn as the alignment sees it, and its fault."""
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    end = next(VISIBLE.finditer(text[::-1]), None)
    if end is None:
        return GONE, "blank"
    if seen:
        return GONE, "duplicate"
    return (initial, "") if end.group() in ".!?" else (initial.upper(), "truncated")


RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
PIECE = ("part int, number int, turns array<struct<turn:long,role:string,text:string,seen:boolean>>, "
         "moves array<struct<place:string,end:string,cost:long,audit:string>>")
RESULT_NAMES = [c.split()[0] for c in RESULT.split(", ")]
PIECE_ARROW = [pa.int32(), pa.int32(),
               pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("seen", pa.bool_())])),
               pa.list_(pa.struct([("place", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))]
RESULT_ARROW = [pa.int64()] * 6 + [pa.string()] * 2


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[object, list[tuple], bool, bool]]:
    """Sorted rows as blocks: key, rows, and whether the conversation began and ended inside this task."""
    key, rows, began, seen_any = None, [], False, False
    for batch in batches:
        for own, turn, role, text, count, seen in zip(*(c.to_pylist() for c in batch.columns)):
            if seen_any and own != key:
                yield key, rows, began, True
                rows, began = [], True
            key, seen_any = own, True
            for copy in range(count):
                if len(rows) == size:
                    yield key, rows, began, False
                    rows = []
                rows.append((turn, role, text, seen or copy > 0))
    if seen_any:
        yield key, rows, began, False


def _first_pass(kind: pa.DataType, size: int):
    """Finishes conversations that lie inside the task; of the others gives the blocks with their ways."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, out = TaskContext.get().partitionId(), 0, []
        whole = True  # the conversation at hand has given no block yet

        def flush() -> pa.RecordBatch:
            columns = [pa.array([r[0] for r in out], kind)]
            columns += [pa.array([r[1][k] if r[1] else None for r in out], t) for k, t in enumerate(RESULT_ARROW)]
            columns += [pa.array([r[2][k] if r[2] else None for r in out], t) for k, t in enumerate(PIECE_ARROW)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=["key", *RESULT_NAMES, "part", "number", "turns", "moves"])

        for key, rows, began, ended in _blocks(batches, size):
            if whole and began and ended:
                conversation = Conversation()
                if rows:
                    conversation.add(rows)
                out.append((key, conversation.result(), None))
            else:
                word = "".join(symbol_of(role, text, seen)[0] for _, role, text, seen in rows)
                moves = [(place, end, *way) for place in PATHS for end, way in ways(word, place).items()]
                names = ("turn", "role", "text", "seen"), ("place", "end", "cost", "audit")
                out.append((key, None, (part, number, [dict(zip(names[0], r)) for r in rows],
                                        [dict(zip(names[1], m)) for m in moves])))
                number += 1
            whole = ended
            if len(out) >= 500:
                yield flush()
        if out:
            yield flush()

    return run


def _second_pass(kind: pa.DataType):
    """Joins the blocks of conversations that the first pass met in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            values = conversation.result()
            return pa.RecordBatch.from_arrays(
                [pa.array([key], kind), *(pa.array([v], t) for v, t in zip(values, RESULT_ARROW))],
                names=["key", *RESULT_NAMES])

        key, conversation = None, None
        for batch in batches:
            for k in range(batch.num_rows):  # one block at a time becomes Python objects
                own, turns, moves = (batch.column(c)[k].as_py() for c in ("key", "turns", "moves"))
                if conversation is not None and own != key:
                    yield done()
                    conversation = None
                key, conversation = own, conversation or Conversation()
                if turns:
                    known: dict[str, dict] = {place: {} for place in PATHS}
                    for m in moves:
                        known[m["place"]][m["end"]] = m["cost"], m["audit"]
                    conversation.add([tuple(t.values()) for t in turns], known)
        if conversation is not None:
            yield done()

    return run


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per conversation: what is wrong with its turns, and the cheapest repair.

    Turns are ordered by ``turn`` (null first), then role and text. ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault: no visible character, role and text seen earlier,
    or no full stop, exclamation or question mark at the end. ``gaps`` counts turn numbers left out and
    ``illegal`` neighbours whose roles may not follow one another. ``audit`` has one letter per edit
    (Keep, Relabel, Delete, Insert) and ``repaired_sha256`` covers the repaired ``role:text`` lines.

    A null role or text reads as one space, a null key is a conversation of its own, and a role that is
    neither system, user nor assistant can't be kept. ``conversations`` may list keys (other columns are
    ignored): those without a turn get zeros, an empty audit and the hash of an empty text.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, space).alias("role"),
                        F.coalesce(text, space).alias("text"), F.lit(1).alias("n"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).alias("key")).distinct().select(
            "key", F.lit(None).cast("long").alias("turn"), space.alias("role"), space.alias("text"), F.lit(0).alias("n")))
    rows = stored(rows.groupBy("key", "turn", "role", "text").agg(F.sum("n").cast("int").alias("n"))
                  .withColumn("same", F.sha2(F.concat_ws(":", "role", "text"), 256)), "turns")
    # Where a text stands in several turns, all but the first repeat it.
    first = (rows.where("n > 0").groupBy(F.col("key").alias("_key"), F.col("same").alias("_same"))
             .agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("met")).where("met > 1"))
    marked = (rows.join(first, rows["key"].eqNullSafe(first["_key"]) & (rows["same"] == first["_same"]), "left")
              .select("key", "turn", "role", "text", "n", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("seen")))
    order = ["key", "turn", "role", "text"]
    name = rows.schema["key"].dataType.simpleString()
    kind = pa.int64() if name == "bigint" else pa.int32() if name == "int" else pa.string()
    found = stored(marked.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _first_pass(kind, block), f"key {name}, {RESULT}, {PIECE}"), "turns")
    joined = (found.where("part is not null").select("key", "part", "number", "turns", "moves")
              .repartition("key").sortWithinPartitions("key", "part", "number")
              .mapInArrow(_second_pass(kind), f"key {name}, {RESULT}"))
    return (found.where("part is null").select("key", *RESULT_NAMES).unionByName(joined)
            .withColumnRenamed("key", key))
