"""The main text of web pages, by a conditional random field over text blocks.

A page is cut into its leaf blocks of text. Features of a block are the tags and
the class, id and role words of the elements around it, its length, its share of
link text and how it ends. A linear-chain conditional random field, trained on
labelled pages, scores each block and each step from one block to the next;
Viterbi decoding finds the best labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentlens.llm.labelled_pages import labelled_pages

#: Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|head|title|textarea|select|button|svg|iframe"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|(?=<body[\s>])|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.S | re.I)
#: Elements that stand inside a line of text; all others begin and end blocks.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr nobr picture source "
                   "math mi mn mo ms mtext mrow mfrac msup msub msubsup msqrt".split())
EMPTY = frozenset("area base col embed hr link meta param track".split())
#: What the start of an element closes if it is open.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th"), "option": ("option",)}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


class Block(NamedTuple):
    text: str
    path: tuple[tuple[str, str], ...]  # tag and attributes of every element around it
    link_chars: int


def blocks(page: str | None) -> list[Block]:
    """The leaf blocks of a page in order, character references decoded and white space made single."""
    found: list[Block] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    state = {"link": 0, "open": False}

    def text(raw: str) -> None:
        if raw:
            parts.append(raw)
            if state["open"]:
                state["link"] += len(raw)

    def end() -> None:
        if parts:
            line = " ".join(html.unescape("".join(parts)).split())
            if line:
                found.append(Block(line, tuple(path), state["link"]))
            parts.clear()
        state["link"] = 0

    at, page = 0, page or ""
    for m in MARKUP.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        tag = m[3] and m[3].lower()
        if tag is None:
            continue
        if tag in INLINE:
            if tag == "a":
                state["open"] = not m[2]
            elif tag == "br":
                parts.append(" ")
            continue
        end()
        if tag in EMPTY:
            continue
        tags = [t for t, _ in path]
        if m[2]:
            if tag in tags:
                del path[len(tags) - 1 - tags[::-1].index(tag):]
            continue
        for open_ in CLOSES.get(tag, ()):
            if open_ in tags[-3:]:
                del path[len(tags) - 1 - tags[::-1].index(open_):]
                tags = [t for t, _ in path]
        if tags and tags[-1] == "p":  # a paragraph ends where any other block begins
            path.pop()
        path.append((tag, m[4].strip()))
    text(page[at:])
    end()
    return found


@lru_cache(maxsize=100_000)
def _path_features(path: tuple[tuple[str, str], ...]) -> tuple[str, ...]:
    out = {"tag " + path[-1][0]} if path else set()
    for tag, attributes in path:
        out.add("in " + tag)
        for value in NAMES.findall(attributes):
            out.update("name " + word.removesuffix("s") for word in re.findall("[a-z]+", value.lower()))
    return tuple(sorted(out))


def _text_features(block: Block) -> tuple[str, ...]:
    share = block.link_chars / len(block.text)
    return (f"words {min(6, (block.text.count(' ') + 1).bit_length())}",
            "links most" if share > 0.5 else "links some" if share > 0.1 else "links none",
            "ends sentence" if block.text[-1] in ".!?…\"”»" else "ends open")


class MainTextModel:
    """Weights of the field: per feature, per step between labels, and for the first block."""

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps.tolist()
        self._known: dict[tuple, float] = {}

    def score(self, block: Block) -> float:
        """How much more the block looks like main text than like anything else."""
        key = block.path, _text_features(block)
        if key not in self._known:
            if len(self._known) > 200_000:
                self._known.clear()
            self._known[key] = sum(self.weights.get(f, 0.0) for f in ("bias", *_path_features(block.path), *key[1]))
        return self._known[key]

    def decode(self, page: list[Block]) -> list[bool]:
        """The most probable labelling (Viterbi)."""
        (oo, om), (mo, mm) = self.steps
        other = main = 0.0
        back = []
        for k, block in enumerate(page):
            if k:
                to_other, to_main = bool(main + mo > other + oo), bool(main + mm > other + om)
                back.append((to_other, to_main))
                other, main = max(main + mo, other + oo), max(main + mm, other + om)
            main += self.score(block)
        label = bool(main > other)
        out = [label] if page else []
        for step in reversed(back):
            label = step[label]
            out.append(label)
        return out[::-1]

    def extract(self, page: str | None) -> str:
        found = blocks(page)
        return "\n".join(b.text for b, main in zip(found, self.decode(found)) if main)


def _label(path: tuple[tuple[str, str], ...]) -> int:
    marks = [a[a.index("data-main=") + 10] for _, a in path if "data-main=" in a]
    return int(marks[-1]) if marks else 0


def train_main_text(pages: list[str] | None = None, rounds: int = 300, ridge: float = 0.3,
                    rate: float = 0.1) -> MainTextModel:
    """Maximum likelihood by gradient steps with forward-backward sums over all pages at once."""
    cut = [blocks(p) for p in (labelled_pages() if pages is None else pages)]
    features = [[("bias", *_path_features(b.path), *_text_features(b)) for b in page] for page in cut]
    names = {f: k for k, f in enumerate(sorted({f for page in features for block in page for f in block}))}
    n, longest = len(cut), max(map(len, cut))
    x = np.zeros((n, longest, len(names)), np.float32)
    y, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, page in enumerate(features):
        for j, block in enumerate(page):
            x[i, j, [names[f] for f in block]] = 1
            y[i, j], real[i, j] = _label(cut[i][j].path), True
    w, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.full(len(names), 1e-8), np.full((2, 2), 1e-8)]
    pair = real[:, 1:]
    seen = np.array([[(pair & (y[:, :-1] == a) & (y[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for _ in range(rounds):
        score = np.stack([np.zeros((n, longest)), x @ w], axis=2)
        ahead = np.zeros((n, longest, 2))  # log sums over labellings up to and including a block
        behind = np.zeros((n, longest, 2))  # and of all blocks after it
        ahead[:, 0] = score[:, 0]
        for j in range(1, longest):
            ahead[:, j] = np.logaddexp(*(ahead[:, j - 1, a, None] + steps[a] for a in (0, 1))) + score[:, j]
        for j in range(longest - 2, -1, -1):
            after = np.logaddexp(*(steps[:, b] + (score[:, j + 1, b] + behind[:, j + 1, b])[:, None] for b in (0, 1)))
            behind[:, j] = np.where(real[:, j + 1, None], after, 0)
        both = ahead + behind
        total = np.logaddexp(both[..., 0], both[..., 1])
        main = np.exp(both[..., 1] - total)
        joint = np.exp(ahead[:, :-1, :, None] + steps + (score + behind)[:, 1:, None, :] - total[:, :-1, None, None])
        gradients = (np.einsum("ij,ijk->k", (y - main) * real, x) - ridge * w,
                     seen - joint[pair].sum(axis=0) - ridge * steps)
        for value, gradient, size in zip((w, steps), gradients, speed):
            size *= 0.9
            size += 0.1 * gradient ** 2
            value += rate * gradient / np.sqrt(size)
        rate *= 0.99
    return MainTextModel({f: float(w[k]) for f, k in names.items()}, steps)


def extract_main_text(pages: DataFrame, model: MainTextModel, key: str = "page_id", url: str = "url",
                      page: str = "html") -> DataFrame:
    """One row per page: key, url, ``text`` (its main blocks, one per line) and ``n_chars``.

    Null, empty and textless pages have an empty text. Whole pages are read; unclosed elements,
    comments and scripts are closed where a browser would or at the end. Other columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    source = pages.select(F.col(key).alias("_key"), F.col(url).alias("_url"), F.col(page).alias("_page"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.extract(p.as_py()) for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array(list(map(len, texts)), pa.int64())],
                                             names=["_key", "_url", "text", "n_chars"])

    kind = source.schema["_key"].dataType.simpleString()
    return (source.mapInArrow(extract, f"_key {kind}, _url string, text string, n_chars long")
            .withColumnsRenamed({"_key": key, "_url": url}))
