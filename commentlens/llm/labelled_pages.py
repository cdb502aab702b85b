"""Labelled example pages from which the main-text model learns.

Each layout is a page whose containers say with ``data-main`` whether their text
belongs to the article (1) or not (0). Placeholders are filled with made-up
words: ``{t}`` a title, ``{p}`` a paragraph, ``{s}`` a short sentence, ``{w}`` a
word or two, ``{l}`` a list of links.
"""

from __future__ import annotations

import random
import re

LAYOUTS = [
    """<body><header data-main=0><h1>{w}</h1><p>{s}</p></header><nav data-main=0><ul>{l}</ul></nav>
    <div class="ad" data-main=0>{s}</div><article data-main=1><h1>{t}</h1><p>{p}</p><p>{s}</p><p>{p}</p><p>{w}</p>
    <p>{p}</p></article><footer data-main=0>{s}</footer>""",
    """<body><nav data-main=0>{l}</nav><main data-main=1><article><header><h1>{t}</h1></header><p>{p}</p>
    <div class="advert" data-main=0><p>{s}</p></div><p>{p}</p><aside data-main=0><h3>{w}</h3><ul>{l}</ul></aside>
    <h2>{w}</h2><p>{p}</p><ul><li>{s}</li><li>{s}</li></ul></article></main>
    <section class="comments" id="comments" data-main=0><h2>{w}</h2><div class="comment"><p>{p}</p></div>
    <div class="comment"><p>{p}</p></div></section><footer data-main=0><p>{s}</p>{l}</footer>""",
    """<body><div id="header" data-main=0><a href=x>{w}</a></div><div class="menu" data-main=0>{l}</div>
    <div class="cookie-notice" data-main=0><p>{p}</p></div><div id="content" class="content" data-main=1><h1>{t}</h1>
    <p>{p}</p><blockquote>{p}</blockquote><p>{s}</p></div><div class="sidebar" data-main=0><h3>{w}</h3><p>{s}</p>{l}</div>
    <div id="footer" data-main=0>{s}</div>""",
    """<body><div class="banner notice" role="alert" data-main=0>{p}</div><header data-main=0>{w}{l}</header>
    <div class="post entry" data-main=1><h2 class="title">{t}</h2><div class="body"><p>{p}</p><pre>{s}</pre><p>{p}</p>
    </div></div><form class="subscribe" data-main=0><label>{w}</label><p>{s}</p></form>
    <ol class="comment-list" data-main=0><li>{p}</li><li>{s}</li></ol><footer data-main=0>{l}<p>{s}</p></footer>""",
    """<body><table><tr><td data-main=0>{l}</td><td data-main=1><h1>{t}</h1><p>{p}</p><p>{p}</p><p>{s}</p></td>
    <td class="promo sponsored" data-main=0>{s}</td></tr></table><div class="copyright" data-main=0>{s}</div>""",
    """<body><div data-main=0>{l}</div><div data-main=1><h1>{t}</h1><p>{p}</p><p>{p}</p><p>{w}</p><p>{p}</p></div>
    <div class="related" data-main=0><h4>{w}</h4>{l}</div><div class="reader-comments discussion replies" data-main=0>
    <p>{p}</p><p>{s}</p></div>""",
    """<body><nav class="breadcrumb" data-main=0>{l}</nav><article class="article" data-main=1><h1>{t}</h1>
    <div class="notice warning" data-main=0>{p}</div><section><h2>{w}</h2><p>{p}</p><table><tr><td>{w}</td><td>{s}</td></tr>
    </table></section><section><h2>{w}</h2><p>{p}</p></section><div class="share social" data-main=0>{l}</div>
    <form data-main=0><p>{s}</p></form></article><aside class="newsletter" data-main=0><p>{p}</p></aside>
    <div class="ads" data-main=0>{p}</div><footer data-main=0><p>{p}</p></footer>""",
]

SYLLABLES = "ka lo mi tra ne su pel dor vin as ter qui ban osh er ul".split()


def _words(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def _filler(draw: random.Random, kind: str) -> str:
    if kind == "l":
        return "".join(f"<li><a href=x>{_words(draw, draw.randint(1, 3))}</a></li>" for _ in range(draw.randint(2, 7)))
    low, high = {"t": (2, 12), "p": (12, 120), "s": (2, 12), "w": (1, 2)}[kind]
    text = _words(draw, draw.randint(low, high)).capitalize()
    return text + draw.choice(("", ".")) if kind in "tw" else text + "."


def labelled_pages(copies: int = 40, seed: int = 1) -> list[str]:
    """``copies`` fillings of every layout."""
    draw = random.Random(seed)
    return [re.sub(r"\{(\w)\}", lambda m: _filler(draw, m[1]), layout) for _ in range(copies) for layout in LAYOUTS]
