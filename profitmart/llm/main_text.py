"""The main text of web pages.

A page is cut into leaf blocks, the runs of text between block-level tags. A
linear-chain conditional random field marks each block as main text or not,
from the tags and class names above it and from the text itself, and because
main text comes in runs, from its neighbours' marks. Viterbi decoding gives
the best sequence of marks.

The model is trained on pages with known main text that
:func:`labelled_page` lays out in many ways.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pages the model is fitted on.
TRAINING_PAGES = 1000

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    # Quote marks count only after an equals sign; a value that runs into the next tag was never closed.
    r"|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^=>]++|=\s*+(?:\"[^\"<]*+\"|'[^'<]*+')?+)*+)>"
    r"|<[!?][^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that end an open element of the same name, or of the names given.
ENDS_OPEN = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


@dataclass
class Block:
    """A leaf block: its text, how much of it is in links, and the names above it."""

    text: str
    link_chars: int
    above: frozenset[str]
    tag: str


def leaf_blocks(html: str) -> Iterator[Block]:
    """The blocks of a page that have text, in page order. Unclosed and stray tags are put up with."""
    open_: list[tuple[str, frozenset[str]]] = [("", frozenset())]
    # Where the open elements of each name stand in that list, and where those that are not inline do.
    places: defaultdict[str, list[int]] = defaultdict(list)
    outer = [0]
    parts: list[str] = []
    link_chars = at = 0

    def block() -> Iterator[Block]:
        nonlocal link_chars
        text = " ".join("".join(parts).split())
        if text:
            yield Block(text, link_chars, open_[-1][1], open_[outer[-1]][0])
        parts.clear()
        link_chars = 0

    def end(k: int) -> None:
        """Close the open element at a place and all inside it."""
        for name, _ in open_[k:]:
            places[name].pop()
        del open_[k:]
        while outer[-1] >= k:
            outer.pop()

    for m in MARKUP.finditer(html):
        if m.start() > at:
            text = unescape(html[at : m.start()])
            parts.append(text)
            link_chars += len(text) if places["a"] else 0
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            yield from block()
        if m["close"]:
            if places[tag]:
                end(places[tag][-1])
        elif tag not in VOID:
            if open_[outer[-1]][0] in ENDS_OPEN.get(tag, ()):
                end(outer[-1])
            if tag == "a" and places["a"]:  # links don't nest, so the open one was never closed
                end(places["a"][-1])
            names = {f"<{tag}>"}
            for found in NAMES.finditer(m["more"]):
                names.update(part.lower() for part in NAME_PART.findall("".join(filter(None, found.groups()))))
            places[tag].append(len(open_))
            if tag not in INLINE:
                outer.append(len(open_))
            above = open_[-1][1]
            open_.append((tag, above if names <= above else above | names))
    parts.append(unescape(html[at:]))
    yield from block()


def features(block: Block) -> list[str]:
    """Features of a block: what lies above it, its own tag, and its text's length, links and end."""
    text = block.text
    size = min(len(text).bit_length(), 10)
    return [
        "",
        *block.above,
        f"own {block.tag}",
        f"size {size}",
        f"links {min(4 * block.link_chars // len(text), 4)}",
        f"end {text[-1] if text[-1] in '.!?:…' else 'other'} {size > 5}",
        f"sign {'©' in text or '»' in text}",
    ]


@dataclass
class BlockModel:
    """Weights of a linear-chain conditional random field with marks 0 (other) and 1 (main text)."""

    weights: dict[str, tuple[float, float]]
    steps: list[list[float]]

    def marks(self, blocks: list[Block]) -> list[int]:
        """The best sequence of marks, by Viterbi."""
        (a, b), (c, d) = self.steps
        none, best, back = (0.0, 0.0), (0.0, 0.0), []
        for block in blocks:
            found = [self.weights.get(name, none) for name in features(block)]
            other, main = sum(w[0] for w in found), sum(w[1] for w in found)
            back.append((int(best[1] + c > best[0] + a), int(best[1] + d > best[0] + b)))
            best = (max(best[0] + a, best[1] + c) + other, max(best[0] + b, best[1] + d) + main)
        mark, out = int(best[1] > best[0]), []
        for origin in reversed(back):
            out.append(mark)
            mark = origin[mark]
        return out[::-1]


#: Class names that pages give to parts around the main text, and to the main text.
PARTS = {
    "nav": "nav menu navbar navigation breadcrumb breadcrumbs toc pagination tabs",
    "header": "header masthead banner topbar branding logo",
    "footer": "footer copyright legal bottom colophon",
    "aside": "sidebar aside widget related recommended popular trending rail",
    "ad": "ad ads advert advertisement sponsored promo promotion sponsor",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay paywall newsletter",
    "form": "form search login signup subscribe contact feedback",
    "comments": "comments comment reply replies discussion disqus respond reader",
    "share": "share social sharing tags meta byline buttons",
}
MAIN = "content article post entry story body text main page wrapper container column"


def labelled_page(draw: random.Random) -> tuple[str, list[str]]:
    """An invented page and its main blocks."""

    def words(least: int, most: int) -> str:
        letters = "abcdefghijklmnopqrstuvwxyzéüñß"
        text = " ".join("".join(draw.choices(letters, k=draw.randint(1, 10))) for _ in range(draw.randint(least, most)))
        text = text.capitalize()
        return text.replace(" ", draw.choice([" | ", "*** ", "&&& ", " - "])) if draw.random() < 0.1 else text

    def sentence(least: int = 1, most: int = 60) -> str:
        return words(least, most) + draw.choice([".", ".", ".", ".", "!", "?", "", " &", "***"])

    def names(pool: str) -> str:
        kind = draw.choice(["class", "class", "id"])
        return f' {kind}="{draw.choice(pool.split())}{draw.choice(["", "", "-box", "_inner", " clearfix"])}"'

    def link(text: str) -> str:
        return f'<a href="/{draw.randint(1, 999)}">{text}</a>'

    def around(kind: str) -> str:
        tag = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}.get(kind, "div")
        plain = draw.random() < 0.5
        start = f"<{tag}>" if plain and tag != "div" else f"<{draw.choice([tag, 'div', 'section'])}{names(PARTS[kind])}>"
        end = f"</{start[1:].split()[0].rstrip('>')}>"
        inside = draw.choice([
            lambda: "<ul>" + "".join(f"<li>{link(escape(words(1, 3)))}</li>" for _ in range(draw.randint(2, 8))) + "</ul>",
            lambda: escape(sentence()),
            lambda: f"<p>{escape(sentence())}</p>" * draw.randint(1, 3),
            lambda: f"<h3>{escape(words(1, 4))}</h3><p>{escape(sentence())} {link(escape(words(1, 4)))}</p>",
            lambda: f"&copy; {draw.randint(1990, 2030)} {escape(words(1, 6))}",
        ])
        if kind == "form":
            return f"{start}<label>{escape(words(1, 3))}</label><input name=q><button>{escape(words(1, 2))}</button>{end}"
        return start + inside() + end

    main: list[str] = []

    def own(text: str) -> str:
        main.append(" ".join(text.split()))
        return escape(text)

    def piece() -> str:
        return draw.choice([
            *[lambda: f"<p>{own(sentence())}</p>"] * 8,
            lambda: f"<p>{own(sentence())}",
            lambda: f"<p><b>{own(sentence())}<br>",
            lambda: f"<h2>{own(words(1, 8))}</h2>",
            lambda: "<ul>" + "".join(f"<li>{own(sentence(1, 12))}</li>" for _ in range(draw.randint(1, 5))) + "</ul>",
            lambda: f"<blockquote>{own(sentence())}</blockquote>",
            lambda: f"<table><tr><td>{own(words(1, 3))}</td><td>{own(words(1, 3))}</td></tr></table>",
            lambda: f"<pre>{own(words(2, 20))}</pre>",
            lambda: f"<div>{own(sentence())}</div>",
        ])()

    kinds = [kind for kind in PARTS for _ in range(draw.randint(0, 2))]
    draw.shuffle(kinds)
    cut, late = sorted(draw.randint(0, len(kinds)) for _ in range(2))
    before, inside, after = kinds[:cut], kinds[cut:late], kinds[late:]
    article = [f"<h1>{own(words(1, 12))}</h1>"] if draw.random() < 0.8 else []
    article += [piece() for _ in range(draw.randint(1, 14))]
    for kind in inside[:3]:
        # A part between paragraphs: close what its neighbour left open.
        article.insert(draw.randint(1, len(article)), around(kind))
    tag = draw.choice(["article", "article", "main", "div", "section"])
    start = f"<{tag}{names(MAIN) if tag in ('div', 'section') or draw.random() < 0.4 else ''}>"
    outer = (f"<div{names(MAIN)}>", "</div>") if draw.random() < 0.4 else ("", "")
    html = (
        f"<!DOCTYPE html><html><head><title>{escape(words(1, 12))}</title><style>p{{}}</style></head><body>{outer[0]}"
        + "".join(map(around, before)) + start + "".join(article) + f"</{tag}>" + "".join(map(around, after))
        + f"{outer[1]}</body></html>"
    )
    return html, main


@lru_cache(maxsize=2)
def train(pages: int = TRAINING_PAGES, rounds: int = 4, seed: int = 11) -> BlockModel:
    """Fit the model by the likelihood of the right marks, with adaptive gradient steps."""
    draw = random.Random(seed)
    index: dict[str, int] = {}
    examples = []
    for _ in range(pages):
        html, main = labelled_page(draw)
        blocks, wanted = list(leaf_blocks(html)), set(main)
        names = [[index.setdefault(name, len(index)) for name in features(block)] for block in blocks]
        examples.append((names, np.array([block.text in wanted for block in blocks], int)))
    weights, steps = np.zeros((len(index), 2)), np.zeros((2, 2))
    squares, step_squares = np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)
    for _ in range(rounds):
        for names, gold in examples:
            scores = np.array([weights[own].sum(axis=0) for own in names])
            n = len(scores)
            forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
            forward[0] = scores[0] + np.logaddexp(*steps)
            for k in range(1, n):
                forward[k] = scores[k] + np.logaddexp(*(forward[k - 1][:, None] + steps))
            for k in range(n - 2, -1, -1):
                backward[k] = np.logaddexp(*(steps + scores[k + 1] + backward[k + 1]).T)
            total = np.logaddexp(*forward[-1])
            change = np.eye(2)[gold] - np.exp(forward + backward - total)
            step_change = np.zeros((2, 2))
            for k in range(1, n):
                step_change[gold[k - 1], gold[k]] += 1
                step_change -= np.exp(forward[k - 1][:, None] + steps + scores[k] + backward[k] - total)
            gradient = np.zeros_like(weights)
            for own, row in zip(names, change):
                gradient[own] += row
            squares += gradient**2
            weights += 0.2 * gradient / np.sqrt(squares) - 1e-4 * weights
            step_squares += step_change**2
            steps += 0.2 * step_change / np.sqrt(step_squares)
    return BlockModel({name: tuple(map(float, weights[i])) for name, i in index.items()}, steps.tolist())


def extract(html: str, model: BlockModel) -> str:
    """The main blocks of a page, white space in them made single, with an empty line between two."""
    blocks = list(leaf_blocks(html))
    return "\n\n".join(block.text for block, mark in zip(blocks, model.marks(blocks)) if mark)


def main_text(html: Column) -> Column:
    """Main text of a column of pages: the empty string where there is none, as for null."""
    model = train()

    @F.arrow_udf("string")
    def of_batch(pages: pa.Array) -> pa.Array:
        return pa.array([extract(page.as_py() or "", model) for page in pages], pa.string())

    return of_batch(html)
