"""Main text of web pages: a recurrent network labels every block of a page.

A page is cut into its leaf blocks of text, each with the tags it stands in.
A two-way LSTM in NumPy reads the whole sequence, as hashed tags, classes and
words, and says of every block whether it belongs to the article.  It learns
from the corpus itself: on a sample of pages, the tags that do name a block's
role are its label, and are hidden from the network half of the time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that the network is trained on.
SAMPLE_PAGES = 600
PATH, WORDS, HIDDEN = 96, 32, 16
STEPS, BATCH, RATE = 240, 24, 0.02
#: Blocks read together in a training step (one page may have more), and when scoring.
TRAINED_BLOCKS = 8_000
SCORED_BLOCKS = 20_000

BLOCKS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav noscript ol option p pre section select
    summary table tbody td template textarea tfoot th thead title tr ul""".split()
)
#: Elements whose content is never text of the page.
SILENT = frozenset(
    "script style noscript template textarea select option title iframe svg object button annotation annotation-xml".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags, and words in class and id names, that say what a block is for.
ARTICLE_TAGS = frozenset("article main".split())
OTHER_TAGS = frozenset("nav footer header aside form menu dialog".split())
OTHER_NAMES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disclaimer footer
    header masthead menu modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social
    sponsor sponsored subscribe toolbar widget""".split()
)
#: A quote in a tag counts only after an equals sign.
_TAG = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    path: tuple[str, ...]


def blocks(html: str) -> list[Block]:
    """The leaf blocks of text of a page, in order, with the tags and names above them.

    Character references are decoded and white space is one space.  Unclosed
    elements end where HTML lets them end, or with the page.  A head holds only
    silent elements: whatever else follows its tag belongs to the body.
    """
    out: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    inside: list[str] = []  # elements open within an option
    silent, at = "", 0

    def close() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            out.append(Block(text, tuple(dict.fromkeys(n for _, names in open_ for n in names))))

    for match in _TAG.finditer(html):
        if match.start() < at:
            continue
        if not silent:
            held.append(html[at : match.start()])
        at = match.end()
        end, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if silent:
            if end and tag == silent:
                silent = ""
                continue
            if silent != "option":
                continue
            # An option also ends at the next one, or with the element around it.
            if not end and tag not in ("option", "optgroup", "hr"):
                if tag not in VOID:
                    inside.append(tag)
                continue
            if end and tag in inside:
                while inside.pop() != tag:
                    pass
                continue
            silent = ""
        if tag in SILENT and not end:
            if tag in ("script", "style", "textarea", "title"):
                # Their content isn't markup: go on at the closing tag.
                stop = re.compile(f"</{tag}\\s*>", re.I).search(html, at)
                at = stop.end() if stop else len(html)
            elif not attributes.endswith("/"):
                silent = tag
                inside.clear()
            continue
        if tag == "br":
            held.append(" ")
        if tag not in BLOCKS:
            continue
        close()
        if end:
            if any(t == tag for t, _ in open_):
                while open_.pop()[0] != tag:
                    pass
            continue
        if tag in VOID or tag == "head":
            continue
        ends_itself = {"p"} if tag not in ("li", "dt", "dd", "tr", "td", "th") else {"p", tag}
        while open_ and open_[-1][0] in ends_itself:
            open_.pop()
        names = [_PART.findall(" ".join(m).lower()) for m in _NAMES.findall(attributes)] if attributes else []
        open_.append((tag, (tag, *("." + n for part in names for n in part))))
    if not silent:
        held.append(html[at:])
    close()
    return out


def _role(path: tuple[str, ...]) -> int | None:
    """What the tags say: 1 for the article, 0 for anything else, None if they are silent."""
    if any(n in OTHER_TAGS or n[0] == "." and n[1:] in OTHER_NAMES for n in path):
        return 0
    return 1 if any(n in ARTICLE_TAGS for n in path) else None


def _features(page: list[Block], hide: bool = False) -> np.ndarray:
    """Hashed path and word vectors of each block, and its length."""
    x = np.zeros((len(page), PATH + WORDS + 3), np.float32)
    for row, block in zip(x, page):
        for name in block.path:
            if not (hide and (name in ARTICLE_TAGS or name in OTHER_TAGS or name[0] == ".")):
                row[_place(name, PATH)] = 1
        words = block.text.split(" ")
        places = [_place(word, WORDS) for word in words]
        row[PATH : PATH + WORDS] = np.bincount(places, minlength=WORDS) / len(words)
        row[-3:] = min(len(block.text) / 400, 5), min(len(words) / 12, 1), block.text[-1] in ".!?"
    return x


_PLACES: dict[tuple[str, int], int] = {}


def _place(name: str, size: int) -> int:
    if len(_PLACES) > 200_000:
        _PLACES.clear()
    key = (name, size)
    if key not in _PLACES:
        _PLACES[key] = crc32(name.encode("utf-8", "replace")) % size
    return _PLACES[key]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights of both directions' LSTMs and of the output; sequences are (time, page, feature)."""

    weights: list[np.ndarray]

    @classmethod
    def new(cls) -> Labeller:
        random, size = np.random.default_rng(0), PATH + WORDS + 3
        cells = [random.normal(0, 0.15, (size + HIDDEN + 1, 4 * HIDDEN)) for _ in range(2)]
        return cls([*cells, random.normal(0, 0.15, 2 * HIDDEN + 1)])

    @staticmethod
    def _run(x: np.ndarray, mask: np.ndarray, weight: np.ndarray):
        """One direction: (outputs, what the way back needs).  Padding leaves the state as it is."""
        steps, n, _ = x.shape
        from_input = x @ weight[: x.shape[2]] + weight[-1]
        h, c, out, kept = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN)), np.zeros((steps, n, HIDDEN)), []
        for t in range(steps):
            gates = from_input[t] + h @ weight[x.shape[2] : -1]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g, m = np.tanh(gates[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            squashed = np.tanh(new)
            kept.append((h, c, i, f, o, g, squashed))
            h, c = np.where(m, o * squashed, h), np.where(m, new, c)
            out[t] = h
        return out, kept

    @staticmethod
    def _back(x: np.ndarray, mask: np.ndarray, weight: np.ndarray, kept: list, d_out: np.ndarray) -> np.ndarray:
        gradient, d_h, d_c = np.zeros_like(weight), np.zeros(d_out.shape[1:]), np.zeros(d_out.shape[1:])
        size = x.shape[2]
        for t in range(len(x) - 1, -1, -1):
            h, c, i, f, o, g, squashed = kept[t]
            m = mask[t][:, None]
            d_h = d_h + d_out[t]
            now, through = d_h * m, d_h * ~m
            d_new = (d_c + now * o * (1 - squashed**2)) * m
            gates = np.hstack([d_new * g * i * (1 - i), d_new * c * f * (1 - f), now * squashed * o * (1 - o), d_new * i * (1 - g**2)])
            gradient[:size] += x[t].T @ gates
            gradient[size:-1] += h.T @ gates
            gradient[-1] += gates.sum(0)
            d_h, d_c = gates @ weight[size:-1].T + through, d_new * f + d_c * ~m
        return gradient

    def _both(self, x: np.ndarray, mask: np.ndarray):
        forward, kept = self._run(x, mask, self.weights[0])
        backward, kept_back = self._run(x[::-1], mask[::-1], self.weights[1])
        h = np.concatenate([forward, backward[::-1], np.ones((*x.shape[:2], 1))], axis=2)
        return h, kept, kept_back, _sigmoid(h @ self.weights[2])

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        steps = max(map(len, pages))
        x, mask = np.zeros((steps, len(pages), PATH + WORDS + 3), np.float32), np.zeros((steps, len(pages)), bool)
        for i, page in enumerate(pages):
            x[: len(page), i], mask[: len(page), i] = page, True
        return x, mask

    def fit(self, pages: list[list[Block]]) -> Labeller:
        """Adam on log loss over the blocks whose tags say what they are."""
        random = np.random.default_rng(0)
        pages = sorted((p for p in pages if any(_role(b.path) is not None for b in p)), key=len)
        first, second = ([np.zeros_like(v) for v in self.weights] for _ in range(2))
        for step in range(1, STEPS + 1 if pages else 1):
            # Pages of about one length, so that a long one is read whole without padding others.
            middle = int(random.integers(len(pages)))
            n = max(1, min(BATCH, TRAINED_BLOCKS // len(pages[middle])))
            near = range(max(0, middle - n), min(len(pages), middle + n))
            chosen = [_with_clutter(pages[i], random) for i in random.choice(near, n)]
            x, mask = self._padded([_features(p, random.random() < 0.5) for p in chosen])
            roles = np.full(mask.shape, -1)
            for i, page in enumerate(chosen):
                roles[: len(page), i] = [-1 if (r := _role(b.path)) is None else r for b in page]
            h, kept, kept_back, p = self._both(x, mask)
            error = np.where(roles >= 0, p - roles, 0) / max((roles >= 0).sum(), 1)
            d_h = error[:, :, None] * self.weights[2]
            gradients = [
                self._back(x, mask, self.weights[0], kept, d_h[:, :, :HIDDEN]),
                self._back(x[::-1], mask[::-1], self.weights[1], kept_back, d_h[::-1, :, HIDDEN:-1]),
                np.einsum("tn,tnk->k", error, h),
            ]
            for i, gradient in enumerate(gradients):
                first[i] += 0.1 * (gradient - first[i])
                second[i] += 0.01 * (gradient**2 - second[i])
                self.weights[i] -= RATE * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
        return self

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, whether its blocks belong to the article."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            n = max(1, min(len(order), SCORED_BLOCKS // len(pages[order[-1]])))
            chosen, order = order[-n:], order[:-n]
            x, mask = self._padded([_features(pages[i]) for i in chosen])
            p = self._both(x, mask)[3]
            for j, i in enumerate(chosen):
                out[i] = p[: len(pages[i]), j] > 0.5
        return out


def _with_clutter(page: list[Block], random: np.random.Generator) -> list[Block]:
    """A training page with some blocks repeated in containers that aren't the article,
    so that kinds of clutter are known that the sampled pages happen to lack."""
    page = list(page)
    for _ in range(int(random.integers(0, 4))):
        names = [*sorted(OTHER_TAGS), *("." + n for n in sorted(OTHER_NAMES))]
        name, at = names[random.integers(len(names))], int(random.integers(len(page) + 1))
        above = page[at - 1].path if at and random.random() < 0.5 else ("html", "body")
        inner = ("div", name, "p") if name[0] == "." else (name, "p")
        texts = [page[i].text for i in random.integers(0, len(page), int(random.integers(1, 4)))]
        page[at:at] = [Block(t, tuple(dict.fromkeys((*above, *inner)))) for t in texts]
    return page


def train(pages: DataFrame, html: str = "html", sample: int = SAMPLE_PAGES) -> Labeller:
    """Train on at most `sample` whole pages, the same ones each time.  Without any, labels mean nothing."""
    rows = pages.select(F.xxhash64(html).alias("h"), F.col(html).cast("string").alias("html"))
    rows = rows.where("html IS NOT NULL").orderBy("h").limit(sample).toLocalIterator()
    return Labeller.new().fit([blocks(r["html"]) for r in rows])


def main_text(labeller: Labeller, html: str = "html") -> Column:
    """The article's blocks, one to a line; empty for NULL and for pages without one."""

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        out: list[str] = []
        for at in range(0, len(column), 500):
            pages = [blocks(h or "") for h in column.slice(at, 500).to_pylist()]
            out += ["\n".join(b.text for b, keep in zip(p, kept) if keep) for p, kept in zip(pages, labeller.label(pages))]
        return pa.array(out, pa.string())

    return text(F.col(html).cast("string"))
