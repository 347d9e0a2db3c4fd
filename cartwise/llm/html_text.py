"""Main-text extraction from web pages with a recurrent block labeller.

A page is parsed into leaf blocks of text.  Each block has a vector of its hashed tag
path (tags, classes and ids from the body down), hashed words, length and share of
link text; a bidirectional LSTM reads the page's blocks in order and decides for each
whether it belongs to the article.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.common import text_blocks, word_hashes
from cartwise.llm.lstm import SequenceLabeller, pad

PATH_FEATURES, WORD_FEATURES = 256, 32
FEATURES = PATH_FEATURES + WORD_FEATURES + 3

UNSEEN = set("head title script style noscript template svg annotation iframe object select option textarea button".split())
# Formulas are part of a sentence.
FORMULA = set("math mi mo mn ms mtext mspace mrow mfrac msqrt mroot msub msup msubsup munder mover munderover mmultiscripts "
              "mtable mtr mtd mstyle mpadded mphantom menclose semantics annotation".split())
INLINE = set("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark meta link nobr q s samp "
             "small span strike strong sub sup svg time tt u var wbr input".split()) | FORMULA
# HTML elements that end an open drawing or formula.
ENDS_DRAWING = set("b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li listing menu "
                   "meta nobr ol p pre ruby s small span strong strike sub sup table tt u ul var".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that can stand in a head; anything else ends a head whose closing tag is left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
# An opening tag of the first kind ends an open element of the second kind.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
        "tr": {"tr", "td", "th"}, "option": {"option"}}


class BlockParser(HTMLParser):
    """Collects (path, text, characters in links) of each run of text between block-level tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []
        self.text: list[str] = []
        self.linked = self.links = self.unseen = 0

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(name for tag, names in self.open if tag not in INLINE for name in names)
            self.blocks.append((path, text, self.linked))
        self.text, self.linked = [], 0

    def pop(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.links -= tag == "a"
            self.unseen -= tag in UNSEEN
        del self.open[at:]

    def end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self.pop(len(self.open) - 1)

    def end_drawing(self) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == "foreignobject":
                break
            if self.open[at][0] in ("svg", "math"):
                self.pop(at)
                break

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag in ENDS_DRAWING:
            self.end_drawing()
        if tag not in INLINE and not self.unseen:
            self.flush()
            if tag in ENDS and self.open:
                # The nearest block-level element decides; lists and tables in between keep theirs open.
                for at in range(len(self.open) - 1, -1, -1):
                    if self.open[at][0] not in INLINE:
                        if self.open[at][0] in ENDS[tag]:
                            self.pop(at)
                        break
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            marks = [m for k, v in attrs if k in ("class", "id", "role") and v for m in re.split(r"[\s_-]+", v.lower()) if m]
            self.open.append((tag, (tag, *("." + m for m in marks))))
            self.links += tag == "a"
            self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and not self.unseen:
            self.flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.pop(at)
                break
            if tag in INLINE and tag != "svg" and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def parse_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    parser = BlockParser()
    parser.feed(html)
    if parser.rawdata.startswith("<!--"):
        parser.rawdata = ""  # a comment without an end reaches to the end of the page
    parser.close()
    parser.flush()
    return parser.blocks


@lru_cache(4096)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_FEATURES, np.float32)
    for name in path:
        if name not in ("html", "body"):
            vector[zlib.crc32(name.encode("utf-8", "replace")) % PATH_FEATURES] = 1
    return vector


def block_vectors(blocks: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    texts = [text.encode("utf-8", "replace") for _, text, _ in blocks]
    words, firsts = word_hashes(np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([*map(len, texts)])))
    counts = np.diff(firsts)
    own = np.repeat(np.arange(len(blocks)), counts) * WORD_FEATURES + (words % np.uint64(WORD_FEATURES)).astype(np.int64)
    bag = np.bincount(own, minlength=len(blocks) * WORD_FEATURES).reshape(len(blocks), WORD_FEATURES)
    shape = np.array([(np.log1p(n) / 5, linked / len(text), text[-1] in ".!?…:") for (_, text, linked), n in zip(blocks, counts)])
    return np.hstack([np.stack([_path_vector(path) for path, _, _ in blocks]),
                      bag / np.maximum(counts, 1)[:, None], shape]).astype(np.float32)


# Page layouts to learn from: tag path, and whether the text is a link.
ARTICLE = ("article", "main", "main article", "div .content", "div .post", "div .main div .entry .content", "section .article",
           "div .story .body", "div .page div .text", "")
ARTICLE_BLOCKS = ("p", "p", "p", "p", "p", "h2", "ul li", "ol li", "blockquote p", "pre", "table tr td", "figure figcaption", "div")
BEFORE = (("nav ul li", 1), ("header div .logo", 1), ("header p", 0), ("div .menu ul li", 1), ("div .ad", 0), ("div .ads", 1),
          ("div .cookie .notice p", 0), ("div .banner", 0), ("div .breadcrumb", 1), ("aside .sidebar ul li", 1),
          ("form .search", 0), ("div .navbar ul li", 1), ("div .alert", 0), ("div .topbar", 0))
WITHIN = (("div .ad", 0), ("aside p", 0), ("div .share ul li", 1), ("div .related ul li", 1), ("form .newsletter p", 0),
          ("div .advert", 0), ("div .promo", 0))
AFTER = (("footer", 0), ("footer p", 0), ("div .footer p", 0), ("section .comments div .comment p", 0), ("div .comments ol li p", 0),
         ("aside p", 0), ("aside div .widget", 0), ("div .sidebar p", 0), ("div .related ul li", 1), ("form p", 0), ("div .copyright", 0),
         ("div .newsletter form p", 0), ("div .comment p", 0), ("footer ul li", 1), ("div .subscribe", 0), ("div .ad", 0))


def _practice_page(rng: np.random.Generator, words: np.ndarray) -> tuple[list, np.ndarray]:
    """A page with known labels: an article amid parts that do not belong to it."""
    blocks, labels = [], []

    def add(path: str, linked: int, most: int, label: int) -> None:
        text = " ".join(rng.choice(words, rng.integers(1, most + 1))) + ("." if not linked and rng.random() < 0.8 else "")
        blocks.append((tuple(path.split()), text, len(text) * linked))
        labels.append(label)

    def surround(parts: tuple, most: int, root: str = "") -> None:
        for k in rng.choice(len(parts), rng.integers(0, most + 1), replace=False):
            path, linked = parts[k]
            for _ in range(rng.integers(2, 9) if linked else rng.integers(1, 4)):
                add(f"{root} {path}", linked, 4 if linked else 40, 0)

    wrap = "div .wrapper " if rng.random() < 0.3 else ""
    surround(BEFORE, 4, wrap)
    root = wrap + str(rng.choice(ARTICLE))
    if rng.random() < 0.85:
        add(root + " h1", 0, 14, 1)
    for _ in range(rng.integers(1, 14)):
        if rng.random() < 0.06:
            surround(WITHIN, 1, root)
        add(f"{root} {rng.choice(ARTICLE_BLOCKS)}", 0, int(rng.choice([3, 30, 120])), 1)
    surround(AFTER[3:] if rng.random() < 0.2 else AFTER, 4, root if rng.random() < 0.15 else wrap)
    return blocks, np.array(labels, np.float32)


def fit_labeller(pages: DataFrame, html_col: str = "html", sample_pages: int = 200, practice_pages: int = 600,
                 seed: int = 0) -> SequenceLabeller:
    """Train on ``practice_pages`` page layouts filled with words of at most ``sample_pages`` pages,
    the ones with the smallest hashes.

    A hash that about twice as many pages stay below is worked out first, so tasks send few pages to the driver.
    """
    share = min(1.0, 2 * sample_pages / max(pages.count(), 1))
    order = F.xxhash64(html_col)
    sample = (pages.select(html_col).where((order <= int((share * 2 - 1) * (2 ** 63 - 1024))) & (F.length(html_col) < 100_000))
              .orderBy(order).limit(sample_pages))
    words = sorted({w for (html,) in sample.collect() for _, text, _ in parse_blocks(html) for w in text.split()}) or ["word"]
    words, rng = np.array(words, object), np.random.default_rng(seed)
    practice = [_practice_page(rng, words) for _ in range(practice_pages)]
    return SequenceLabeller(FEATURES, seed=seed).fit([block_vectors(b) for b, _ in practice], [y for _, y in practice])


def extract_text(pages: DataFrame, labeller: SequenceLabeller, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``text``: the article's blocks in page order, joined by an empty line.

    Character references are decoded and white space in a block is one space.  A null or
    empty page, or one without an article, has an empty text.
    """
    model = pages.sparkSession.sparkContext.broadcast(labeller)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _ in text_blocks(batches, html_col):
            found = [parse_blocks(html or "") for html in block.column(html_col).to_pylist()]
            texts = [""] * len(found)
            filled = sorted((i for i, b in enumerate(found) if b), key=lambda i: len(found[i]))
            while filled:
                # Pages of similar length are read together; long ones alone.
                some = filled[:max(1, min(64, 20_000 // len(found[filled[min(63, len(filled) - 1)]])))]
                filled = filled[len(some):]
                vectors = block_vectors([b for i in some for b in found[i]])
                x, lengths = pad(np.split(vectors, np.cumsum([len(found[i]) for i in some])[:-1]))
                for i, scores in zip(some, model.value.scores(x, lengths)):
                    texts[i] = "\n\n".join(text for (_, text, _), s in zip(found[i], scores) if s >= 0.5)
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), pa.array(texts, pa.string())],
                                             names=[id_col, url_col, "text"])

    rows = pages.select(id_col, url_col, html_col)
    return rows.mapInArrow(extract, f"`{id_col}` {dict(rows.dtypes)[id_col]}, `{url_col}` string, text string")
