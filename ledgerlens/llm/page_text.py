"""Main text of web pages, found by how much text each tag path carries.

The tag path of a text is the chain of elements around it.  Paragraphs of an
article share a path with long, punctuated texts; menus and captions have
paths of many short ones.  Text length and punctuation are summed per path of
a page, smoothed along the page, multiplied, and compared with a threshold.
The innermost element that holds most of the text above it is the article, and all of its blocks are
returned, short ones too, except elements that name themselves as something
else (menus, adverts, forms, comments).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text_arrays import map_batches

# Weights of a text's neighbours in page order, itself in the middle.
SMOOTHING = np.array([0.05, 0.25, 0.4, 0.25, 0.05])
# Part of the page's average text that a path must reach.
LEAST_RATIO = 0.5
# Part of the selected text that the article's element must hold.
ARTICLE_SHARE = 0.75

_TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)""",
    re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？]")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
# Elements whose content is not parsed as tags.
_RAW = set("script style textarea title noscript iframe noembed noframes xmp".split())
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
_GROUPS = set("article body center div html main section table tbody td tr".split())
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# What a start tag ends when it is still open, and the element inside which that holds.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
}
_OUTSIDE = set("nav footer aside form head svg math button select object canvas audio video template dialog".split())
_ROLES = set("navigation contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split())
# Words in a class or id that say an element is not part of the article.
_NAMES = set(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs masthead footer sidebar aside widget comment comments disqus respond reply replies cookie "
    "cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login social share "
    "sharing related recommended pagination pager toolbar copyright".split())
_DENIALS = {"has", "no", "with", "without"}


class _Page:
    """Elements of one page (parent, tag, label, whether outside the article) and its texts."""

    def __init__(self, html: str):
        self.parents, self.tags, self.labels, self.outside = [0], ["html"], ["html"], [False]
        self.texts: list[tuple[int, int, str]] = []  # element, block, text
        self._block = 0
        self._read(html)

    def _read(self, html: str) -> None:
        at, stack, still_open = 0, [0], Counter()

        def leave(depth: int) -> None:
            still_open.subtract(self.tags[e] for e in stack[depth:])
            del stack[depth:]

        while at < len(html):
            found = _TOKEN.search(html, at)
            if text := html[at: found.start() if found else len(html)]:
                self.texts.append((stack[-1], self._block, unescape(text)))
            if not found:
                break
            at = found.end()
            closing, tag = found.group(1), (found.group(2) or "").lower()
            if not tag:
                continue
            self._block += tag in _BLOCKS
            if closing:
                if still_open[tag] > 0:
                    leave(max(i for i, e in enumerate(stack) if i and self.tags[e] == tag))
            elif tag in _VOID:
                if tag == "br":
                    self.texts.append((stack[-1], self._block, " "))
            elif tag in _RAW:
                end = re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE).search(html, at)
                at = end.start() if end else len(html)
            else:
                ended, inside = _ENDS.get(tag, ({"p"}, {"td", "th", "button", "object"}) if tag in _BLOCKS else ((), ()))
                if any(still_open[t] > 0 for t in ended):
                    last = next(i for i in range(len(stack) - 1, 0, -1) if self.tags[stack[i]] in (*ended, *inside))
                    if self.tags[stack[last]] in ended:
                        leave(last)
                stack.append(self._add(stack[-1], tag, found.group(3)))
                still_open[tag] += 1

    def _add(self, parent: int, tag: str, attributes: str) -> int:
        given = {n.lower(): unescape(v.strip("\"'")) for n, v in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
        names = f"{given.get('class', '')} {given.get('id', '')}".lower().split()
        words = [set(re.split(r"[-_]+", name)) for name in names]
        self.parents.append(parent)
        self.tags.append(tag)
        self.labels.append(".".join([tag, *names]))
        self.outside.append(tag not in ("html", "body", "main") and (
            tag in _OUTSIDE or "hidden" in given or given.get("role", "").lower() in _ROLES
            or "display:none" in given.get("style", "").replace(" ", "").lower()
            or any(w & _NAMES and not w & _DENIALS for w in words)))
        return len(self.tags) - 1

    def _ancestors(self, element: int) -> Iterator[int]:
        while element:
            yield element
            element = self.parents[element]
        yield 0

    def inside(self) -> list[tuple[int, int, str]]:
        """The texts that no element around them sets apart from the article."""
        outside = self._inherited(self.outside)
        marked = [tag in ("article", "main") and not self.outside[e] for e, tag in enumerate(self.tags)]
        if any(marked) and all(outside[e] for e, m in enumerate(marked) if m):
            # What holds the only article is no form or menu, whatever it is called.
            for e in range(len(self.tags) - 1, 0, -1):
                marked[self.parents[e]] |= marked[e]
            outside = self._inherited([o and not m for o, m in zip(self.outside, marked)])
        # The header of an article has its title; other headers belong to the site.
        header, article, heading = (
            self._inherited([tag in tags for tag in self.tags]) for tags in (("header",), ("article", "main"), _HEADINGS))
        return [t for t in self.texts if not outside[t[0]] and (not header[t[0]] or article[t[0]] and heading[t[0]])]

    def _inherited(self, marks: list[bool]) -> list[bool]:
        """Whether an element or one around it is marked."""
        found = list(marks)
        for e in range(1, len(found)):  # parents come before their children
            found[e] |= found[self.parents[e]]
        return found

    def selected(self, texts: list[tuple[int, int, str]]) -> np.ndarray:
        """Length of every text whose path carries much punctuated text, else 0."""
        known: dict[tuple[int, str], int] = {}  # a path is the path above it and a label
        paths = [0] * len(self.tags)
        for e in range(1, len(self.tags)):
            paths[e] = known.setdefault((paths[self.parents[e]], self.labels[e]), len(known) + 1)
        path = np.array([paths[e] for e, _, _ in texts])
        length = np.array([len(text.strip()) for _, _, text in texts], dtype=float)
        marks = np.array([len(_PUNCTUATION.findall(text)) for _, _, text in texts], dtype=float)
        count = np.maximum(np.bincount(path), 1)
        ratios = [np.convolve((np.bincount(path, x) / count)[path], SMOOTHING)[2:-2] for x in (length, marks)]
        fused = ratios[0] * (1 + ratios[1])
        return np.where(fused >= LEAST_RATIO * fused.mean(), length, 0)

    def article(self, texts: list[tuple[int, int, str]], weights: np.ndarray) -> set[int]:
        """The elements whose texts make up the article."""
        held = np.zeros(len(self.tags))
        np.add.at(held, [e for e, _, _ in texts], weights)
        titled = np.zeros(len(self.tags), dtype=bool)
        for e in range(len(self.tags) - 1, 0, -1):
            held[self.parents[e]] += held[e]
            titled[self.parents[e]] |= titled[e] | (self.tags[e] == "h1")
        groups = [e for e, tag in enumerate(self.tags) if tag in _GROUPS and held[e] >= ARTICLE_SHARE * held[0]]
        around = list(self._ancestors(max(groups, default=0)))
        articles = [e for e in around if self.tags[e] == "article"]
        marked = articles[-1:] or [e for e in around if self.tags[e] == "main"]
        if marked:
            chosen = marked[0]
        else:
            # Paragraphs and the title often stand beside the element with most of the text.
            group = list(range(len(self.tags)))
            for e in range(1, len(group)):
                group[e] = e if self.tags[e] in _GROUPS else group[self.parents[e]]
            beside = {group[e] for (e, _, _), weight in zip(texts, weights) if weight}
            chosen = min([around[0], *(e for e in around if e in beside), next((e for e in around if titled[e]), around[0])])
        kept = {chosen}
        for e in range(chosen + 1, len(self.tags)):
            group = self.tags[e] in _GROUPS or self.tags[e] in ("ul", "ol", "dl")
            if self.parents[e] in kept and (marked or held[e] or titled[e] or not group):
                kept.add(e)
        return kept


def page_text(html: str) -> str:
    """The article of one page: its blocks in order, an empty line between them."""
    page = _Page(html)
    texts = [t for t in page.inside() if t[2]]
    if not any(text.strip() for _, _, text in texts):
        return ""
    kept = page.article(texts, page.selected(texts))
    blocks: dict[int, list[str]] = {}
    for element, block, text in texts:
        if element in kept:
            blocks.setdefault(block, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n\n".join(block for block in joined if block)


def main_texts(pages: DataFrame) -> DataFrame:
    """Rows (page_id, url, text), one per page.

    Character references are decoded and white space inside a block becomes
    one space.  Pages that are null, empty or without an article have an
    empty text.  Pages are looked at one by one, so repeated ones stay.
    """

    def convert(batch: pa.RecordBatch) -> Iterator[dict]:
        found = [page_text(html or "") for html in batch.column("text").to_pylist()]
        yield {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(found, pa.string())}

    key_type = pages.schema["page_id"].dataType.simpleString()
    return map_batches(pages.select("page_id", "url", F.col("html").alias("text")), convert,
                       f"page_id {key_type}, url string, text string")
