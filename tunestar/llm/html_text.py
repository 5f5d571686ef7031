"""Main text of web pages, chosen by boosted trees over the elements of the page.

Every element is described by its subtree (text, links, density), its names
(element, class, id and role tokens), its depth and its siblings. The trees give the
log odds that it holds main text. Decoding then keeps the set of elements with the
greatest total log odds in which every kept element's parent is kept too, so an
element inside a rejected one is never kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.boosted_trees import Trees, fit_trees
from tunestar.llm.training_pages import training_pages

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style head title template noscript svg iframe object".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
# An element of the key ends an open element of the value, up to the nearest of the barriers.
ENDS = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
BARRIERS = frozenset("ul ol dl table body div article section main".split())
# First words of names that describe a page's state and not the element's own content.
STATES = frozenset("has have hide hides is no not show shows with without".split())
PAGES_AT_ONCE = 256


class _Tree(HTMLParser):
    """Elements in page order, and the text in them by block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.names, self.main = ["html"], [-1], [0], [["<html"]], [False]
        self.text: list[tuple[int, int, str]] = []
        self.open, self.block, self.hidden = [0], 0, 0

    def _end(self, tags: set[str], stop: frozenset[str]) -> None:
        """Close the innermost open element of these, unless a stop lies before it."""
        for place in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[place]]
            if tag in tags:
                self.hidden -= sum(self.tags[i] in HIDDEN for i in self.open[place:])
                del self.open[place:]
                self.block += 1
                return
            if tag in stop:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID or tag == "html":
            return
        if tag not in INLINE:
            self.block += 1
            self._end({"p"}, BARRIERS)
            if tag in ENDS:
                self._end(set(ENDS[tag].split()), BARRIERS)
        named = [f"<{tag}"]
        for key, value in attrs:
            if key in ("class", "id", "role") and value:
                for name in value.split():
                    words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
                    # "has-sidebar" tells of an element elsewhere, "sidebar" of this one.
                    named += ["-".join(words)] if words and words[0] in STATES else words
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.depths.append(self.depths[self.open[-1]] + 1)
        self.names.append(named)
        self.main.append(any(key == "data-main" for key, _ in attrs))
        self.open.append(len(self.tags) - 1)
        self.hidden += tag in HIDDEN

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            for place in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[place]] not in INLINE:
                    return
                if self.tags[self.open[place]] == tag:
                    del self.open[place:]
                    return
        elif tag not in VOID:
            self._end({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append((self.open[-1], self.block, data))


def parse(html: str) -> _Tree:
    tree = _Tree()
    tree.feed(html)
    tree.close()
    return tree


class Elements(NamedTuple):
    """Elements of several pages: where each page's begin, parents and measures."""

    first: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    features: np.ndarray


def describe(trees: list[_Tree], worth: dict[str, float]) -> Elements:
    """Features of all elements; ``worth`` has what each name says about main text."""
    sizes = np.array([len(t.tags) for t in trees])
    first = np.cumsum(sizes) - sizes
    page = np.repeat(np.arange(len(trees)), sizes)
    parent = np.concatenate([np.array(t.parents) for t in trees]) + first[page]
    parent[first] = first
    depth = np.concatenate([np.array(t.depths) for t in trees])
    n = len(parent)
    own, marks = np.zeros(n), np.zeros(n)
    for start, tree in zip(first, trees, strict=True):
        for element, _, text in tree.text:
            own[start + element] += len(text)
            marks[start + element] += text.count(".") + text.count(",")
    is_link = np.array([tag == "a" for t in trees for tag in t.tags])
    values = [[worth.get(name, 0.0) for name in names] for t in trees for names in t.names]
    low, high = np.array([min(v) for v in values]), np.array([max(v) for v in values])
    sums = np.stack([own, own * is_link, marks, np.ones(n)], axis=1)
    above_low, above_high = low.copy(), high.copy()
    levels = [np.flatnonzero(depth == d) for d in range(1, depth.max() + 1)]
    for level in reversed(levels):
        np.add.at(sums, parent[level], sums[level])
    for level in levels:
        above_low[level] = np.minimum(above_low[level], above_low[parent[level]])
        above_high[level] = np.maximum(above_high[level], above_high[parent[level]])
    text, links, marks, count = sums.T
    # Elements follow each other in page order, so what their texts add up to is their place.
    before = np.cumsum(own) - own
    before -= before[first][page]
    largest = np.zeros(n)
    np.maximum.at(largest, parent[depth > 0], text[depth > 0])
    children = np.bincount(parent[depth > 0], minlength=n)
    siblings = np.maximum(children[parent], 1)
    features = [
        low, high, above_low, above_high, depth, siblings,
        np.log1p(own), np.log1p(text), links / (text + 1), marks / (text + 1), text / count,
        text / (text[first][page] + 1), text * siblings / (text[parent] + 1), np.log1p(count),
        before / (text[first][page] + 1), text / (largest[parent] + 1), np.log1p(text[parent]),
    ]
    return Elements(first, parent, depth, np.stack(features, axis=1))


class Extractor(NamedTuple):
    worth: dict[str, float]
    trees: Trees

    def keep(self, elements: Elements) -> np.ndarray:
        """The best consistent choice of elements."""
        gain = self.trees.log_odds(elements.features)
        levels = [np.flatnonzero(elements.depth == d) for d in range(1, elements.depth.max() + 1)]
        for level in reversed(levels):
            np.add.at(gain, elements.parent[level], np.maximum(gain[level], 0))
        kept = gain > 0
        for level in levels:
            kept[level] &= kept[elements.parent[level]]
        return kept

    def extract(self, pages: list[str]) -> list[str]:
        """Main text of each page: kept blocks in page order, one line each."""
        if not pages:
            return []
        trees = [parse(page) for page in pages]
        elements = describe(trees, self.worth)
        kept = self.keep(elements)
        texts = []
        for first, tree in zip(elements.first, trees, strict=True):
            blocks: dict[int, list[str]] = {}
            for element, block, text in tree.text:
                if kept[first + element]:
                    blocks.setdefault(block, []).append(text)
            lines = (" ".join("".join(parts).split()) for parts in blocks.values())
            texts.append("\n".join(line for line in lines if line))
        return texts


def train_extractor(pages: list[str]) -> Extractor:
    """Learn from pages whose main elements carry ``data-main``.

    An element counts as main if it or anything inside it is marked.
    """
    trees = [parse(page) for page in pages]
    labels, good, bad = [], Counter(), Counter()
    for tree in trees:
        main = list(tree.main)
        for i in range(len(main) - 1, 0, -1):
            main[tree.parents[i]] |= main[i]
        labels += main
        for names, is_main in zip(tree.names, main, strict=True):
            (good if is_main else bad).update(set(names))
    ratio = (sum(bad.values()) + 1) / (sum(good.values()) + 1)
    worth = {name: float(np.log((good[name] + 1) / (bad[name] + 1) * ratio)) for name in good | bad}
    return Extractor(worth, fit_trees(describe(trees, worth).features, np.array(labels, float)))


@lru_cache(maxsize=1)
def default_extractor() -> Extractor:
    return train_extractor(training_pages())


def _extract(extractor: Extractor) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), PAGES_AT_ONCE):
                part = batch.iloc[i : i + PAGES_AT_ONCE]
                yield part.drop(columns="html").assign(text=extractor.extract(part.html.tolist()))

    return run


def extract_text(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    The whole html is read. Character references are decoded, white space within a
    block becomes one space, and blocks are joined by line feeds. NULL or empty html
    gives an empty text. Repeated rows stay.
    """
    source = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    texts = source.mapInPandas(_extract(extractor or default_extractor()), "page_id bigint, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
