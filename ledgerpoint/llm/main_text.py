"""Main text of web pages: boosted trees over DOM elements, decoded as a hierarchy.

The trees tell for each block-level element how likely it is that it holds no main
text at all.  The decisions for a page are then taken together: an element that is
dropped drops everything below it, and of all choices that agree with this the most
likely one is taken.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerpoint.llm.boosting import BoostedTrees, fit
from ledgerpoint.llm.page_layouts import BOILERPLATE, CONTENT, MARK, sample_page
from ledgerpoint.llm.page_tree import Page, parse_page
from ledgerpoint.sources.tables import read_table

TRAINING_PAGES = 600
TAG_GROUPS = [("nav",), ("header",), ("footer",), ("aside",), ("form", "select", "option", "button", "label", "fieldset"),
              ("article",), ("main",), ("section",), ("div",), ("p",), ("h1",), ("h2", "h3", "h4", "h5", "h6"),
              ("ul", "ol", "menu", "dl"), ("li", "dt", "dd"), ("table", "tbody", "thead", "tr", "td", "th"),
              ("blockquote", "pre", "figure", "figcaption"), ("body", "html", "")]
TAG_GROUP = {tag: i for i, group in enumerate(TAG_GROUPS) for tag in group}
# Attribute words and the group each speaks for; the last group is main text.
WORD_GROUP = {word: i for i, names in enumerate([*BOILERPLATE.values(), CONTENT])
              for name in names for word in name.split("-")}
WORD_GROUPS = len(BOILERPLATE) + 1


def element_features(page: Page) -> np.ndarray:
    """A row for each element: its tag, attribute words, depth, siblings, and the text of its subtree."""
    elements, count = page.elements, len(page.elements)
    parent = np.array([e.parent for e in elements])
    sums = np.zeros((count, 6))
    for element, text, linked in page.blocks:
        sums[element] += (1, len(text), linked, text.count(" ") + 1, text.count(".") + text.count(","), 0)
    sums[:, 5] = 1
    tags = np.zeros((count, len(TAG_GROUPS)))
    words = np.zeros((count, WORD_GROUPS))
    for i, element in enumerate(elements):
        if element.tag in TAG_GROUP:
            tags[i, TAG_GROUP[element.tag]] = 1
        for word in element.words:
            if word in WORD_GROUP:
                words[i, WORD_GROUP[word]] = 1
    above_tags, above_words = np.zeros_like(tags), np.zeros_like(words)
    children, place = np.zeros(count), np.zeros(count)
    for i in range(1, count):
        above_tags[i] = np.maximum(above_tags[parent[i]], tags[parent[i]])
        above_words[i] = np.maximum(above_words[parent[i]], words[parent[i]])
        place[i] = children[parent[i]]
        children[parent[i]] += 1
    own = sums[:, 1].copy()
    for i in range(count - 1, 0, -1):
        sums[parent[i]] += sums[i]
    blocks, chars, linked, terms, stops, inside = sums.T
    over = np.maximum(parent, 0)
    return np.column_stack([
        [e.depth for e in elements], children, children[over], place, place / np.maximum(children[over], 1),
        blocks, np.log1p(chars), linked / np.maximum(chars, 1), chars / inside, terms / np.maximum(blocks, 1),
        stops / np.maximum(terms, 1), chars / max(1.0, chars[0]), chars / np.maximum(chars[over], 1),
        own / np.maximum(chars, 1), tags, words, above_tags[:, :8], above_words]).astype(np.float32)


def train_page_classifier(pages: int = TRAINING_PAGES, seed: int = 7) -> BoostedTrees:
    """Learn from made-up layouts which elements hold no main text."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page = parse_page(sample_page(rng))
        holds = np.zeros(len(page.elements), dtype=bool)
        for element, text, _ in page.blocks:
            while MARK in text and element >= 0 and not holds[element]:
                holds[element] = True
                element = page.elements[element].parent
        rows.append(element_features(page))
        labels.append(~holds)
    return fit(np.concatenate(rows), np.concatenate(labels), trees=80, depth=5)


def kept_elements(page: Page, dropped: np.ndarray) -> np.ndarray:
    """Most likely decisions, given each element's chance to be dropped; the root always stays."""
    dropped = np.clip(dropped, 1e-6, 1 - 1e-6)
    parent = [e.parent for e in page.elements]
    drop, keep = np.log(dropped), np.log(1 - dropped)
    for i in range(len(parent) - 1, 0, -1):
        drop[parent[i]] += drop[i]
        keep[parent[i]] += max(drop[i], keep[i])
    kept = keep >= drop
    kept[0] = True
    for i in range(1, len(parent)):
        kept[i] &= kept[parent[i]]
    return kept


def main_text(pages: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Main text of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``.  Character references are
    decoded, white space within a block becomes one space, and blocks are joined by
    line ends in page order.  NULL or empty html gives an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for start in range(0, batch.num_rows, 200):
                texts += page_texts([html.as_py() or "" for html in batch.column("html")[start:start + 200]], trees)
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id").cast(pa.int64()), batch.column("url").cast(pa.string()),
                 pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")


def page_texts(htmls: list[str], trees: BoostedTrees) -> list[str]:
    """Main texts of a few pages, whose elements are scored together."""
    pages = [parse_page(html) for html in htmls]
    if not pages:
        return []
    chances = trees.probability(np.concatenate([element_features(page) for page in pages]))
    bounds = np.cumsum([len(page.elements) for page in pages])[:-1]
    texts = []
    for page, dropped in zip(pages, np.split(chances, bounds)):
        kept = kept_elements(page, dropped)
        texts.append("\n".join(text for element, text, _ in page.blocks if kept[element]))
    return texts


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(read_table(spark, data_dir, "pages"), train_page_classifier())
