"""Main text of web pages by a graphical model over the tree of elements.

Each element is main text or not.  Its tag, names and amount of text and
links speak for either; potentials between parent and child make neighbours
agree.  Messages up and down the tree give each element's exact marginal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from parcelscope.llm.page_tree import Page, beliefs, page_features, read_page, tree_levels
from parcelscope.llm.text_columns import add_text_columns


@dataclass
class PageModel:
    """``weights`` by feature, for main text; ``pair`` by the states of parent and child."""

    features: dict[str, int]
    weights: np.ndarray
    pair: np.ndarray

    def marginals(self, pages: list[Page]) -> np.ndarray:
        """The chance that each element is main text, page after page."""
        forest = _Forest(pages, self.features)
        return beliefs(forest.parents, forest.levels, forest.potentials(self.weights), self.pair)[0]

    def main_texts(self, pages: list[str | None]) -> list[str]:
        """The main text of each page: its blocks, one on a line, with single blanks inside."""
        read = [read_page(html) for html in pages]
        chances, out, first = self.marginals(read), [], 0
        for page in read:
            blocks: dict[int, list[str]] = {}
            for at, block, text in page.texts:
                if chances[first + at] > 0.5:
                    blocks.setdefault(block, []).append(text)
            lines = (" ".join("".join(own).split()) for own in blocks.values())
            out.append("\n".join(line for line in lines if line))
            first += len(page.tags)
        return out


class _Forest:
    """All elements of some pages in one sequence, with the known features of each."""

    def __init__(self, pages: list[Page], features: dict[str, int]):
        firsts = np.cumsum([0, *(len(p.tags) for p in pages)])
        self.parents = np.array([x + first if x >= 0 else -1 for p, first in zip(pages, firsts) for x in p.parents])
        self.levels = tree_levels(self.parents)
        known = [[features[x] for x in own if x in features] for p in pages for own in page_features(p)]
        self.nodes = np.repeat(np.arange(len(known)), [len(own) for own in known])
        self.found = np.array([x for own in known for x in own], np.int64)

    def potentials(self, weights: np.ndarray) -> np.ndarray:
        main = np.bincount(self.nodes, weights[self.found], len(self.parents))
        return np.stack([np.zeros(len(main)), main], 1)


def train_pages(labelled: list[str], rounds: int = 300, rate: float = 0.3, penalty: float = 2e-5) -> PageModel:
    """Fit to pages whose elements carry ``data-main`` or ``data-other``, by the exact likelihood."""
    pages = [read_page(html) for html in labelled]
    names = sorted({x for p in pages for own in page_features(p) for x in own})
    model = PageModel({x: i for i, x in enumerate(names)}, np.zeros(len(names)), np.zeros((2, 2)))
    forest = _Forest(pages, model.features)
    labels = np.array([x for p in pages for x in p.labels])
    child = forest.parents >= 0
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[forest.parents[child]], labels[child]), 1)
    moments = [np.zeros_like(model.weights), np.zeros_like(model.weights), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        chance, pairs = beliefs(forest.parents, forest.levels, forest.potentials(model.weights), model.pair)
        by_feature = np.bincount(forest.found, (labels - chance)[forest.nodes], len(names))
        for values, slope, first, second in ((model.weights, by_feature, *moments[:2]), (model.pair, seen - pairs, *moments[2:])):
            slope = slope / len(pages) - penalty * values
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            values += rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def extract_main_text(pages: DataFrame, model: PageModel, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``main_text`` from the whole ``html``; empty if that is null or has none."""
    return add_text_columns(pages, "html", lambda htmls: [model.main_texts(htmls)], "main_text string", keep=keep)
