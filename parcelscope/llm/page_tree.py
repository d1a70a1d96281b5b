"""Web pages as trees of elements, and exact inference on such trees."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("script style noscript template svg iframe head title object canvas math textarea datalist".split())
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre search section select summary "
    "table tbody td tfoot th thead tr ul".split())
#: Elements that end when one of these begins, if still open inside the given one.
ENDED_BY = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "option": ({"option"}, {"select"})}
LABELS = {"data-main": 1, "data-other": 0}


@dataclass
class Page:
    """Elements in page order, and their texts with the number of the block each stands in."""

    tags: list[str] = field(default_factory=list)
    parents: list[int] = field(default_factory=list)
    names: list[set[str]] = field(default_factory=list)
    labels: list[int] = field(default_factory=list)
    texts: list[tuple[int, int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.block, self.unseen = Page(), [], 0, []
        self._add("html", [])

    def _add(self, tag: str, attributes: list) -> None:
        page, parent = self.page, self.open[-1] if self.open else -1
        page.tags.append(tag)
        page.parents.append(parent)
        self.unseen.append(tag in UNSEEN or (parent >= 0 and self.unseen[parent]))
        page.names.append({w for k, v in attributes if k in ("class", "id", "role")
                           for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", v or "").lower())})
        own = [LABELS[k] for k, _ in attributes if k in LABELS]
        page.labels.append(own[0] if own else page.labels[parent] if parent >= 0 else 0)
        self.open.append(len(page.tags) - 1)

    def _end(self, tags: set[str], within: set[str] = frozenset()) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            tag = self.page.tags[self.open[i]]
            if tag in tags:
                del self.open[i:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in BLOCKS:
            self.block += 1
            self._end({"p"}, BLOCKS - {"p"})
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        if tag == "body" or tag in BLOCKS:
            self._end({"head"}, UNSEEN - {"head"})
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID and tag != "html":
            self._add(tag, attributes)

    def handle_startendtag(self, tag: str, attributes: list) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        self.block += tag in BLOCKS
        self._end({tag}, {"table"} if tag not in ("table", "body") else frozenset())

    def handle_data(self, data: str) -> None:
        if self.open[-1] == 0 and data.strip():
            self._add("p", [])  # text outside of all elements is a paragraph, too
        if not self.unseen[self.open[-1]]:
            self.page.texts.append((self.open[-1], self.block, data))


def read_page(html: str | None) -> Page:
    """The tree of a page; broken markup is closed as browsers mostly do, and null is an empty page."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    return reader.page


def page_features(page: Page) -> list[list[str]]:
    """What is known of each element: tag, names, how much text and how many links it holds, and its part of the page's text."""
    size, linked = np.zeros(len(page.tags)), np.zeros(len(page.tags))
    for at, _, text in page.texts:
        size[at] += len(text.strip())
    for at in range(len(page.tags) - 1, -1, -1):
        if page.tags[at] == "a":
            linked[at] = size[at]
        if (parent := page.parents[at]) >= 0:
            size[parent] += size[at]
            linked[parent] += linked[at]
    amount = np.digitize(size, [1, 20, 80, 300, 2000])
    share = np.digitize(linked / np.maximum(size, 1), [0.01, 0.2, 0.5, 0.9])
    unlinked = size - linked
    part, whole = np.digitize(unlinked / max(unlinked[0], 1), [0.05, 0.3, 0.6, 0.9]), amount[0]
    return [["any", f"tag {t}", f"size {a}", f"links {s}", f"part {p} {t}", f"page {whole} part {p} links {s}",
             *(f"name {n}" for n in sorted(names))]
            for t, a, s, p, names in zip(page.tags, amount, share, part, page.names)]


def tree_levels(parents: np.ndarray) -> list[np.ndarray]:
    """The nodes of a forest by depth; parents stand before their children."""
    depth = [0] * len(parents)
    for i, parent in enumerate(parents.tolist()):
        if parent >= 0:
            depth[i] = depth[parent] + 1
    order = np.argsort(depth, kind="stable")
    return np.split(order, np.cumsum(np.bincount(depth))[:-1]) if len(parents) else []


def beliefs(parents: np.ndarray, levels: list[np.ndarray], own: np.ndarray,
            pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of two-state nodes in a forest, and expected pairs of parent and child states.

    ``own`` has the log potential of each node's states, ``pair`` that of a
    parent's state (row) with a child's (column).  Messages go up from the
    deepest level and then down again.
    """
    below, up = own.copy(), np.zeros_like(own)
    for level in reversed(levels[1:]):
        up[level] = np.logaddexp(*(pair[:, s] + below[level, s, None] for s in (0, 1)))
        np.add.at(below, parents[level], up[level])
    total, pairs = below.copy(), np.zeros((2, 2))
    for level in levels[1:]:
        rest = total[parents[level]] - up[level]
        total[level] += np.logaddexp(*(pair[s] + rest[:, s, None] for s in (0, 1)))
        joint = rest[:, :, None] + pair + below[level][:, None, :]
        joint = np.exp(joint - joint.max((1, 2), keepdims=True))
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    return 1 / (1 + np.exp(np.clip(total[:, 0] - total[:, 1], -50, 50))), pairs
