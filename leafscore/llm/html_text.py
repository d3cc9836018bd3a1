"""The main text of web pages, by boosted trees over DOM nodes.

A page becomes a tree of its block elements.  Gradient-boosted trees judge each one from
its own and its subtree's text, link and tag density, the tokens of its tag, class, id and
role and of those around it, its depth, and its place among its siblings.  The judgements
are then decoded from the leaves up: a subtree is kept only if it gains more by its text
blocks than it loses, so nothing is kept inside a dropped ancestor, and a kept ancestor
can still drop a menu inside it.

There are no hand-labelled pages.  The trees learn from pages that mark their content up
(``article``, ``main``): text inside counts as content unless an element there names
itself boilerplate.  Every training page is shown twice more: with its landmarks hidden, so
that pages without them are judged by shape, and with one landmark around everything and
without links, so that menus and comments inside an article are told from it by name.  At
most ``TRAINING_PAGES`` pages are used, picked by a hash of their url and text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leafscore.llm.tables import load, materialise

TRAINING_PAGES = 400
BOOSTED_TREES = 12
TREE_DEPTH = 4
HIDDEN_WEIGHT = 0.1  # of pages shown without landmarks, which are harder to tell

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|<[a-zA-Z][^>]*>",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_TOKEN = re.compile(r"[a-z]+")
_UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "select", "math"}
_BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CLOSED_BY_SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_CONTENT = set("article main content post entry story text blogpost".split())
_BOILERPLATE = set(
    "nav menu navigation navbar header footer aside sidebar ad ads advert advertisement banner sponsor sponsored promo "
    "cookie cookies consent notice alert form search login signup subscribe newsletter comment comments reply replies "
    "disqus share sharing social related recommended breadcrumb breadcrumbs pagination widget popup modal dialog "
    "button copyright toolbar complementary contentinfo".split()
)
_LANDMARKS = {"article", "main"}
_HINT_TAG = re.compile(r"</?(?:article|main|a)\b[^>]*>", re.IGNORECASE)
_ITEM_TAG = re.compile(r"<(/?)li\b", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element with the text blocks directly in it."""

    tag: str
    parent: int
    depth: int
    tokens: set[str]
    own: int = 0
    links: int = 0
    tags: int = 1
    children: list[int] = field(default_factory=list)


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements in page order, and the text blocks as (node, text).

    Tags left open end where their parent ends, or where a tag follows that cannot stand
    inside them.  Comments, scripts, styles and other unseen elements are skipped.
    """
    nodes, blocks, open_ = [Node("", -1, 0, set())], [], [0]
    pieces: list[str] = []
    at, links = 0, 0

    def end_block() -> None:
        nonlocal pieces
        if pieces:
            text = "".join(pieces)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            pieces = []
            if text:
                blocks.append((open_[-1], text))
                nodes[open_[-1]].own += len(text)

    while True:
        found = _MARKUP.search(page, at)
        text = page[at : found.start()] if found else page[at:]
        if text:
            pieces.append(text)
            if links:
                nodes[open_[-1]].links += len(text)
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in _UNSEEN:
            if not found[1] and not found[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        if tag == "a":
            links = 0 if found[1] else 1
        elif tag == "br":
            pieces.append(" ")
        if tag not in _BLOCKS:
            nodes[open_[-1]].tags += bool(tag)
            continue
        end_block()
        if found[1]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if nodes[open_[i]].tag == tag), 0)
            if depth:
                del open_[depth:]
            continue
        if nodes[open_[-1]].tag == "p":
            open_.pop()
        while nodes[open_[-1]].tag in _CLOSED_BY_SIBLING.get(tag, ()):
            open_.pop()
        tokens = {tag}
        if found[3]:
            for value in _ATTRIBUTE.findall(found[3]):
                tokens.update(_TOKEN.findall("".join(value).lower()))
        nodes[open_[-1]].children.append(len(nodes))
        nodes.append(Node(tag, open_[-1], len(open_), tokens))
        if tag != "hr":
            open_.append(len(nodes) - 1)
    end_block()
    return nodes, blocks


FEATURES = (
    "depth own_text subtree_text text_per_tag link_share subtree_link_share content_token boilerplate_token "
    "nearest_name page_has_content place_among_siblings siblings same_tag_siblings "
    "previous_text children heading paragraph item share_of_page"
).split()


def features(nodes: list[Node], hide_landmarks: bool = False) -> np.ndarray:
    """One row of ``FEATURES`` per node; the root counts as the body that a page may leave out."""
    n = len(nodes)
    text, links, tags = ([getattr(x, name) for x in nodes] for name in ("own", "links", "tags"))
    for i in range(n - 1, 0, -1):
        parent = nodes[i].parent
        text[parent] += text[i]
        links[parent] += links[i]
        tags[parent] += tags[i]
    content = [not hide_landmarks and not _CONTENT.isdisjoint(x.tokens) for x in nodes]
    boilerplate = [not hide_landmarks and not _BOILERPLATE.isdisjoint(x.tokens) for x in nodes]
    name = [0] * n  # what the nearest element with a telling name is: 1 content, -1 boilerplate
    any_content, page = any(content), max(1, text[0])
    rows = np.zeros((n, len(FEATURES)))
    rows[0] = (
        1, nodes[0].own, text[0], text[0] / tags[0], nodes[0].links / max(1, nodes[0].own), links[0] / page,
        0, 0, 0, any_content, 0, 1, 1, 0, len(nodes[0].children), 0, 0, 0, text[0] / page,
    )
    for parent in nodes:
        same = {}
        for i in parent.children:
            same[nodes[i].tag] = same.get(nodes[i].tag, 0) + 1
        previous = 0
        for place, i in enumerate(parent.children):
            x, up = nodes[i], nodes[i].parent
            name[i] = -1 if boilerplate[i] else 1 if content[i] else name[up]
            rows[i] = (
                x.depth, x.own, text[i], text[i] / tags[i], x.links / max(1, x.own), links[i] / max(1, text[i]),
                content[i], boilerplate[i], name[i], any_content,
                place / len(parent.children), len(parent.children), same[x.tag], previous, len(x.children),
                x.tag[0] == "h" and x.tag[1:].isdigit(), x.tag == "p", x.tag == "li", text[i] / page,
            )
            previous = text[i]
    return rows


def _landmark_labels(nodes: list[Node]) -> list[bool] | None:
    """Whether each node stands in marked-up content; None if the page marks nothing up."""
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], 1):
        named = not _BOILERPLATE.isdisjoint(node.tokens)
        inside[i] = (inside[node.parent] or not _LANDMARKS.isdisjoint(node.tokens)) and not named
    return inside if any(inside) else None


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, labels, weights = [], [], []
        for page in batch["html"]:
            page = page.as_py()
            nodes, _ = parse(page)
            if wanted := _landmark_labels(nodes):
                wide, _ = parse(f"<article>{_ITEM_TAG.sub(r'<\1p', _HINT_TAG.sub('', page))}</article>")
                for shown, hide, label in ((nodes, False, wanted), (nodes, True, wanted), (wide, False, _landmark_labels(wide))):
                    rows += features(shown, hide)[1:].tolist()
                    labels += map(float, label[1:])
                    weights += [HIDDEN_WEIGHT if hide else 1.0] * (len(shown) - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(labels, pa.float64()), pa.array(weights, pa.float64()), pa.array(rows, pa.list_(pa.float64()))],
            names=["label", "weight", "features"],
        )


Leaf = tuple[list[tuple[int, float, bool]], float]  # (feature, threshold, goes right) tests and the value


def _leaves(debug_string: str) -> list[Leaf]:
    found, path = [], []
    for line in debug_string.splitlines():
        if test := re.match(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", line):
            path[len(test[1]) - 2 :] = [(int(test[2]), float(test[4]), test[3] == ">")]
        elif value := re.match(r"^( *)Predict: (\S+)$", line):
            found.append((path[: len(value[1]) - 2], float(value[2])))
    return found


@dataclass(frozen=True)
class NodeModel:
    """Boosted trees as plain data, small enough to travel with every task."""

    trees: list[tuple[float, list[Leaf]]]

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Positive where a node looks like content."""
        total = np.zeros(len(rows))
        for weight, leaves in self.trees:
            for tests, value in leaves:
                at = np.ones(len(rows), dtype=bool)
                for feature, threshold, right in tests:
                    at &= (rows[:, feature] > threshold) == right
                total[at] += weight * value
        return total


def train(pages: DataFrame) -> NodeModel:
    """A node model from the pages of ``pages`` (url, html) that mark their content up.

    If none does, every node counts as content that links and names do not speak against.
    """
    sample = pages.where("html is not null").select(F.xxhash64("url", "html").alias("pick"), "html")
    sample = sample.orderBy("pick").limit(TRAINING_PAGES).select("html").repartition(8)
    rows = materialise(sample.mapInArrow(_training_rows, "label double, weight double, features array<double>"), "page-nodes")
    if rows.select("label").distinct().count() < 2:
        name, links = FEATURES.index("nearest_name"), FEATURES.index("subtree_link_share")
        return NodeModel([(1.0, [([(name, -0.5, True), (links, 0.5, False)], 2.0), ([], -1.0)])])
    gbt = GBTClassifier(maxIter=BOOSTED_TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=1, weightCol="weight")
    fitted = gbt.fit(rows.select("label", "weight", array_to_vector("features").alias("features")))
    return NodeModel([(w, _leaves(t.toDebugString)) for w, t in zip(fitted.treeWeights, fitted.trees)])


def decode(nodes: list[Node], margins: np.ndarray) -> list[bool]:
    """Which nodes' text to keep: the consistent choice with the highest total gain."""
    gain = [m * (1 + x.own) ** 0.5 if x.own else 0.0 for m, x in zip(margins.tolist(), nodes)]
    total = gain.copy()
    for i in range(len(nodes) - 1, 0, -1):
        if total[i] > 0:
            total[nodes[i].parent] += total[i]
    kept = [True] * len(nodes)
    for i in range(1, len(nodes)):
        kept[i] = kept[nodes[i].parent] and total[i] > 0
    return kept


def _extractor(model: NodeModel):
    def texts(pages: list[str]) -> list[str]:
        parsed = [parse(page) for page in pages]
        margins = model.margins(np.concatenate([features(nodes) for nodes, _ in parsed]))
        found, at = [], 0
        for nodes, blocks in parsed:
            own = margins[at : at + len(nodes)]
            if not any(x.own for x in nodes[1:]):
                own[0] = 1.0  # a page of nothing but bare text is all content
            at += len(nodes)
            kept = decode(nodes, own)
            found.append("\n".join(text for i, text in blocks if kept[i] and (own[i] > 0 or nodes[i].own == 0)))
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                text = pa.array(texts([x.as_py() for x in part["html"]]), pa.string())
                yield pa.RecordBatch.from_arrays([part["page"], text], names=["page", "text"])

    return run


def extract_text(pages: DataFrame, model: NodeModel, html_col: str = "html") -> DataFrame:
    """``pages`` with the html column replaced by the main ``text``; a null page gives ''."""
    others = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(
        F.struct(*[pages[c] for c in others], F.lit(None).alias("_")).alias("page"),
        F.coalesce(pages[html_col], F.lit("")).alias("html"),
    )
    page_type = rows.schema["page"].dataType.simpleString()
    found = rows.mapInArrow(_extractor(model), f"page {page_type}, text string")
    return found.select(*[F.col("page")[c].alias(c) for c in others], "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = load(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))
