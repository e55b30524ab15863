"""Main text of web pages by gradient-boosted trees over the elements of the page.

The trees are trained on pages composed from the table's own sentences in
varied layouts, where the part each sentence belongs to is known.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from html import escape

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.page_trees import UNSEEN, features, judged_elements, kept_text, parsed
from vitrine.llm.words import slices
from vitrine.session import stored

#: Pages whose sentences the training layouts are composed from, and layouts made of each.
TRAINING_PAGES, LAYOUTS = 200, 3

MAIN = ["article", "main", "div class=content", "div id=main-content", "div class='post-body'", "section class=entry-content", "div class=story", "div"]
SIDE = [
    "nav", "header", "footer", "aside", "form", "div class=menu", "div class='site-header'", "div id=footer", "div class=sidebar",
    "div class='cookie-notice'", "div class=ad", "div class=advert", "div class=banner", "div class='newsletter'", "div class=related",
    "section class=comments", "div id=comments", "div class='comment-list'", "div class='social share'", "ul class=breadcrumbs",
]

#: Inline elements inside paragraphs, and whether their text belongs to the article.
INLINE_NAMES = [
    ("span class=ad", False), ("a class=share", False), ("span class='sponsored'", False), ("a class='social-button'", False),
    ("span class=highlight", True), ("a class=link", True), ("em class=term", True), ("span id=name", True),
]


def composed_page(sentences: list[str], draw: random.Random) -> tuple[str, set[str]]:
    """A page in a random layout, and the marks (data in each block's text) of its main blocks."""
    marks: set[str] = set()
    count = iter(range(10_000))

    def block(tag: str, main: bool, words: int) -> str:
        mark = f"m{next(count)}m"
        if main:
            marks.add(mark)
        text = escape(" ".join(" ".join(draw.choice(sentences) for _ in range(6)).split()[:words]))
        if not tag:
            return f"{mark} {text}<br>"
        if main and draw.random() < 0.25:
            named, good = draw.choice(INLINE_NAMES)
            text += block(named, good, draw.randint(1, 4)) + f"{mark} {draw.choice(sentences)}"
        return f"<{tag}>{mark} {text}</{tag.split()[0]}>"

    def side() -> str:
        opening = draw.choice([*SIDE, "div", "div"])
        tag = opening.split()[0]
        if opening == "div" or draw.random() < 0.4:
            inner = "<ul>" + "".join(f"<li><a href=x>{block('span', False, 2)}</a></li>" for _ in range(draw.randint(2, 9))) + "</ul>"
        elif "comment" in opening:
            inner = "".join(f"<div class=comment>{block('p', False, draw.randint(5, 60))}</div>" for _ in range(draw.randint(1, 6)))
        else:
            inner = "".join(block(draw.choice(("p", "div", "span", "")), False, draw.randint(2, 30)) for _ in range(draw.randint(1, 3)))
        return f"<{opening}>{inner}</{tag}>"

    opening = draw.choice(MAIN)
    body = [block("h1", True, draw.randint(2, 12))]
    paragraph = "" if draw.random() < 0.2 else "p"
    for _ in range(draw.randint(1, 20)):
        body.append(block(paragraph, True, draw.choice((0, 1, 1, 2, 2, 8, 30, 80, 150))))
        if draw.random() < 0.15:
            body.append("<ul>" + "".join(block("li", True, 10) for _ in range(draw.randint(2, 5))) + "</ul>")
        if draw.random() < 0.1:
            body.append(side())
    article = f"<{opening}>{''.join(body)}</{opening.split()[0]}>"
    if draw.random() < 0.4:
        article = f"<div class='{draw.choice(('wrapper', 'container', 'page', 'row'))}'>{article}{side() if draw.random() < 0.5 else ''}</div>"
    before, after = ([side() for _ in range(draw.randint(0, 4))] for _ in range(2))
    return f"<html><body>{''.join(before)}{article}{''.join(after)}</body></html>", marks


def labelled_elements(html: str, marks: set[str]) -> list[tuple[float, list[float]]]:
    """(1 if most text of the element is main text, features) for the elements of a composed page."""
    root = parsed(html)
    elements = judged_elements(root)
    main: dict[int, list[int]] = {}

    def count(e) -> tuple[int, int]:
        good = bad = 0
        for child in e.children:
            if isinstance(child, str):
                first = child.split(" ", 1)[0]
                good, bad = (good + len(child), bad) if first in marks else (good, bad + len(child))
            elif child.tag not in UNSEEN:
                g, b = count(child)
                good, bad = good + g, bad + b
        main[id(e)] = [good, bad]
        return good, bad

    count(root)
    return [(float(main[id(e)][0] > main[id(e)][1]), row) for e, row in zip(elements, features(elements), strict=True)]


def training_pages(pages: DataFrame) -> DataFrame:
    """(html) of TRAINING_PAGES different pages, those with the smallest hashes."""
    known = pages.where("html is not null").select("html", F.xxhash64("html").alias("hash"))
    # Chosen by hash alone, so that only the chosen pages are moved.
    chosen = known.select("hash").distinct().orderBy("hash").limit(TRAINING_PAGES)
    return known.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).orderBy("hash").limit(TRAINING_PAGES).select("html")


def trained(pages: DataFrame) -> GBTClassificationModel | None:
    """The model, from layouts of the sentences of TRAINING_PAGES pages; None where no page has any."""

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for html in batch.column("html").to_pylist():
                root = parsed(html)
                text = kept_text(root, [], [])
                sentences = [s for s in text.split(". ") if len(s) > 20][:200]
                draw = random.Random(text)
                for _ in range(LAYOUTS if sentences else 0):
                    rows += labelled_elements(*composed_page(sentences, draw))
            if rows:
                labels, values = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(labels), pa.array(values, pa.list_(pa.float64()))], ["label", "row"])

    rows = stored(training_pages(pages).repartition(8).mapInArrow(compose, "label double, row array<double>"), "page-layouts")
    if rows.select("label").distinct().count() < 2:
        return None
    data = rows.select("label", array_to_vector("row").alias("features"))
    return GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=1).fit(data)


def flat_trees(model: GBTClassificationModel) -> list[tuple[float, list[tuple[int, float, int, int]]]]:
    """Each tree's weight and nodes: (feature, threshold, left, right), or (-1, value, 0, 0) for a leaf."""
    out = []
    for weight, tree in zip(model.treeWeights, model.trees, strict=True):
        nodes: list = []

        def add(node, nodes=nodes) -> int:
            at = len(nodes)
            nodes.append(None)
            if node.subtreeDepth() == 0:
                nodes[at] = (-1, node.prediction(), 0, 0)
            else:
                split = node.split()
                nodes[at] = (split.featureIndex(), split.threshold(), add(node.leftChild()), add(node.rightChild()))
            return at

        add(tree._java_obj.rootNode())
        out.append((weight, nodes))
    return out


def log_odds(rows: np.ndarray, trees: list) -> np.ndarray:
    """The model's log odds for every feature row."""
    total = np.zeros(len(rows))
    for weight, nodes in trees:
        split, value, left, right = (np.array(c) for c in zip(*nodes, strict=True))
        at = np.zeros(len(rows), np.int64)
        while (inner := split[at] >= 0).any():
            here = at[inner]
            at[inner] = np.where(rows[inner, split[here]] <= value[here], left[here], right[here])
        total += weight * value[at]
    return 2 * total


def main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of (page_id, url, html): the article without what surrounds it.

    White space counts as one space and blocks are joined by one.  A null or
    empty page has an empty text; repeated rows are read each; other columns
    are ignored.
    """
    model = trained(pages)
    trees = spark.sparkContext.broadcast(flat_trees(model) if model else [])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                roots = [parsed(h or "") for h in part.column("html").to_pylist()]
                elements = [judged_elements(r) for r in roots]
                rows = [features(e) for e in elements]
                flat = np.array([r for page in rows for r in page], float)
                odds = log_odds(flat, trees.value) if trees.value and len(flat) else np.ones(len(flat))
                ends = np.cumsum([0, *map(len, rows)])
                texts = [kept_text(r, e, odds[a:b].tolist()) for r, e, a, b in zip(roots, elements, ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    read = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return read.mapInArrow(extract, "page_id long, url string, text string")
