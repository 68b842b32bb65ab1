"""The main text of web pages, by gradient-boosted trees over their elements.

Every element and text run of a page is scored as part of the main text or not.
Decoding then picks the most likely set of nodes in which nothing below a
rejected node is kept, so an advert inside an article can go and a sentence in
a menu cannot stay.

The trees learn from example pages with a known answer. These are put together
from the parts that pages have, under varying names, orders and depths. Only
their structure matters, so their text is filler.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.page_nodes import NodeTable, PageTrees
from barwise.llm.staging import Staging
from barwise.sources.tables import read_table

#: Pages parsed before their nodes are scored together.
PAGES_AT_ONCE = 200
CHARS_AT_ONCE = 4_000_000


def _filler(rng: random.Random, low: int, high: int) -> str:
    return "word, " * rng.randint(low, high) + "end."


def _links(rng: random.Random) -> str:
    items = [f'<a href="/{k}">{_filler(rng, 0, 2)}</a>' for k in range(rng.randint(2, 12))]
    return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if rng.random() < 0.7 else " | ".join(items)


def _boxed(rng: random.Random, choices: str, content: str, mark: str = "") -> str:
    """``content`` in one of the elements named in ``choices``, as tag or tag.class."""
    tag, _, name = rng.choice(choices.split()).partition(".")
    named = f' {rng.choice(("class", "id"))}="{name}"' if name else ""
    return f"<{tag}{named}{mark}>{content}</{tag}>"


def _comments(rng: random.Random) -> str:
    posts = [_boxed(rng, "p div li.comment div.comment article.comment", f"<b>Name</b><p>{_filler(rng, 3, 60)}</p>")
             for _ in range(rng.randint(1, 8))]
    return _boxed(rng, "section.comments div.comments ol.commentlist div.discussion div.replies", "".join(posts))


def _advert(rng: random.Random) -> str:
    return _boxed(rng, "div.ad div.ads div.advert aside.sponsored div.promo-box div.advertisement", _filler(rng, 3, 40))


def example_page(rng: random.Random) -> str:
    """A page whose main text is marked by ``data-main``; parts of it that are
    not main text are marked by ``data-other``."""
    def marked(part: str) -> str:
        return f"<div data-other>{part}</div>" if rng.random() < 0.5 else part.replace(">", " data-other>", 1)

    body = []
    for _ in range(rng.choice((1, 2, 4, 8, 16))):
        end = rng.choice(("</p>", "</p>", "</p>", "<br>"))
        body.append(rng.choice(("<p>", "<p>", "<p><b>")) + _filler(rng, 0, rng.choice((5, 40, 150))) + end)
        if rng.random() < 0.1:
            body.append(rng.choice(("<h2>Part</h2>", "<blockquote><p>" + _filler(rng, 5, 40) + "</p></blockquote>",
                                    "<ul>" + "".join(f"<li>{_filler(rng, 2, 20)}</li>" for _ in range(4)) + "</ul>")))
        if rng.random() < 0.08:
            body.append(marked(rng.choice((_advert, _comments))(rng)))
    if rng.random() < 0.15:
        body.append(marked(_boxed(rng, "form div.share div.related aside", _filler(rng, 2, 20) + _links(rng))))
    if rng.random() < 0.15:
        body.append(marked(_comments(rng)))
    title = f"<h1>{_filler(rng, 1, 10)}</h1>" if rng.random() < 0.8 else ""
    main = _boxed(rng, "article article main div.content div.post div.entry-content section.story div.article-body div td",
                  title + "".join(body), " data-main")
    before = [_boxed(rng, "nav nav div.menu div.navbar ul.navigation header", _links(rng)),
              _boxed(rng, "header div.header div.masthead", f"<h1>Site</h1>{_filler(rng, 0, 12)}"),
              _boxed(rng, "div.cookie-notice div.banner div.alert section.consent", _filler(rng, 5, 50)), _advert(rng)]
    after = [_boxed(rng, "footer footer div.footer div.copyright", "&copy; " + _filler(rng, 1, 40)), _comments(rng),
             _boxed(rng, "aside aside div.sidebar div.related section.widget", _filler(rng, 1, 30) + _links(rng)),
             _boxed(rng, "form form.search div.newsletter div.login", _filler(rng, 1, 20) + "<input>"), _advert(rng)]
    parts = [x for x in before if rng.random() < 0.5] + [main] + [x for x in after if rng.random() < 0.5]
    page = "".join(parts)
    for _ in range(rng.choice((0, 0, 1, 2))):
        page = _boxed(rng, "div div.page div.wrapper div.container", page)
    return f"<html><head><title>Title</title></head><body>{page}</body></html>"


class Forest:
    """The fitted trees as arrays, to score many nodes at once inside a task."""

    def __init__(self, model: GBTClassificationModel):
        self.weights = np.array(model.treeWeights)
        self.feature: list[int] = []
        self.threshold: list[float] = []
        self.child: list[tuple[int, int]] = []
        self.value: list[float] = []
        self.roots = [self._take(tree._java_obj.rootNode()) for tree in model.trees]
        self.arrays = tuple(map(np.array, (self.feature, self.threshold, self.child, self.value)))

    def _take(self, node) -> int:
        at = len(self.feature)
        for column, empty in ((self.feature, 0), (self.threshold, np.inf), (self.child, (at, at)), (self.value, node.prediction())):
            column.append(empty)
        if node.subtreeDepth():
            self.feature[at], self.threshold[at] = node.split().featureIndex(), node.split().threshold()
            self.child[at] = (self._take(node.leftChild()), self._take(node.rightChild()))
        return at

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        feature, threshold, child, value = self.arrays
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for root, weight in zip(self.roots, self.weights):
            at = np.full(len(rows), root)
            while True:
                below = child[at, (rows[every, feature[at]] > threshold[at]).astype(np.int64)]
                if (below == at).all():
                    break
                at = below
            total += weight * value[at]
        return 2 * total


def example_nodes(spark: SparkSession, pages: int, seed: int = 0) -> DataFrame:
    """Features and labels of all nodes of example pages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = PageTrees()
            for k in batch.column(0).to_pylist():
                trees.add(example_page(random.Random(seed + k)))
            table = NodeTable(trees)
            # An element is on the way to main text, or it is not.
            text = table.summed(np.array(trees.main) & (np.array(trees.kind) == 2)) > 0
            yield pa.RecordBatch.from_arrays([pa.array(list(table.features())), pa.array(text.astype(np.float64))],
                                             names=["numbers", "label"])

    return spark.range(pages).mapInArrow(run, "numbers array<double>, label double")


def fit_forest(spark: SparkSession, pages: int = 1500) -> Forest:
    """Trees fitted to the nodes of this many example pages."""
    nodes = Staging(spark, "example-pages").write(example_nodes(spark, pages), "nodes")
    examples = nodes.select(array_to_vector("numbers").alias("features"), "label")
    return Forest(GBTClassifier(maxDepth=5, maxIter=20, stepSize=0.3, seed=3).fit(examples))


def extract(pages: list[str], forest: Forest) -> list[str]:
    """The main text of each page; its blocks are joined by single spaces."""
    trees = PageTrees()
    for page in pages:
        trees.add(page)
    table = NodeTable(trees)
    chosen = table.decode(forest.odds(table.features()))
    return [" ".join(trees.text[k] for k in np.flatnonzero(chosen[a:b]) + a if trees.text[k])
            for a, b in zip(trees.first[:-1], trees.first[1:])]


def main_text(pages: DataFrame, forest: Forest, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text in ``text``, in place of ``html``.

    White space inside a block becomes one space, and character references are
    decoded. A null or empty page, and one without main text, gives an empty
    text. Repeated rows stay, each with its text.
    """
    shared = pages.sparkSession.sparkContext.broadcast(forest)
    rest = [c for c in pages.columns if c not in (html, text)]
    fields = ", ".join([f"_{i} {pages.schema[c].dataType.simpleString()}" for i, c in enumerate(rest)] + ["_text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, held, chars = 0, [], 0
            for k, page in enumerate(batch.column("_html")):
                held.append(page.as_py())
                chars += len(held[-1])
                if len(held) == PAGES_AT_ONCE or chars > CHARS_AT_ONCE or k + 1 == len(batch):
                    own = batch.slice(first, len(held)).select([f"_{i}" for i in range(len(rest))])
                    yield own.append_column("_text", pa.array(extract(held, shared.value), pa.string()))
                    first, held, chars = k + 1, [], 0

    given = pages.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(rest)], F.coalesce(html, F.lit("")).alias("_html"))
    return given.mapInArrow(run, fields).withColumnsRenamed({f"_{i}": c for i, c in enumerate(rest)} | {"_text": text})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return main_text(pages, fit_forest(spark)).withColumn("n_chars", F.length("text").cast("long"))
