"""Connected components of a graph of links, by union-find and star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.staging import Staging


def _shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links of one batch: what is left is a forest, each
    node with the smallest node it reaches within the batch."""
    for batch in batches:
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            root = x
            while parent.get(root, root) != root:
                root = parent[root]
            while parent.get(x, x) != root:
                parent[x], x = root, parent[x]
            return root

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
            parent.setdefault(min(a, b), min(a, b))
        nodes = [x for x in parent if find(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([find(x) for x in nodes], pa.int64())], names=["node", "root"])


def components(links: DataFrame, staging: Staging) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (two long columns) that is
    not itself the smallest node of its component; ``root`` is that smallest one.

    Union-find inside each task first reduces the links to forests. Then each
    round points all larger neighbours of a node, and after that the node
    itself and its smaller neighbours, at its smallest neighbour, until nothing
    changes. The number of rounds grows with the logarithm of the longest
    chain, and no task needs all links of a node together.
    """
    a, b = links.columns
    tree = links.where(F.col(a) != F.col(b)).mapInArrow(_shrink, "node long, root long")
    tree = staging.write(tree.distinct(), "links")
    state = None
    while True:
        both = tree.unionByName(tree.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                              F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("x"))
        tree = staging.write(smaller.select("x.*").where("node != root").distinct(), "links")
        now = tree.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return tree
        state = now
