"""Connected components of a link table, without gathering it in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); the component is its least node.

    Parallel union-find: each round hooks every node onto the least node it is
    linked with (grouped minima, which combine before the shuffle), then halves
    the paths to the roots, until every link lies within one tree. An empty
    link table gives no rows; a link of a node with itself or a null changes nothing.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    parent = stored(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.min("b"), F.first("a")).alias("parent")), "forest")
    while True:
        parent = _flatten(parent)
        left = parent.toDF("a", "ra")
        right = parent.toDF("b", "rb")
        open_links = stored(links.join(left, "a").join(right, "b").where("ra <> rb")
                            .select(F.greatest("ra", "rb").alias("root"),
                                    F.least("ra", "rb").alias("onto")).distinct(), "open-links")
        if open_links.isEmpty():
            return parent.withColumnRenamed("parent", "component")
        hooks = open_links.groupBy(F.col("root").alias("node")).agg(F.min("onto").alias("onto"))
        parent = stored(parent.join(hooks, "node", "left")
                        .select("node", F.coalesce("onto", "parent").alias("parent")), "forest")


def _flatten(parent: DataFrame) -> DataFrame:
    """Point every node at its root; parents are never greater than their nodes, so paths end."""
    while True:
        above = parent.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        higher = stored(parent.join(above, "parent", "left")
                        .select("node", F.coalesce("above", "parent").alias("next"), "parent"), "forest")
        parent = higher.select("node", F.col("next").alias("parent"))
        if higher.where("next <> parent").isEmpty():
            return parent
