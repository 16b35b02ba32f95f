"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeaudit.llm.staging import written


def _attach_to_smallest(links: DataFrame, above: str) -> DataFrame:
    """Link every neighbour ``b`` of ``a`` (rows where ``above`` holds) to a's smallest neighbour or a."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return links.join(smallest, "a").filter(above).select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node of its component.

    Alternates two steps until nothing changes: hang all larger neighbours of a node
    on its smallest one, then do the same among the smaller neighbours.  Every step
    is a partial aggregate and a join with a table of one row per node, so a node
    with very many links is split like any skewed join key.  Each round is written to
    the shared work folder, which also cuts the lineage.
    """
    state, links = None, links.select("a", "b").filter("a != b").distinct()
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _attach_to_smallest(both, "b > a").filter("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _attach_to_smallest(down, "true").union(
            down.groupBy("a").agg(F.min("b").alias("b"))).filter("a != b").distinct()
        links = written(small, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
