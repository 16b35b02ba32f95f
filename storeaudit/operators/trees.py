"""Totals over parent links of any depth, loops included.

The 2^k-th ancestor of every node is found by joining the links with themselves, so a
chain takes as many rounds as its length has binary digits and no list of ancestors is
ever made.  Each round is written to the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeaudit.session import written_once


def _doubled(links: DataFrame) -> DataFrame:
    """Links (id, up) of twice the length; those that leave the tree end."""
    above = links.select(F.col("id").alias("up"), F.col("up").alias("top"))
    return links.select("id", "up").join(above, "up").select("id", F.col("top").alias("up"))


def loop_nodes(links: DataFrame) -> DataFrame:
    """Ids of the nodes from which following ``links`` (id, up) leads back to them.

    ``links`` holds at most one row per id.  As long as a path that ends is left, some end
    in every round; once none do, the rest lead into loops, and when links are longer than
    there are nodes left, their upper ends are the nodes of the loops.
    """
    far, length = links.filter(F.col("up").isNotNull()), 1
    left, before = far.count(), None
    while left and (left != before or length < left):
        far, length, before = written_once(_doubled(far), "ancestors"), 2 * length, left
        left = far.count()
    return far.select(F.col("up").alias("id")).distinct()


def _sums(links: DataFrame, nodes: DataFrame, values: list[str]) -> DataFrame:
    """Per node the sums of ``values`` over itself and all nodes beneath it; ``links`` hold no loop."""
    far = links.filter(F.col("up").isNotNull())
    while not far.isEmpty():
        # sums reach 2^k levels down; those of the nodes 2^k levels below add as many
        beneath = far.join(nodes, "id").groupBy(F.col("up").alias("id")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        nodes = written_once(nodes.join(beneath, "id", "left").select(
            "id", *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]), "subtree-sums")
        far = written_once(_doubled(far), "ancestors")
    return nodes


def _loop_sums(loops: DataFrame, sums: DataFrame, values: list[str]) -> DataFrame:
    """Per node of a loop (id, up) the sums over the whole loop and everything that hangs on it."""
    names = loops.select("id", "up", F.least("id", "up").alias("name"))
    left, length = loops.count(), 1
    while length < left:
        above = names.select(F.col("id").alias("up"), F.col("up").alias("top"), F.col("name").alias("_name"))
        names = written_once(names.join(above, "up").select("id", F.col("top").alias("up"), F.least("name", "_name").alias("name")),
                             "loop-names")
        length *= 2
    whole = names.join(sums, "id").groupBy("name").agg(*[F.sum(v).alias(v) for v in values])
    return names.select("id", "name").join(whole, "name").select("id", *values)


def totals_beneath(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(id, values) of every node that is a parent: sums over all nodes beneath it.

    ``nodes`` holds unique ids, ``parent`` and the ``values`` to add up.  A node lies
    beneath another if following parents leads there; it counts once, and never beneath
    itself.  A parent that is NULL or no node ends the way.
    """
    links = nodes.select("id", F.col("parent").alias("up"))
    known = links.select(F.col("id").alias("up"))
    parents = written_once(links.join(known, "up", "left_semi").select(F.col("up").alias("id")).distinct(), "parents")
    # nodes without children are added to their parent first, so that only parents take part in the rounds
    inner = written_once(nodes.join(parents, "id", "left_semi").select(
        "id", F.col("parent").alias("up"), *[F.col(v).alias(f"own_{v}") for v in values]), "inner-nodes")
    leaves = (nodes.join(parents, "id", "left_anti").groupBy(F.col("parent").alias("id"))
              .agg(*[F.sum(v).alias(v) for v in values]))
    start = inner.join(leaves, "id", "left").select("id", *[(F.col(f"own_{v}") + F.coalesce(v, F.lit(0))).alias(v) for v in values])
    links = written_once(inner.select("id", "up").join(parents.select(F.col("id").alias("up")), "up", "left_semi"), "inner-links")
    looped = written_once(links.join(loop_nodes(links), "id", "left_semi"), "loops")
    sums = _sums(links.join(looped.select("id"), "id", "left_anti"), written_once(start, "direct-sums"), values)
    if not looped.isEmpty():
        sums = sums.join(looped, "id", "left_anti").select("id", *values).union(_loop_sums(looped, sums, values))
    return sums.join(inner, "id").select("id", *[(F.col(v) - F.col(f"own_{v}")).alias(v) for v in values])
