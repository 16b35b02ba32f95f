"""Totals beneath parents against a plain walk, on deep chains and loops."""

import random

from pyspark.sql import functions as F

from storeaudit.operators.trees import totals_beneath


def test_totals_equal_a_walk(spark):
    draw = random.Random(1)
    parent = {f"n{k}": f"n{draw.randrange(k)}" if k % 9 else None for k in range(1, 60)}
    parent |= {f"c{k}": f"c{k - 1}" for k in range(70)} | {"n0": "nowhere"}  # a chain that starts nowhere
    parent |= {"a": "b", "b": "c", "c": "a", "x": "a", "y": "x", "z": "z", "zz": "z", "p": "q", "q": "p"}  # loops of 3, 1 and 2
    size = {n: draw.randrange(10) for n in parent}
    want = {}
    for node in parent:
        seen, at = set(), parent[node]
        while at in parent and at not in seen:
            seen.add(at)
            if at != node:
                want[at] = want.get(at, 0) + size[node]
            at = parent[at]
    rows = spark.createDataFrame([(n, parent[n], size[n]) for n in parent], "id string, parent string, size bigint")
    found = {r["id"]: r["size"] for r in totals_beneath(rows, ["size"]).collect()}
    assert {n: s for n, s in found.items() if s} == {n: s for n, s in want.items() if s}
    assert totals_beneath(rows.filter(F.lit(False)), ["size"]).count() == 0
