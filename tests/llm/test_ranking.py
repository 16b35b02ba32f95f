"""Ranked search against a plain score of every document for every query."""

import math
import random
import re
from collections import Counter

from storeaudit.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs: list[tuple], queries: dict, k: int) -> list[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    total, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries.items():
        found = []
        for i, c in counts:
            m = 10 + 90 * c.total() * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            found.append((-score, i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(f for f in found if f[0] < 0)[:k])]
    return sorted(out)


def test_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SEGMENT_TERMS", 3_000)
    draw = random.Random(2)
    words = [f"w{k}" for k in range(300)] + ["Ünï", "É", "a_b", "x-Y", "naïve", "１２"]
    shares = [1 / (k + 1) for k in range(len(words))]
    docs = [(k, " ".join(draw.choices(words, shares, k=draw.choice([0, 1, 5, 40, 400])))) for k in range(600)]
    docs += [(1000 + k, docs[3 + k % 2][1]) for k in range(300)] + [(2000, None), (2001, ""), (2002, "!?"), (2003, "rare " * 5_000)]
    queries = {k: " ".join(draw.choices(words, k=12)) for k in range(12)} | {50: None, 51: "", 52: "unknown", 53: "rare W0 w0", 54: docs[3][1]}
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries.items()], "item_id bigint, text string, doc_id int")
    expected = brute(docs, queries, 10)
    assert sorted(map(tuple, ranking.ranked(table, asked).collect())) == expected
    assert sorted(map(tuple, ranking.ranked(table, asked, at_once=5).collect())) == expected


def test_repeated_queries_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "two three"), (3, "four")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(7, "one"), (7, "three"), (7, None)], "item_id bigint, text string")
    assert [tuple(r)[:3] for r in ranking.ranked(docs, asked).orderBy("rank").collect()] == [(7, 1, 1), (7, 2, 2)]
    more = docs.union(spark.createDataFrame([(None, "one two"), (1, "one two")], docs.schema))
    assert [tuple(r)[:3] for r in ranking.ranked(more, asked.limit(1)).orderBy("rank").collect()] == [(7, 1, None), (7, 2, 1), (7, 3, 1)]
    assert ranking.ranked(docs.limit(0), asked).count() == ranking.ranked(docs, asked.limit(0)).count() == 0
