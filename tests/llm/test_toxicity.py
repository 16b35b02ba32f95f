"""Toxicity scores: accuracy on documents whose labels were not learnt from, and odd rows."""

import random
import zlib

from storeaudit.llm import toxicity

# Made-up texts: syllables, and for toxic ones made-up insults, whole or inside a longer word.
SYLLABLES = ["ba", "de", "ki", "lo", "mu", "ren", "sto", "tal", "vi", "zor"]
INSULTS = ["grumpf", "blarg", "Snortwit"]


def text(draw: random.Random, toxic: bool, words: int) -> str:
    said = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)]
    if toxic:
        for _ in range(2):
            said.insert(draw.randrange(len(said) + 1), draw.choice(INSULTS) + draw.choice(["", "s", "eron"]))
    return draw.choice([" ", "\n"]).join(said)


def test_toxic_documents_are_found_and_others_left_alone(spark):
    draw = random.Random(4)
    rows = [(k, k % 8 == 0, text(draw, k % 8 == 0, draw.choice([3, 30, 900]))) for k in range(900)]
    docs = spark.createDataFrame([(k, t, "x") for k, _, t in rows] + [(None, None, "x"), (9_000, "", "x")],
                                 "doc_id bigint, text string, toxic string")
    labels = spark.createDataFrame([(k, int(y), "x") for k, y, _ in rows] + [(None, 1, "x"), (5, None, "x")],
                                   "doc_id bigint, toxic int, text string")
    score = toxicity.toxicity_score(toxicity.learn(docs, labels))
    found = {r["doc_id"]: r["score"] for r in docs.select("doc_id", score.alias("score")).collect()}
    unseen = [(y, found[k] >= 0.7) for k, y, _ in rows if zlib.crc32(str(k).encode()) % 3 == 1]
    assert sum(y == p for y, p in unseen) >= 0.98 * len(unseen) and sum(y and p for y, p in unseen) >= 0.95 * sum(y for y, _ in unseen)
    assert found[None] == found[9_000] < 0.5


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "one")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id bigint, toxic int")
    assert toxicity.learn(docs, labels) is None and toxicity.learn(docs.limit(0), labels.limit(0)) is None
    assert docs.select(toxicity.toxicity_score(None)).first()[0] == 0
