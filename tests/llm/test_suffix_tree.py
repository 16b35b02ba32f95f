"""Suffix tree scores against a tree of plain dictionaries."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeaudit.llm import suffix_tree
from storeaudit.llm.suffix_tree import (DISCOUNT, EVIDENCE, LEAST, WORTH, frequent_marks, joined, marks, passes, score_texts, sieve,
                                        sliced, word_hashes)


def plain_tree(texts: list[list[str]]):
    """Function of a word and the words before it: its probability in a tree learnt from ``texts``."""
    runs = Counter(tuple(t[i:i + n]) for t in texts for n in range(1, 8) for i in range(len(t) - n + 1))
    total, words = sum(map(len, texts)), sum(len(r) == 1 for r in runs)
    known = {r: (runs[r] + 1) / (total + words + 1) for r in runs if len(r) == 1 and runs[r] >= LEAST}
    left, stored, length = {}, {}, 2
    while known:
        after: dict[tuple, dict] = {}
        for run, n in runs.items():
            if len(run) == length and n >= LEAST and run[:-1] in known and run[1:] in known:
                expected = runs[run[:-1]] * known[run[1:]]
                surplus = math.log(n / expected)
                if surplus >= WORTH and n * surplus - n + expected >= EVIDENCE:
                    after.setdefault(run[:-1], {})[run] = known[run[1:]]
        known_next = {}
        for context, found in after.items():
            size = runs[context]
            share = 1 - sum(runs[r] - DISCOUNT for r in found) / size
            chances = {r: (runs[r] - DISCOUNT) / size + share * p for r, p in found.items()}
            rest = size - sum(runs[r] for r in found)
            if sum(runs[r] * math.log(chances[r] / found[r]) for r in found) + rest * math.log(share) >= EVIDENCE:
                left[context] = share
                known_next |= chances
        stored |= known_next
        known, length = known_next, length + 1

    def chance(before: tuple, word: str) -> float:
        for start in range(len(before)):
            context = before[start:]
            if (*context, word) in stored:
                return stored[(*context, word)]
            if context in left:
                return left[context] * chance(context[1:], word)
        return (runs[word,] + 1) / (total + words + 1)

    return chance, max(map(len, left), default=0)


def test_scores_equal_those_of_a_plain_tree(spark):
    # made-up texts: random words, among which some phrases come again and again
    draw = random.Random(3)
    words, phrases = [f"w{k}" for k in range(30)], ["red green blue", "dark green leaf", "w1 w2 w3 w4", "w5 w2 w9 w4"]
    texts = [" ".join(draw.choice(phrases) if draw.random() < 0.2 else draw.choice(words) for _ in range(60)) for _ in range(150)]
    split = [[*t.split(), "\n"] for t in texts]
    chance, deepest = plain_tree(split[:120])
    assert deepest >= 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["score"] for r in score_texts(docs, docs["doc_id"] < 120).collect()}
    for k, tokens in enumerate(split):
        want = sum(math.log10(chance(tuple(tokens[max(0, i - 6):i]), w)) for i, w in enumerate(tokens))
        assert found[k] == pytest.approx(want)


def test_rare_runs_are_left_out_before_frequent_ones_are_counted(spark):
    # made-up texts: one pair comes LEAST times, spread over the partitions, another once less, and many come once
    texts = [f"red green x{k} y{k} " + ("dark leaf " if k else "") for k in range(LEAST)]
    docs = spark.createDataFrame([(t.encode(),) for t in texts], "text binary").repartition(4)
    every = spark.sparkContext.broadcast(np.full(1 << 10, 2**64 - 1, np.uint64))
    found = {r["run"] for r in frequent_marks(docs, 2, every).collect()}
    red, green = word_hashes(b"red green ")[0]
    assert found == {int(marks(joined(np.array([red]), np.array([green])))[0])}


def test_a_sieve_stays_selective_when_there_are_many_runs(spark):
    bits = sieve(spark.range(8_000_000).select(F.xxhash64("id").alias("run")))
    others = np.random.default_rng(5).integers(0, 2**63, 100_000, np.uint64)
    assert passes(bits, others).mean() < 0.15


def test_few_rare_runs_pass_a_sieve_by_chance_and_none_is_lost(spark):
    runs = spark.range(4_000_000).select(F.xxhash64("id").alias("run"))
    bits = sieve(runs)
    others = np.random.default_rng(6).integers(0, 2**63, 100_000, np.uint64)
    assert passes(bits, others).mean() < 0.08
    assert passes(bits, runs.limit(100_000).toPandas()["run"].to_numpy().view(np.uint64)).all()


def test_scores_do_not_depend_on_how_many_runs_are_held_in_memory(spark, monkeypatch):
    # made-up texts, some with words that learning never sees, one empty, one null, ids that repeat
    draw = random.Random(4)
    texts = [" ".join(draw.choice(["red green blue", "dark leaf", f"w{draw.randrange(20)}"]) for _ in range(50)) for _ in range(80)]
    docs = spark.createDataFrame([*((k // 2, t) for k, t in enumerate(texts)), (70, ""), (71, None), (72, "never seen red green")],
                                 "doc_id bigint, text string").repartition(3)
    columns = ["doc_id", "n_tokens", "n_known", "base_score", "score"]
    held = sorted(map(tuple, score_texts(docs, docs["doc_id"] < 30).select(columns).collect()))
    monkeypatch.setattr(suffix_tree, "HELD_RUNS", 3)
    found = sorted(map(tuple, score_texts(docs, docs["doc_id"] < 30).select(columns).collect()))
    assert len(found) == len(held) == 83
    assert all(a == pytest.approx(b) for a, b in zip(found, held))


def test_runs_to_look_up_take_eight_bytes_each_and_a_row_for_each_slice():
    runs = np.random.default_rng(7).integers(0, 2**64, 200_000, np.uint64, endpoint=False)
    slices, wanted = sliced(runs, np.arange(200_000) % 5000)
    assert len(slices) == len(wanted) == 1024
    assert len(wanted.flatten()) == 200_000 and wanted.nbytes < 8.1 * 200_000
