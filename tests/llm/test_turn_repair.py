"""Conversation repair against a search over all edits of short conversations."""

import hashlib
import random
import re
from itertools import product

import pytest

from storeaudit.llm import turn_repair

TEXTS = ["Yes.", "No", "", " \t", "Why?", None]  # made-up turns: whole, truncated, blank and null ones
ROLES = ["user", "assistant", "system", "tool", None]


def brute(turns: list[tuple]) -> dict:
    """Counts and the cheapest edits of one conversation, by trying every combination."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    faults = []
    for k, (_, role, text) in enumerate(rows):
        seen = text.strip(" \t\n\r\v\f")
        faults.append("blank" if not seen else "duplicate" if (role, text) in [r[1:] for r in rows[:k]]
                      else "" if seen[-1] in ".!?" else "truncated")
    best = None
    kinds = [["D"] if f in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for f in faults]
    for edits in product(*kinds):
        for gaps in product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
            roles, audit, cost, said = "", "", 0, []
            for k, gap in enumerate(gaps):
                for role in gap:
                    roles, audit, cost = roles + role, audit + "I", cost + 2
                    said.append({"u": "user:", "a": "assistant:"}[role])
                if k < len(rows):
                    edit, (_, role, text) = edits[k], rows[k]
                    audit += edit[0]
                    cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (edit != "D" and faults[k] == "truncated")
                    if edit != "D":
                        role = {"K": role, "Ru": "user", "Ra": "assistant"}[edit]
                        roles += role[0]
                        said.append(f"{role}:{text}")
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(said)
    numbers = {t for t, _, _ in rows if t is not None}
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
            "cost": best[0], "audit": best[1], "repaired_sha256": hashlib.sha256(best[2].encode()).hexdigest()}


def test_every_conversation_gets_its_cheapest_repair(spark):
    draw = random.Random(5)
    talks = {k: [(draw.choice([None, 0, 1, 2, 5, 9]), draw.choice(ROLES[:2] * 3 + ROLES), draw.choice(TEXTS[:2] * 3 + TEXTS))
                 for _ in range(draw.randint(1, 3))] for k in range(60)}
    rows = [(k, *turn, "x") for k, turns in talks.items() for turn in turns]
    schema = "conv_id bigint, turn bigint, role string, text string, cost string"  # a further column with a clashing name
    ids = spark.createDataFrame([(k,) for k in [*talks, 900, 900]], "conv_id bigint")
    found = {r["conv_id"]: r.asDict() for r in turn_repair.repair_digests(spark.createDataFrame(rows, schema), ids).collect()}
    assert len(found) == len(talks) + 1
    for k, turns in talks.items():
        assert found[k] == {"conv_id": k, **brute(turns)}, turns
    assert found[900]["cost"] == 0 and found[900]["audit"] == "" and found[900]["repaired_sha256"] == hashlib.sha256().hexdigest()


def test_long_conversation_and_empty_table(spark):
    # made-up turns: 5,000 in order, one answer missing near the end
    rows = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(5_000) if k != 4_001]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    row = turn_repair.repairs(turns).first()
    assert (row["cost"], row["gaps"], row["illegal"]) == (2, 1, 1)
    assert row["audit"].count("I") + row["audit"].count("R") == 1 and len(row["audit"]) == 5_000
    assert turn_repair.repair_digests(turns.limit(0), turns.limit(0)).count() == 0


@pytest.mark.parametrize("signs", ["uaua" * 9, "xUAosu", "sOaAxxu" * 5, ""])
def test_pairs_do_not_change_the_result(signs):
    plain = turn_repair.cheapest_edits(signs, [], turn_repair.rule_tables([]))
    rules = ["ua", chr(0x4E00) * 2, "xx", "Oa"]
    assert turn_repair.cheapest_edits(signs, rules, turn_repair.rule_tables(rules)) == plain
