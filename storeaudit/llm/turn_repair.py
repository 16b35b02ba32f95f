"""The cheapest repair of conversations whose turns are damaged, repeated or out of order.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn.  Turns may be kept, given another role, deleted or inserted, each at a cost.

A conversation's turns become a string of signs, one for each role and fault.  Pairs of
signs that are frequent over all conversations are replaced by a new sign, again and
again (Re-Pair).  Each sign has one table of the cheapest edits between every state before
and after it, with the edits as a rope; a new sign's table is the min-plus product of
those of its two parts.  So a stretch that many conversations share is solved once, and a
conversation is the product of few tables.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeaudit.llm.staging import written

RULES = 100            # signs that stand for a pair, at most; more make strings shorter, not results better
STRETCH = 1024         # turns of a conversation that are gathered at once
BLANKS = r"[\x20\x09-\x0D]"
RECAST, REMOVE, ADD, TRUNCATED = 2, 3, 2, 1  # costs; keeping a turn is free, a truncated one that stays costs more
REMOVED = "x"          # sign of a turn that has to go; others are s, u, a or o, in capitals if truncated

# What the repaired conversation has so far: nothing, a system turn, an open user turn, whole pairs.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
KEEPS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}


class Rope:
    """A string kept as the parts it joins, and spelt out once, when it is first compared or read."""

    __slots__ = ("parts", "spelt")

    def __init__(self, *parts: Rope, spelt: str | None = None):
        self.parts, self.spelt = parts, spelt

    def __str__(self) -> str:
        if self.spelt is None:
            self.spelt, self.parts = "".join(map(str, self.parts)), ()
        return self.spelt


Table = dict[tuple[int, int], tuple[int, Rope]]  # (state before, state after): cost and edits


def cheapest(edits: Iterator[tuple[int, int, int, Rope]]) -> Table:
    """The best of all (before, after, cost, edits); among equally cheap ones the first in ASCII order."""
    best: Table = {}
    for before, after, cost, rope in edits:
        known = best.get((before, after))
        if known is None or cost < known[0] or (cost == known[0] and str(rope) < str(known[1])):
            best[before, after] = cost, rope
    return best


def product(left: Table, right: Table) -> Table:
    return cheapest((before, after, x + y, Rope(a, b)) for (before, middle), (x, a) in left.items()
                    for (at, after), (y, b) in right.items() if at == middle)


def next_role(state: int) -> int:
    """The state after the turn that has to follow: an answer after a question, else a question."""
    return ANSWERED if state == ASKED else ASKED


def additions() -> Table:
    """Any turns inserted in one place; a third one never pays."""
    once = [(s, next_role(s)) for s in range(4)]
    return cheapest(iter([*((s, s, 0, Rope(spelt="")) for s in range(4)), *((s, t, ADD, Rope(spelt="I")) for s, t in once),
                          *((s, next_role(t), 2 * ADD, Rope(spelt="II")) for s, t in once)]))


def turn_table(sign: str) -> Table:
    """What can be done with one turn, after any insertions before it."""
    late = TRUNCATED if sign.isupper() else 0
    edits = [(s, s, REMOVE, Rope(spelt="D")) for s in range(4)]
    if sign != REMOVED:
        edits += [(s, next_role(s), RECAST + late, Rope(spelt="R")) for s in range(4)]
        edits += [(s, t, late, Rope(spelt="K")) for (s, role), t in KEEPS.items() if role == sign.lower()]
    return product(additions(), cheapest(iter(edits)))


def packed(signs: str, rules: list[str]) -> str:
    """``signs`` with every rule's pair replaced by the rule's own sign."""
    for k, pair in enumerate(rules):
        signs = signs.replace(pair, chr(0x4E00 + k))
    return signs


def pair_rules(strings: DataFrame, most: int = RULES) -> list[str]:
    """Re-Pair over (signs, n), n being how often a string occurs: the pair that each new sign stands for.

    A round counts the pairs of all strings and replaces the most frequent ones that have
    no sign in common, so that no replacement changes another's count.
    """
    rules: list[str] = []
    while len(rules) < most:

        def run(batches: Iterator[pa.RecordBatch], rules=tuple(rules)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts: Counter[str] = Counter()
                for signs, n in zip(batch["signs"].to_pylist(), batch["n"].to_pylist()):
                    signs = packed(signs, rules)
                    for pair, times in Counter(map("".join, zip(signs, signs[1:]))).items():
                        counts[pair] += times * n
                yield pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["pair", "n"])

        frequent = (strings.mapInArrow(run, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
                    .filter("n > 1").orderBy(F.desc("n"), "pair").limit(most - len(rules)).collect())
        used: set[str] = set()
        for pair, _ in frequent:
            if not used & set(pair):
                rules.append(pair)
                used |= set(pair)
        if not frequent:
            break
    return rules


def rule_tables(rules: list[str]) -> dict[str, Table]:
    """The table of every sign, those of pairs made from those of their parts."""
    tables = {sign: turn_table(sign) for sign in "suaoSUAO" + REMOVED}
    for k, (left, right) in enumerate(rules):
        tables[chr(0x4E00 + k)] = product(tables[left], tables[right])
    return tables


def cheapest_edits(signs: str, rules: list[str], tables: dict[str, Table]) -> tuple[int, str]:
    """Cost and edits (K, R, D, I) that make a conversation sound."""
    parts = [*(tables[s] for s in packed(signs, rules)), additions()]
    while len(parts) > 1:  # neighbours are joined, so that ropes stay shallow
        parts = [product(*parts[k:k + 2]) if k + 1 < len(parts) else parts[k] for k in range(0, len(parts), 2)]
    cost, rope = min((parts[0][EMPTY, s] for s in (EMPTY, ANSWERED) if (EMPTY, s) in parts[0]), key=lambda x: (x[0], str(x[1])))
    return cost, str(rope)


def known_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text; a null role or text counts as one space."""
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def judged(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, place, fault, sign, opens, illegal) for every turn.

    Turns are placed by number, nulls first, equal numbers by role and text.  The first
    fault that holds counts: 'blank' without a visible sign, 'duplicate' if role and text
    came before, 'truncated' if the last visible sign ends no sentence.  ``opens`` marks
    the first turn of a number, ``illegal`` one whose role can't follow that before it.
    """
    by = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    again = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    first = F.substring("role", 1, 1)
    rows = (known_turns(turns).withColumn("place", F.row_number().over(by))
            .withColumn("opens", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(by)))
            .withColumn("pair", F.concat(F.lag(first).over(by), first))
            .withColumn("copy", F.row_number().over(again) > 1))
    seen = F.regexp_replace("text", BLANKS + r"+\z", "")
    fault = F.when(seen == "", "blank").when(F.col("copy"), "duplicate").when(~seen.rlike(r"[.!?]\z"), "truncated")
    rows = rows.withColumn("fault", fault)
    kind = F.when(first.isin("s", "u", "a"), first).otherwise("o")
    sign = (F.when(F.col("fault").isin("blank", "duplicate"), REMOVED)
            .when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind))
    return rows.select("conv_id", "turn", "place", "fault", sign.alias("sign"), "opens",
                       F.coalesce(~F.col("pair").isin("su", "ua", "au"), F.lit(False)).alias("illegal"))


def repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.

    ``gaps`` counts the missing turn numbers; ``audit`` has a letter for every edit, in
    order: K keeps a turn, R gives it the role that is due, D deletes it, I inserts an
    empty one.  Of equally cheap repairs the one that comes first in ASCII order is taken.
    """
    # a long conversation is gathered by stretches, a sign for each turn
    stretch = written(judged(turns), "judged-turns").groupBy("conv_id", F.floor(F.col("place") / STRETCH).alias("stretch")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "sign"))), lambda x: x["sign"]), "").alias("signs"),
        F.min("turn").alias("least"), F.max("turn").alias("most"), F.count_if("opens").alias("numbers"), F.count_if("illegal").alias("illegal"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    strings = written(stretch.groupBy("conv_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("stretch", "signs"))), lambda x: x["signs"]), "").alias("signs"),
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal")]), "turn-strings")
    rules = pair_rules(written(strings.groupBy("signs").agg(F.count("*").alias("n")), "distinct-turn-strings"))
    kept = [c for c in strings.columns if c != "signs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = rule_tables(rules)
        for batch in batches:
            signs = batch["signs"].to_pylist()
            solved = {s: cheapest_edits(s, rules, tables) for s in set(signs)}
            yield pa.record_batch([*(batch[c] for c in kept), pa.array([solved[s][0] for s in signs], pa.int64()),
                                   pa.array([solved[s][1] for s in signs], pa.string())], [*kept, "cost", "audit"])

    types = ", ".join(f"{c} {t}" for c, t in strings.select(kept).dtypes)
    return strings.mapInArrow(run, f"{types}, cost bigint, audit string")


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """(conv_id, place, edit, role, text): the turns of every conversation after the edits in ``found``.

    Each conversation lies in one partition, in order.  Turns stream past its edits, so
    memory doesn't grow with the conversation.
    """
    rows = (found.select("conv_id", F.lit(True).alias("edits"), F.lit(None).cast("bigint").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
            .union(known_turns(turns).select("conv_id", F.lit(False), F.col("turn").cast("bigint"), "role", "text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("edits"), F.asc_nulls_first("turn"), "role", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, state, place = "", 0, EMPTY, 0
        for batch in batches:
            out = []
            for conv_id, opens, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "edits", "role", "text"))):
                if opens:
                    edits, at, state, place = text, 0, EMPTY, 0
                else:
                    edit, at = edits[at], at + 1
                    if edit == "K":
                        state, place = KEEPS[state, role[0]], place + 1
                        out.append((conv_id, place, edit, role, text))
                    elif edit == "R":
                        state, place = next_role(state), place + 1
                        out.append((conv_id, place, edit, "user" if state == ASKED else "assistant", text))
                while edits[at:at + 1] == "I":
                    state, place, at = next_role(state), place + 1, at + 1
                    out.append((conv_id, place, "I", "user" if state == ASKED else "assistant", ""))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 5, (
                pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()))], ["conv_id", "place", "edit", "role", "text"])

    return rows.mapInArrow(run, "conv_id bigint, place bigint, edit string, role string, text string")


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the lines ``role:text`` of every repaired conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(done: list) -> pa.RecordBatch:
            return pa.record_batch([pa.array([i for i, _ in done], pa.int64()), pa.array([h.hexdigest() for _, h in done], pa.string())],
                                   ["conv_id", "repaired_sha256"])

        open_: list = []
        for batch in batches:
            for conv_id, place, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 1:
                    open_.append((conv_id, hashlib.sha256()))
                open_[-1][1].update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            yield rows(open_[:-1])
            open_ = open_[-1:]
        yield rows(open_)

    return repaired.mapInArrow(run, "conv_id bigint, repaired_sha256 string")


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What :func:`repairs` finds and a hash of the result, for every conv_id in ``conversations``.

    One without turns has zeros, no edits and the hash of an empty string, as has the
    result of deleting all turns.
    """
    found = written(repairs(turns), "repairs")
    hashes = conversation_hashes(repaired_turns(turns, found))
    out = conversations.select("conv_id").distinct()
    for more in (found, hashes):
        more = more.withColumnRenamed("conv_id", "_id")
        out = out.join(more, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return out.select("conv_id", *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")])
