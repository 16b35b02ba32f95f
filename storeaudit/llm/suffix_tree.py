"""Log probability of documents under a probabilistic suffix tree learnt from the corpus.

The tree holds contexts of different lengths.  A word is stored after a context where it
surely and clearly comes more often than the next shorter context says, and a context is
kept only if its stored words explain the corpus better than the shorter one.  A word is
predicted from the longest context in the tree that ends right before it; a share of
every distribution is left to the shorter context, down to the plain word counts.

Contexts and the words after them are runs of words, known by a hash and kept in tables.
Runs grow by a word at a time from those that were stored, until no longer one is worth
storing.  The log probability of a text is a sum of one weight for each run in it: a fixed
number of frequent runs is looked up in memory, all others in the slice of the table that
holds their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.llm.staging import table, written

HELD_RUNS = 300_000  # most frequent runs, looked up in memory; others in slices of their table
LEAST = 10           # occurrences of a word after a context that are learnt from
EVIDENCE = 10.0      # nats by which a count must contradict the shorter context's chance, and a context must gain
WORTH = 0.05         # nats that a stored word must gain each time it occurs
DISCOUNT = 0.5       # taken off every stored count and left to the shorter context
END = np.uint64(0xE7D)  # the token that closes a text; the hash of no word is likely to equal it
BATCH_BYTES = 8 << 20
ROW_BITS = 16        # a batch has at most this many bits of rows, so that a run and its row fit into eight bytes
CHUNK_BYTES = 1 << 20
SIEVE_BITS = 1 << 25  # at least; more runs get a larger sieve, up to 16 times this
KEY_BITS = 20
MARKED = 3           # most runs of up to this many words are rare, so they are first counted by short marks
SLICE_BITS = 10      # marks are 32 bits long, in slices by as many further bits

_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of a UTF-8 text that ends in white space; A-Z count as a-z.

    Running sums of byte times power give a word's polynomial as the difference at its
    ends, so no word is touched by itself.  Long texts are cut at white space.
    """
    powers = np.cumprod(np.full(CHUNK_BYTES, _BASE, np.uint64))
    inverse = np.cumprod(np.full(CHUNK_BYTES, pow(_BASE, -1, 1 << 64), np.uint64))
    raw, start, found = np.frombuffer(text.lower(), np.uint8), 0, []
    while start < len(raw):
        end = start + CHUNK_BYTES
        if end < len(raw):
            spaces = np.flatnonzero(_IS_SPACE[raw[start:end]])
            while not len(spaces):  # one word fills the chunk
                end += CHUNK_BYTES
                spaces = np.flatnonzero(_IS_SPACE[raw[start:end]])
            end = start + int(spaces[-1]) + 1
        part = raw[start:end]
        if len(part) > len(powers):
            powers = np.cumprod(np.full(len(part), _BASE, np.uint64))
            inverse = np.cumprod(np.full(len(part), pow(_BASE, -1, 1 << 64), np.uint64))
        edges = np.flatnonzero(np.diff(_IS_SPACE[part], prepend=True))
        first, last = edges[::2], edges[1::2]
        sums = np.append(np.uint64(0), np.cumsum((part.astype(np.uint64) + np.uint64(1)) * powers[:len(part)]))
        found.append((mixed((sums[last] - sums[first]) * inverse[first] + (last - first).astype(np.uint64)), first + start))
        start += len(part)
    hashes, places = zip(*found) if found else ([np.zeros(0, np.uint64)], [np.zeros(0, np.int64)])
    return np.concatenate(hashes), np.concatenate(places)


def token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with the tokens of their texts in one array, and where each text starts in it."""
    for batch in batches:
        first, held, size = 0, [], 0
        for row, text in enumerate(batch["text"]):
            held.append(text.as_py() or b"")
            size += len(held[-1]) + 1
            if size >= BATCH_BYTES or len(held) == 1 << ROW_BITS or row == batch.num_rows - 1:
                words, places = word_hashes(b"\n".join([*held, b""]))
                before = np.searchsorted(places, np.append(0, np.cumsum([len(t) + 1 for t in held])))
                starts = before + np.arange(len(before))  # an end closes every text before
                tokens = np.full(starts[-1], END)
                tokens[np.arange(len(words)) + np.repeat(np.arange(len(held)), np.diff(before))] = words
                yield batch.slice(first, len(held)), tokens, starts
                first, held, size = row + 1, [], 0


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): occurrences of every token, words given by their 64-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in token_batches(batches):
            words, counts = np.unique(tokens, return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": counts})

    return texts.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


class Weights:
    """Sums to add for runs held in memory.  Keys are spread evenly, so their first bits lead close to each."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.uint64(2**64 - 1)), values[order]
        self.opens = np.searchsorted(self.keys, np.arange(1 << KEY_BITS, dtype=np.uint64) << np.uint64(64 - KEY_BITS))

    def find(self, runs: np.ndarray) -> np.ndarray:
        """Row of each run in ``values``, -1 if absent."""
        at = self.opens[runs >> np.uint64(64 - KEY_BITS)]
        late = np.flatnonzero(self.keys[at] < runs)
        while len(late):
            at[late] += 1
            late = late[self.keys[at[late]] < runs[late]]
        return np.where((self.keys[at] == runs) & (at < len(self.values)), at, -1)


def joined(contexts: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Hashes of runs, from those of the same runs without their last and without their first word."""
    return mixed(contexts * np.uint64(_BASE) + endings)


def longer(runs: np.ndarray) -> np.ndarray:
    """Runs one word longer than those that end at each position; the first has no meaning."""
    return joined(np.append(runs[:1], runs[:-1]), runs)


def places(starts: np.ndarray) -> np.ndarray:
    """Each token's place in its text."""
    return np.arange(starts[-1]) - np.repeat(starts[:-1], np.diff(starts))


def sieve(runs: DataFrame) -> np.ndarray:
    """Two bits set for every ``run``.  It spares work only: runs that pass by chance are sorted out later."""
    size = SIEVE_BITS
    wanted = 8 * runs.count()
    while size < min(wanted, 16 * SIEVE_BITS):
        size *= 2
    probes = runs.select(F.explode(F.array("run", F.expr("run ^ shiftrightunsigned(run, 13)"))).alias("run"))
    found = probes.groupBy(F.expr(f"shiftright(run, 6) & {size // 64 - 1}").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(run & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def passes(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    def is_set(probes: np.ndarray) -> np.ndarray:
        at = (probes >> np.uint64(6)) & np.uint64(len(bits) - 1)
        return (bits[at] >> (probes & np.uint64(63))) & np.uint64(1) > 0

    found = is_set(runs)
    likely = runs[found]
    found[found] = is_set(likely ^ (likely >> np.uint64(13)))
    return found


def run_ends(tokens: np.ndarray, starts: np.ndarray, length: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs one word shorter than ``length``, and where those of ``length`` end of which both shorter ones pass."""
    runs = tokens
    for _ in range(length - 2):
        runs = longer(runs)
    frequent = passes(bits, runs)
    return runs, np.flatnonzero(frequent[1:] & frequent[:-1] & (places(starts)[1:] >= length - 1)) + 1


def marks(runs: np.ndarray) -> np.ndarray:
    return runs >> np.uint64(32 - SLICE_BITS)


def frequent_marks(texts: DataFrame, length: int, sent: Broadcast) -> DataFrame:
    """(run): marks of all runs of ``length`` words seen LEAST times, and of few others.

    A mark takes four bytes where a run with its context and ending takes twenty-four.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, starts in token_batches(batches):
            runs, ends = run_ends(tokens, starts, length, sent.value)
            found, n = np.unique(marks(longer(runs)[ends]), return_counts=True)
            found = np.repeat(found, np.minimum(n, LEAST))
            cuts = np.searchsorted(found, np.arange((1 << SLICE_BITS) + 1, dtype=np.uint64) << np.uint64(32))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), found.astype(np.uint32).view(np.int32))
            yield pa.record_batch({"slice": np.arange(1 << SLICE_BITS), "marks": lists}).filter(pa.array(np.diff(cuts) > 0))

    def count(part: pa.Table) -> pa.Table:
        found, n = np.unique(part["marks"].combine_chunks().flatten().to_numpy().view(np.uint32), return_counts=True)
        return pa.table({"run": found[n >= LEAST].astype(np.int64) + (part["slice"][0].as_py() << 32)})

    return texts.select("text").mapInArrow(mark, "slice bigint, marks array<int>").groupBy("slice").applyInArrow(count, "run bigint")


def run_counts(texts: DataFrame, length: int, shorter: DataFrame) -> DataFrame:
    """(run, context, ending, n): runs of ``length`` words seen LEAST times, without their last and their first word."""
    context = texts.sparkSession.sparkContext
    sent = context.broadcast(sieve(shorter))
    marked = None
    if length <= MARKED:
        marked = context.broadcast(sieve(written(frequent_marks(texts, length, sent), f"marks-of-{length}")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, starts in token_batches(batches):
            runs, ends = run_ends(tokens, starts, length, sent.value)
            found = longer(runs)[ends]
            if marked:
                often = passes(marked.value, marks(found))
                found, ends = found[often], ends[often]
            _, first, n = np.unique(found, return_index=True, return_counts=True)
            ends = ends[first]
            yield pa.record_batch({"context": runs[ends - 1].view(np.int64), "ending": runs[ends].view(np.int64), "n": n})

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = joined(*(batch[c].to_numpy().view(np.uint64) for c in ("context", "ending")))
            yield pa.record_batch([run.view(np.int64), *batch.columns], ["run", *batch.schema.names])

    schema = "context bigint, ending bigint, n bigint"
    return (texts.select("text").mapInArrow(count, schema).groupBy("context", "ending").agg(F.sum("n").alias("n"))
            .filter(F.col("n") >= LEAST).mapInArrow(name, f"run bigint, {schema}"))


def short_keys(runs: np.ndarray) -> np.ndarray:
    """What is kept of a run's hash beside its slice: the next 48 bits, in the upper bits of a number."""
    return (runs << np.uint64(SLICE_BITS)) >> np.uint64(ROW_BITS) << np.uint64(ROW_BITS)


def sliced(runs: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
    """Slices, and for each the runs to look up in it, every one with the row of the batch that it adds to."""
    order = np.argsort(runs)
    runs, rows = runs[order], rows[order]
    slices, cuts = np.unique(runs >> np.uint64(64 - SLICE_BITS), return_index=True)
    packed = (short_keys(runs) | rows.astype(np.uint64)).view(np.int64)
    return slices.astype(np.int64), pa.ListArray.from_arrays(pa.array(np.append(cuts, len(runs)), pa.int32()), packed)


def looked_up(wanted: pa.Table, weights: pa.Table) -> pa.Table:
    """(__row and sums) of all ``wanted`` runs of one slice that have weights."""
    lists = wanted["__wanted"].combine_chunks()
    packed = lists.flatten().to_numpy().view(np.uint64)
    rows = np.repeat(wanted["__row"].to_numpy(), lists.value_lengths().to_numpy()) + (packed & np.uint64((1 << ROW_BITS) - 1)).astype(np.int64)
    keys = short_keys(weights["run"].to_numpy().view(np.uint64))
    order = np.argsort(keys)
    keys, packed = np.append(keys[order], np.uint64(1)), packed >> np.uint64(ROW_BITS) << np.uint64(ROW_BITS)  # no key is 1
    at = np.searchsorted(keys[:-1], packed)
    found = np.flatnonzero(keys[at] == packed)
    at = order[at[found]]
    return pa.table({"__row": rows[found], **{f"__{c}": weights[c].to_numpy()[at] for c in ("known", "base", "weight")}})


def learnt(texts: DataFrame, words: DataFrame) -> tuple[DataFrame, int]:
    """(run, n, weight), and the words in the longest run: what each run adds to the log10 probability of a text, beside the plain word counts.

    ``words`` holds run, n and chance.  A kept context adds the share it leaves to shorter
    ones, and a word stored after it the difference of its own chance to that.
    """
    known, weights, length = words, words.select("run", "n", F.lit(0.0).alias("weight")).limit(0), 2
    while True:
        runs = written(run_counts(texts, length, known), f"runs-of-{length}")
        expected = F.col("size") * F.col("before")
        surplus = F.log(F.col("n") / expected)
        found = written(
            runs.join(known.select(F.col("run").alias("context"), F.col("n").alias("size")), "context")
            .join(known.select(F.col("run").alias("ending"), F.col("chance").alias("before")), "ending")
            .filter((surplus >= WORTH) & (F.col("n") * surplus - F.col("n") + expected >= EVIDENCE)), f"surplus-of-{length}")
        contexts = found.groupBy("context").agg(
            (1 - F.sum(F.col("n") - DISCOUNT) / F.first("size")).alias("left"), (F.first("size") - F.sum("n")).alias("others"))
        full = (F.col("n") - DISCOUNT) / F.col("size") + F.col("left") * F.col("before")
        found = found.join(contexts, "context").withColumn("chance", full)
        kept = found.groupBy("context").agg(
            F.first("size").alias("n"), F.first("left").alias("left"),
            (F.sum(F.col("n") * F.log(F.col("chance") / F.col("before"))) + F.first("others") * F.log(F.first("left"))).alias("gain")
        ).filter(F.col("gain") >= EVIDENCE)
        stored = written(found.join(kept.select("context"), "context", "left_semi"), f"stored-of-{length}")
        kept = kept.select(F.col("context").alias("run"), "n", F.log10("left").alias("weight"))
        weights = weights.union(kept).union(
            stored.select("run", "n", F.log10(F.col("chance") / F.col("before") / F.col("left"))))
        known, length = stored.select("run", "n", "chance"), length + 1
        if known.isEmpty():
            return weights, length - 2


def score_texts(docs: DataFrame, learns: Column) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows where ``learns`` holds.

    Adds n_tokens, n_known (tokens seen in learning), train_tokens, base_score (log10
    probability by word counts plus one) and score (by the suffix tree) to all columns
    but text.  A null text counts as empty: its end token is scored.
    """
    texts = docs.withColumn("text", F.col("text").cast("binary"))
    counts = written(word_counts(texts.filter(learns)), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = counts.select(F.col("word").alias("run"), "n", ((F.col("n") + 1) / F.lit(float(total + distinct + 1))).alias("chance"))
    weights, longest = learnt(texts.filter(learns), words.filter(F.col("n") >= LEAST))
    runs = written(
        words.select("run", "n", F.lit(1).alias("known"), F.log10("chance").alias("base"), F.lit(0.0).alias("weight"))
        .union(weights.select("run", "n", F.lit(0), F.lit(0.0), "weight"))
        .groupBy("run").agg(F.max("n").alias("n"), F.max("known").alias("known"), F.sum("base").alias("base"),
                            F.sum("weight").alias("weight")), "weights")
    often = runs.orderBy(F.desc("n"), "run").limit(HELD_RUNS).toArrow()
    last = (often["n"][-1].as_py(), often["run"][-1].as_py()) if len(often) else (0, 0)
    rest = runs.filter((F.col("n") < last[0]) | ((F.col("n") == last[0]) & (F.col("run") > last[1])))
    values = np.column_stack([often[c].to_numpy() for c in ("known", "base", "weight")])
    sent = texts.sparkSession.sparkContext.broadcast(
        (often["run"].to_numpy().view(np.uint64), values, sieve(runs)))
    texts = texts.withColumn("__row", F.monotonically_increasing_id())
    kept = [c for c in texts.columns if c != "text"]
    scored = [*kept, "n_tokens", "__known", "__base", "__weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, with the sums of frequent runs, and rows with other runs to look up in one slice each."""
        keys, values, bits = sent.value
        held = Weights(keys, values)
        for rows, tokens, starts in token_batches(batches):
            place, sums = places(starts), np.zeros((len(tokens), 3))
            ends, others = [], []
            for length in range(1, longest + 1):
                whole = np.flatnonzero((place >= length - 1) & (passes(bits, tokens) if length > 1 else True))
                at = held.find(tokens[whole])
                sums[whole[at >= 0]] += held.values[at[at >= 0]]
                rare = whole[at < 0]
                ends.append(rare if length > 1 else rare[passes(bits, tokens[rare])])
                others.append(tokens[ends[-1]])
                tokens = longer(tokens)
            row = np.searchsorted(starts, np.concatenate(ends), side="right") - 1
            slices, wanted = sliced(np.concatenate(others), row)
            first = rows["__row"][0].as_py()  # the rows of a batch are numbered one after the other
            sums = np.add.reduceat(sums, starts[:-1])
            own = pa.table({**{c: rows[c] for c in kept}, "n_tokens": np.diff(starts), "__known": sums[:, 0].copy(), "__base": sums[:, 1].copy(),
                            "__weight": sums[:, 2].copy(), "__slice": rows["__row"].to_numpy() % (1 << SLICE_BITS)})
            lookups = pa.table({"__row": np.full(len(slices), first), "__slice": slices, "__wanted": wanted})
            yield from pa.concat_tables([own, lookups], promote_options="default").to_batches()

    def complete(found: pa.Table, weights: pa.Table) -> pa.Table:
        is_text = pc.is_valid(found["n_tokens"])
        return pa.concat_tables([found.filter(is_text).select(scored), looked_up(found.filter(pc.invert(is_text)), weights)],
                                promote_options="default").select(scored)

    types = ", ".join(f"`{c}` {t}" for c, t in texts.select(kept).dtypes) + ", n_tokens bigint, __known double, __base double, __weight double"
    rest = rest.select(F.expr(f"shiftrightunsigned(run, {64 - SLICE_BITS})").alias("__slice"), "run", F.col("known").cast("double"), "base", "weight")
    sums = (texts.mapInArrow(run, f"{types}, __slice bigint, __wanted array<bigint>").groupBy("__slice")
            .cogroup(rest.groupBy("__slice")).applyInArrow(complete, types).groupBy("__row")
            .agg(*(F.first(c, ignorenulls=True).alias(c) for c in [*kept, "n_tokens"] if c != "__row"),
                 *(F.sum(c).alias(c) for c in ("__known", "__base", "__weight"))))
    known = F.col("__known")
    base = F.col("__base") - (F.col("n_tokens") - known) * float(np.log10(total + distinct + 1))  # words never seen
    return sums.select(
        *[c for c in kept if c != "__row"], "n_tokens", known.cast("bigint").alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"), (base + F.col("__weight")).alias("score"))


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the ``documents`` table, scored by a model learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = table(spark, root, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, ~F.col("held_out"))
