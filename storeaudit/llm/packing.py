"""Documents packed into training sequences of a fixed number of tokens.

How many pieces there are of each length is a table of at most ``capacity`` rows,
so the packing is planned on that table whatever the size of the corpus.  A few
length patterns that fill a sequence exactly are enumerated, non-negative least
squares says how often to repeat each one to use up the lengths, the counts are
rounded down, and what is left is packed best-fit, longest pieces first.  Every
piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeaudit.llm.staging import table, written
from storeaudit.llm.tokens import WordEncoder

CAPACITY = 2048
END_OF_TEXT = 0
SHARES = 64  # parts in which the pieces of one length are ranked


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Cut every document's token ids, closed by the end id, into pieces of at most ``capacity``.

    Returns doc_id, piece (from 0), start (ids before it), length and ids_crc32 (of the
    ids as little-endian 32-bit integers), and with ``keep_ids`` the ids themselves.
    A null text counts as empty and gives one piece holding the end id.
    """
    end = END_OF_TEXT.to_bytes(4, "little")
    size = 4 * capacity
    memory = docs.sparkSession.sparkContext.broadcast({})
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer, memory.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.ids(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), part)[:len(fields)])
            columns = zip(*rows) if rows else [[] for _ in fields]
            yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def full_patterns(lengths: np.ndarray, capacity: int, per_length: int = 6) -> np.ndarray:
    """Patterns of one to three present lengths that sum to ``capacity``, padded with 0."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    found = {(capacity, 0, 0)} if present[capacity] else set()
    for a in lengths[lengths < capacity].tolist():
        if present[capacity - a]:
            found.add((*sorted((a, capacity - a), reverse=True), 0))
        second = np.flatnonzero(present[1:capacity - a] & present[capacity - a - 1:0:-1]) + 1
        for b in second[np.linspace(0, len(second) - 1, min(per_length, len(second))).astype(int)].tolist():
            found.add(tuple(sorted((a, b, capacity - a - b), reverse=True)))
    return np.array(sorted(found, reverse=True), int).reshape(-1, 3)


def fitted_counts(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Non-negative repeat counts whose total use of each length comes closest to ``histogram``."""
    target = histogram.astype(float)
    target[0] = 0
    uses = np.bincount(patterns.ravel(), minlength=len(target)).clip(1)
    members = (patterns > 0).sum(1)
    counts = np.zeros(len(patterns))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), np.repeat(counts, 3), len(target))
        step = (target - used) / uses
        step[0] = 0
        counts = np.maximum(0, counts + step[patterns].sum(1) / members)
    return counts


def plan(histogram: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """(pieces of each length, number of such sequences) for all pieces of ``histogram``."""
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    planned = []
    patterns = full_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        counts = fitted_counts(patterns, left)
        for k in np.argsort(-counts, kind="stable").tolist():
            need = {int(n): int(c) for n, c in zip(*np.unique(patterns[k][patterns[k] > 0], return_counts=True))}
            times = min(int(counts[k] + 1e-6), *(int(left[n]) // c for n, c in need.items()))
            if times > 0:
                planned.append((need, times))
                for n, c in need.items():
                    left[n] -= c * times
    # best fit for the rest; sequences with the same content are handled together, by the room they have left
    room: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(capacity + 1)]
    some = np.zeros(capacity + 1, bool)
    some[capacity] = True
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            space = length + int(np.argmax(some[length:]))
            each = space // length
            if room[space]:
                content, bins = room[space].pop()
            else:  # only whole new sequences have that much room
                content, bins = {}, count // each or 1
            filled = min(bins, count // each)
            if filled == 0:
                filled, each = 1, count
            if filled < bins:
                room[space].append((content, bins - filled))
            some[space] = bool(room[space]) or space == capacity
            after = space - each * length
            room[after].append((content | {length: each}, filled))
            some[after] = True
            count -= filled * each
    return planned + [x for groups in room[:capacity] for x in groups]


def places(planned: list[tuple[dict[int, int], int]]) -> dict[str, np.ndarray]:
    """Places as ranges of ranks: from (length, rank) on, pieces go to sequence, sequence + 1, ... at offset."""
    rows, taken, sequence = [], {}, 0
    for content, times in planned:
        offset = 0
        for length, each in content.items():
            for _ in range(each):
                rank = taken.get(length, 0)
                rows.append((length, rank, sequence, offset))
                taken[length] = rank + times
                offset += length
        sequence += times
    rows.sort()
    columns = np.array(rows, np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), columns))


def packed(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces of at most ``capacity`` (columns doc_id, piece, length, ids_crc32).

    Offsets in a sequence run from 0 without gaps.  ``cut`` is read twice and must give
    the same rows each time, as a written table does.  Equal rows are interchangeable.
    """
    spark = cut.sparkSession
    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SHARES)).cast("int")
    shared = cut.withColumn("__share", share)
    sizes = np.zeros((capacity + 1, SHARES), np.int64)  # at most that many rows come back
    for row in shared.groupBy("length", "__share").count().toLocalIterator():
        sizes[row["length"], row["__share"]] = row["count"]
    before = np.cumsum(sizes, axis=1) - sizes
    where = spark.sparkContext.broadcast((before, places(plan(sizes.sum(axis=1), capacity))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, to = where.value
        base = 1 << 44
        starts = to["length"] * base + to["rank"]
        for batch in batches:
            length, part, rank = (batch[c].to_numpy() for c in ("length", "__share", "__rank"))
            rank = rank - 1 + before[length, part]
            at = np.searchsorted(starts, length * base + rank, side="right") - 1
            kept = [c for c in batch.schema.names if c not in ("__share", "__rank")]
            yield pa.record_batch([*(batch[c] for c in kept), pa.array(to["sequence"][at] + rank - to["rank"][at]),
                                   pa.array(to["offset"][at])], [*kept, "sequence_id", "offset"])

    order = Window.partitionBy("length", "__share").orderBy("doc_id", "piece", "ids_crc32")
    ranked = shared.withColumn("__rank", F.row_number().over(order).cast("bigint"))
    schema = ", ".join(f"`{n}` {t}" for n, t in cut.dtypes) + ", sequence_id bigint, offset bigint"
    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut and pack ``docs``; see ``pieces`` and ``packed``."""
    return packed(written(pieces(docs, tokenizer, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2048 tokens."""
    return pack_documents(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
