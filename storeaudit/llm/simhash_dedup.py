"""Near-duplicate documents: SimHash fingerprints linked within a few bits.

The search index is hierarchical.  Fingerprints are sorted by their rank in Gray
code, which puts similar bit patterns side by side; every node above keeps the bits
on which all fingerprints under it agree.  Two nodes are compared on the bits both
have fixed, so a whole pair of groups is dropped as soon as the differences
gathered on the way down exceed the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.llm.components import components
from storeaudit.llm.staging import table, whole_groups, written

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
FAN = 4                 # children per node of the index
PAIRS_AT_ONCE = 50_000  # node pairs expanded together, bounds memory
INDEX_ROWS = 200_000    # fingerprints indexed together (whole routing groups)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles of a UTF-8 text; 0 for a text without words."""
    words = text.lower().split()  # on bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], np.dtype("<u8"))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 200_000):
        bits = np.unpackbits(hashes[at:at + 200_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row of ``docs``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py() or b"", shingle_words) for t in batch["text"]], np.uint64)
            yield pa.record_batch({"doc_id": batch["doc_id"], "text_hash": batch["text_hash"],
                                   "fingerprint": prints.view(np.int64)})

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"),
                       F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, text_hash bigint, fingerprint bigint")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def close_pairs(codes: np.ndarray, groups: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of one group whose codes differ in at most ``max_bits`` bits.

    ``codes`` are sorted by group and, inside it, by Gray rank.
    """
    # a level: shared bit patterns, mask of the shared bits, first and last group under each node
    levels = [(codes, np.full(len(codes), ~np.uint64(0)), groups, groups)]
    while len(levels[-1][0]) > 8 * FAN:
        code, mask, low, high = (np.pad(x, (0, -len(x) % FAN), "edge").reshape(-1, FAN) for x in levels[-1])
        differ = np.bitwise_or.reduce(code ^ code[:, :1], axis=1)
        shared = np.bitwise_and.reduce(mask, axis=1) & ~differ
        levels.append((code[:, 0] & shared, shared, low[:, 0], high[:, -1]))

    def near(level: int, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        code, mask, low, high = levels[level]
        ok = high[a] >= low[b]
        a, b = a[ok], b[ok]
        ok = np.bitwise_count((code[a] ^ code[b]) & mask[a] & mask[b]) <= max_bits
        return a[ok], b[ok]

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if level == 0:
            apart = a != b
            yield a[apart], b[apart]
            return
        child = np.arange(FAN)
        for at in range(0, len(a), PAIRS_AT_ONCE):
            x = (a[at:at + PAIRS_AT_ONCE, None] * FAN + child.repeat(FAN)).ravel()
            y = (b[at:at + PAIRS_AT_ONCE, None] * FAN + np.tile(child, FAN)).ravel()
            ok = (x <= y) & (y < len(levels[level - 1][0]))
            yield from descend(level - 1, *near(level - 1, x[ok], y[ok]))

    top = len(levels) - 1
    yield from descend(top, *near(top, *np.triu_indices(len(levels[top][0]))))


def merged(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (smallest member of each node's component) after linking a with b."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up


def links(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct ``fingerprint`` values that join all within ``max_bits``.

    The 64 bits are cut into max_bits + 2 blocks; two codes within the distance agree
    in at least two blocks, so they meet in the group of such a pair of blocks.  A
    group gives at most one link per member (to the smallest code it reaches), never
    all its pairs.
    """
    blocks = max_bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(1 << bit for k in pair for bit in range(edges[k], edges[k + 1]))
             for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    routes = F.explode(F.array(*[
        F.struct(F.lit(i).alias("route"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("part"))
        for i, m in enumerate(signed)])).alias("r")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["route", "part"], INDEX_ROWS):
            code = rows["fingerprint"].to_numpy().view(np.uint64)
            route, part = rows["route"].to_numpy(), rows["part"].to_numpy()
            border = np.append(False, (route[1:] != route[:-1]) | (part[1:] != part[:-1]))
            group = np.cumsum(border)
            order = np.lexsort((gray_rank(code), group))
            code, root = code[order], np.arange(len(code))
            for a, b in close_pairs(code, group[order], max_bits):
                root = merged(root, a, b)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch({"a": code[linked].view(np.int64), "b": code[root[linked]].view(np.int64)})

    return (codes.select("fingerprint", routes).select("fingerprint", "r.route", "r.part")
            .repartition("route", "part").sortWithinPartitions("route", "part")
            .mapInArrow(run, "a bigint, b bigint"))


def rooted(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows, and (fingerprint, first, root): its smallest doc_id and its component."""
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    codes = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "codes")
    roots = components(links(codes, max_bits))
    return prints, codes.join(roots, codes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))


def clusters(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (64-bit), component_id.

    Documents whose fingerprints are linked, directly or over others, form a
    component, named by its smallest doc_id.  A null or wordless text has fingerprint
    0 and is linked like any other.  Repeated rows are kept; a component of
    documents that all lack an id has a null name.
    """
    prints, codes = rooted(docs, shingle_words, max_bits)
    named = codes.join(codes.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every component, the one with the smallest doc_id (null first)."""
    prints, codes = rooted(docs, shingle_words, max_bits)
    chosen = prints.join(codes.select("fingerprint", "root"), "fingerprint").groupBy("root").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one")).select(
        F.col("one.doc_id").alias("_doc"), F.col("one.text_hash").alias("_text"))
    hashed = docs.withColumn("__text_hash", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(chosen["_doc"]) & (hashed["__text_hash"] == chosen["_text"])
    return hashed.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "__text_hash"]).drop("__text_hash")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, fingerprints as 16 hex digits."""
    return clusters(table(spark, root, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
