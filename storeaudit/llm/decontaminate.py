"""Benchmark items found inside documents, even when a few words were changed.

A document is looked at through windows as long as an item.  Each window gets a
SimHash fingerprint of its word shingles.  Fingerprints of the items are indexed by
blocks of bits: two fingerprints within the distance differ little in at least one
block, so opening the near buckets of every block misses none.  Candidates are then
verified by the exact similarity of the two weighted sets of shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.llm.staging import table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MAX_BITS = 23        # of 64; sets as similar as SIMILARITY differ in 10 bits on average, 3 being the deviation
BLOCKS = 4
ITEMS_AT_ONCE = 5_000  # items held in memory and sent to the tasks together

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)
_BLANKS = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words; of the whole text if it has fewer (none: no hash).

    Words are lower-cased and end at white space and ASCII punctuation.
    """
    words = (text or "").lower().encode(errors="replace").translate(_BLANKS).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    count = len(words) - SHINGLE_WORDS + 1
    found = sum(hashes[k:k + count] * _FACTORS[k] for k in range(SHINGLE_WORDS))
    found ^= found >> np.uint64(31)  # spreads the sums over all bits
    found *= np.uint64(0x94D049BB133111EB)
    return found ^ (found >> np.uint64(32))


def window_prints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` shingles."""
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (ones[size:] - ones[:-size]) > size, axis=1, bitorder="little").view("<u8").ravel()


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    both, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(at[:len(a)], minlength=len(both)), np.bincount(at[len(a):], minlength=len(both))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


@dataclass
class ItemIndex:
    """Fingerprints of items, in buckets by block of bits, and the shingles they consist of."""

    ids: list
    items: list[np.ndarray]
    blocks: int = BLOCKS
    max_bits: int = MAX_BITS
    known: np.ndarray = field(init=False)
    of_shingle: dict = field(init=False)

    def __post_init__(self) -> None:
        self.prints = np.array([window_prints(x, len(x))[0] for x in self.items], np.uint64)
        self.known = np.unique(np.concatenate(self.items))
        self.filter = np.zeros(1 << 20, bool)  # by the first 20 bits: most shingles of a document end here
        self.filter[self.known >> np.uint64(44)] = True
        self.of_shingle = {}
        for k, item in enumerate(self.items):
            for h in set(item.tolist()):
                self.of_shingle.setdefault(h, set()).add(len(self.items[k]))
        width = 64 // self.blocks
        self.buckets: dict[int, list[tuple[np.ndarray, list[np.ndarray]]]] = {}
        for size in {len(x) for x in self.items}:
            own = np.flatnonzero(np.array([len(x) == size for x in self.items]))
            self.buckets[size] = []
            for block in range(self.blocks):
                value = self._block(self.prints[own], block, width)
                values, at = np.unique(value, return_inverse=True)
                self.buckets[size].append((values, [own[at == i] for i in range(len(values))]))

    @staticmethod
    def _block(prints: np.ndarray, block: int, width: int) -> np.ndarray:
        return prints >> np.uint64(block * width) & np.uint64((1 << width) - 1)

    def near(self, prints: np.ndarray, size: int) -> set[tuple[int, int]]:
        """(position in ``prints``, item) for all items of ``size`` shingles within ``max_bits``."""
        found = set()
        width, most = 64 // self.blocks, self.max_bits // self.blocks
        for block, (values, members) in enumerate(self.buckets[size]):
            opened = np.bitwise_count(self._block(prints, block, width)[:, None] ^ values[None, :]) <= most
            for value in np.flatnonzero(opened.any(axis=0)).tolist():
                at, item = np.flatnonzero(opened[:, value]), members[value]
                close = np.bitwise_count(prints[at][:, None] ^ self.prints[item][None, :]) <= self.max_bits
                x, y = np.nonzero(close)
                found.update(zip(at[x].tolist(), item[y].tolist()))
        return found

    def matches(self, text: str | None, least: float = SIMILARITY) -> dict[int, tuple[float, int]]:
        """Best (similarity, first word of the window) of every item found in ``text``."""
        hashes = shingles(text)
        hits = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        if len(hits):
            at = np.searchsorted(self.known, hashes[hits]).clip(max=len(self.known) - 1)
            hits = hits[self.known[at] == hashes[hits]]
        best: dict[int, tuple[float, int]] = {}
        # a window as similar as asked shares a shingle with the item, so it covers a hit
        by_size: dict[int, list[int]] = {}
        for hit in hits.tolist():
            for size in self.of_shingle[int(hashes[hit])]:
                by_size.setdefault(size, []).append(hit)
        for size, covered in by_size.items():
            covered = np.array(covered)
            for run in np.split(covered, np.flatnonzero(np.diff(covered) >= size) + 1):
                first, end = max(0, int(run[0]) - size + 1), min(len(hashes), int(run[-1]) + size)
                width = min(size, end - first)
                for start, item in self.near(window_prints(hashes[first:end], width), size):
                    window = hashes[first + start:first + start + width]
                    score = similarity(window, self.items[item])
                    if score >= least:
                        best[item] = max(best.get(item, (0.0, 0)), (score, -(first + start)))
        return {item: (score, -start) for item, (score, start) in best.items()}


def item_indexes(benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> Iterator[ItemIndex]:
    """Indexes of at most ``at_once`` items each, over all items with a word in them."""
    ids, items = [], []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        hashes = shingles(row["text"])
        if len(hashes):
            ids.append(row["item_id"])
            items.append(hashes)
        if len(ids) == at_once:
            yield ItemIndex(ids, items)
            ids, items = [], []
    if ids:
        yield ItemIndex(ids, items)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for every item found in a document.

    An item counts as found where a window of its length has a similarity of 0.8 or
    more on five-word shingles; the best window is reported.  An item of fewer than
    five words is only found in a document that consists of the same words.  Null and
    wordless texts match nothing.  The benchmark is searched in blocks of items, each
    against all documents.
    """
    spark = docs.sparkSession
    schema = "doc_id bigint, item_id bigint, similarity double, first_word bigint"
    found = spark.createDataFrame([], schema)
    for index in item_indexes(benchmark):

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, index.ids[item], score, start)
                        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                        for item, (score, start) in index.matches(text.as_py()).items()]
                columns = zip(*rows) if rows else [[]] * 4
                yield pa.record_batch([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                    ["doc_id", "item_id", "similarity", "first_word"])

        found = found.union(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema))
    return found


def is_clean(index: ItemIndex) -> Callable[..., Column]:
    """Function of a text column: true where no item of the index is found."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([not index.matches(t) for t in texts], dtype=bool)

    return clean


def decontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents in which a benchmark item is found."""
    for index in item_indexes(benchmark):
        docs = docs.filter(is_clean(index)("text"))
    return docs


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in the whole ``documents`` table."""
    return contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
