"""Exact ranked search for the best documents of every query.

Documents become vectors of impacts, one number for each term.  For every term the
documents that hold it are clustered by the similarity of their vectors into blocks, and
a block's summary is the largest impact of each coordinate among its documents.  Weighted
with a query's terms, a summary bounds the score of every document in the block; a block
is skipped only if that bound is below the score of the worst document kept so far.

Each task indexes its own documents and answers all queries on them, so that only the
best few of a task are ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeaudit.llm.staging import table, written

BEST = 10
NO_ID = -2**63             # stands for a null doc_id inside a task
QUERIES_AT_ONCE = 5_000    # queries held in memory and sent to the tasks together
SEGMENT_TERMS = 1_000_000   # entries of one index in memory
BLOCK_DOCS = 64            # documents in a block, on average
SKETCH = 16                # dimensions in which documents are compared for clustering
# ASCII letters and all other characters but ASCII ones make up terms; A-Z count as a-z.
_TERM_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode(errors="replace").translate(_TERM_BYTES).split()


def query_blocks(queries: DataFrame, at_once: int) -> Iterator[dict[int | None, list[bytes]]]:
    """Distinct terms of every query by its id, ``at_once`` queries at a time; rows with one id are one query."""
    rows = queries.select("item_id", "text").orderBy("item_id").toLocalIterator()
    found: dict[int | None, set[bytes]] = {}
    for row in rows:
        if row["item_id"] not in found and len(found) == at_once:
            yield {i: sorted(t) for i, t in found.items()}
            found = {}
        found.setdefault(row["item_id"], set()).update(terms_of(row["text"]))
    if found:
        yield {i: sorted(t) for i, t in found.items()}


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): a document's number of terms, and which of ``numbers`` it holds how often."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = sent.value.get
        for batch in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in batch["text"]:
                words = terms_of(text.as_py())
                known, times = np.unique(np.array([k for k in map(number, words) if k is not None], np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(known)
                counts.append(times)
                ends.append(ends[-1] + len(known))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([*x, np.zeros(0, np.int32)]).astype(np.int32))
                     for x in (terms, counts)]
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Segment:
    """Some documents' vectors, with blocks of documents for the terms that queries look into."""

    def __init__(self, docs: np.ndarray, starts: np.ndarray, terms: np.ndarray, impacts: np.ndarray, near: dict[int, np.ndarray]):
        self.docs, self.starts, self.terms, self.impacts, self.near = docs, starts, terms, impacts, near
        self.size = max(near, default=0) + 1
        owner = np.repeat(np.arange(len(docs)), np.diff(starts))
        order = np.argsort(terms, kind="stable")
        self.holders, self.first = owner[order], np.searchsorted(terms[order], np.arange(self.size + 1))
        self.highest = np.zeros(self.size, np.int64)
        np.maximum.at(self.highest, terms, impacts)
        # random signs spread every term over few dimensions; near vectors stay near
        signs = np.random.default_rng(3).choice(np.array([-1, 1], np.float32), (self.size, SKETCH))
        self.sketch = np.add.reduceat(signs[terms] * impacts[:, None].astype(np.float32), starts[:-1], axis=0)
        self.sketch /= np.linalg.norm(self.sketch, axis=1, keepdims=True) + 1e-9
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of all entries of some documents, and where each document starts among them."""
        sizes = self.starts[rows + 1] - self.starts[rows]
        first = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.starts[rows] - first, sizes), first

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(documents, first of each block, summaries) of a term, made when it is first asked for.

        A summary has a column for every term that occurs in a query together with this one.
        """
        if term not in self.blocks:
            rows = self.holders[self.first[term]:self.first[term + 1]]
            nearest = np.argmax(self.sketch[rows] @ self.sketch[rows[::BLOCK_DOCS]].T, axis=1)
            order = np.argsort(nearest, kind="stable")
            rows, nearest = rows[order], nearest[order]
            opens = np.flatnonzero(np.diff(nearest, prepend=-1))
            block = np.repeat(np.arange(len(opens)), np.diff(opens, append=len(rows)))
            at, _ = self.entries(rows)
            column = np.full(self.size, -1)
            column[self.near[term]] = np.arange(len(self.near[term]))
            column = column[self.terms[at]]
            asked = column >= 0
            owner = np.repeat(block, self.starts[rows + 1] - self.starts[rows])
            summaries = np.zeros((len(opens), len(self.near[term])), np.int32)
            np.maximum.at(summaries, (owner[asked], column[asked]), self.impacts[at[asked]].astype(np.int32))
            self.blocks[term] = rows, np.append(opens, len(rows)), summaries
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
        """The ``k`` best (-score, doc_id) among ``best`` and these documents; only scores above 0 count.

        Terms are taken by falling weight.  A document not met under the terms before can
        only score by those left, so bounds are made of them alone.
        """
        order = np.argsort(-weights, kind="stable")
        terms, weights = terms[order], weights[order]
        weight = np.zeros(self.size, np.int64)
        weight[terms] = weights
        left = np.cumsum((weights * self.highest[terms])[::-1])[::-1]
        seen = np.zeros(len(self.docs), bool)

        def add(rows: np.ndarray) -> None:
            nonlocal best
            rows = rows[~seen[rows]]
            if len(rows):
                seen[rows] = True
                at, first = self.entries(rows)
                scores = np.add.reduceat(weight[self.terms[at]] * self.impacts[at], first)
                good = np.flatnonzero(scores >= bar())
                best = sorted([*best, *zip((-scores[good]).tolist(), self.docs[rows[good]].tolist())])[:k]

        def bar() -> int:
            return -best[-1][0] if len(best) == k else 1

        for n, term in enumerate(terms.tolist()):
            if left[n] < bar():
                break
            if self.first[term + 1] - self.first[term] <= BLOCK_DOCS:  # a single block
                add(self.holders[self.first[term]:self.first[term + 1]])
                continue
            rows, opens, summaries = self.blocks_of(term)
            bounds = summaries[:, np.searchsorted(self.near[term], terms[n:])] @ weights[n:]
            order = np.argsort(-bounds, kind="stable")
            done, step = 0, 1
            while done < len(order):
                block = order[done:done + step]
                block = block[bounds[block] >= bar()]
                if not len(block):  # bounds only fall from here on
                    break
                add(np.concatenate([rows[opens[b]:opens[b + 1]] for b in block.tolist()]))
                done, step = done + step, 2 * step
        return best


def ranked(docs: DataFrame, queries: DataFrame, k: int = BEST, at_once: int = QUERIES_AT_ONCE) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents with a score above 0 for each query.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns are ignored.
    A score is the sum over the query's distinct terms of weight times impact, in whole
    numbers: rare terms weigh more, and the impact grows with a term's occurrences and
    falls with the length of the document.  Equal scores rank by ascending doc_id, null first.  Texts
    that are null or without terms neither match nor count; rows with an equal doc_id are
    ranked one by one, rows with an equal item_id are one query.
    """
    spark = docs.sparkSession
    schema = "item_id bigint, doc_id bigint, score bigint"
    out = spark.createDataFrame([], schema)
    for block in query_blocks(queries, at_once):
        numbers = {t: k for k, t in enumerate(sorted({t for terms in block.values() for t in terms}))}
        vectors = written(term_vectors(docs, numbers), "term-vectors")
        total, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = {t: n for t, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()}
        weights = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in held.items()}
        asked = {i: np.array([numbers[t] for t in terms if weights.get(numbers[t], 0) > 0], np.int32) for i, terms in block.items()}
        beside: dict[int, list[np.ndarray]] = {}
        for terms in asked.values():
            for t in terms.tolist():
                beside.setdefault(t, []).append(terms)
        near = {t: np.unique(np.concatenate(x)) for t, x in beside.items()}
        sent = spark.sparkContext.broadcast((asked, {i: np.array([weights[t] for t in q.tolist()], np.int64) for i, q in asked.items()}, near))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, total=total, length=length) -> Iterator[pa.RecordBatch]:
            asked, weights, near = sent.value
            best: dict = {i: [] for i in asked}
            for docs, starts, terms, impacts in segments(batches, total, length):
                segment = Segment(docs, starts, terms, impacts, near)
                for i, query in asked.items():
                    if len(query):
                        best[i] = segment.search(query, weights[i], best[i], k)
            rows = [(i, None if doc_id == NO_ID else doc_id, -score) for i, found in best.items() for score, doc_id in found]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)], ["item_id", "doc_id", "score"])

        out = out.union(vectors.filter(F.size("terms") > 0).mapInArrow(run, schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return out.withColumn("rank", rank).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def segments(batches: Iterator[pa.RecordBatch], total: int, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents by the segment: ids, first entry of each, terms and impacts of the entries."""
    def joined(held: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
        rows = pa.Table.from_batches(held).combine_chunks()
        sizes = rows["terms"].combine_chunks().value_lengths().to_numpy()
        terms, counts = (rows[c].combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
        share = 10 + 90 * rows["n"].to_numpy() * total // length  # 100 for a document of average length
        impacts = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(share, sizes))
        return rows["doc_id"].fill_null(NO_ID).to_numpy(), np.append(0, np.cumsum(sizes)), terms, impacts

    held, count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1_000):
            held.append(batch.slice(start, 1_000))
            count += len(held[-1]["terms"].flatten())
            if count >= SEGMENT_TERMS:
                yield joined(held)
                held, count = [], 0
    if held:
        yield joined(held)


def benchmark_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of the ``documents`` table for every item of ``benchmark``."""
    return ranked(table(spark, root, "documents"), table(spark, root, "benchmark"))
