"""Passages that occur more than once anywhere in the corpus, found exactly and removed.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts elsewhere.
Comparing all such strings would take a sorted index of the whole corpus, so they are
first cut into groups that can be compared on their own:

* Every string of ``LENGTH`` bytes is filed under the smallest hash of the short
  grams inside it.  Equal strings share that hash.  Neighbouring strings with the same
  smallest gram form a run, some seventy strings each.
* Counting runs settles most of them: a run found twice is repeated as a whole, and a
  hash found once holds no repeats.
* Where different runs share a hash, their texts meet in one Burrows-Wheeler
  transform.  Breadth-first backward extension finds the common prefixes of its rows by
  increasing length and stops at ``LENGTH``; rows not told apart by then are repeats.

Fixed-size bit tables say which hashes are worth a closer look.  They may say so too
often, never too seldom, so their size only matters for speed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.llm.staging import table, whole_groups, written

LENGTH = 200
GRAM = 16
SYMBOL = 8                  # bytes that one backward extension adds; divides LENGTH
BLOCK_BYTES = 1 << 20       # text worked on together
PLACE_BITS = 22             # for places in such a block; the other bits of a hash order the grams
TABLE_WORDS = 1 << 19       # 64-bit words of a bit table
HOT_RUNS = 4_000            # different runs under one hash from which they are dealt to SHARES groups
SHARES = 256
TRANSFORM_RUNS = 400        # runs from which a transform is closed; small ones stay in the processor's cache
SEPARATOR = b"\xff"         # never part of UTF-8


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros after the end."""
    padded = np.concatenate([text, np.zeros(SYMBOL + 7, np.uint8)])
    found = np.empty(len(text) + 8, np.uint64)
    for shift in range(8):
        part = padded[shift:shift + (len(text) + 8 - shift + 7) // 8 * 8]
        part = part[:len(part) // 8 * 8].view(">u8")
        found[shift::8][:len(part)] = part[:len(found[shift::8])]
    return found[:len(text)]


def runs(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of LENGTH bytes in joined documents: first position, number of strings, smallest hash."""
    count = len(text) - LENGTH + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3
    words = eight_bytes(text)
    grams = len(text) - GRAM + 1
    hashes = words[:grams] * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    hashes += words[GRAM - 8:][:grams]
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes >>= np.uint64(PLACE_BITS)
    hashes <<= np.uint64(PLACE_BITS)
    hashes |= np.arange(grams, dtype=np.uint64)
    # smallest of each stretch of grams, from running minima of fixed blocks in both directions
    width = LENGTH - GRAM + 1
    blocks = np.full((-(-grams // width), width), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:grams] = hashes
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:count], ahead[width - 1:width - 1 + count])
    change = np.append(True, least[1:] != least[:-1])
    sizes = np.diff(np.append(starts, len(text)))
    fits = sizes >= LENGTH
    first, end = starts[fits], (starts + sizes - LENGTH + 1)[fits]  # strings that stay in their document
    change[first] = True
    change[end[end < count]] = True
    at = np.flatnonzero(change)
    size = np.diff(np.append(at, count))
    document = np.searchsorted(first, at, side="right") - 1
    inside = (document >= 0) & (at < end[document.clip(min=0)]) if len(first) else np.zeros(len(at), bool)
    at, size = at[inside], size[inside]
    return at, size, (least[at] >> np.uint64(PLACE_BITS)).astype(np.int64)


def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(batch, row of each run, its start in the row's text, number of strings, smallest hash, hash of the run, texts).

    Texts beyond a block are read in blocks that overlap by LENGTH - 1 bytes.
    """

    def joined(batch: pa.RecordBatch, parts: list[tuple[int, int, bytes]]) -> tuple:
        text = b"".join([p for _, _, p in parts])
        starts = np.cumsum([0, *(len(p) for _, _, p in parts[:-1])])
        at, size, least = runs(np.frombuffer(text, np.uint8), starts)
        part = np.searchsorted(starts, at, side="right") - 1
        row, before = (np.array(x, np.int64)[part] for x in zip(*((r, b) for r, b, _ in parts)))
        texts = [text[a:b] for a, b in zip(at.tolist(), (at + size + LENGTH - 1).tolist())]
        own = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64).view(np.int64)
        return batch, row, at - starts[part] + before, size, least, own, texts

    for batch in batches:
        parts, held = [], 0
        for row, text in enumerate(batch["text"]):
            text = text.as_py() or b""
            for at in range(0, max(1, len(text) - LENGTH + 1), BLOCK_BYTES):
                part = text[at:at + BLOCK_BYTES + LENGTH - 1]
                if len(part) < LENGTH:
                    continue
                parts.append((row, at, part))
                held += len(part)
                if held >= BLOCK_BYTES:
                    yield joined(batch, parts)
                    parts, held = [], 0
        if parts:
            yield joined(batch, parts)


def bit_table(hashes: DataFrame, column: str = "least") -> np.ndarray:
    """A table of 64 * TABLE_WORDS bits, set for every hash of a table of any size."""
    word, bit = F.pmod(column, F.lit(TABLE_WORDS)), F.pmod(F.expr(f"{column} div {TABLE_WORDS}"), F.lit(64))
    found = hashes.groupBy(word.cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.cast("int"))).alias("bits")).toPandas()
    bits = np.zeros(TABLE_WORDS, np.uint64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bits


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bits[hashes % TABLE_WORDS] >> (hashes // TABLE_WORDS % 64).astype(np.uint64) & np.uint64(1)).astype(bool)


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Positions in the order of the LENGTH bytes from there on, by doubling the length that is sorted."""
    order = np.argsort(symbols)
    length = SYMBOL
    new = np.append(False, symbols[order[1:]] != symbols[order[:-1]])
    while length < LENGTH and not new[1:].all():
        rank = np.empty(len(order), np.int64)
        rank[order] = np.cumsum(new) + 1
        key = rank << 32
        key[:-length] |= rank[length:]
        order = np.argsort(key)
        new = np.append(False, key[order[1:]] != key[order[:-1]])
        length *= 2
    return order


def repeat_classes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions in sorted order, and the class of each: equal where the next LENGTH bytes are.

    Rows of the Burrows-Wheeler transform are told apart by increasing common prefix: a
    row and the one before it differ after one symbol more than the rows that follow
    from taking that symbol away.  Symbols are the eight bytes before a position.
    """
    symbols = eight_bytes(np.frombuffer(text, np.uint8))
    order = sorted_suffixes(symbols)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    without = place[np.minimum(order + SYMBOL, len(order) - 1)]  # row that is left when the first symbol goes
    apart = np.append(True, symbols[order[1:]] != symbols[order[:-1]])
    alike = np.flatnonzero(~apart)
    for _ in range(LENGTH // SYMBOL - 1):
        interval = np.cumsum(apart)
        now = interval[without[alike]] != interval[without[alike - 1]]
        apart[alike[now]] = True
        alike = alike[~now]
    return order, np.cumsum(apart)


def repeated_in(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of LENGTH bytes in ``texts``: text, position in it, and how many equal ones there are."""
    order, group = repeat_classes(SEPARATOR.join(texts) + SEPARATOR)
    sizes = np.bincount(group)[group]
    count = np.empty(len(order), np.int64)
    count[order] = sizes
    strings = np.array([len(t) - LENGTH + 1 for t in texts])
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    text = np.repeat(np.arange(len(texts)), strings)
    at = np.arange(len(text)) - np.repeat(np.cumsum(strings) - strings, strings)
    return text, at, count[starts[text] + at]


def stretches(text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join neighbouring positions of the same text: (text, first, last)."""
    if not len(at):
        return text, at, at
    cut = np.flatnonzero((np.diff(text) != 0) | (np.diff(at) != 1)) + 1
    first, last = np.append(0, cut), np.append(cut, len(at)) - 1
    return text[first], at[first], at[last]


def repeated_runs(texts: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """(least, run, first, last): repeated strings of each run by position; and the table of shared hashes.

    A null ``last`` stands for the whole run.
    """
    spark = texts.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, _, _, least, run, _ in text_runs(batches):
            yield pa.record_batch({"least": least, "run": run})

    counts = written(texts.mapInArrow(count, "least bigint, run bigint").groupBy("least", "run").agg(
        F.count("*").alias("n")), "runs")
    by_hash = written(counts.groupBy("least").agg(
        F.count("*").alias("runs"), F.sum("n").alias("n"), F.min("n").alias("fewest")).filter("n > 1"), "run-hashes")
    shared = bit_table(by_hash)
    sent = spark.sparkContext.broadcast((bit_table(by_hash.filter("runs > 1 AND fewest = 1")),
                                         bit_table(by_hash.filter(F.col("runs") > HOT_RUNS))))

    def differing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_hashes, hot = sent.value
        for _, _, _, _, least, run, own in text_runs(batches):
            at = np.flatnonzero(marked(open_hashes, least))
            at = at[np.unique(run[at], return_index=True)[1]]
            share = np.where(marked(hot, least[at]), run[at] % SHARES + 1, 0)
            yield pa.record_batch({"least": least[at], "share": share, "run": run[at],
                                   "text": pa.array([own[k] for k in at.tolist()], pa.binary())})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ["least", "share"], 4_000):
            run = rows["run"].to_numpy()
            new = np.flatnonzero(np.append(True, run[1:] != run[:-1]))  # sorted, so copies are side by side
            rows, run = rows.take(new), run[new]
            least, share, own = rows["least"].to_numpy(), rows["share"].to_numpy(), rows["text"].to_pylist()
            border = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (share[1:] != share[:-1])))
            parts, begin = [], 0
            while begin < len(own):
                after = np.searchsorted(border, begin + TRANSFORM_RUNS)
                end = int(border[after]) if after < len(border) else len(own)
                text, at, equal = repeated_in(own[begin:end])
                parts.append((text + begin, at, equal))
                begin = end
            text, at, equal = map(np.concatenate, zip(*parts))
            some = equal > 1
            found, first, last = stretches(text[some], at[some])
            yield pa.record_batch([pa.array(x) for x in (least[found], run[found], first, last)]
                                  + [pa.nulls(len(found), pa.int64())], ["least", "run", "first", "last", "string"])
            # strings of a hash dealt to several groups are also compared with the other groups, by their hash
            dealt = np.flatnonzero(share[text] > 0)
            text, at = text[dealt], at[dealt]
            string = np.array([xxhash.xxh64_intdigest(own[t][a:a + LENGTH]) for t, a in zip(text.tolist(), at.tolist())],
                              np.uint64).view(np.int64)
            yield pa.record_batch({"least": least[text], "run": run[text], "first": at, "last": at, "string": string})

    compared = written(
        texts.mapInArrow(differing, "least bigint, share bigint, run bigint, text binary")
        .repartition("least", "share").sortWithinPartitions("least", "share", "run")
        .mapInArrow(compare, "least bigint, run bigint, first bigint, last bigint, string bigint"), "compared-runs")
    dealt = compared.filter("string IS NOT NULL")
    again = dealt.groupBy("string").agg(F.count("*").alias("n")).filter("n > 1").select("string")
    columns = ["least", "run", "first", "last"]
    whole = counts.filter("n > 1").select("least", "run", F.lit(0).cast("bigint").alias("first"),
                                          F.lit(None).cast("bigint").alias("last"))
    return whole.union(compared.filter("string IS NULL").select(columns)).union(
        dealt.join(again, "string").select(columns)), shared


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``__repeated_spans``: (first byte, end) of repeated strings in its text, null if there are none."""
    texts = docs.select(F.col("doc_id").alias("__repeated_doc"), F.xxhash64("text").alias("__repeated_text"), F.col("text").cast("binary").alias("text"))
    repeated, shared = repeated_runs(texts)
    sent = docs.sparkSession.sparkContext.broadcast(shared)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, row, start, size, least, run, _ in text_runs(batches):
            at = marked(sent.value, least)
            rows = batch.select(["__repeated_doc", "__repeated_text"]).take(pa.array(row[at]))
            yield pa.record_batch([*rows.columns, *(pa.array(x[at]) for x in (start, size, least, run))],
                                  ["__repeated_doc", "__repeated_text", "start", "size", "least", "run"])

    kind = dict(texts.dtypes)["__repeated_doc"]
    places = texts.mapInArrow(locate, f"__repeated_doc {kind}, __repeated_text bigint, start bigint, size bigint, least bigint, run bigint")
    last = F.coalesce("last", F.col("size") - 1)
    spans = places.join(repeated, ["least", "run"]).groupBy("__repeated_doc", "__repeated_text").agg(F.collect_list(F.struct(
        (F.col("start") + F.col("first")).alias("first"), (F.col("start") + last + LENGTH).alias("end"))).alias("__repeated_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("__repeated_doc")) & (F.xxhash64("text") == F.col("__repeated_text"))
    return docs.join(spans, same, "left").drop("__repeated_doc", "__repeated_text")


def merged_spans(spans: list | None) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    found: list[tuple[int, int]] = []
    for first, end in sorted((s["first"], s["end"]) for s in spans or []):
        if found and first <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((first, end))
    return found


def kept_parts(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    ends = [0, *(end for _, end in spans)]
    return [text[a:b] for a, b in zip(ends, [*(first for first, _ in spans), len(text)])]


def removal_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay.

    A null text counts as empty.  Repeated rows are copies of each other, so a text of
    LENGTH bytes or more that occurs in two rows goes in both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["__repeated_spans"]):
                text, spans = text.as_py() or b"", merged_spans(spans.as_py())
                kept = b"".join(kept_parts(text, spans))
                rows.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.int64(), pa.int64(), pa.string())))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    kind = dict(docs.dtypes)["doc_id"]
    return with_repeats(docs.select("doc_id", "text")).withColumn("text", F.col("text").cast("binary")).mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; documents left without any text go.

    A character cut in the middle stays whole.  Documents that were empty before stay.
    """

    @F.udf("string", useArrow=True)
    def cut(text: str | None, spans: list | None) -> str | None:
        if text is None or spans is None:
            return text
        raw = text.encode()
        whole = []
        for first, end in merged_spans(spans):
            while first < len(raw) and raw[first] & 0xC0 == 0x80:
                first += 1
            while end < len(raw) and raw[end] & 0xC0 == 0x80:
                end -= 1
            whole.append((first, max(first, end)))
        return b"".join(kept_parts(raw, whole)).decode()

    return with_repeats(docs).withColumn("text", cut("text", "__repeated_spans")).filter(
        F.col("__repeated_spans").isNull() | (F.trim("text") != "")).select(docs.columns)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages of 200 bytes leaves of every text of the ``documents`` table."""
    return removal_report(table(spark, root, "documents"))
