"""Token counts of documents that are being edited, without encoding them again.

A document's words are kept in leaves of little over a hundred characters, each with its number
of characters and tokens, under a tree of sums.  An edit finds its place by going down
the tree, encodes only the leaves it touches (with the one before it if it may join a
word to it) and updates the sums above them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from storeaudit.llm.tokens import WordEncoder

LEAF_CHARS = 128
WORDS_KEPT = 300_000  # words remembered by a worker process; each core has two, one for either step
GROWTH = 8  # a leaf that has grown to so many times its size is divided again


def leaves_of(text: str) -> list[str]:
    """The text in pieces of at least LEAF_CHARS that start at a blank, so that no word is divided."""
    found, at = [], 0
    while at < len(text):
        end = text.find(" ", at + LEAF_CHARS)
        end = len(text) if end < 0 else end
        found.append(text[at:end])
        at = end
    return found or [""]


class TokenTree:
    """Sums of characters and tokens over the leaves of one document."""

    def __init__(self, text: str, encoder: WordEncoder, leaf_chars: list[int] | None = None,
                 leaf_tokens: list[int] | None = None):
        self.encoder, self.encoded_chars = encoder, 0
        if leaf_chars is None:
            self.leaves = leaves_of(text)
            encoder.remember(text)  # all new words in one go
            leaf_tokens = [self._count(leaf) for leaf in self.leaves]
        else:
            ends = np.cumsum(leaf_chars).tolist()
            self.leaves = [text[a:b] for a, b in zip([0, *ends], ends)]
        self.size = 1 << (len(self.leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.size, 2), np.int64)
        self.sums[self.size:self.size + len(self.leaves)] = np.column_stack([[len(x) for x in self.leaves], leaf_tokens])
        level = self.size
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    def _count(self, text: str) -> int:
        self.encoded_chars += len(text)
        return len(self.encoder.ids(text)) // 4

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """Leaf that holds the character at ``place``, and where it starts."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node - self.size, start

    def _set(self, leaf: int, text: str) -> None:
        self.leaves[leaf] = text
        node = leaf + self.size
        self.sums[node] = len(text), self._count(text) if text else 0
        while node > 1:
            node //= 2
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]

    def edit(self, start: int, length: int, text: str) -> None:
        """Replace ``length`` characters from ``start`` on; places outside the text are moved to its ends."""
        size = int(self.sums[1, 0])
        start = min(max(start, 0), size)
        end = min(start + max(length, 0), size)
        first, before = self._leaf_at(max(start - 1, 0))
        last, _ = self._leaf_at(max(end - 1, start - 1, 0))
        touched = "".join(self.leaves[first:last + 1])
        changed = touched[:start - before] + text + touched[end - before:]
        for leaf in range(first + 1, last + 1):
            if self.leaves[leaf]:
                self._set(leaf, "")
        self._set(first, changed)
        if len(changed) > GROWTH * LEAF_CHARS:
            done = self.encoded_chars
            leaves = [part for leaf in self.leaves for part in (leaves_of(leaf) if leaf is self.leaves[first] else [leaf])]
            known = {id(leaf): int(t) for leaf, t in zip(self.leaves, self.sums[self.size:, 1])}
            tokens = [known[id(x)] if id(x) in known else self._count(x) for x in leaves]
            self.__init__("".join(leaves), self.encoder, [len(x) for x in leaves], tokens)
            self.encoded_chars = done + len(changed)


def with_token_trees(docs: DataFrame, tokenizer: str, memory: Broadcast | None = None) -> DataFrame:
    """``docs`` with n_tokens and the leaves of its token tree (leaf_chars, leaf_tokens); a null text counts as empty.

    ``memory`` is a broadcast dictionary for the words met; steps that share one keep them once per worker process.
    """
    kept = [c for c in docs.columns if c not in ("n_tokens", "leaf_chars", "leaf_tokens")]
    memory = memory or docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer, memory.value, WORDS_KEPT)
        for batch in batches:
            trees = []
            for text in batch["text"]:
                tree = TokenTree(text.as_py() or "", encoder)
                trees.append((tree.tokens, [len(x) for x in tree.leaves],
                              tree.sums[tree.size:tree.size + len(tree.leaves), 1].tolist()))
            columns = zip(*trees) if trees else [[]] * 3
            types = (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            yield pa.record_batch([*(batch[c] for c in kept), *(pa.array(c, t) for c, t in zip(columns, types))],
                                  [*kept, "n_tokens", "leaf_chars", "leaf_tokens"])

    types = ", ".join(f"`{n}` {t}" for n, t in docs.select(kept).dtypes)
    return docs.select(kept).mapInArrow(run, f"{types}, n_tokens bigint, leaf_chars array<int>, leaf_tokens array<int>")


def edited(docs: DataFrame, tokenizer: str, memory: Broadcast | None = None) -> DataFrame:
    """Apply the column ``edits`` to texts that have token trees.

    ``edits`` is an array of (start, length, text), each meant for the text that the ones
    before it leave; null arrays, edits and texts change nothing or insert nothing.
    text, n_tokens and the leaves are brought up to date; old_tokens and encoded_chars
    (characters that had to be encoded again) are added.
    """
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "leaf_chars", "leaf_tokens", "edits",
                                                 "old_tokens", "encoded_chars")]
    fields = [("text", pa.string(), "string"), ("n_tokens", pa.int64(), "bigint"),
              ("leaf_chars", pa.list_(pa.int32()), "array<int>"), ("leaf_tokens", pa.list_(pa.int32()), "array<int>"),
              ("old_tokens", pa.int64(), "bigint"), ("encoded_chars", pa.int64(), "bigint")]

    memory = memory or docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer, memory.value, WORDS_KEPT)
        for batch in batches:
            rows = []
            for text, chars, tokens, edits in zip(*(batch[c] for c in ("text", "leaf_chars", "leaf_tokens", "edits"))):
                tree = TokenTree(text.as_py() or "", encoder, chars.as_py(), tokens.as_py())
                before = tree.tokens
                for edit in edits.as_py() or []:
                    if edit:
                        tree.edit(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
                rows.append((tree.text, tree.tokens, [len(x) for x in tree.leaves],
                             tree.sums[tree.size:tree.size + len(tree.leaves), 1].tolist(), before, tree.encoded_chars))
            columns = zip(*rows) if rows else [[]] * len(fields)
            yield pa.record_batch([*(batch[c] for c in kept), *(pa.array(c, t) for c, (_, t, _) in zip(columns, fields))],
                                  [*kept, *(n for n, _, _ in fields)])

    types = ", ".join([f"`{n}` {t}" for n, t in docs.select(kept).dtypes] + [f"{n} {t}" for n, _, t in fields])
    return docs.mapInArrow(run, types)


def counts_after_edits(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token counts before and after the column ``edits`` of (doc_id, text, edits) is applied."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    memory = docs.sparkSession.sparkContext.broadcast({})
    return edited(with_token_trees(docs, tokenizer, memory), tokenizer, memory).select("doc_id", "old_tokens", "n_tokens", "encoded_chars")
