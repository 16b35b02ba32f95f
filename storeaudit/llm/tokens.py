"""Token ids of many texts from a public vocabulary file, each distinct word encoded once."""

from __future__ import annotations

import re
from array import array
from itertools import islice

import numpy as np

# A word and the full stops or commas after it, which vocabularies of this kind split off.
_WORD_AND_STOPS = re.compile(r"(.*[A-Za-z0-9])([.,]+)", re.DOTALL)


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, remembering the ids of words seen before.

    Blank-separated words are encoded independently of each other by vocabularies
    that drop white space, so a text's ids are those of its words in order.  At most
    ``most_words`` words are remembered, in the dictionaries of ``memory`` if given: a
    broadcast one lives as long as its worker process, so later tasks start with it.
    """

    def __init__(self, path: str, memory: dict | None = None, most_words: int = 500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.encode("a b", add_special_tokens=False).ids != [
                i for word in ("a", "b") for i in self.tokenizer.encode(word, add_special_tokens=False).ids]:
            raise ValueError(f"{path} does not encode words independently")
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.splits_stops = splitter is not None and len(splitter.pre_tokenize_str("a.")) == 2
        self.most_words = most_words
        memory = {} if memory is None else memory
        self.words: dict[str, bytes] = memory.setdefault((path, "words"), {})
        self.parts: dict[str, bytes] = memory.setdefault((path, "parts"), {})

    def _parts(self, word: str) -> tuple[str, ...]:
        if "<|" in word:  # may hold one of the vocabulary's special strings
            return (word,)
        if self.lower and word.isascii():
            word = word.lower()
        found = _WORD_AND_STOPS.fullmatch(word) if self.splits_stops else None
        return found.groups() if found else (word,)

    def _encode(self, new: list[str]) -> None:
        found = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
        ids = array("I", found.ids).tobytes()
        starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(found.ids))
        ends = (4 * np.searchsorted(starts, np.cumsum([len(p) + 1 for p in new]))).tolist()
        self.parts.update(zip(new, (ids[a:b] for a, b in zip([0, *ends], ends))))

    def remember(self, text: str) -> list[str]:
        """Words of ``text``, all of them encoded."""
        words = text.replace("\n", " ").split(" ")
        new = [w for w in set(words) if w not in self.words]
        if new:
            most = self.most_words
            if len(self.words) + len(new) > most:
                for known in (self.words, self.parts):  # the first words met are the frequent ones
                    for word in list(islice(known, most // 2, None)):
                        del known[word]
                new = [w for w in set(words) if w not in self.words]
            split = {w: self._parts(w) for w in new}
            unseen = list({p for parts in split.values() for p in parts if p not in self.parts})
            for at in range(0, len(unseen), 20_000):
                self._encode(unseen[at:at + 20_000])
            self.words.update((w, b"".join([self.parts[p] for p in parts])) for w, parts in split.items())
        return words

    def ids(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian 32-bit integers."""
        words = self.remember(text)
        return b"".join([self.words[w] for w in words])
