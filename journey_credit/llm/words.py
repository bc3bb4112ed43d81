"""Cuts texts into words like the tokenizers library, and remembers the token ids of words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain, compress, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, pre_tokenizers

# How byte-level vocabularies cut a text before merging; each match is encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes that a table may take between blocks, and what Python needs to hold one word.
TABLE_BYTES = 32 * 1024 * 1024
BYTES_PER_WORD = 250
# Longer words are rarely met again.
REMEMBERED_CHARS = 60


class WordRule(NamedTuple):
    """A pattern for most texts, one for texts with ``rare`` characters, and an RE2 pattern that finds these.

    Unicode gains letters and digits every year, and the ``regex`` module may know more of them
    than the tokenizers library.  ``exact`` has the library's idea of them, but takes twice as long.
    """

    usual: str
    exact: str
    rare: str


@lru_cache
def word_rule(pattern: str = SPLIT_PATTERN) -> WordRule:
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    exact, rare = pattern, ""
    for kind in (r"\p{L}", r"\p{N}"):
        others = pre_tokenizers.Split(Regex(f"{kind}+"), "removed").pre_tokenize_str(characters)
        newer = [m.group() for part, _ in others for m in regex.finditer(f"{kind}+", part)]
        if newer:
            exact = exact.replace(kind, f"[{kind}--[{''.join(f'{run[0]}-{run[-1]}' for run in newer)}]]")
            rare += "".join(rf"\x{{{ord(run[0]):x}}}-\x{{{ord(run[-1]):x}}}" for run in newer)
    return WordRule(pattern, f"(?V1){exact}", f"[{rare}]" if rare else "")


class WordFinder:
    """For each text of an array, the function that lists its words."""

    def __init__(self, rule: WordRule):
        self.usual, self.exact, self.rare = regex.compile(rule.usual).findall, regex.compile(rule.exact).findall, rule.rare

    def __call__(self, texts: pa.Array) -> Iterator[Callable[[str], list[str]]]:
        if not self.rare:
            return repeat(self.usual, len(texts))
        return (self.exact if found else self.usual for found in pc.match_substring_regex(texts, self.rare).to_pylist())


class WordTable:
    """Looks up the token ids of words, and has ``encode`` find those of new ones.

    ``encode`` takes distinct words and gives the ids of each.  When the table
    is full, the half of the words that were used least goes.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], table_bytes: int = TABLE_BYTES):
        self.encode, self.most = encode, table_bytes // BYTES_PER_WORD
        self.slots: dict[str, int] = {}
        self.ids, self.ends, self.uses = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def encode_texts(self, texts: list[list[str]]) -> pa.ListArray:
        """The token ids of every text, given as its words."""
        words = list(chain.from_iterable(texts))
        slots = np.fromiter(map(self.slots.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(slots < 0)
        if len(unknown):
            self._add(list(dict.fromkeys(map(words.__getitem__, unknown.tolist()))))
            slots[unknown] = [self.slots[words[i]] for i in unknown.tolist()]
        self.uses += np.bincount(slots, minlength=len(self.uses))

        sizes = np.diff(self.ends)[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.ends[slots] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])]
        if len(self.slots) > self.most:
            self._shrink()
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))

    def _add(self, words: list[str]) -> None:
        found = list(self.encode(words))
        self.slots |= zip(words, range(len(self.slots), len(self.slots) + len(words)))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found])])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
        self.uses = np.concatenate([self.uses, np.zeros(len(words), np.int64)])

    def _shrink(self) -> None:
        often = np.zeros(len(self.slots), bool)
        often[np.argsort(-self.uses, kind="stable")[: self.most // 2]] = True
        often &= np.fromiter(map(len, self.slots), np.int64, len(often)) <= REMEMBERED_CHARS
        self.slots = {word: slot for slot, word in enumerate(compress(self.slots, often))}
        sizes = np.diff(self.ends)
        self.ids = self.ids[np.repeat(often, sizes)]
        self.ends = np.concatenate([[0], np.cumsum(sizes[often])])
        self.uses = self.uses[often] // 2
