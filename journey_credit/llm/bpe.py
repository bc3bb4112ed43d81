"""Byte-level BPE encoding and decoding with a depth-first walk over a trie of distinct words."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey_credit.llm.batches import blocks, joined_tokens, ship_library
from journey_credit.llm.words import WordFinder, WordRule, WordTable, word_rule

# Pairs of neighbouring tokens that a Python worker remembers between blocks.
REMEMBERED_PAIRS = 100_000
# Bytes at the end of a prefix that tell how long its last token can be.
ENDING = 4
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes words by the last token of every prefix.

    In the encoding of a word, the tokens before the last one are the encoding
    of the prefix that they cover.  So the last token of a prefix is the one
    vocabulary entry that ends there and that merging leaves apart from the
    last token before it.  Words in sorted order visit their trie depth first;
    what is known of a prefix shared with the word before is kept.  Only
    prefixes that a possible last token of a longer one leaves over are looked at.
    """

    def __init__(self, tokenizer: str, rule: WordRule):
        spec = json.loads(tokenizer)
        model, letters = spec["model"], byte_letters()
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        as_bytes = lambda token: bytes(letters[c] for c in token)
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = added
        self.added_pattern = regex.compile("(" + "|".join(map(regex.escape, added)) + ")") if added else None
        self.ids = {as_bytes(t): i for t, i in model["vocab"].items() if t not in added}
        self.rank: dict[tuple[int, int], int] = {}
        self.born: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = (as_bytes(t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            self.rank[pair] = rank
            self.born.setdefault(self.ids[left + right], (rank, *pair))
        # Bytes of the longest token that ends with these ``ENDING`` bytes, or that is these fewer bytes.
        self.longest: dict[bytes, int] = {}
        for token in self.ids:
            self.longest[token[-ENDING:]] = max(len(token), self.longest.get(token[-ENDING:], 0))
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart: dict[tuple[int, int], bool] = {}
        self.finders, self.words = WordFinder(rule), WordTable(self.encode_words)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of ``token`` while it is merged: tokens, each with the rank that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            found, ends, at = [], NEVER, token
            while at in self.born:
                found.append((at, ends))
                ends, at = self.born[at][0], self.born[at][2 - side]
            found.append((at, ends))
            self.edges[side][token] = found = found[::-1]
        return found

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves ``left`` and ``right`` as they are when they are neighbours.

        Follows both sides of the border from single bytes upwards.  A merge
        across it happens if its rank comes before whatever changes the
        neighbours next; of equal merges the one further left comes first.
        """
        a, b = self._edge(left, 0), self._edge(right, 1)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.rank.get((x, y), NEVER)
            if across < x_ends and across <= y_ends and across != NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of distinct ``words``, each shared prefix encoded once."""
        if len(self.apart) > REMEMBERED_PAIRS:
            self.apart.clear()
        token_at, reach, apart = self.ids.get, self.longest.get, self.apart
        encoded: list[list[int]] = [[]] * len(words)
        # For each prefix length: its last token, once it is known, and where that begins or the search for it goes on.
        path, last, start = b"", [-1], [0]
        for word, place in sorted((w.encode(), i) for i, w in enumerate(words)):
            if words[place] in self.added:
                encoded[place] = [self.added[words[place]]]
                continue
            shared, size = 1, len(word) + 1
            for old, new in zip(path, word):
                if old != new:
                    break
                shared += 1
            last[shared:] = start[shared:] = [None] * (size - shared)
            wanted = [size - 1] if word else []
            while wanted:
                end = wanted[-1]
                first = start[end]
                if first is None:
                    first = max(0, end - reach(word[max(0, end - ENDING) : end], ENDING - 1))
                for begin in range(first, end):
                    token = token_at(word[begin:end])
                    if token is None:
                        continue
                    if begin == 0 or last[begin] is None:
                        break
                    pair = last[begin], token
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self.stay_apart(*pair)
                    if fits:
                        break
                else:
                    raise ValueError(f"the vocabulary has no tokens for {word[:end]!r}")
                start[end] = begin
                if last[begin] is None:
                    wanted.append(begin)
                else:
                    last[end] = token
                    wanted.pop()
            path, tokens, at = word, [], len(word)
            while at:
                tokens.append(last[at])
                at = start[at]
            encoded[place] = tokens[::-1]
        return encoded

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of every text; null counts as empty."""
        words = []
        for find, text in zip(self.finders(texts), texts.to_pylist()):
            parts = self.added_pattern.split(text or "") if self.added_pattern else [text or ""]
            words.append([w for part in parts for w in ([part] if part in self.added else find(part))])
        return self.words.encode_texts(words)


def token_bytes(tokenizer: str) -> list[bytes]:
    """The bytes that each token id stands for, as a list by id."""
    spec, letters = json.loads(tokenizer), byte_letters()
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    spelled = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in added}
    spelled |= {i: t.encode() for t, i in added.items()}
    return [spelled.get(i, b"") for i in range(max(spelled) + 1)]


@lru_cache(maxsize=1)
def encoder(tokenizer: str, rule: WordRule) -> BytePairEncoder:
    """One encoder per Python worker, kept between tasks."""
    return BytePairEncoder(tokenizer, rule)


def read_tokenizer(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of token ids) of every row, for whole texts.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer; strings of
    its added tokens become those tokens.  It is broadcast, a few MB at most.
    Null and empty texts give no ids.  Repeated rows are encoded like others;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, word_rule()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(*shared.value)
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column(0), bpe.encode_texts(block.column(1))], ["doc_id", "ids"])

    ship_library(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def with_decoded_text(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; bytes that are no UTF-8 become U+FFFD."""
    ship_library(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(token_bytes(tokenizer))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        decoded = joined_tokens(ids, pa.array(shared.value, pa.binary()))
        return pa.concat_arrays([pa.array((x.as_py().decode("utf-8", "replace") for x in b), pa.string()) for b in decoded])

    return encoded.withColumn("text", decode("ids"))


def token_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    encoded = with_decoded_text(encode_documents(docs, tokenizer), tokenizer)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
