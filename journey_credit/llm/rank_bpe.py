"""Byte-level BPE by a file of ranked tokens: the tokenizers library over Arrow batches, with character offsets."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from journey_credit.llm.batches import blocks, joined_tokens, ship_library, texts_of
from journey_credit.llm.bpe import byte_letters
from journey_credit.llm.words import SPLIT_PATTERN, WordFinder, WordRule, WordTable, word_rule

# The printable character that stands for each byte while the library merges.
LETTERS = {byte: letter for letter, byte in byte_letters().items()}
ENCODING = "ids array<int>, starts array<int>, ends array<int>"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by the tokens' bytes, from lines of a base64 token and its rank."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def last_merge(token: bytes, ranks: Mapping[bytes, int]) -> list[bytes]:
    """What stands side by side just before merging makes ``token`` from its bytes."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank == len(ranks):
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def ranked_tokenizer(ranks: Mapping[bytes, int]) -> str:
    """The model, as the JSON text of the tokenizers library, that merges whatever has the lowest rank.

    Merging by rank never looks outside a token while it makes it, so each
    token has exactly one last merge, and the list of these gives the same ids
    as the ranks.  A word that is a token itself is taken whole.  Tokens are
    spelled with one printable character per byte.
    """
    spelled = {token: token.decode("latin-1").translate(LETTERS) for token in ranks}
    merges = [last_merge(token, ranks) for token in sorted(ranks, key=ranks.__getitem__) if len(token) > 1]
    pairs = [(spelled[m[0]], spelled[m[1]]) for m in merges if len(m) == 2]
    return Tokenizer(models.BPE({spelled[t]: i for t, i in ranks.items()}, pairs, ignore_merges=True)).to_str()


class RankedEncoder:
    """Cuts texts into words and has the tokenizers library merge the bytes of each."""

    def __init__(self, tokenizer: str, rule: WordRule):
        # Spark runs the tasks side by side, so the library takes no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.finders = Tokenizer.from_str(tokenizer), WordFinder(rule)
        self.words = WordTable(self.encode_words)

    def encode_words(self, words: list[str]) -> Iterator[list[int]]:
        spelled = [w.encode().decode("latin-1").translate(LETTERS) for w in words]
        return (e.ids for e in self.tokenizer.encode_batch_fast(spelled, add_special_tokens=False))

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        return self.words.encode_texts([find(x or "") for find, x in zip(self.finders(texts), texts.to_pylist())])


@lru_cache(maxsize=1)
def encoder(tokenizer: str, rule: WordRule) -> RankedEncoder:
    """One encoder per Python worker, kept between tasks."""
    return RankedEncoder(tokenizer, rule)


def character_offsets(texts: list[str], ids: pa.Array, tokens: pa.Array) -> tuple[pa.Array, pa.Array]:
    """For every token, the first character that it has bytes of and the one after the last, counted from 0.

    Tokens count bytes.  A byte belongs to the character begun by the last
    byte before it that isn't a continuation (10xxxxxx), so tokens that share a
    split character all cover it.
    """
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    ends = np.cumsum(pc.binary_length(tokens.take(ids.flatten())).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.concatenate([[0], ends])[:-1]
    before = np.repeat(np.concatenate([[0], np.cumsum([len(t) for t in texts])])[:-1], np.diff(ids.offsets.to_numpy()))
    return tuple(
        pa.ListArray.from_arrays(ids.offsets, pa.array((at - before).astype(np.int32)))
        for at in (character[starts], character[ends - 1] + 1)
    )


def by_rank(ranks: Mapping[bytes, int]) -> list[bytes]:
    """The byte table in reverse: each token's bytes at its id."""
    spelled = {i: token for token, i in ranks.items()}
    return [spelled.get(i, b"") for i in range(max(spelled) + 1)]


def encode_by_ranks(docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id``, ``ids``, ``starts`` and ``ends`` of every row, for whole texts.

    ``starts`` and ``ends`` say which characters of the text a token has bytes
    of (from 0, the end excluded).  No text gives special tokens.  Null and
    empty texts give empty arrays, an empty table no rows; repeated rows are
    encoded like others, and other columns are ignored.  The vocabulary, a few
    MB, is broadcast.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast((ranked_tokenizer(ranks), word_rule(pattern), by_rank(ranks)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, rule, spelled = shared.value
        bpe, tokens = encoder(tokenizer, rule), pa.array(spelled, pa.binary())
        for block in blocks(batches):
            ids = bpe.encode_texts(block.column(1))
            columns = [block.column(0), ids, *character_offsets(texts_of(block), ids, tokens)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts", "ends"])

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {ENCODING}")


def with_decoded_bytes(encoded: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """``encoded`` with ``data``, the bytes that its ``ids`` stand for.

    Bytes of all tokens are joined before anything reads characters, so a
    character that is split over tokens is whole again.  ``decode(data, 'UTF-8')``
    gives the text; ids that begin or end inside a character leave
    replacement characters there.  Null ids give no bytes.
    """
    ship_library(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(by_rank(ranks))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(joined_tokens(ids, pa.array(shared.value, pa.binary()))))

    return encoded.withColumn("data", decode("ids"))


def ranked_token_digests(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Token counts of every document, digests of its ids and decoded bytes, and how many tokens begin inside a character."""
    inside = F.zip_with("starts", F.concat(F.array(F.lit(0)), "ends"), lambda start, end: F.coalesce(start < end, F.lit(False)))
    return with_decoded_bytes(encode_by_ranks(docs, ranks), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
        F.size(F.filter(inside, lambda x: x)).cast("long").alias("n_split_tokens"),
    )
