"""Encoding by ranks, compared with the tiktoken library and read back exactly."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from journey_credit.llm.rank_bpe import (
    RankedEncoder,
    encode_by_ranks,
    ranked_token_digests,
    ranked_tokenizer,
    read_ranks,
    with_decoded_bytes,
)
from journey_credit.llm.words import SPLIT_PATTERN, word_rule

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SCHEMA = "doc_id long, text string, ids string, data string"


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY))


@pytest.fixture(scope="module")
def library(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def mixed_texts():
    """Made-up strings of letters, digits, signs and white space from several scripts."""
    rng = random.Random(3)
    letters = "aabbcd e  \n\t\r 　'sllEé中文字かな한국عربىहिन्दी😀👩🏽‍💻12٣²$.-_<|>́\x00\x85﻿"
    return ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(500)]


def test_ids_equal_the_library_and_decode_exactly(spark, ranks, library):
    long_text = " ".join(mixed_texts()) * 30
    texts = [*mixed_texts(), long_text, "<|endoftext|> it's", "a" * 5000, " " * 3000, "中" * 3000, "", None]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    docs = docs.unionAll(docs.where("doc_id < 3"))
    rows = with_decoded_bytes(encode_by_ranks(docs, ranks), ranks).collect()
    assert len(rows) == len(texts) + 3 and len(long_text) > 500_000
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text)
        assert bytes(r.data) == text.encode()


def test_offsets_cover_the_characters_of_each_token(spark, ranks, library):
    texts = ["a 😀b", "𓀀𓀁 x", *mixed_texts()[:50]]
    for r in encode_by_ranks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks).collect():
        character = [i for i, c in enumerate(texts[r.doc_id]) for _ in c.encode()]
        sizes = [len(library.decode_single_token_bytes(i)) for i in r.ids]
        ends = list(accumulate(sizes))
        assert r.starts == [character[end - size] for end, size in zip(ends, sizes, strict=True)]
        assert r.ends == [character[end - 1] + 1 for end in ends]


def test_every_character_is_cut_like_in_the_library(ranks, library):
    characters = [chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}" for c in characters[i : i + 5000]) for i in range(0, len(characters), 5000)]
    ids = RankedEncoder(ranked_tokenizer(ranks), word_rule()).encode_texts(pa.array(texts))
    assert ids.to_pylist() == library.encode_ordinary_batch(texts)


def test_digests_of_empty_and_split_texts(spark, ranks, library):
    digest = lambda data: hashlib.sha256(data).hexdigest()
    docs = spark.createDataFrame([(1, None), (2, "𓀀𓀁"), (None, "a b")], "doc_id long, text string")
    got = {r.doc_id: r for r in ranked_token_digests(docs, ranks).collect()}
    assert (got[1].n_tokens, got[1].ids_sha256, got[1].decoded_sha256) == (0, digest(b""), digest(b""))
    ids = library.encode_ordinary("𓀀𓀁")
    assert (got[2].n_tokens, got[2].ids_sha256) == (len(ids), digest(",".join(map(str, ids)).encode()))
    assert got[2].n_split_tokens >= 2 and got[None].n_split_tokens == 0
    assert ranked_token_digests(docs.limit(0), ranks).count() == 0


def test_every_document(spark, ranks, library, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = encode_by_ranks(docs, ranks).select("doc_id", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    for r in got.collect():
        assert r.ids == ",".join(map(str, library.encode_ordinary(texts[r.doc_id])))
