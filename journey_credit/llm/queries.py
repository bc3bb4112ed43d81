"""The corpus operators applied to whole tables: each function takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_credit.llm.bpe import read_tokenizer, token_digests
from journey_credit.llm.exact_dedup import exact_duplicates
from journey_credit.llm.line_dedup import drop_recurring_lines
from journey_credit.llm.mixing import mixing_plan, times_taken
from journey_credit.llm.near_dedup import near_duplicates
from journey_credit.llm.pseudonyms import pseudonymize
from journey_credit.llm.quality_classifier import classify_quality
from journey_credit.llm.rank_bpe import ranked_token_digests, read_ranks
from journey_credit.llm.repetition import repetition_rules
from journey_credit.llm.sharding import assign_shards

# Mixing: weights of the sources in code-point order, words of the mix as a
# share of all words, and how often a source may be repeated.
MIX_WEIGHTS = (3.0, 1.0, 2.0)
MIX_SHARE = 1.5
MIX_EPOCHS = 2.0

# UTF-8 bytes of text in one shard.
SHARD_BYTES = 128 * 1024 * 1024


def tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays, the group's size and the text's digest."""
    return exact_duplicates(documents(spark, folder), digests=True)


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without lines whose template recurs across documents."""
    return drop_recurring_lines(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    plan, sized = mixing_plan(documents(spark, folder), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)
    plan = plan.withColumnRenamed("source", "plan_source")
    return sized.join(plan, sized["source"].eqNullSafe(plan["plan_source"])).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * times_taken(plan)).alias("taken"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with no shard over the byte limit."""
    return assign_shards(documents(spark, folder), SHARD_BYTES)


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of every document and whether it passes the rules."""
    return repetition_rules(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is poor, and whether it is kept."""
    return classify_quality(documents(spark, folder))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with personal data replaced by linked pseudonyms.

    ``CORPUS_PSEUDONYM_KEY`` must hold the secret key: whoever knows it can undo them.
    """
    return pseudonymize(documents(spark, folder), os.environ["CORPUS_PSEUDONYM_KEY"].encode())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near copies, by two-word shingles."""
    return near_duplicates(documents(spark, folder), shingle_words=2)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    return token_digests(documents(spark, folder), tokenizer())


def rank_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The same for the vocabulary for many languages, which lists its tokens by rank."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return ranked_token_digests(documents(spark, folder), ranks)
