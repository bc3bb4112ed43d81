"""From raw documents to token ids: filter, de-duplicate, mix and encode a training corpus.

Each stage takes ``(spark, docs, folder)`` and works on all that the one
before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey_credit.llm.bpe import encode_documents
from journey_credit.llm.line_dedup import drop_recurring_lines
from journey_credit.llm.mixing import mixed_documents
from journey_credit.llm.near_dedup import near_duplicates
from journey_credit.llm.quality_classifier import quality_scorer
from journey_credit.llm.queries import MIX_EPOCHS, MIX_SHARE, MIX_WEIGHTS, documents, tokenizer
from journey_credit.llm.text import WORD
from journey_credit.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the weakly supervised classifier does not reject."""
    return docs.where(quality_scorer(docs)(F.col("text")) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that recur across documents; those with nothing else go."""
    shorter = drop_recurring_lines(docs)
    emptied = (F.col("n_dropped_lines") > 0) & ~F.col("text").rlike(WORD)
    return shorter.where(~emptied).drop("n_dropped_lines").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies; those without a ``doc_id`` all stay."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixed_documents(docs, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, tokenizer())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line de-duplication", drop_boilerplate),
    ("near de-duplication", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of the finished corpus; the result of every stage is written before the next begins."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
