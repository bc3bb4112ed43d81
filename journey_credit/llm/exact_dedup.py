"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey_credit.llm.text import text_or_empty
from journey_credit.session import materialize


def normalized(text: Column) -> Column:
    """``text`` without ASCII white space, the form in which texts are compared."""
    return F.regexp_replace(F.replace(text, F.lit(" ")), r"[\x09-\x0D]+", "")


def exact_duplicates(docs: DataFrame, prefix_chars: int = 64, digests: bool = False) -> DataFrame:
    """Groups of documents whose texts are equal apart from ASCII white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document of its
    group that stays: most code points before normalising, then smallest id),
    ``group_size`` and ``kept``.

    Each step looks closer at fewer documents.  A document whose normalised
    length nobody shares is unique; among those left, so is one whose length
    and hashed first ``prefix_chars`` characters nobody shares.  Only the
    texts of documents that survive both are hashed in full.  The first two
    steps work on a narrow written table, and group sizes come from partial
    aggregates, so a text copied for a third of the rows is counted where it
    is read.

    With ``digests``, the result also has every document's ``text_sha256``, the
    SHA-256 of its normalised text.  Every text must then be hashed anyway, so
    the first pass stores the full hash beside the signature, and the last step
    reads that column for the surviving documents instead of their texts.

    A null text counts as empty, and empty texts equal each other.  Rows
    without a ``doc_id`` stay, each in a group of its own.  Rows that repeat a ``doc_id`` count as copies
    and get the same answer.  Other columns are ignored.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    full_hash = F.sha2("content", 256).alias("text_sha256")
    signatures = materialize(
        texts.select("doc_id", F.length("text").alias("n_chars"), normalized(F.col("text")).alias("content")).select(
            "doc_id",
            "n_chars",
            F.length("content").alias("length"),
            F.xxhash64(F.left("content", F.lit(prefix_chars))).alias("prefix"),
            *[full_hash] * digests,
        ),
        "exact-signatures",
    )
    suspects = signatures.join(_shared(signatures, "length"), ["length"], "left_semi")
    suspects = suspects.join(_shared(suspects, "length", "prefix"), ["length", "prefix"], "left_semi")
    if not digests:
        suspects = materialize(suspects.select("doc_id"), "exact-suspects")
        suspects = texts.join(suspects, "doc_id", "left_semi").select(
            "doc_id", F.length("text").alias("n_chars"), normalized(F.col("text")).alias("content")
        ).withColumn("text_sha256", full_hash)
    hashed = materialize(suspects.where("doc_id is not null").select("doc_id", "n_chars", "text_sha256"), "exact-hashes")
    groups = hashed.groupBy("text_sha256").agg(
        F.min(F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")).alias("best"),
        F.count(F.lit(1)).alias("group_size"),
    )
    members = (
        hashed.join(groups.where("group_size > 1"), "text_sha256")
        .groupBy("doc_id")
        .agg(F.min(F.struct(F.col("best.doc_id").alias("keep_id"), "group_size")).alias("group"))
    )
    keep_id = F.coalesce("group.keep_id", "doc_id")
    return (
        signatures.select("doc_id", *["text_sha256"] * digests)
        .join(members, "doc_id", "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group.group_size", F.lit(1)).cast("long").alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            *["text_sha256"] * digests,
        )
    )


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    """Key values that occur in two or more rows."""
    return rows.groupBy(*keys).count().where("count > 1").select(*keys)
