"""Line de-duplication: templates of recurring lines, found with a fixed-depth tree, leave all but one document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.llm.bit_filter import bit_filter, certain_misses, possible_matches
from journey_credit.llm.text import text_or_empty
from journey_credit.session import materialize

# Scripts that put no spaces between words: Chinese, Japanese, Thai, Lao, Khmer and Burmese.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 4,
    depth: int = 3,
    min_tokens: int = 3,
    min_constant: float = 0.75,
    passage_tokens: int = 50,
    passage_docs: int = 2,
    min_chars: int = 24,
) -> DataFrame:
    """``docs`` without the lines whose template recurs in ``min_docs`` or more documents.

    The tree has a leaf for every number of tokens and first ``depth`` tokens,
    with tokens that hold a digit as one wildcard.  In a leaf, a line's
    template keeps the tokens that at least ``min_docs`` lines have at that
    position and puts a wildcard for the others, so names, dates and numbers inside a
    notice don't hide that it recurs.  A template counts if at
    least ``min_constant`` of its tokens are not wildcards.

    A line of ``passage_tokens`` or more is a passage, which is no coincidence
    even in ``passage_docs`` documents; that number then takes the place of ``min_docs``.
    So are adjacent lines that have as many tokens together and recur in the same order,
    each with equal tokens.  Blank lines between them don't count.

    The document with the smallest id that holds a template or passage keeps it, so no
    content leaves the corpus altogether; the others lose every line of
    it.

    Tokens are what stands between spaces.  A line with fewer than ``min_tokens`` of these, but
    eight or more characters, has its characters as tokens if it is in a script without spaces.
    Other lines of so few tokens recur only as a whole, if they have ``min_chars`` characters, such as
    links; shorter ones only go as part of a passage.  All rows and
    columns are returned, with ``text`` shortened where lines were dropped and
    ``n_dropped_lines`` added (in place of a column of that name).  Null
    and empty texts stay as they are; rows without ``doc_id`` are left alone; rows that
    repeat a ``doc_id`` count as one document.
    """
    needed = F.when(F.col("n_tokens") >= passage_tokens, passage_docs).otherwise(min_docs)
    keyed = lambda lines: _with_keys(lines, depth, min_tokens, min_chars).withColumn("needed", needed)
    split = _lines(docs)
    every_line = materialize(keyed(split).drop("text"), "line-keys")
    # Few lines are in leaves with enough lines, or found again elsewhere; only these travel.
    leaves = materialize(bit_filter(_common_leaves(every_line), F.col("leaf")), "line-leaves")
    lines = possible_matches(every_line.where("leaf <> 0"), F.col("leaf"), leaves)
    texts = materialize(bit_filter(lines, F.col("text_key")), "line-texts")
    templates = _templates(keyed(possible_matches(split, F.col("text_key"), texts)), min_tokens, min_constant)
    found = materialize(
        lines.select("doc_id", "line_no", "line", "needed").join(templates, "line").drop("line"), "line-templates"
    )
    again = materialize(bit_filter(_in_other_docs(every_line, "line"), F.col("line")), "repeated-lines")
    passages = _passages(possible_matches(every_line, F.col("line"), again), passage_tokens, passage_docs)
    passages = materialize(passages, "line-passages")
    repeated = found.join(_recurring(found, "template"), "template").where("doc_id > first_doc")
    in_passages = passages.join(_recurring(passages, "passage"), "passage").where("doc_id > first_doc")
    dropped = (
        repeated.select("doc_id", "line_no")
        .unionAll(in_passages.select("doc_id", F.explode(F.sequence("first_line", "last_line")).alias("line_no")))
        .groupBy(F.col("doc_id").alias("dropped_doc"))
        .agg(F.collect_set("line_no").alias("gone"))
    )
    dropped = materialize(dropped, "dropped-lines")
    # Documents that keep all lines stay where they are; the others travel once.  What is
    # dropped grows with the corpus, so it is never broadcast.
    rows, doc = docs.drop("n_dropped_lines"), F.xxhash64("doc_id")
    losing = materialize(bit_filter(dropped, F.xxhash64("dropped_doc")), "shortened-docs")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    shortened = (
        possible_matches(rows, doc, losing)
        .join(dropped.hint("merge"), F.col("doc_id") == F.col("dropped_doc"), "left")
        .withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_dropped_lines", F.coalesce(F.size("gone"), F.lit(0)).cast("long"))
        .select(*rows.columns, "n_dropped_lines")
    )
    whole = certain_misses(rows, doc, losing).withColumn("n_dropped_lines", F.lit(0).cast("long"))
    return shortened.unionByName(whole)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: where it is, its text and a key for that.

    ``row`` tells rows with the same ``doc_id`` apart, and ``place`` counts the lines of a row that aren't blank.
    """
    # Splitting at a plain space is several times cheaper than at a pattern.
    spaced = F.regexp_replace(text_or_empty(), r"[\x09\x0B-\x0D]", " ")
    # Numbered before the split, which would otherwise give every line its own number.
    rows = docs.where("doc_id is not null").select("doc_id", F.monotonically_increasing_id().alias("row"), spaced.alias("text"))
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("text")))
    filled = F.filter(numbered, lambda line: F.trim(line["text"]) != "")
    lines = rows.select("doc_id", "row", F.posexplode(filled).alias("place", "line"))
    return lines.select("doc_id", "row", "place", "line.*", F.xxhash64("line.text").alias("text_key"))


def _with_keys(lines: DataFrame, depth: int, min_tokens: int, min_chars: int) -> DataFrame:
    """``lines`` with ``n_tokens``, a key for the tokens and the leaf of the tree, 0 for lines too short to recur alone."""
    few = F.size("tokens") < min_tokens
    leading = F.when(few, F.col("tokens")).otherwise(F.transform(F.slice("tokens", 1, depth), _masked))
    leaf = F.when(~few | (F.length("text") >= min_chars), F.xxhash64(F.size("tokens"), leading)).otherwise(0)
    return _with_tokens(lines, min_tokens).select(
        *lines.columns, F.size("tokens").alias("n_tokens"), F.xxhash64("tokens").alias("line"), leaf.alias("leaf")
    )


def _with_tokens(lines: DataFrame, min_tokens: int) -> DataFrame:
    unspaced = (F.size("words") < min_tokens) & (F.length("text") >= 8) & F.col("text").rlike(UNSPACED)
    characters = F.array_remove(F.split(F.array_join("words", ""), ""), "")
    return lines.withColumn("words", F.array_remove(F.split("text", " "), "")).select(
        *lines.columns, F.when(unspaced, characters).otherwise(F.col("words")).alias("tokens")
    )


def _masked(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), F.lit("*")).otherwise(token)


def _passages(lines: DataFrame, passage_tokens: int, passage_docs: int) -> DataFrame:
    """Shortest runs of two or more adjacent lines with ``passage_tokens`` or more, from every line on and up to every line.

    If documents share a longer run, each of its lines is in a shared run of these.  ``lines`` may lack
    lines that no other document has; runs end there.
    """
    unbroken = F.col("place") - F.row_number().over(Window.partitionBy("row").orderBy("place"))
    lines = lines.withColumn("unbroken", unbroken)
    by_row = Window.partitionBy("row", "unbroken")
    placed = lines.select(
        "doc_id", "row", "unbroken", "line_no", "line", "n_tokens", F.sum("n_tokens").over(by_row.orderBy("line_no")).alias("end")
    ).withColumn("start", F.col("end") - F.col("n_tokens"))
    onward = by_row.orderBy("start").rangeBetween(0, passage_tokens - 1)
    back = by_row.orderBy("end").rangeBetween(1 - passage_tokens, 0)
    runs = [
        F.struct(
            F.xxhash64(F.collect_list("line").over(run)).alias("passage"),
            F.min("line_no").over(run).alias("first_line"),
            F.max("line_no").over(run).alias("last_line"),
            F.sum("n_tokens").over(run).alias("n_tokens"),
        )
        for run in (onward, back)
    ]
    return (
        placed.select("doc_id", *[r.alias(n) for r, n in zip(runs, ("onward", "back"), strict=True)])
        .select("doc_id", F.inline(F.array_distinct(F.array("onward", "back"))))
        .where((F.col("n_tokens") >= passage_tokens) & (F.col("first_line") < F.col("last_line")))
        .select("doc_id", "passage", "first_line", "last_line", F.lit(passage_docs).alias("needed"))
    )


def _common_leaves(lines: DataFrame) -> DataFrame:
    """Leaves with as many lines as a template needs documents, not all in one document."""
    return (
        lines.where("leaf <> 0").groupBy("leaf")
        .agg(F.count(F.lit(1)).alias("n"), F.max("needed").alias("needed"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
        .where("n >= needed and a < b")
    )


def _in_other_docs(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key).agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b")


def _recurring(lines: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` found in as many documents as needed, with the first of these."""
    return (
        lines.groupBy(key, "doc_id").agg(F.max("needed").alias("needed"))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_docs"), F.max("needed").alias("needed"), F.min("doc_id").alias("first_doc"))
        .where("n_docs >= needed")
        .select(key, "first_doc")
    )


def _templates(lines: DataFrame, min_tokens: int, min_constant: float) -> DataFrame:
    """The template of every distinct line, as a hash over its constant tokens and their positions."""
    # Lines travel as text, which takes a third of the room of their tokens.
    distinct = lines.groupBy("leaf", "line").agg(
        F.count(F.lit(1)).alias("n"), F.first("text").alias("text"), F.max("needed").alias("needed"),
        F.max("n_tokens").alias("n_tokens"),
    )
    token = F.when(F.col("n_tokens") < min_tokens, F.col("token")).otherwise(_masked(F.col("token")))
    tokens = materialize(
        _with_tokens(distinct, min_tokens)
        .select("leaf", "line", "n", "needed", "n_tokens", F.posexplode("tokens").alias("position", "token"))
        .select("line", "n", "needed", "n_tokens", F.xxhash64("leaf", "position", token).alias("token")),
        "line-tokens",
    )
    constant = tokens.groupBy("token").agg(F.sum("n").alias("n"), F.max("needed").alias("needed")).where("n >= needed").select("token")
    constant = materialize(constant, "constant-tokens")
    possible = possible_matches(tokens.select("line", "n_tokens", "token"), F.col("token"), bit_filter(constant, F.col("token")))
    return (
        possible.join(constant, "token")
        .groupBy("line")
        .agg(F.bit_xor("token").alias("template"), F.count(F.lit(1)).alias("n_constant"), F.max("n_tokens").alias("n_tokens"))
        .where(F.col("n_constant") >= min_constant * F.col("n_tokens"))
        .select("line", "template")
    )
