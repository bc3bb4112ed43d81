"""Mixing sources to target weights: capped water-filling, then seeded repetitions of documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from journey_credit.llm.text import count_words, text_or_empty
from journey_credit.session import materialize

# The place of a document in its source's order is a 64-bit hash; the cut is
# searched this many bits at a time, so no step ranks more than 256 values.
STEP_BITS = 8
STEPS = 3


def mixing_plan(
    docs: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """How often each source's documents enter a mix of ``total_share`` times all words.

    ``weights`` go to the sources in code-point order (a null source last) and
    repeat.  A source takes at most ``max_epochs`` times its own words; what
    it cannot take is shared again by weight among the others.

    Returns ``(plan, sized)``.  ``plan`` has one row per source: ``source``,
    ``source_size``, ``target``, ``whole`` (times every document is taken) and
    ``cut`` (documents placed up to here are taken once more; null: none).
    ``sized`` has ``doc_id``, ``source``, ``size`` (words; 0 for a null text)
    and ``place`` of every document.  Both are written tables.  Tables without
    rows or words give targets of 0.
    """
    sized = materialize(
        docs.select(
            "doc_id",
            "source",
            count_words(text_or_empty()).alias("size"),
            place(seed).alias("place"),
        ),
        "mix-sizes",
    )
    sources = _targets(sized, weights, total_share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("int")).withColumn(
        "rest", F.col("target") - F.col("whole") * F.col("source_size")
    )
    sources = materialize(sources, "mix-targets")
    cuts = _cuts(sized, sources)
    plan = sources.join(cuts, sources.source.eqNullSafe(cuts.cut_source), "left").drop("cut_source", "rest")
    return materialize(plan, "mix-plan"), sized


def place(seed: int) -> Column:
    """A document's place in the seeded order of its source."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def times_taken(plan: DataFrame) -> Column:
    """How often a document joined with its source's row of ``plan`` is taken."""
    return plan["whole"] + F.coalesce((F.col("place") <= plan["cut"]).cast("int"), F.lit(0))


def mixed_documents(
    docs: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken, all columns kept.

    Texts are not shuffled: a document's repetitions follow from its source's
    row of the plan and a hash of its id.
    """
    plan, _ = mixing_plan(docs, weights, total_share, max_epochs, seed)
    plan = plan.select(F.col("source").alias("plan_source"), "whole", "cut")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("row_source"), place(seed).alias("place"))
    return (
        rows.join(plan, rows["row_source"].eqNullSafe(plan["plan_source"]))
        .withColumn("times", times_taken(plan))
        .where("times > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("row.*")
    )


def _targets(sized: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """Words to take from each source, by water-filling over one row per source.

    Sources fill in proportion to their weight.  In order of the level at
    which they are full, each is clamped if the level that the remaining words
    reach over the remaining weight lies above its own; the first source that
    is not clamped sets the level for all that follow.  This is where repeated
    clamping and sharing of the excess ends.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    filled = totals.withColumn("weight", F.get(cycle, (rank - 1) % len(weights))).withColumn(
        "cap", F.col("source_size") * float(max_epochs)
    )
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * float(total_share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        filled.withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onwards))
        .withColumn("level", F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target"),
        )
    )


def _cuts(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """The place up to which each source's documents come closest to its ``rest`` of words.

    Sums over ranges of places find the range in which the rest is reached,
    a few bits at a time; only the documents of the last range are ranked.
    """
    found = sources.where("rest > 0").select(
        F.col("source").alias("cut_source"), "rest", F.lit(0).cast("long").alias("range")
    )
    for step in range(1, STEPS + 1):
        by_range = Window.partitionBy("cut_source").orderBy("range")
        reached = F.sum("size").over(by_range)
        found = (
            _within(sized, found, step - 1)
            .groupBy("cut_source", "rest", _range(step).alias("range"))
            .agg(F.sum("size").alias("size"))
            .withColumn("reached", reached)
            .where("reached >= rest")
            .groupBy("cut_source")
            .agg(F.min(F.struct("range", (F.col("rest") - F.col("reached") + F.col("size")).alias("rest"))).alias("m"))
            .select("cut_source", "m.rest", "m.range")
        )
        found = materialize(found, "mix-ranges")
    nearest = Window.partitionBy("cut_source").orderBy("place")
    taken = (
        _within(sized, found, STEPS)
        .groupBy("cut_source", "rest", "range", "place")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", F.sum("size").over(nearest) - F.col("size") / 2)
        .where("middle <= rest")
        .groupBy("cut_source")
        .agg(F.max("place").alias("place"))
    )
    # Nothing taken from the last range: the cut lies just before it.
    start = F.shiftleft(F.col("range"), 64 - STEP_BITS * STEPS).bitwiseXOR(F.lit(-(2**63)))
    return (
        found.join(taken.withColumnRenamed("cut_source", "taken_source"),
                   F.col("cut_source").eqNullSafe(F.col("taken_source")), "left")
        .where(F.col("place").isNotNull() | (F.col("range") > 0))
        .select("cut_source", F.coalesce("place", start - 1).alias("cut"))
    )


def _range(step: int) -> Column:
    """The first ``step * STEP_BITS`` bits of a place, in the order of places."""
    if step == 0:
        return F.lit(0).cast("long")
    return F.shiftrightunsigned(F.col("place").bitwiseXOR(F.lit(-(2**63))), 64 - STEP_BITS * step)


def _within(sized: DataFrame, found: DataFrame, step: int) -> DataFrame:
    """Documents that lie in their source's range of ``found``."""
    rows = sized.select("source", "size", "place", _range(step).alias("doc_range"))
    match = rows["source"].eqNullSafe(found["cut_source"]) & (rows["doc_range"] == found["range"])
    return rows.join(found, match).drop("source", "doc_range")
