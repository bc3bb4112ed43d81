"""Which rows the cleaning and roll-up steps move between tasks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from journey_credit import session
from journey_credit.operators import attribution, cleaning, journeys
from journey_credit.plans.stages import TouchStages
from journey_credit.sources import storage

CHANNELS = ("Email", "Direct", "Display")


@pytest.fixture()
def touches(make_raw):
    """Made-up journeys: one of 150 touches and thirty of 5, each touch delivered twice."""
    start = dt.datetime(2025, 1, 1)
    rows = [
        ["C", f"J{j}", f"J{j}-{k}", str(k), str(start + dt.timedelta(hours=k)), CHANNELS[k % 3], "Any", "Mobile", 0, 0, 0.0, start]
        for j in range(31)
        for k in range(1, 6 if j else 151)
    ]
    return make_raw(rows * 2)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_touches_of_a_journey_stay_together_when_repeats_are_dropped(touches, spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        prepared = cleaning.prepare_touchpoints(touches).withColumn("task", F.spark_partition_id())
        spread = {r["journey_id"]: (r["rows"], r["tasks"]) for r in prepared.groupBy("journey_id").agg(
            F.count("*").alias("rows"), F.count_distinct("task").alias("tasks")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    rows, tasks = spread.pop("J0")
    assert rows == 150 and tasks > 1
    assert set(spread.values()) == {(5, 1)} and len(spread) == 30


def test_repeated_ids_are_found_without_a_second_shuffle_of_ids(touches):
    prepared = cleaning.prepare_touchpoints(touches)
    resent = prepared.where("touchpoint_id in ('J3-1', 'J4-2')").withColumn("journey_id", F.lit("J9"))
    found = cleaning.duplicate_id_journeys(prepared.unionByName(resent))
    assert {r["journey_id"] for r in found.collect()} == {"J3", "J4", "J9"}
    assert "hashpartitioning(touchpoint_id" not in plan(found)


def test_paths_of_long_journeys_take_two_shuffles(touches):
    prepared = cleaning.prepare_touchpoints(touches).localCheckpoint()
    paths = journeys.journey_paths(prepared)
    by_journey = {r["journey_id"]: r["journey_path"] for r in paths.collect()}
    assert by_journey["J0"] == " > ".join(CHANNELS[k % 3] for k in range(1, 151))
    assert by_journey["J7"] == "Direct > Display > Email > Direct > Display"
    assert plan(journeys.journey_paths(prepared)).count("Exchange") == 2


def test_large_tables_are_dealt_over_as_many_tasks_as_they_take(touches, spark, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(session, "ROWS_PER_TASK", touches.count() // (3 * parallelism))
    slices = session.slices_for(touches)
    assert slices >= 3 * parallelism
    prepared = cleaning.prepare_touchpoints(touches, slices)
    assert prepared.rdd.getNumPartitions() == slices and prepared.count() == 300
    assert session.slices_for(touches.limit(1)) is None


def test_journeys_are_checked_and_credited_without_sorting_their_touches(touches):
    prepared = cleaning.prepare_touchpoints(touches).localCheckpoint()
    facts = cleaning.journey_facts(prepared)
    assert "SortAggregate" not in plan(facts)
    clean = cleaning.clean_touchpoints(prepared, facts.localCheckpoint())
    weights = attribution.credited_touches(clean.localCheckpoint())
    for joined in (clean, weights):
        assert "ShuffledHashJoin" in plan(joined) and "SortMergeJoin" not in plan(joined)


def test_credits_fan_out_over_the_models_after_they_have_moved(example, spark, tmp_path):
    models = attribution.builtin_models()
    weights = attribution.model_weights(TouchStages(example).clean, models).localCheckpoint()
    moved = []
    expand = lambda touches: moved.append(plan(touches)) or attribution.credits_from_weights(touches, models)
    layout = storage.LAYOUTS[storage.CREDITS_TABLE]
    path = str(tmp_path / "credits")
    assert storage.write_laid_out(weights, path, layout, 2, expand=expand, times=len(models)) == 35
    assert "rangepartitioning(channel" in moved[0] and "Generate" not in moved[0]
    assert spark.read.parquet(path).groupBy("model").count().where("count = 7").count() == 5


def test_texts_are_trimmed_once_each_when_touches_are_prepared(touches):
    optimized = cleaning.prepare_touchpoints(touches)._jdf.queryExecution().optimizedPlan().toString()
    # Once more for the position, by which the touches are dealt.
    assert optimized.count("trim(") == len(cleaning.TEXT_COLUMNS) + 1


def test_prepared_touches_of_a_journey_are_neighbours(touches):
    tasks = cleaning.prepare_touchpoints(touches).select("journey_id", "touchpoint_order").rdd.glom().collect()
    assert sum(map(len, tasks)) == 300
    assert all(task == sorted(task) for task in tasks)


def test_journeys_are_rolled_up_without_a_table_of_clean_touches(touches, monkeypatch):
    # Made up: J0 becomes a long journey that breaks a rule, and one touch has no journey.
    broken = touches.withColumn("converted", F.when(F.col("journey_id") == "J0", 7).otherwise(F.col("converted")))
    lost = touches.where("touchpoint_id = 'J5-1'").withColumn("journey_id", F.lit(None).cast("string")).withColumn("touchpoint_id", F.lit("lost"))
    monkeypatch.setattr(journeys, "LONG_JOURNEY", 100)
    stages = TouchStages(broken.unionByName(lost))
    summary = {r["journey_id"]: r["journey_path"] for r in stages.journeys.collect()}
    assert len(summary) == 30 and set(summary.values()) == {"Direct > Display > Email > Direct > Display"}
    assert "clean" not in vars(stages)
    left = journeys.without_long_broken_journeys(stages.prepared, stages.facts)
    assert left.count() == 150 and left.where("journey_id = 'J0'").isEmpty()
