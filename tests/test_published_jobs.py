"""Jobs that publish their result: the named tables, and what a failed check leaves behind."""

import logging

import pytest
from pyspark.sql import functions as F
from journey_credit.plans import jobs
from journey_credit.plans.attribution_run import AttributionCheckError, run_attribution
from journey_credit.plans.stages import TouchStages

TABLES = {
    "touchpoint_credits": "attribution_touchpoint_credits",
    "journey_summary": "journey_summary",
    "channel_summary": "attribution_channel_summary",
    "model_comparison": "attribution_model_comparison",
}


@pytest.mark.parametrize(("job", "table"), TABLES.items())
def test_results_are_read_by_name(spark, data_root, job, table):
    result = getattr(jobs, job)(spark, f"{data_root}/sf0.001")
    named = spark.table(table)
    assert named.count() == result.count() > 0 and {*named.dtypes} == {*result.dtypes}
    assert result.exceptAll(named.select(result.columns)).isEmpty()


def test_a_failed_check_leaves_the_earlier_table(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    rows = jobs.touchpoint_credits(spark, folder).count()

    def refuse(clean, written):
        assert written.count() == rows
        raise AttributionCheckError("made up for this test")

    monkeypatch.setattr(jobs.run, "check_attribution", refuse)
    with pytest.raises(AttributionCheckError):
        jobs.touchpoint_credits(spark, folder)
    assert spark.table(TABLES["touchpoint_credits"]).count() == rows


def test_exact_repeats_are_counted(spark, data_root, caplog):
    folder = f"{data_root}/odd"
    with caplog.at_level(logging.INFO, logger=jobs.LOG.name):
        jobs.clean_touchpoints(spark, folder)
    raw = spark.read.parquet(f"{folder}/touch_raw.parquet")
    assert f"exact repeats removed: {raw.count() - raw.distinct().count()}" in caplog.text


def test_a_batch_run_uses_rows_that_are_already_clean(spark, data_root):
    stages = TouchStages.load(spark, f"{data_root}/sf0.001")
    files = stages.clean.inputFiles()
    result = run_attribution(spark, TouchStages.load(spark, f"{data_root}/sf0.001"), publish=False)
    assert TouchStages.load(spark, f"{data_root}/sf0.001").clean.inputFiles() == files
    assert result.source_rows["clean_customer_journeys"] == stages.clean.count()
