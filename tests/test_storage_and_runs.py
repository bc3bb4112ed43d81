"""Round trips through CSV and Parquet, catalog publishing, and the guarded batch run."""

import pytest

from journey_credit.operators import attribution
from journey_credit.operators.journeys import SUMMARY_COLUMNS
from journey_credit.plans import attribution_run as run
from journey_credit.plans.stages import TouchStages
from journey_credit.sources import storage


def test_csv_round_trip_of_journey_summary(example, spark, tmp_path):
    s = TouchStages(example)
    path = str(tmp_path / "journeys")
    storage.write_csv(s.journeys, path)
    back = storage.read_stage_csv(spark, path, s.journeys.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, s.journeys.select(*SUMMARY_COLUMNS).collect()))


def test_raw_csv_binds_by_header_name(example, spark, tmp_path):
    path = str(tmp_path / "raw")
    cols = list(reversed(example.columns))
    renamed = example.select(*cols).withColumnRenamed("channel", " Channel ")
    storage.write_csv(renamed, path)
    back = storage.read_raw_csv(spark, path)
    a = sorted(tuple(r) for r in TouchStages(back).channel_summary.collect())
    b = sorted(tuple(r) for r in TouchStages(example).channel_summary.collect())
    assert [x[:4] for x in a] == [x[:4] for x in b]


def test_missing_inputs_are_all_named(spark, tmp_path):
    with pytest.raises(storage.MissingInputsError) as err:
        storage.publish_tables(spark, {"a": str(tmp_path / "nope1"), "b": str(tmp_path / "nope2")}, {})
    assert "nope1" in str(err.value) and "nope2" in str(err.value)


def test_run_publishes_and_counts_match(example, spark, tmp_path):
    result = run.run_attribution(spark, example, output_root=str(tmp_path / "run1"))
    counts = {r["table_name"]: r["row_count"] for r in result.counts.collect()}
    assert counts == {
        storage.CLEAN_TABLE: 9,
        storage.JOURNEY_TABLE: 4,
        storage.CREDITS_TABLE: 35,
        storage.SUMMARY_TABLE: 20,
    }
    assert result.source_rows == counts
    verified = storage.verify_row_counts(spark, result.source_rows).collect()
    assert all(r["matches"] for r in verified)
    # Partition columns keep their type.
    assert dict(spark.table(storage.JOURNEY_TABLE).dtypes)["converted"] == "bigint"
    assert spark.sql(f"SELECT count(*) FROM {storage.CREDITS_TABLE} WHERE model = 'Linear'").first()[0] == 7


def test_rows_lost_after_writing_are_found(example, spark, tmp_path):
    result = run.run_attribution(spark, example, output_root=str(tmp_path / "run"))
    credits = result.paths[storage.CREDITS_TABLE]
    spark.sql(f"ALTER TABLE {storage.CREDITS_TABLE} DROP PARTITION (model = 'Linear')")
    assert storage.path_exists(spark, credits)
    with pytest.raises(storage.RowCountMismatch, match=storage.CREDITS_TABLE):
        storage.verify_row_counts(spark, result.source_rows)


def test_ranges_begin_with_the_partition_column(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id % 8 as month", "id % 500 as journey")
    path = str(tmp_path / "laid")
    layout = storage.Layout(partition_by=("month",), range_by=("journey",))
    assert storage.write_laid_out(rows, path, layout, partitions=8) == 4000
    assert len(spark.read.parquet(path).inputFiles()) <= 8 + 8


def test_a_publication_stopped_between_two_names_can_be_finished(example, spark, tmp_path, monkeypatch):
    old = run.run_attribution(spark, example, output_root=str(tmp_path / "old"))
    new = run.run_attribution(spark, example.where("journey_id <> 'JC'"), output_root=str(tmp_path / "new"), publish=False)
    schemas = {name: spark.table(name).schema for name in old.paths}
    sql, renamed = type(spark).sql, []

    def stop_at_second_rename(self, query, *args, **kwargs):
        if " RENAME TO " in query:
            renamed.append(query)
            if len(renamed) == 2:
                raise InterruptedError("stopped by the test")
        return sql(self, query, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "sql", stop_at_second_rename)
        with pytest.raises(InterruptedError):
            storage.publish_tables(spark, new.paths, schemas)
    storage.resume_publication(spark)
    assert {name: spark.table(name).count() for name in new.paths} == new.source_rows
    assert new.source_rows != old.source_rows


def test_failed_check_publishes_nothing(example, spark, tmp_path):
    run.run_attribution(spark, example, output_root=str(tmp_path / "good"))
    before = spark.table(storage.SUMMARY_TABLE).count()
    bad = attribution.with_models({"Everyone": lambda t: attribution.F.lit(1.0)})
    with pytest.raises(run.AttributionCheckError):
        run.run_attribution(spark, example, output_root=str(tmp_path / "bad"), models=bad)
    assert not storage.path_exists(spark, str(tmp_path / "bad"))
    assert spark.table(storage.SUMMARY_TABLE).count() == before


def test_rerun_replaces_tables_whole(example, spark, tmp_path):
    run.run_attribution(spark, example, output_root=str(tmp_path / "r1"))
    run.run_attribution(spark, example, output_root=str(tmp_path / "r2"))
    assert spark.table(storage.CREDITS_TABLE).count() == 35


def test_single_csv_export(example, spark, tmp_path):
    s = TouchStages(example)
    folder = str(tmp_path / "export")
    path = storage.write_single_csv(s.channel_summary, folder, "linear_attribution.csv", scratch=folder + "/_tmp")
    text = open(path.replace("file:", ""), encoding="utf-8").read().splitlines()
    assert text[0].startswith("model,channel,journeys_touched") and len(text) == 21



def _last_touch_email_revenue(rows):
    return sum(r["attributed_revenue"] for r in rows if r["model"] == "Last Touch" and r["channel"] == "Email")


def test_jobs_over_a_folder_reuse_stages_until_its_files_change(example, make_raw, spark, tmp_path):
    from journey_credit.plans import jobs

    folder = str(tmp_path / "landed")
    example.write.parquet(f"{folder}/touch_raw.parquet")
    first = jobs.channel_summary(spark, folder).collect()
    assert sorted(map(tuple, jobs.channel_summary(spark, folder).collect())) == sorted(map(tuple, first))
    s1, s2 = TouchStages.load(spark, folder), TouchStages.load(spark, folder)
    assert s1.clean.inputFiles() == s2.clean.inputFiles()

    # A second landed file adds one converted single-touch journey by Email worth 40.
    loaded = example.first()["loaded_at"]
    extra = make_raw([["C9", "JZ", "JZ-1", "1", "2025-02-20 00:00:00", "Email", "Newsletter", "Mobile", 1, 1, 40.0, loaded]])
    extra.write.mode("append").parquet(f"{folder}/touch_raw.parquet")
    s3 = TouchStages.load(spark, folder)
    assert s3.clean.inputFiles() != s1.clean.inputFiles()
    assert s3.journeys.count() == s1.journeys.count() + 1
    after = jobs.channel_summary(spark, folder).collect()
    assert _last_touch_email_revenue(after) == pytest.approx(_last_touch_email_revenue(first) + 40.0)
