"""The stage graph from landed touchpoints to channel credit.

Stages share their inputs, so one action over several of them scans the
landed table once and reuses its shuffles.

Stages loaded from a data folder are written as Parquet tables under the
checkpoint folder the first time a job needs them, and every later job of
the same application over the same landed files reads those tables instead
of cleaning the landed rows again.  The landed folder's fingerprint (bytes,
file count, modification time) is part of the key, so new or replaced files
give fresh stages.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from journey_credit.operators import attribution, cleaning, journeys
from journey_credit.session import folder_snapshot, materialize, path_exists, slices_for, write_stage
from journey_credit.sources.tables import RAW_TOUCHPOINTS, RELANDED_TOUCHPOINTS, read_table, table_path

# Folders of stage tables written in this process, by (application, landed
# folder fingerprint, stage).
_WRITTEN_STAGES: dict[tuple, str] = {}


@dataclass
class TouchStages:
    raw: DataFrame
    snapshot: tuple | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "TouchStages":
        """Stages of ``<data_dir>/touch_raw.parquet``, shared with earlier jobs over the same files."""
        return cls._of_tables(spark, data_dir, RAW_TOUCHPOINTS)

    @classmethod
    def load_all(cls, spark: SparkSession, data_dir: str) -> "TouchStages":
        """Stages of everything landed: ``touch_raw`` and the backfill in ``touch_relanded`` as one table."""
        return cls._of_tables(spark, data_dir, RAW_TOUCHPOINTS, RELANDED_TOUCHPOINTS)

    @classmethod
    def _of_tables(cls, spark: SparkSession, data_dir: str, *names: str) -> "TouchStages":
        landed = [folder_snapshot(spark, table_path(data_dir, name)) for name in names]
        rows = reduce(DataFrame.unionByName, [read_table(spark, data_dir, name) for name in names])
        return cls(rows, (spark.sparkContext.applicationId, *landed))

    def _stage(self, name: str, build: Callable[[], DataFrame], always_write: bool = False) -> DataFrame:
        """The stage ``name``: read from its written table when one exists for
        this snapshot, else built (and written, when the stages are shared)."""
        if self.snapshot is None:
            return materialize(build(), name) if always_write else build()
        spark = self.raw.sparkSession
        key = (*self.snapshot, name)
        path = _WRITTEN_STAGES.get(key)
        if path is None or not path_exists(spark, path):
            path = write_stage(build(), name)
            _WRITTEN_STAGES[key] = path
        return spark.read.parquet(path)

    @cached_property
    def prepared(self) -> DataFrame:
        """Prepared rows, written once: the journey checks, the duplicate-id
        check and the kept touches all read them."""
        return self._stage("prepared-touches", lambda: cleaning.prepare_touchpoints(self.raw, slices_for(self.raw)), always_write=True)

    @cached_property
    def facts(self) -> DataFrame:
        return self._stage("journey-facts", lambda: cleaning.journey_facts(self.prepared))

    @cached_property
    def clean(self) -> DataFrame:
        return self._stage("clean-touches", lambda: cleaning.clean_touchpoints(self.prepared, self.facts))

    @cached_property
    def quarantine(self) -> DataFrame:
        return cleaning.quarantined_touchpoints(self.facts)

    @cached_property
    def journeys(self) -> DataFrame:
        """Rolled up from the prepared touches, so that reports on journeys need no table of clean touches."""
        touches = journeys.without_long_broken_journeys(self.prepared, self.facts)
        return self._stage("journey-summary", lambda: journeys.journey_summary(touches, self.facts, slices_for(self.prepared)))

    @cached_property
    def weights(self) -> DataFrame:
        return attribution.model_weights(self.clean, attribution.builtin_models())

    @cached_property
    def credits(self) -> DataFrame:
        return attribution.touchpoint_credits(self.clean)

    @cached_property
    def channel_summary(self) -> DataFrame:
        return attribution.channel_summary_from_weights(self.weights, attribution.builtin_models())
