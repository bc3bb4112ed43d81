"""Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TOUCHPOINTS = "touch_raw"
RELANDED_TOUCHPOINTS = "touch_relanded"
JOURNEY_ARCHIVE = "journey_archive"
CHANNEL_CREDIT_EXPORT = "channel_credit_export"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_journey_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, JOURNEY_ARCHIVE)


def read_channel_credit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CHANNEL_CREDIT_EXPORT)
