"""Headed CSV at the edges, laid-out Parquet between stages, and catalog publishing.

Published tables are replaced whole: a run writes every stage to a fresh
folder, and only after every check and write has succeeded are the catalog
names pointed at the new folders.  A failed run therefore leaves the earlier
tables as they were, and a stop while names are switched can be finished
with :func:`resume_publication` or by publishing again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journey_credit.functions.columns import parse_timestamp
from journey_credit.operators.cleaning import EmptyInputError, MissingColumnsError, check_required_columns, normalize_headers
from journey_credit.session import tasks_for

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Fixed catalog names of the published stage tables.
CLEAN_TABLE = "clean_customer_journeys"
JOURNEY_TABLE = "journey_summary"
CREDITS_TABLE = "attribution_touchpoint_credits"
SUMMARY_TABLE = "attribution_channel_summary"
PUBLISHED_TABLES = (CLEAN_TABLE, JOURNEY_TABLE, CREDITS_TABLE, SUMMARY_TABLE)


class MissingInputsError(FileNotFoundError):
    """Raised naming every missing input."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


# Texts come back as they were: edge white space stays, quotes are doubled
# inside quoted fields, and a quoted line break does not end its row.
CSV_TEXT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headed touchpoint CSV read as text and bound by (normalised) header name.

    Fails when the file is missing, lacks a required column or has no rows.
    """
    if not path_exists(spark, path):
        raise MissingInputsError(f"missing input: {path}")
    df = normalize_headers(spark.read.csv(path, **CSV_TEXT))
    check_required_columns(df)
    if df.isEmpty():
        raise EmptyInputError(f"no rows in {path}")
    numeric = {"converted": "double", "is_conversion": "double", "conversion_value": "double"}
    return df.select(
        *[
            (F.col(c).try_cast(numeric[c]).try_cast("bigint") if c in ("converted", "is_conversion")
             else F.col(c).try_cast("double") if c in numeric else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def read_stage_csv(spark: SparkSession, path: str, schema: T.StructType, require_rows: bool = True) -> DataFrame:
    """A stage table written as headed CSV, bound by name and typed by ``schema``.

    Timestamps that do not parse become null.
    """
    if not path_exists(spark, path):
        raise MissingInputsError(f"missing input: {path}")
    df = normalize_headers(spark.read.csv(path, **CSV_TEXT))
    check_required_columns(df, [f.name for f in schema.fields], what=path)
    if require_rows and df.isEmpty():
        raise EmptyInputError(f"no rows in {path}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            cols.append(parse_timestamp(c).alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headed UTF-8 CSV part files."""
    (
        df.write.mode("overwrite")
        .options(**{k: v for k, v in CSV_TEXT.items() if k != "multiLine"})
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def write_single_csv(df: DataFrame, folder: str, file_name: str, scratch: str) -> str:
    """Write a small frame as one headed UTF-8 CSV file ``folder/file_name``, replacing it.

    The part file is written under ``scratch`` (a folder this call creates),
    then copied over the target; the scratch folder is removed afterwards.
    """
    spark = df.sparkSession
    write_csv(df.coalesce(1), scratch)
    fs, scratch_path = _fs(spark, scratch)
    jvm = spark.sparkContext._jvm
    parts = [s.getPath() for s in fs.listStatus(scratch_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{file_name}")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], target.getFileSystem(conf), target, True, True, conf)
    fs.delete(scratch_path, True)
    return target.toString()


@dataclass(frozen=True)
class Layout:
    """How a stage table is laid out for its access paths."""

    partition_by: Sequence[str] = ()
    range_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    bloom: Sequence[str] = ()
    access_paths: Sequence[str] = field(default_factory=tuple)


# Touches by time (month partitions), by channel (files hold a range of
# channels) and by journey (bloom filters); journeys by status; credits and
# summary by model.
LAYOUTS = {
    CLEAN_TABLE: Layout(
        partition_by=("event_month",),
        range_by=("channel", "journey_id", "touchpoint_order"),
        sort_by=("channel", "journey_id", "touchpoint_order"),
        bloom=("journey_id",),
        access_paths=("touches by journey", "touches by channel", "touches by time"),
    ),
    JOURNEY_TABLE: Layout(
        partition_by=("converted",), range_by=("journey_id",), sort_by=("journey_id",),
        access_paths=("journeys by status",),
    ),
    CREDITS_TABLE: Layout(
        partition_by=("model",), range_by=("channel", "journey_id"), sort_by=("channel", "journey_id"),
        bloom=("journey_id",), access_paths=("credits by model and channel",),
    ),
    SUMMARY_TABLE: Layout(
        sort_by=("model", "channel_rank"), access_paths=("summary by model and rank",),
    ),
}


def write_laid_out(
    df: DataFrame, path: str, layout: Layout, partitions: int | None = None,
    expand: Callable[[DataFrame], DataFrame] = lambda rows: rows, times: int = 1,
) -> int:
    """Write Parquet with the layout's partition folders, range clustering, sort and bloom filters.

    Ranges begin with the partition columns, so a range lies in one or a few
    partition folders and the number of files stays near the number of
    ranges.  Ranges (rather than hashes of the key) also split a very large
    journey across files.  Returns the number of rows handed to the writer.

    ``expand`` makes the table's rows, ``times`` as many, from those of ``df``
    once these are in their ranges, so that only the fewer rows move.  Columns that it adds are
    no part of the ranges.  A large table gets as many ranges as it takes to sort each in memory.
    """
    out = df
    if layout.range_by:
        n = partitions or max(
            -(-int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // times), tasks_for(df.count() * times)
        )
        out = out.repartitionByRange(n, *[c for c in (*layout.partition_by, *layout.range_by) if c in df.columns])
    else:
        out = out.coalesce(1)
    out = expand(out)
    # Counted after the exchange: its sampling would count rows before it twice.
    written = Observation()
    out = out.observe(written, F.count(F.lit(1)).alias("rows"))
    if layout.sort_by:
        out = out.sortWithinPartitions(*layout.partition_by, *layout.sort_by)
    writer = out.write.mode("overwrite")
    for c in layout.bloom:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    writer.parquet(path)
    return written.get["rows"]


PENDING = "__pending"


def publish_tables(spark: SparkSession, sources: Mapping[str, str], schemas: Mapping[str, T.StructType]) -> DataFrame:
    """Point each catalog name at its stage folder, replacing earlier tables of that name.

    Every input is checked first; when any is missing the call fails naming
    all of them and nothing is published.  Columns keep the types of
    ``schemas``, partition columns too.  All tables are registered under
    pending names before the first name is switched.  Returns ``table_name,
    row_count``.
    """
    missing = [f"{name} ({path})" for name, path in sources.items() if not path_exists(spark, path)]
    if missing:
        raise MissingInputsError("missing inputs: " + ", ".join(missing))
    names = list(sources)
    for name in reversed(names):
        spark.sql(f"DROP TABLE IF EXISTS `{name}{PENDING}`")
    for name in names:
        partition_by = LAYOUTS.get(name, Layout()).partition_by
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas[name])
        partitioned = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        location = sources[name].replace("'", "\\'")
        spark.sql(f"CREATE TABLE `{name}{PENDING}` ({columns}) USING parquet {partitioned} LOCATION '{location}'")
        if partition_by:
            spark.catalog.recoverPartitions(name + PENDING)
    resume_publication(spark, names)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)


def resume_publication(spark: SparkSession, names: Sequence[str] = PUBLISHED_TABLES) -> None:
    """Switch the ``names`` that still have a pending table, if the set was complete.

    Pending tables are registered and switched in the same order, so the last
    one exists only while all have been registered and some are not switched.
    """
    if not spark.catalog.tableExists(names[-1] + PENDING):
        return
    for name in names:
        if spark.catalog.tableExists(name + PENDING):
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
            spark.sql(f"ALTER TABLE `{name}{PENDING}` RENAME TO `{name}`")


class RowCountMismatch(AssertionError):
    """Raised when a published table's row count differs from its source."""


def verify_row_counts(spark: SparkSession, source_rows: Mapping[str, int]) -> DataFrame:
    """Compare each published table's rows with those its stage handed to the writer; fail on any difference."""
    rows = [(name, expected, spark.table(name).count()) for name, expected in source_rows.items()]
    bad = [name for name, expected, published in rows if expected != published]
    if bad:
        raise RowCountMismatch("row counts differ for: " + ", ".join(bad))
    return spark.createDataFrame(
        [(*row, True) for row in rows], "table_name string, source_rows bigint, published_rows bigint, matches boolean"
    )


__all__ = [
    "CLEAN_TABLE", "JOURNEY_TABLE", "CREDITS_TABLE", "SUMMARY_TABLE", "PUBLISHED_TABLES", "LAYOUTS", "Layout",
    "MissingColumnsError", "MissingInputsError", "RowCountMismatch", "path_exists",
    "publish_tables", "read_raw_csv", "resume_publication", "read_stage_csv", "verify_row_counts", "write_csv", "write_laid_out",
    "write_single_csv",
]
