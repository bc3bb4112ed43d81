"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (coalescing, runtime
# broadcast of small sides and splitting of skewed join partitions, also when
# the split adds a shuffle) and zone-free timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


# Rows that one task sorts or hashes at a time, some hundred MB of touches with all their columns.
ROWS_PER_TASK = 250_000


def tasks_for(rows: int) -> int:
    """How many tasks ``rows`` take, so that a task's memory doesn't grow with the table."""
    return -(-rows // ROWS_PER_TASK)


def slices_for(df) -> int | None:
    """How many partitions to deal the rows of a stored table over; None leaves a small table to adaptive execution.

    Adaptive execution goes by compressed size and would give a task more rows of a large one than its memory holds.
    """
    tasks = tasks_for(df.count())
    return tasks if tasks > df.sparkSession.sparkContext.defaultParallelism else None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not path:
        raise ValueError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def write_stage(df, purpose: str = "stage") -> str:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint folder; return the folder."""
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return path


def materialize(df, purpose: str = "stage"):
    """Write ``df`` as Parquet under the checkpoint folder and continue from the written rows.

    Used where several branches of a job read the same intermediate rows: the
    rows are computed once, every branch reads the written copy, and lineage
    is cut so a lost executor does not recompute the stages before it.  A
    written table rather than ``DataFrame.checkpoint``: a reliable checkpoint
    of an unpersisted plan runs the plan twice (once for the action, once to
    write the copy), and stores serialized rows, while a Parquet copy is
    written in one pass, compressed, and read back with column pruning and
    filter pushdown by each branch.
    """
    return df.sparkSession.read.parquet(write_stage(df, purpose))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folder_snapshot(spark: SparkSession, path: str) -> tuple:
    """A cheap fingerprint of a table folder: its qualified path, total bytes,
    file count and modification time, taken from the file system's summary
    without listing files through Python."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return (
        fs.makeQualified(hpath).toString(),
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hpath).getModificationTime(),
    )


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
