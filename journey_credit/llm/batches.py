"""Arrow batches of documents, cut into blocks that bound what a Python task holds at once."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import journey_credit

BLOCK_BYTES = 1024 * 1024
BLOCK_IDS = 512 * 1024


def blocks(batches: Iterable[pa.RecordBatch], column: int = 1) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts take about ``BLOCK_BYTES`` together, or one longer text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
        starts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [batch.num_rows]])
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            yield batch.slice(start, end - start)


def texts_of(block: pa.RecordBatch, column: int = 1) -> list[str]:
    """Texts of a block; null counts as empty."""
    return [x or "" for x in block.column(column).to_pylist()]


def joined_tokens(ids: pa.Array, tokens: pa.Array) -> Iterator[pa.Array]:
    """The bytes that each list of token ids stands for; ``tokens`` holds the bytes of token ``i`` at ``i``.

    Null lists give no bytes.  The result comes in blocks of about ``BLOCK_IDS`` ids.
    """
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // BLOCK_IDS
    starts = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(ids)]])
    return (_joined(ids.slice(start, end - start), tokens) for start, end in zip(starts[:-1], starts[1:]))


def _joined(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    """The tokens of all lists lie one after the other in memory, so only the places where lists begin have to be found."""
    spelled = tokens.cast(pa.large_binary()).take(ids.flatten())
    starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(spelled).to_numpy(zero_copy_only=False), dtype=np.int64)])
    bounds = pa.py_buffer(ends[starts.astype(np.int64)].astype(np.int64))
    data = spelled.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, bounds, data]).cast(pa.binary())


def map_texts(docs: DataFrame, columns: Callable[[list[str]], dict[str, pa.Array]], schema: str) -> DataFrame:
    """``doc_id`` of every row with the columns (named in ``schema``) that ``columns`` makes of blocks of texts."""
    ship_library(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": block.column(0)} | columns(texts_of(block)))

    rows = docs.select("doc_id", F.col("text").cast("string"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {schema}")


def by_text(function: Callable[[list[str]], Iterable], kind: str) -> Callable[[Column], Column]:
    """``function`` over lists of texts as a function on columns, in blocks like ``map_texts``."""

    @F.pandas_udf(kind)
    def run(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        return pd.Series([x for block in blocks([batch], 0) for x in function(texts_of(block, 0))])

    return run


def ship_library(spark: SparkSession) -> None:
    """Let executors import this package, also where it is not installed."""
    _ship(spark.sparkContext.applicationId)


@lru_cache(maxsize=1)
def _ship(application: str) -> None:
    package = Path(journey_credit.__file__).parent
    # Spark serves the archive from the driver to every executor.
    folder = tempfile.mkdtemp(prefix="py-files-")
    archive = shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)
