"""Running sums over tables sorted across all tasks, and distances in linked lists."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from journey_credit.llm.batches import ship_library
from journey_credit.session import materialize

# One in so many items of a linked list stays for the next, shorter list.
KEEP_ONE_IN = 8
# Items of a list that one task follows from end to end.
ONE_TASK = 20_000


def running_sums(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str] = (), keep: Sequence[Column | str] = ("*",)
) -> DataFrame:
    """The columns ``keep`` of ``rows`` with ``row``, ``place`` and the running sums of ``values`` within each ``key``.

    ``row`` counts all rows from 0 in the order of ``key`` and ``order``,
    ``place`` those of a key from 1.  Each value ``x`` gives ``x_before``,
    without the row itself, and ``x_sum``, with it; both wrap around at 64 bits.
    Key columns and values are bigint without nulls and among ``keep``.

    Ranges of the sorted table are summed side by side, so a key with many
    rows is spread over many tasks.  Only one row per range then tells where the
    sums of the next range begin.
    """
    spark = rows.sparkSession
    ship_library(spark)
    key, values = list(key), list(values)
    sorted_rows = rows.repartitionByRange(*key, *order).sortWithinPartitions(*key, *order).select(*keep)
    sums = [f"{v}_{end}" for v in values for end in ("before", "sum")]
    added = [StructField(name, LongType()) for name in ("part", "row", "place", *sums)]
    schema = StructType([*sorted_rows.schema.fields, *added])

    def sum_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, last, carried = TaskContext.get().partitionId(), 0, None, np.zeros(1 + len(values), np.int64)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = np.array([numbers(batch, k) for k in key], np.int64).reshape(len(key), n)
            terms = np.array([np.ones(n, np.int64), *(numbers(batch, v) for v in values)])
            begins = np.concatenate([[last is None or bool((keys[:, 0] != last).any())], (keys[:, 1:] != keys[:, :-1]).any(0)])
            first = np.maximum.accumulate(np.where(begins, np.arange(n), -1))
            totals = np.cumsum(terms, axis=1) + carried[:, None]
            base = np.where(first >= 0, (totals - terms)[:, first], 0)
            totals -= base
            last, carried = keys[:, -1], totals[:, -1]
            both = [x for total, term in zip(totals[1:], terms[1:]) for x in (total - term, total)]
            columns = [np.full(n, part), np.arange(row, row + n), totals[0], *both]
            row += n
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)], schema.names)

    summed = materialize(sorted_rows.mapInArrow(sum_range, schema), "running-sums")
    keys = F.struct(F.lit(0).alias("_"), *key)
    ends = summed.groupBy("part").agg(
        F.max("row").alias("row"),
        F.min_by(keys, "row").alias("first"),
        F.max_by(F.struct(keys.alias("key"), "place", *[f"{v}_sum" for v in values]), "row").alias("last"),
    )
    # One row per range of the sorted table, whose number the session's settings fix.
    starts, rows_before, last, carried = {}, 0, None, np.zeros(1 + len(values), np.int64)
    for end in sorted(ends.collect()):
        if end["first"] != last:
            carried = np.zeros_like(carried)
        starts[end["part"]] = rows_before, list(end["first"])[1:], carried
        own = np.array(list(end["last"])[1:], np.int64)
        carried = own + carried if end["last"]["key"] == end["first"] else own
        rows_before, last = rows_before + end["row"] + 1, end["last"]["key"]
    shared = spark.sparkContext.broadcast(starts)
    result = StructType([f for f in schema.fields if f.name != "part"])

    def add_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch.column(name) for name in batch.schema.names}
            parts = columns.pop("part").to_numpy()
            changed = {name: columns[name].to_numpy().copy() for name in ("row", "place", *sums)}
            for part in np.unique(parts):
                rows_before, first, carried = shared.value[part]
                continues = parts == part
                changed["row"][continues] += rows_before
                for name, value in zip(key, first):
                    continues &= numbers(batch, name) == value
                changed["place"][continues] += carried[0]
                for name, start in zip(sums, np.repeat(carried[1:], 2)):
                    changed[name][continues] += start
            columns |= {name: pa.array(column) for name, column in changed.items()}
            yield pa.RecordBatch.from_pydict(columns)

    return summed.mapInArrow(add_start, result)


def numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False).astype(np.int64)


def distances_to_end(links: DataFrame, end: int) -> DataFrame:
    """``item`` and ``steps`` to the item ``end`` for every item of one linked list.

    ``links``: ``item``, ``next`` and ``steps`` between them, for all items but
    the last.  About one item in eight is kept.  The others double their
    reach with joins until they see a kept one, which takes as many rounds as
    the logarithm of the longest gap.  The list of kept items is shorter by that factor and is solved in
    the same way; one of at most ``ONE_TASK`` items is followed in a single task.
    """
    items = links.count()
    if items <= ONE_TASK:
        return links.coalesce(1).mapInArrow(follow(end), "item long, steps long")
    kept = lambda c: (F.pmod(F.xxhash64(c, F.lit(items)), F.lit(KEEP_ONE_IN)) == 0) | (F.col(c) == end)
    reach = materialize(links, "list-links")
    found, open_ = reach.where(kept("next")), reach.where(~kept("next"))
    while not open_.isEmpty():
        ahead = found.unionByName(open_).select(
            F.col("item").alias("next"), F.col("next").alias("then"), F.col("steps").alias("more")
        )
        reach = materialize(
            open_.join(ahead, "next").select("item", F.col("then").alias("next"), (F.col("steps") + F.col("more")).alias("steps")),
            "list-links",
        )
        found, open_ = found.unionByName(reach.where(kept("next"))), reach.where(~kept("next"))
    rest = distances_to_end(found.where(kept("item")), end).select(F.col("item").alias("next"), F.col("steps").alias("more"))
    return materialize(
        found.join(rest, "next").select("item", (F.col("steps") + F.col("more")).alias("steps"))
        .unionByName(links.sparkSession.createDataFrame([(end, 0)], "item long, steps long")),
        "list-distances",
    )


def follow(end: int):
    """One task's walk through a short list, as a function on its batches of links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = {}
        for batch in batches:
            before |= {n: (i, s) for i, n, s in zip(*(batch.column(c).to_pylist() for c in ("item", "next", "steps")))}
        items, steps = [end], [0]
        while items[-1] in before:
            item, more = before[items[-1]]
            items.append(item)
            steps.append(steps[-1] + more)
        yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(steps, pa.int64())], ["item", "steps"])

    return run
