"""Drops most rows whose key can't match before they are shuffled, with a broadcast bitmap of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In words of 64 bits, so at most a million rows are broadcast.  Keys share bits as they become
# many; the filter then lets more rows through.
FILTER_BITS = 1 << 26


def bit_filter(keys: DataFrame, key: Column) -> DataFrame:
    """A bitmap with a bit for every hash ``key``."""
    word, bit = _place(key)
    one = F.get(F.array(*[F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]), bit)
    return keys.groupBy(word.alias("_filter_word")).agg(F.bit_or(one).alias("_filter_bits"))


def possible_matches(rows: DataFrame, key: Column, bits: DataFrame) -> DataFrame:
    """All ``rows`` whose ``key`` is in the filter, and a few others."""
    word, bit = _place(key)
    found = rows.join(F.broadcast(bits), word == F.col("_filter_word"))
    return found.where(F.getbit("_filter_bits", bit) == 1).select(rows.columns)


def certain_misses(rows: DataFrame, key: Column, bits: DataFrame) -> DataFrame:
    """The ``rows`` that ``possible_matches`` leaves out."""
    word, bit = _place(key)
    found = rows.join(F.broadcast(bits), word == F.col("_filter_word"), "left")
    return found.where(F.coalesce(F.getbit("_filter_bits", bit), F.lit(0)) == 0).select(rows.columns)


def _place(key: Column) -> tuple[Column, Column]:
    place = F.pmod(key, F.lit(FILTER_BITS))
    return F.floor(place / 64), (place % 64).cast("int")
