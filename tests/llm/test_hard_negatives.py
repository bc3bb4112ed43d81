"""Hard negatives of small made-up vectors, compared with a search of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from journey_credit.llm import hard_negatives
from journey_credit.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label long, embedding array<double>, score string, shard string"
RESULT = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]


def made_up_vectors(n, dims, seed=1):
    """Clusters of vectors, one in ten of them a copy of another."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dims))
    vectors = centres[rng.integers(6, size=n)] + 0.4 * rng.normal(size=(n, dims))
    vectors[rng.random(n) < 0.1] = vectors[0]
    return [(i, int(rng.integers(4)), v.tolist(), "x", "y") for i, v in enumerate(vectors)]


def expected(rows, anchors, positives=5, negatives=10, low=30, high=90):
    vectors = {i: [math.floor(256 * x) for x in v] for i, _, v, *_ in rows}
    labels = {i: label for i, label, *_ in rows}
    for a in anchors:
        scored = sorted((-sum(map(int.__mul__, vectors[a], v)), i) for i, v in vectors.items() if i != a)
        for p, positive in [s for s in scored if labels[s[1]] == labels[a]][:positives]:
            near = [s for s in scored if labels[s[1]] != labels[a] and low * -p <= 100 * -s[0] <= high * -p]
            yield from ((a, positive, r, i, -p, -s) for r, (s, i) in enumerate(near[:negatives], 1))


@pytest.mark.parametrize(("dims", "components"), [(16, 2_000_000), (7, 2000), (1, 50)])
def test_results_match_a_search_of_all_pairs(spark, monkeypatch, dims, components):
    monkeypatch.setattr(hard_negatives, "SHARD_COMPONENTS", components)
    rows = made_up_vectors(900, dims)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 9 == 0).select(RESULT)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, range(0, 900, 9)))


def test_odd_rows_take_no_part(spark):
    rows = made_up_vectors(60, 4)
    odd = [(None, 1, [1.0] * 4), (100, None, [1.0] * 4), (101, 1, None), (102, 1, [1.0, None, 1.0, 1.0]),
           (103, 1, [1.0, float("nan"), 1.0, 1.0]), (104, 1, [float("-inf")] * 4)]
    table = spark.createDataFrame([*rows, *rows, *[(*r, "x", "y") for r in odd]], SCHEMA)
    got = mine_hard_negatives(table, F.lit(True), positives=2, negatives=3).select(RESULT)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, range(60), 2, 3))


def test_tables_without_results(spark):
    table = spark.createDataFrame(made_up_vectors(20, 4), SCHEMA)
    for few in (table.limit(0), table.where("vec_id = 0"), table.withColumn("label", F.lit(1).cast("long")),
                table.withColumn("embedding", F.array().cast("array<double>"))):
        got = mine_hard_negatives(few, F.col("vec_id") == 0)
        assert got.columns == RESULT and got.where("positive_score != 0").count() == 0
