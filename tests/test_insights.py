"""Shapley values, credit ranges, survival and sequences against plain Python that tries everything."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from journey_credit.operators import sequences
from journey_credit.operators.sequences import frequent_channel_sequences
from journey_credit.operators.shapley import shapley_channel_credit
from journey_credit.operators.survival import conversion_survival
from journey_credit.plans.stages import TouchStages


@pytest.fixture(scope="module")
def stages(spark, data_root):
    return TouchStages.load(spark, f"{data_root}/sf0.001")


def test_shapley_values_over_all_orders_of_joining(spark, example):
    stages = TouchStages(example)
    journeys = [({*r.journey_path.split(" > ")}, r.converted, r.conversion_value) for r in stages.journeys.collect()]
    known = ["Paid Search", "Email", "Direct"]  # Display and Referral play together
    journeys = [({c if c in known else "Other" for c in touched}, *rest) for touched, *rest in journeys]
    players = sorted(set().union(*[touched for touched, *_ in journeys]))

    def worth(team, field):
        inside = [j[field] for j in journeys if j[0] <= team]
        return sum(inside) / len(inside) if inside else 0

    expected = defaultdict(lambda: [0, 0])
    for order in permutations(players):
        for i, player in enumerate(order):
            for field in (1, 2):
                added = worth({*order[: i + 1]}, field) - worth({*order[:i]}, field)
                expected[player][field - 1] += added * len(journeys) / math.factorial(len(players))
    got = {r.channel: r for r in shapley_channel_credit(stages.clean, [*known, "Organic Social"]).collect()}
    assert got.keys() == expected.keys()
    for player, (conversions, revenue) in expected.items():
        assert math.isclose(got[player].attributed_conversions, conversions, abs_tol=1e-9)
        assert math.isclose(got[player].attributed_revenue, revenue, abs_tol=1e-9)
    assert math.isclose(sum(r.attributed_revenue for r in got.values()), 300)
    with pytest.raises(ValueError, match="at most"):
        shapley_channel_credit(stages.clean, [f"c{i}" for i in range(20)])


def test_journeys_without_a_conversion_leave_unconverted(spark, example):
    got = {(r.first_channel, r.day): r for r in conversion_survival(TouchStages(example).journeys).collect()}
    # The last touch of all is on 11 February; the one open journey began with Referral.
    assert {k: (r.at_risk, r.conversions, r.still_open_share) for k, r in got.items()} == {
        ("Paid Search", 21): (1, 1, 0.0), ("Display", 7): (1, 1, 0.0), ("Direct", 0): (1, 1, 0.0)}


def subsequences(path, longest):
    held = {()}
    for channel in path:
        held |= {(*s, channel) for s in held if len(s) < longest}
    return {s for s in held if len(s) > 1}


@pytest.mark.parametrize(("stretch", "longest"), [(sequences.STRETCH, 4), (3, 3)])
def test_sequences_match_brute_force(stages, monkeypatch, stretch, longest):
    monkeypatch.setattr(sequences, "STRETCH", stretch)
    journeys = stages.journeys.select("journey_path", "converted").collect()
    held, won = Counter(), Counter()
    for r in journeys:
        found = subsequences(r.journey_path.split(" > "), longest)
        held.update(found)
        won.update(found if r.converted else ())
    least = max(5, 0.02 * len(journeys))
    got = {tuple(r.channels): r for r in frequent_channel_sequences(stages.clean, longest, min_share=0.02).collect()}
    assert {s: (r.journeys, r.conversions) for s, r in got.items()} == {s: (n, won[s]) for s, n in held.items() if n >= least}
    for s, r in got.items():
        assert all(got[shorter].journeys >= r.journeys for shorter in combinations(s, len(s) - 1) if len(s) > 2)


def test_no_sequence_is_frequent_enough(example):
    assert frequent_channel_sequences(TouchStages(example).clean).isEmpty()
