"""Linked customer ids, visits, looks back in time and shared journeys on small tables made up here."""

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from journey_credit.operators.frequency import never_falling
from journey_credit.operators.identities import connected, customer_identities
from journey_credit.operators.overlap import channel_overlap, monthly_reach
from journey_credit.plans.stages import TouchStages

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"


def test_long_chains_of_customer_ids_are_one_person(spark):
    order = random.Random(1).sample(range(100, 400), 300)
    rows = [(f" C{c}", f"T{i + d}") for i, c in enumerate(order) for d in (0, 1)]
    rows += [("C900", None), ("C901", None), ("C902", "N/A"), ("C903", "NULL"), (None, "T5"), ("C904", "X"), ("C905", "X "), ("C905", "X")]
    got = {r.customer_id: (r.person_id, r.linked_ids) for r in customer_identities(
        spark.createDataFrame(rows, "customer_id string, touchpoint_id string")).collect()}
    expected = {f"C{c}": ("C100", 300) for c in order} | {f"C{c}": (f"C{c}", 1) for c in range(900, 904)}
    assert got == expected | {"C904": ("C904", 2), "C905": ("C904", 2)}


def test_components_match_a_search(spark):
    rng = random.Random(4)
    links = {(rng.randrange(300), rng.randrange(300)) for _ in range(170)}
    root = list(range(300))
    for _ in range(300):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    table = spark.createDataFrame([(max(p), min(p)) for p in links if p[0] != p[1]], "id long, root long")
    assert {r.id: r.root for r in connected(table).collect()} == {i: r for i, r in enumerate(root) if i != r}


@pytest.mark.parametrize("months", [(None, None), ("2025-03", "2025-05"), ("2030-01", None)])
def test_overlap_counts_every_journey_once(spark, data_root, months):
    clean = TouchStages.load(spark, f"{data_root}/sf0.001").clean
    journeys = {}
    for r in clean.select("channel", "journey_id", "event_month").collect():
        if (months[0] or "") <= r.event_month <= (months[1] or "9"):
            journeys.setdefault(r.channel, set()).add(r.journey_id)
    got = {(r.channel_a, r.channel_b): (r.journeys_either, r.journeys_both) for r in channel_overlap(monthly_reach(clean), *months).collect()}
    assert got == {(a, b): (len(journeys[a] | journeys[b]), len(journeys[a] & journeys[b])) for a, b in combinations(sorted(journeys), 2)}


def test_fitted_rates_are_the_closest_that_never_fall():
    rng = np.random.default_rng(3)
    for _ in range(200):
        wholes = rng.integers(1, 20, size=rng.integers(1, 9))
        parts = rng.binomial(wholes, 0.4)
        means = lambda i: max(min(parts[a : b + 1].sum() / wholes[a : b + 1].sum() for b in range(i, len(parts))) for a in range(i + 1))
        assert np.allclose(never_falling(parts, wholes), [means(i) for i in range(len(parts))])
