"""Models learnt from journeys, against plain Python on small tables and what they promise on larger ones."""

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from journey_credit.functions.vocab import CHANNELS
from journey_credit.operators import fitted_propensity, removal
from journey_credit.operators.attribution import AttributionInputError
from journey_credit.plans import jobs
from journey_credit.plans.stages import TouchStages


def chance(walks, without=None):
    """The chance to convert, by following the flow of walks step by step."""
    steps = Counter()
    for path, won in walks:
        states = ["start", *path, "won" if won else "lost"]
        steps.update(zip(states, states[1:], strict=False))
    leaving = Counter()
    for (a, _), n in steps.items():
        leaving[a] += n
    at, won = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = Counter()
        for (a, b), n in steps.items():
            after["lost" if b == without else b] += at.get(a, 0) * n / leaving[a]
        won += after.pop("won", 0)
        after.pop("lost", 0)
        at = after
    return won


@pytest.mark.parametrize("stretch", [removal.STRETCH, 2])
def test_removal_effects_match_a_step_by_step_walk(spark, example, monkeypatch, stretch):
    monkeypatch.setattr(removal, "STRETCH", stretch)
    journeys = TouchStages(example).journeys.collect()
    walks = [(r.journey_path.split(" > "), r.converted) for r in journeys]
    got = {r.channel: r for r in removal.markov_channel_credit(TouchStages(example).clean).collect()}
    assert got.keys() == {c for path, _ in walks for c in path}
    assert math.isclose(chance(walks), 3 / 4)
    for channel, row in got.items():
        assert math.isclose(row.removal_effect, 1 - chance(walks, channel) / chance(walks), abs_tol=1e-9)
    assert math.isclose(sum(r.attributed_conversions for r in got.values()), 3)
    assert math.isclose(sum(r.attributed_revenue for r in got.values()), 300)


def test_removal_effects_of_many_channels():
    # Made-up walks over 2,000 channels, half of which convert after one more step.
    steps = [Row(channel=None, next=f"c{i}", converted=None, steps=1) for i in range(2000)]
    steps += [Row(channel=f"c{i}", next=None, converted=i % 2, steps=1) for i in range(2000)]
    effects = removal.removal_effects(steps)
    assert len(effects) == 2000 and math.isclose(sum(effects.values()), 1)
    assert all(math.isclose(effects[f"c{i}"], i % 2 / 1000, abs_tol=1e-12) for i in range(2000))


def test_learnt_models_need_conversions(example):
    lost = TouchStages(example.where("journey_id = 'JD'")).clean
    with pytest.raises(AttributionInputError):
        removal.markov_channel_credit(lost)
    with pytest.raises(AttributionInputError):
        fitted_propensity.fit(fitted_propensity.journey_features(lost))


def test_fitted_coefficients_are_the_maximum(spark, data_root):
    folder = f"{data_root}/sf0.001"
    scores = jobs.fitted_conversion_propensity(spark, folder)
    journeys = jobs.journey_summary(spark, folder)
    rows = scores.join(journeys, "journey_id").select("score", "converted", "touchpoint_count", "journey_path").collect()
    assert len(rows) == journeys.count()
    b = {r.term: r.coefficient for r in spark.table("propensity_coefficients").collect()}
    left = [r.converted - r.score for r in rows]
    assert abs(sum(left)) < 1e-6
    slope = sum(x * math.log(r.touchpoint_count) for x, r in zip(left, rows, strict=True))
    assert abs(slope - b[fitted_propensity.LENGTH]) < 1e-6
    for c in CHANNELS:
        assert abs(sum(x for x, r in zip(left, rows, strict=True) if c in r.journey_path.split(" > ")) - b[c]) < 1e-6


def test_refreshing_an_archive_again_changes_nothing(spark, data_root):
    from journey_credit.operators.archive import archive_drift, refreshed_archive

    folder = f"{data_root}/sf0.001"
    refreshed = jobs.refresh_journey_archive(spark, folder)
    journeys = TouchStages.load_all(spark, folder).journeys
    again = refreshed_archive(refreshed, journeys)
    assert again.exceptAll(refreshed.select(again.columns)).isEmpty() and again.count() == refreshed.count()
    assert archive_drift(refreshed, journeys).isEmpty() and not jobs.archive_drift(spark, folder).isEmpty()
    assert spark.table("journey_archive_refreshed").agg(F.count("*")).first()[0] == refreshed.count()
