"""Conservation and invariance properties of the credits on generated journeys."""

import datetime as dt
import random

import pytest

from journey_credit.operators import attribution
from journey_credit.plans.stages import TouchStages

CHANNELS = ["Paid Search", "Email", "Direct", "Display", "Referral", "Podcast"]


def _journeys(seed, n_journeys=60):
    rng = random.Random(seed)
    rows = []
    for j in range(n_journeys):
        n = rng.choice([1, 1, 2, 3, 5, 8, 40])
        converted = rng.random() < 0.5
        conv_at = rng.randrange(n)
        start = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(5000))
        for i in range(n):
            ts = start + dt.timedelta(hours=rng.randrange(1, 200) * (i + 1))
            is_conv = converted and i == conv_at
            rows.append([
                f"C{j % 7}", f"J{j}", f"J{j}-T{i + 1:02d}", str(i + 1), ts.strftime("%Y-%m-%d %H:%M:%S"),
                rng.choice(CHANNELS), "Camp", rng.choice(["Mobile", "Desktop"]), int(converted), int(is_conv),
                round(rng.uniform(1, 500), 2) if is_conv else 0.0, ts + dt.timedelta(minutes=5),
            ])
    return rows


def test_result_does_not_depend_on_partitioning(make_raw, spark):
    rows = _journeys(3)
    a = sorted(tuple(r) for r in TouchStages(make_raw(rows)).channel_summary.collect())
    shuffled = list(rows)
    random.Random(9).shuffle(shuffled)
    b_raw = make_raw(shuffled).repartition(7)
    b = sorted(tuple(r) for r in TouchStages(b_raw).channel_summary.collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4] and x[8] == y[8]
        assert x[4:8] == pytest.approx(y[4:8])


def test_journey_path_matches_sorted_python(make_raw):
    rows = _journeys(4)
    s = TouchStages(make_raw(rows))
    expected = {}
    for r in sorted(rows, key=lambda r: (r[1], int(r[3]), r[4], r[2])):
        expected.setdefault(r[1], []).append(r[5])
    got = {r["journey_id"]: r["journey_path"] for r in s.journeys.collect()}
    assert got == {k: " > ".join(v) for k, v in expected.items()}


def test_only_rounded_values_may_differ_by_a_cent():
    from journey_credit.testing import values_match

    assert values_match(12.34, 12.35)
    assert not values_match(1 / 3, 1 / 3 + 0.005)
    assert not values_match(0.333, 0.340)
    assert not values_match(0.124, 0.131)
