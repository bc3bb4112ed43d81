"""The hand-worked example, computed independently of Spark and of SQL."""

import pytest

from journey_credit.operators import attribution, cleaning, comparison, journeys, propensity, reports
from journey_credit.plans.stages import TouchStages


@pytest.fixture()
def stages(example):
    return TouchStages(example)


def test_journey_summary(stages):
    rows = {r["journey_id"]: r for r in stages.journeys.collect()}
    assert rows["JA"]["journey_path"] == "Paid Search > Email > Paid Search > Direct"
    assert rows["JA"]["unique_channels"] == 3
    assert rows["JA"]["journey_duration_hours"] == 504.0
    assert rows["JA"]["days_to_conversion"] == 21.0
    assert rows["JB"]["journey_path"] == "Display > Email"
    assert rows["JB"]["days_to_conversion"] == 7.0
    assert rows["JC"]["journey_duration_hours"] == 0.0
    assert rows["JD"]["journey_duration_hours"] == 1.5
    assert rows["JD"]["days_to_conversion"] is None
    assert rows["JD"]["conversion_timestamp"] is None


def test_weights(stages):
    credits = stages.credits.collect()
    assert len(credits) == 35
    w = {(r["touchpoint_id"], r["model"]): r["attribution_weight"] for r in credits}
    assert [w[(f"JA-{i}", "Time Decay")] for i in range(1, 5)] == pytest.approx([1 / 15, 2 / 15, 4 / 15, 8 / 15])
    assert [w[(f"JA-{i}", "Position Based")] for i in range(1, 5)] == pytest.approx([0.4, 0.1, 0.1, 0.4])
    assert [w[(f"JB-{i}", "Time Decay")] for i in range(1, 3)] == pytest.approx([1 / 3, 2 / 3])
    assert all(w[("JC-1", m)] == 1.0 for m in attribution.builtin_models())
    assert not any(r["journey_id"] == "JD" for r in credits)


def test_model_comparison(stages):
    rows = {r["channel"]: r for r in comparison.model_comparison(stages.channel_summary).collect()}
    assert set(rows) == {"Direct", "Paid Search", "Email", "Display"}
    d = rows["Direct"]
    assert (d["first_touch"], d["last_touch"], d["linear"], d["time_decay"], d["position_based"]) == pytest.approx(
        (60, 210, 97.5, 140, 120)
    )
    assert (d["average_revenue"], d["minimum_revenue"], d["maximum_revenue"], d["model_range"]) == pytest.approx(
        (125.5, 60, 210, 150)
    )
    assert rows["Email"]["average_revenue"] == pytest.approx(62.5)
    assert rows["Display"]["average_revenue"] == pytest.approx(42)


def test_channel_summary_ranks_and_ties(stages):
    rows = stages.channel_summary.collect()
    assert len(rows) == 20
    lt = {r["channel"]: r["channel_rank"] for r in rows if r["model"] == "Last Touch"}
    assert lt == {"Direct": 1, "Email": 2, "Paid Search": 3, "Display": 3}


def test_highlights(stages):
    h = comparison.channel_highlights(comparison.model_comparison(stages.channel_summary)).first()
    assert h["top_average_channel"] == "Direct"
    assert h["most_consistent_channel"] == "Email"


def test_reports(stages):
    o = reports.overall_performance(stages.journeys).first()
    assert tuple(o) == (4, 3, 75.0, 300.0, 2.25)
    assisted = {r["channel"]: (r[1], r[2]) for r in reports.assisted_conversion_rate(stages.clean).collect()}
    assert assisted == {"Direct": (2, 2), "Email": (2, 2), "Paid Search": (1, 1), "Display": (2, 1), "Referral": (1, 0)}
    assert reports.top_paths(stages.journeys).count() == 0
    devices = {r["device"]: (r[1], r[2]) for r in reports.device_performance(stages.clean).collect()}
    assert devices == {"Mobile": (3, 3), "Tablet": (1, 1), "Desktop": (2, 1)}
    trend = [tuple(r) for r in reports.monthly_trend(stages.journeys).collect()]
    assert trend == [("2025-01", 1, 150.0, 150.0), ("2025-02", 2, 150.0, 75.0)]


def test_propensity(stages):
    scores = {r["journey_id"]: r["score"] for r in propensity.conversion_propensity(stages.clean).collect()}
    assert scores["JA"] == pytest.approx(0.3056)
    assert scores["JB"] == pytest.approx(0.2424)
    assert scores["JC"] == pytest.approx(0.193)
    assert scores["JD"] == pytest.approx(0.1716)


def test_cleaning_summary_balances(example, stages):
    s = cleaning.cleaning_summary(example, stages.facts).first()
    assert (s["touchpoints"], s["journeys"], s["duplicates_removed"], s["quarantined_rows"]) == (9, 4, 0, 0)
    assert s["conversions"] == 3 and s["revenue"] == 300.0


def test_journey_paths_span_many_slices(stages):
    # Forcing many range partitions splits journeys over slices; the path must not change.
    paths = {r["journey_id"]: r["journey_path"] for r in journeys.journey_paths(stages.clean, slices=7).collect()}
    assert paths["JA"] == "Paid Search > Email > Paid Search > Direct"
