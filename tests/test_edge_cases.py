"""Each case changes the worked example; the expected outcome is stated per case."""

import datetime as dt

import pytest

from journey_credit.operators import cleaning, comparison
from journey_credit.plans.stages import TouchStages
from tests.conftest import example_rows


def _with(change):
    rows = example_rows()
    change(rows)
    return rows


def _idx(rows, tid):
    return next(i for i, r in enumerate(rows) if r[2] == tid)


def _summary(make_raw, rows):
    s = TouchStages(make_raw(rows))
    return sorted(tuple(r) for r in s.channel_summary.collect())


def _rules(make_raw, rows):
    s = TouchStages(make_raw(rows))
    return {r["journey_id"]: r["rule"] for r in s.quarantine.collect()}


def test_exact_repeat_is_removed(make_raw):
    base = _summary(make_raw, example_rows())
    rows = _with(lambda r: r.append(list(r[_idx(r, "JA-2")])))
    assert _summary(make_raw, rows) == base
    s = TouchStages(make_raw(rows))
    assert cleaning.cleaning_summary(s.raw, s.facts).first()["duplicates_removed"] == 1



def test_row_repeated_for_most_of_the_table_keeps_one_copy(make_raw):
    base = _summary(make_raw, example_rows())
    rows = example_rows()
    hot = list(rows[_idx(rows, "JB-2")])
    rows += [list(hot) for _ in range(3000)]
    raw = make_raw(rows).repartition(8)
    s = TouchStages(raw)
    assert sorted(tuple(r) for r in s.channel_summary.collect()) == base
    summary = cleaning.cleaning_summary(s.raw, s.facts).first()
    assert (summary["touchpoints"], summary["duplicates_removed"]) == (9, 3000)

def test_padded_repeat_is_a_duplicate_id(make_raw):
    def change(r):
        copy = list(r[_idx(r, "JA-2")])
        copy[5] = " Email "
        r.append(copy)

    assert _rules(make_raw, _with(change)) == {"JA": "duplicate_touchpoint_id"}


def test_padding_and_decimal_orders_clean_to_the_same_result(make_raw):
    base = _summary(make_raw, example_rows())

    def change(r):
        r[_idx(r, "JA-2")][5] = "\tEmail "
        r[_idx(r, "JA-2")][3] = "2.0"
        r[_idx(r, "JA-3")][4] = "2025-01-15T00:00:00"
        r[_idx(r, "JB-1")][1] = " JB\t"

    assert _summary(make_raw, _with(change)) == base


def test_bad_timestamp_sets_the_journey_aside(make_raw):
    rows = _with(lambda r: r[_idx(r, "JA-3")].__setitem__(4, "junk"))
    assert _rules(make_raw, rows) == {"JA": "missing_value"}


def test_null_tokens_and_null_journey(make_raw):
    def change(r):
        r[_idx(r, "JB-1")][6] = "N/A"
        r[_idx(r, "JD-1")][1] = None

    rules = _rules(make_raw, _with(change))
    # JD keeps only its second touch, so its orders no longer start at 1.
    assert rules == {"JB": "missing_value", "JD": "order_gap", None: "missing_value"}


@pytest.mark.parametrize(
    "tid,col,value,rule",
    [
        ("JA-1", 8, 2, "bad_flag"),
        ("JA-1", 9, 2, "bad_flag"),
        ("JA-4", 10, -1.0, "negative_value"),
        ("JA-4", 10, 0.0, "conversion_without_value"),
        ("JA-1", 10, 5.0, "value_without_conversion"),
        ("JA-4", 3, "5", "order_gap"),
        ("JA-1", 8, 0, "inconsistent_status"),
    ],
)
def test_rule_violations(make_raw, tid, col, value, rule):
    rows = _with(lambda r: r[_idx(r, tid)].__setitem__(col, value))
    assert _rules(make_raw, rows) == {"JA": rule}


def test_second_conversion(make_raw):
    def change(r):
        r[_idx(r, "JA-3")][9] = 1
        r[_idx(r, "JA-3")][10] = 5.0

    assert _rules(make_raw, _with(change)) == {"JA": "multiple_conversions"}


def test_status_without_conversion(make_raw):
    def change(r):
        r[_idx(r, "JD-1")][8] = 1
        r[_idx(r, "JD-2")][8] = 1

    assert _rules(make_raw, _with(change)) == {"JD": "conversion_status_mismatch"}


def test_repeated_order_is_valid_and_first_touch_goes_to_one_row(make_raw):
    rows = _with(lambda r: r[_idx(r, "JA-2")].__setitem__(3, "1"))
    s = TouchStages(make_raw(rows))
    assert s.quarantine.count() == 0
    first = [r for r in s.credits.collect() if r["journey_id"] == "JA" and r["model"] == "First Touch"]
    assert sorted(r["attribution_weight"] for r in first) == [0.0, 0.0, 0.0, 1.0]


def test_earlier_conversion_keeps_credits(make_raw):
    base = sorted((r["touchpoint_id"], r["model"], r["attribution_weight"]) for r in TouchStages(make_raw(example_rows())).credits.collect())

    def change(r):
        r[_idx(r, "JA-4")][9], r[_idx(r, "JA-4")][10] = 0, 0.0
        r[_idx(r, "JA-2")][9], r[_idx(r, "JA-2")][10] = 1, 150.0

    s = TouchStages(make_raw(_with(change)))
    moved = sorted((r["touchpoint_id"], r["model"], r["attribution_weight"]) for r in s.credits.collect())
    assert moved == base
    ja = [r for r in s.journeys.collect() if r["journey_id"] == "JA"][0]
    assert ja["days_to_conversion"] == 7.0


def test_selection_defaults_and_failures(example):
    s = TouchStages(example)
    sel = comparison.select_channels(s.channel_summary)
    assert {r["model"] for r in sel.collect()} == {"Linear"}
    no_linear = s.channel_summary.where(s.channel_summary.model != "Linear")
    assert {r["model"] for r in comparison.select_channels(no_linear).collect()} == {"First Touch"}
    with pytest.raises(comparison.EmptySelectionError):
        comparison.select_channels(s.channel_summary, channels=[])
    with pytest.raises(comparison.EmptySelectionError):
        comparison.require_rows(comparison.select_channels(s.channel_summary, channels=["Podcast"]))
    table = comparison.channel_display_table(sel).collect()
    assert table[0]["channel"] == "Direct" and table[0]["attributed_revenue"] == "$97.50"
    assert comparison.export_file_name("Position Based") == "position_based_attribution.csv"
