"""Hand-made observation rows for the cadence rules and the edge decisions."""

import json
from datetime import date

import pytest

from carecadence.operators import exclusions, readings
from carecadence.plans import due_list as due
from carecadence.settings import RunSettings
from carecadence.sources import schemas

S = RunSettings(as_of=date(2024, 1, 29), template_id="click")  # a Monday


def comp_lmp(day):
    return json.dumps({"code": {"coding": [{"system": "http://loinc.org", "code": "8665-2"}]},
                       "valueDateTime": day})


def comp_weeks(value):
    return json.dumps({"code": {"coding": [{"system": "http://loinc.org", "code": "11885-1"}]},
                       "valueQuantity": {"value": value}})


def obs_row(ident, components=(), code=None, value_x=None, active="true", visit="2024-01-29",
            phone="08000000001", name="Ibu Satu"):
    # Invented patient data for the test.
    return (f"o-{ident}-{code}-{len(components)}", None, "https://a.example.org/fhir", f"p-{ident}", ident,
            [json.dumps({"text": name})], [json.dumps({"value": phone})] if phone else [],
            "North", "KAB_X", active, visit, list(components),
            "http://loinc.org" if code else None, code, value_x)


def run(spark, rows, conditions=(), ledger=(), s=S):
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    cond = spark.createDataFrame(list(conditions), schemas.CONDITIONS)
    led = spark.createDataFrame(list(ledger), schemas.LEDGER)
    return {r["identifier"]: r for r in due.due_list(obs, cond, led, s).collect()}


@pytest.mark.parametrize("lmp,is_due,ga,stage", [
    ("2023-11-07", True, 12, 1), ("2023-11-08", False, None, None), ("2023-10-31", False, None, None),
    ("2023-07-18", True, 28, 2), ("2023-07-11", False, None, None), ("2023-05-16", True, 37, 3),
    ("2023-04-18", False, None, None), ("2024-01-28", False, None, None), ("2024-02-06", False, None, None)])
def test_component_lmp_cadence(spark, lmp, is_due, ga, stage):
    got = run(spark, [obs_row("M-1", [comp_lmp(lmp)])])
    assert ("M-1" in got) == is_due
    if is_due:
        assert (got["M-1"]["gestational_age"], got["M-1"]["trimester"]) == (ga, stage)
        assert got["M-1"]["next_visit_date"] == date(2024, 1, 30)


def test_reported_weeks_aged_from_saturday_visit(spark):
    got = run(spark, [obs_row("M-1", [comp_weeks(27)], visit="2024-01-27")])
    assert got["M-1"]["gestational_age"] == 28 and got["M-1"]["trimester"] == 2


def test_top_level_weeks_round_half_away_from_zero(spark):
    got = run(spark, [obs_row("M-1", code="11885-1", value_x='{"value": 27.5}')])
    assert got["M-1"]["gestational_age"] == 28


def test_fractional_component_weeks_is_null_not_error(spark):
    assert run(spark, [obs_row("M-1", [comp_weeks(27.5)])]) == {}


def test_strict_mode_raises_on_malformed_lmp(spark):
    obs = spark.createDataFrame([obs_row("M-1", [comp_lmp("2023-11-07T00:00:00+07:00")])], schemas.OBSERVATIONS)
    empty_c = spark.createDataFrame([], schemas.CONDITIONS)
    empty_l = spark.createDataFrame([], schemas.LEDGER)
    with pytest.raises(due.MalformedInputError, match="LMP"):
        due.due_list_strict(obs, empty_c, empty_l, S)


def test_one_bad_reading_removes_mother(spark):
    rows = [obs_row("M-1", [comp_lmp("2023-11-07")]), obs_row("M-1", [comp_weeks(42)])]
    assert run(spark, rows) == {}


def test_lmp_wins_tie_with_reported_weeks(spark):
    rows = [obs_row("M-1", [comp_lmp("2023-11-07")]), obs_row("M-1", [comp_weeks(12)])]
    got = run(spark, rows)
    assert got["M-1"]["last_mens_date"] == "2023-11-07"


def test_null_active_counts_for_components_only(spark):
    assert "M-1" in run(spark, [obs_row("M-1", [comp_lmp("2023-11-07")], active=None)])
    assert run(spark, [obs_row("M-1", code="8665-2", value_x='"2023-11-07"', active=None)]) == {}


def test_visit_window_is_strict(spark):
    assert run(spark, [obs_row("M-1", [comp_lmp("2023-11-07")], visit="2024-01-22")]) == {}


def test_no_telecom_drops_mother(spark):
    assert run(spark, [obs_row("M-1", [comp_lmp("2023-11-07")], phone=None)]) == {}


def test_null_identifiers_form_one_group(spark):
    rows = [obs_row(None, [comp_lmp("2023-11-07")], phone="0811"), obs_row(None, [comp_lmp("2023-11-07")], phone="0822")]
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    cond = spark.createDataFrame([], schemas.CONDITIONS)
    led = spark.createDataFrame([], schemas.LEDGER)
    assert due.due_list(obs, cond, led, S).count() == 1


def _condition(ident, phone, code="86569001", updated="2024-01-01 00:00:00"):
    from datetime import datetime
    return ("c", "p", ident, [json.dumps({"value": phone})] if phone else [],
            [json.dumps({"code": code})], datetime.fromisoformat(updated))


def test_closing_condition_by_identifier_or_phone(spark):
    rows = [obs_row("M-1", [comp_lmp("2023-11-07")], phone="0811"),
            obs_row("M-2", [comp_lmp("2023-11-07")], phone="0822")]
    got = run(spark, rows, conditions=[_condition("M-1", "0999"), _condition("X", "0822")])
    assert got == {}


def test_old_or_phoneless_condition_excludes_nobody(spark):
    rows = [obs_row("M-1", [comp_lmp("2023-11-07")], phone="0811")]
    got = run(spark, rows, conditions=[_condition("M-1", "0811", updated="2023-04-17 12:00:00"),
                                       _condition("M-1", None)])
    assert "M-1" in got


def test_ledger_today_any_status_excludes(spark):
    from datetime import datetime
    rows = [obs_row("M-1", [comp_lmp("2023-11-07")], phone="0811")]
    today = ("p", "M-1", "n", "0811", "click", "failed", datetime(2024, 1, 29, 9, 0))
    yesterday = ("p", "M-1", "n", "0811", "click", "sent", datetime(2024, 1, 28, 9, 0))
    other = ("p", "M-1", "n", "0811", "other", "sent", datetime(2024, 1, 29, 9, 0))
    assert run(spark, rows, ledger=[today]) == {}
    assert "M-1" in run(spark, rows, ledger=[yesterday, other])


def test_literal_form_repeats_rows_matched_through_null_identifiers(spark):
    rows = [obs_row("M-1", [comp_lmp("2023-11-07")], phone="0811")]
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    cond = spark.createDataFrame([_condition(None, "0811"), _condition(None, "0811")], schemas.CONDITIONS)
    led = spark.createDataFrame([], schemas.LEDGER)
    assert due.due_list(obs, cond, led, S).count() == 0
    assert due.due_list_literal(obs, cond, led, S).count() == 2


def test_each_branch_reads_only_its_own_codes(spark):
    rows = [obs_row("M-1", [comp_lmp("2023-11-07")]), obs_row("M-2", [])]
    got = readings.observation_readings(spark.createDataFrame(rows, schemas.OBSERVATIONS), S)
    assert {(r["identifier"], r["branch"]) for r in got.collect()} == {("M-1", "component_lmp")}


def test_every_backfilled_day_equals_that_days_due_list(spark, sf_tiny):
    from datetime import timedelta

    from carecadence import jobs
    s = S.replace(backfill_start=S.as_of, backfill_end=S.as_of + timedelta(days=2))
    days = jobs.due_list_backfill(spark, sf_tiny, s).select("as_of", "identifier").collect()
    for n in range(3):
        day = S.as_of + timedelta(days=n)
        alone = jobs.anc_due_list(spark, sf_tiny, s.replace(as_of=day)).select("identifier").collect()
        assert sorted(str(r["identifier"]) for r in days if r["as_of"] == day) == sorted(str(r["identifier"]) for r in alone)


def test_contacted_today_keeps_repeats(spark):
    from datetime import datetime
    row = ("p", "M-1", "n", "0811", "click", "NA", datetime(2024, 1, 29, 9, 0))
    led = spark.createDataFrame([row, row], schemas.LEDGER)
    assert exclusions.contacted_today(led, S).count() == 2
