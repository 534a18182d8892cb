"""What the smaller jobs return for a handful of made-up records, worked out by hand."""

import json
from datetime import date, datetime

import pytest

from carecadence import jobs
from carecadence.sources import schemas
from tests.test_due_list_cases import S, comp_lmp, comp_weeks, obs_row

NOON = datetime(2024, 1, 26, 5)  # 12:00 in Jakarta


def observation(key, ident, reading, visit, stored=NOON, **changes):
    row = dict(zip(schemas.OBSERVATIONS.fieldNames(), obs_row(ident, [reading] if reading else [], visit=visit), strict=True))
    return tuple((row | {"observation_id": key, "last_updated": stored} | changes).values())


def names(*texts):
    return [json.dumps({"text": t}) for t in texts]


def phones(*values):
    return [json.dumps({"value": v}) for v in values]


# On Monday 29 January 2024 an LMP of 7 November makes a mother 12 weeks pregnant and due.
OBSERVATIONS = [
    observation("1", "M-1", comp_lmp("2023-11-07"), "2024-01-25", telecoms=phones("0811")),
    observation("1", "M-1", comp_lmp("2023-11-07"), "2024-01-25", datetime(2024, 1, 27), telecoms=phones("0811"), active=None),
    observation("2", "M-1", comp_weeks(17), "2024-01-25", telecoms=phones("0811"), names=names("IBU  SATU")),
    observation("3", "M-2", comp_lmp("2023-11-07"), "2024-01-24", telecoms=phones("0822"), district="East"),
    observation("4", "M-3", comp_lmp("unknown"), "2024-01-02", telecoms=phones("0811", "x"), names=names("a", "b"), district="East"),
    observation("5", None, comp_weeks(27.5), "02/01/2024", telecoms=[]),
    observation("6", "M-3", None, "2024-01-20", telecoms=None, source=None, district="East"),
    observation("7", "M-4", comp_lmp("2023-11-07"), "2024-01-25", telecoms=phones("0844"), district="West"),
]
CONDITIONS = [("c", "p-9", "M-9", phones("0822"), [json.dumps({"system": "s", "code": "86569001"})], datetime(2024, 1, 1))]
AT = datetime(2024, 1, 29, 8)
LEDGER = [("p-M-1", "M-1", "n", "0811", "click", "sent", datetime(2024, 1, 12, 8)), ("p-M-3", "M-3", "n", "0811", "click", "sent", AT),
          ("p-M-3", "M-3", "n", "0811", "click", "failed", AT)]


def call(key, patient, number, code, day=29):
    return (key, date(2024, 1, day), "click", patient, patient, number, "62811", code, None, datetime(2024, 1, day, 1, number))


ATTEMPTS = [call("a", "p-1", 1, 500), call("b", "p-1", 2, 200), call("b", "p-1", 2, 200), call("c", "p-2", 1, 500), call("d", "p-3", 1, 200)]


def broadcast(key, at, status, name):
    return (key, at, ("click", "t"), {"customer_name": name}, "62811", status)


LOG = [("f1", NOON, 200, [broadcast("b1", "2024-01-29T08:00:00+07:00", "pending", "Ibu Satu"), broadcast("b2", "2024-01-28T08:00:00Z", "done", "x")]),
       ("f2", datetime(2024, 1, 30), 200, [broadcast("b1", "2024-01-29T08:00:00+07:00", "done", "Ibu Satu")]), ("f3", NOON, 500, None)]


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    for name, rows in (("observations", OBSERVATIONS), ("conditions", CONDITIONS), ("sent_status", LEDGER),
                       ("send_attempts", ATTEMPTS), ("gateway_log", LOG)):
        spark.createDataFrame(rows, schemas.BY_NAME[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


# Per job: the columns looked at and the rows they should hold.
EXPECTED = {
    "visit_reading_maxima": ("identifier name last_mens_date gestational_age trimester", [
        ("M-1", "IBU  SATU", "", 18, 1), ("M-1", "Ibu Satu", "2023-11-07", 12, 1), ("M-2", "Ibu Satu", "2023-11-07", 12, 1),
        ("M-4", "Ibu Satu", "2023-11-07", 12, 1)]),
    "latest_pregnancy": ("identifier last_mens_date gestational_age telecom", [
        ("M-1", "2023-11-07", 12, "0811"), ("M-2", "2023-11-07", 12, "0822"), ("M-4", "2023-11-07", 12, "0844")]),
    "patient_contact_fan_out": ("observation_id name telecom", [
        ("1", "Ibu Satu", "0811"), ("1", "Ibu Satu", "0811"), ("2", "IBU  SATU", "0811"), ("3", "Ibu Satu", "0822"),
        ("4", "a", "0811"), ("4", "a", "x"), ("4", "b", "0811"), ("4", "b", "x"), ("7", "Ibu Satu", "0844")]),
    # M-1's best reading has no LMP, so she is due on Sundays; M-2's phone belongs to a closed pregnancy.
    "anc_run_total": ("total", [(1,)]),
    "missed_reminders": ("identifier next_visit_date", [("M-4", date(2024, 1, 30))]),
    "exclusion_audit": ("step mothers", [
        ("candidates", 3), ("due_by_rule", 2), ("closed_by_identifier", 0), ("closed_by_telecom_only", 1),
        ("contacted_by_identifier", 0), ("contacted_by_telecom_only", 0), ("due", 1)]),
    "stage_distribution_by_district": ("district trimester mothers", [("North", 1, 1), ("East", 1, 1), ("West", 1, 1)]),
    "daily_due_counts_by_district": ("as_of district trimester due", [
        (date(2024, 1, 28), "North", 1, 1), (date(2024, 1, 29), "West", 1, 1)]),
    "gestational_age_disagreement": ("identifier min_ga max_ga readings", [("M-1", 12, 18, 3)]),
    "anc_preview_report": ("identifier mobile status outcome mode", [("M-4", "0844", "Not Executed", "Not Executed", "Testing")]),
    "failover_effectiveness": ("month sends first_500 failovers rescued", [(date(2024, 1, 1), 3, 2, 1, 1)]),
    "reminder_visit_followup": ("id send_date first_visit_after followed_up", [
        ("p-M-1", date(2024, 1, 12), date(2024, 1, 25), True), ("p-M-3", date(2024, 1, 29), None, False)]),
    "gateway_log_for_day": ("broadcast_id contact_extra", [("b1", {"customer_name": "Ibu Satu"})] * 2),
    "gateway_log_reconciliation": ("identifier name was_sent", [("M-4", "Ibu Satu", True)]),
    "gateway_broadcast_daily_counts": ("day template_id status broadcasts", [
        ("2024-01-29", "click", "done", 1), ("2024-01-28", "click", "done", 1)]),
    "observation_quality_report": ("field problem row_count", [
        ("visit_date", "missing", 0), ("visit_date", "unparseable", 1), ("identifier", "missing", 1), ("active", "not_true", 0),
        ("names", "empty", 0), ("telecoms", "empty", 2), ("source", "missing", 1), ("lmp", "unparseable", 0)]),
    "malformed_reading_quarantine": ("observation_id branch raw_value reason", [
        ("4", "component_lmp", '"unknown"', "bad_date"), ("5", "component_age", "27.5", "bad_weeks")]),
    "late_observations": ("observation_id lag_days", [("4", 24)]),
    "observation_version_changes": ("observation_id versions active_changed", [("1", 2, True)]),
    "name_variants_per_mother": ("identifier names normalized", [("M-1", 2, 1), ("M-3", 3, 3)]),
    "patient_visit_history": ("patient_id visits longest_gap_days", [
        ("p-M-1", 1, 0), ("p-M-2", 1, 0), ("p-M-3", 2, 18), ("p-M-4", 1, 0)]),
    "pregnancy_register": ("patient_id start_date due_date visits_1 visits_2 visits_3 closed_on", [
        ("p-M-1", date(2023, 9, 28), date(2024, 7, 4), 1, 0, 0, None), ("p-M-2", date(2023, 11, 7), date(2024, 8, 13), 1, 0, 0, None),
        ("p-M-4", date(2023, 11, 7), date(2024, 8, 13), 1, 0, 0, None)]),
    "invalid_contacts_by_district": ("district telecoms unusable", [("North", 1, 0), ("East", 3, 1), ("West", 1, 0)]),
    "shared_phone_numbers": ("number identifiers", [("0811", 2)]),
    "approx_gestational_age_quantiles": ("district median_ga p90_ga", [("North", 18, 18), ("East", 12, 12), ("West", 12, 12)]),
    "approx_daily_reach": ("send_date template reached", [(date(2024, 1, 12), "click", 1), (date(2024, 1, 29), "click", 1)]),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns(spark, tables_dir, name):
    columns, rows = EXPECTED[name]
    got = getattr(jobs, name)(spark, tables_dir, S).select(*columns.split()).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, rows))
