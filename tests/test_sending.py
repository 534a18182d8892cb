"""Sending, failover and the rows recorded for it; tables that are replaced in one step."""

import json
import os
from datetime import date, datetime

import pytest

from carecadence.operators import outreach
from carecadence.plans import daily_run
from carecadence.settings import RunSettings
from carecadence.sources import schemas

S = RunSettings()
DUE = ("source string, patient_id string, identifier string, name string, telecom string, district string, "
       "city string, last_mens_date string, last_visit_date date, next_visit_date date, gestational_age int, trimester int")


def due_rows(spark):
    # Invented mothers: one number, two numbers, none usable, no answer from the gateway.
    people = [("p1", "M-1", "081111"), ("p2", "M-2", "082222, 083333"), ("p3", "M-3", "none"), ("p4", "M-4", "084444"),
              ("p5", "M-5", "085555, 086666")]
    return spark.createDataFrame(
        [("https://a.example.org/fhir", p, i, f"Ibu {i}", t, "North", "KAB_X", "2023-11-07", date(2024, 1, 29),
          date(2024, 1, 30), 12, 1) for p, i, t in people], DUE)


@pytest.fixture(scope="module")
def resolved(spark):
    answers = spark.createDataFrame([("p1", 200, None), ("p2", 500, 200), ("p5", 500, 500)],
                                    "patient_id string, answer1 int, answer2 int")
    return outreach.resolve_sends(due_rows(spark), answers, S)


def test_outbox_holds_one_message_per_reachable_mother(spark):
    got = {r["identifier"]: r for r in outreach.message_outbox(due_rows(spark), S).collect()}
    assert {i: r["to_number"] for i, r in got.items()} == {
        "M-1": "6281111", "M-2": "6282222", "M-4": "6284444", "M-5": "6285555"}
    first = got["M-1"]
    assert (first["to_name"], first["message_template_id"], first["language"]["code"]) == ("Ibu M-1", S.template_id, "en")
    assert [b["value_text"] for b in first["parameters"]["body"]] == ["Ibu M-1", "2024-01-30"]


def test_only_a_500_is_tried_on_the_second_number(resolved):
    assert {tuple(r) for r in outreach.retry_outbox(resolved, S).collect()} == {("M-2", "6283333"), ("M-5", "6286666")}


def test_ledger_and_report_rows_follow_the_answers(resolved):
    ledger = {r["identifier"]: r for r in outreach.ledger_rows(resolved, S).collect()}
    assert {i: (r["status"], r["mobile_no"]) for i, r in ledger.items()} == {
        "M-1": ("sent", "081111"), "M-2": ("sent", "082222 083333"), "M-3": ("NA", ""), "M-4": ("failed", "084444"),
        "M-5": ("failed", "085555 086666")}
    assert {r["timestamp"] for r in ledger.values()} == {datetime(2024, 1, 29, 8)}
    report = {r["identifier"]: (r["mobile"], r["status"], r["outcome"]) for r in outreach.report_rows(resolved, S).collect()}
    assert report == {"M-1": ("081111", "200", "Success"), "M-2": ("083333", "200", "Success"),
                      "M-3": ("", "Not Executed", "Not Executed"), "M-4": ("084444", "", ""),
                      "M-5": ("086666", "500", "Failed")}


def made_up_tables(spark, folder, phones):
    """Invented records of mothers twelve weeks pregnant on the run date, one per entry of ``phones``."""
    lmp = json.dumps({"code": {"coding": [{"system": "http://loinc.org", "code": "8665-2"}]}, "valueDateTime": "2023-11-07"})
    rows = [(f"o{n}", None, "https://a.example.org/fhir", f"p{n}", f"M-{n}", [json.dumps({"text": "Ibu"})],
             [json.dumps({"value": phone})], "North", "KAB_X", "true", "2024-01-29", [lmp], None, None, None)
            for n, phone in enumerate(phones)]
    for name, data, schema in (("observations", rows, schemas.OBSERVATIONS), ("conditions", [], schemas.CONDITIONS),
                               ("sent_status", [], schemas.LEDGER)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def calls_in(folder):
    return {f.name: len(f.read_text().splitlines()) for f in folder.iterdir() if f.name.isdigit()}


def noting(folder, answer):
    """A sender that leaves a line per call in a file named after the number."""
    folder.mkdir()
    folder = str(folder)

    def sender(message, key):
        with open(f"{folder}/{message['to_number']}", "a") as file:
            file.write(key + "\n")
        return answer(message["to_number"], folder)

    return sender


def statuses(ledger):
    return sorted((r["identifier"], r["status"]) for r in ledger.collect())


def test_a_rerun_sends_nothing_again(spark, tmp_path):
    tables_dir = made_up_tables(spark, str(tmp_path / "tables"), ["081111", "082222, 083333", "none"])
    sender = noting(tmp_path / "calls", lambda number, _: 500 if number == "6282222" else 200)
    first = statuses(daily_run.run_ledger(spark, tables_dir, S, sender))
    assert first == [("M-0", "sent"), ("M-1", "sent"), ("M-2", "NA")]
    for again in (sender, None):
        assert statuses(daily_run.run_ledger(spark, tables_dir, S, again)) == first
    assert calls_in(tmp_path / "calls") == {"6281111": 1, "6282222": 1, "6283333": 1}


def dies_once(number, folder):
    """Kills its worker process at the third number, but only the first time."""
    if number == "6283333" and not os.path.exists(f"{folder}/died"):
        open(f"{folder}/died", "w").close()
        os._exit(1)
    return 200


PHONES = ["081111", "082222", "083333", "084444"]


def test_a_killed_run_goes_on_without_sending_twice(spark, tmp_path):
    tables_dir = made_up_tables(spark, str(tmp_path / "tables"), PHONES)
    sender = noting(tmp_path / "calls", dies_once)
    with pytest.raises(Exception, match="crashed|exited|abort"):
        daily_run.run_ledger(spark, tables_dir, S, sender)
    with pytest.raises(ValueError, match="begun to send"):
        daily_run.run_ledger(spark, tables_dir, S)
    # Whether the call that was cut off reached the gateway is unknown, so it isn't repeated.
    assert statuses(daily_run.run_ledger(spark, tables_dir, S, sender)) == [
        ("M-0", "sent"), ("M-1", "sent"), ("M-2", "failed"), ("M-3", "sent")]
    assert calls_in(tmp_path / "calls") == {f"62{p[1:]}": 1 for p in PHONES}


def test_a_failing_call_does_not_stop_the_others(spark, tmp_path):
    tables_dir = made_up_tables(spark, str(tmp_path / "tables"), PHONES)
    sender = noting(tmp_path / "calls", lambda number, _: {"6281111": 200, "6282222": 429, "6284444": 200}[number])
    assert statuses(daily_run.run_ledger(spark, tables_dir, S, sender)) == [
        ("M-0", "sent"), ("M-1", "failed"), ("M-2", "failed"), ("M-3", "sent")]
