"""Follow-up worklists, restored ledger rows and loaded readings, on hand-made rows."""

from datetime import date, datetime

import pytest

from carecadence.operators import followup, ledger
from carecadence.plans import due_list as due
from carecadence.plans import daily_run, observation_load
from carecadence.sources import schemas
from carecadence.sources.tables import Tables
from tests.test_due_list_cases import S, _condition, comp_lmp, comp_weeks, obs_row


def tables(spark, rows, conditions=(), sent=()):
    return (spark.createDataFrame(rows, schemas.OBSERVATIONS),
            spark.createDataFrame(list(conditions), schemas.CONDITIONS),
            spark.createDataFrame(list(sent), schemas.LEDGER))


def test_overdue_mothers_are_listed_with_their_delay(spark):
    lmp = [comp_lmp("2023-11-07")]
    rows = [obs_row("M-1", lmp, visit="2023-12-20"), obs_row("M-1", lmp, visit="2024-02-01"),
            obs_row("M-2", lmp, visit="2023-12-01"), obs_row("M-2", visit="2024-01-10"),
            obs_row("M-3", lmp, visit="2023-12-20", phone="0833"), obs_row(None, lmp, visit="2023-12-20")]
    obs, conditions, _ = tables(spark, rows * 2, [_condition("X", "0833")])
    got = followup.lost_to_follow_up(obs, conditions, S).collect()
    assert [(r["identifier"], r["latest_visit"], r["days_overdue"]) for r in got] == [("M-1", date(2023, 12, 20), 12)]


def test_stage_transitions_count_moves_and_visits(spark):
    rows = [obs_row("M-1", [comp_lmp("2023-07-18")], visit="2023-12-01"), obs_row("M-1", visit="2024-01-25"),
            obs_row("M-2", [comp_lmp("2023-07-18")], visit="2023-12-01"),
            obs_row("M-3", [comp_lmp("2023-11-07")], visit="2024-01-23")]
    got = followup.stage_transitions(tables(spark, rows)[0], S).collect()
    assert [tuple(r) for r in got] == [(date(2024, 1, 29), 1, 2, 2, 1)]


def test_mother_hidden_by_a_shared_identifier_is_found(spark):
    # Made-up records: three patients share a placeholder identifier, two of them also a phone.
    def patient(name, phone, lmp):
        row = list(obs_row("0000", [comp_lmp(lmp)], phone=phone))
        row[3] = name
        return tuple(row)

    rows = [patient("p-1", "0811", "2023-07-18"), patient("p-2", "0822", "2023-11-07"),
            patient("p-3", "0811", "2023-11-07"), patient(None, "0844", "2023-11-07")]
    args = tables(spark, rows * 2)
    assert [r["patient_id"] for r in due.due_list(*args, S).collect()] == ["p-1"]
    assert [r["patient_id"] for r in followup.masked_due_mothers(*args, S).collect()] == ["p-2"]


def test_overlapping_loads_in_any_order_give_one_table(spark, sf_tiny, tmp_path):
    t = Tables(spark, sf_tiny)
    obs = t.observations()
    early, late = obs.where("last_updated < '2024-02-01'"), obs.where("last_updated >= '2024-01-01'")

    def load(folder, *batches):
        for name, rows in batches:
            table = observation_load.load_observations(spark, rows, str(tmp_path / folder), name, S)
        return table

    whole = load("a", ("1", obs))
    parts = load("b", ("2", late), ("1", early), ("2", late))
    assert sorted(map(str, whole.collect())) == sorted(map(str, parts.collect()))
    bad = spark.read.parquet(str(tmp_path / "b/quarantine"))
    assert whole.count() + bad.count() == observation_load.checked_readings(obs, S).count()
    wide = S.replace(visit_weeks=10, template_id="00f00000-c145-4145-aae1-3ad3b6aadae1")
    from_table = due.due_from_readings(observation_load.current_readings(parts), t.conditions(), t.ledger(), wide)
    expected = due.due_list(obs, t.conditions(), t.ledger(), wide).collect()
    assert sorted(map(str, from_table.drop("as_of").collect())) == sorted(map(str, expected))


def opened_partitions(df):
    """The partition filters of each file scan in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("PartitionFilters: [")[1].split("], PushedFilters")[0] for line in plan.splitlines() if "PartitionFilters: [" in line]


def test_the_day_opens_only_recent_visits_and_its_own_sends(spark, tmp_path):
    obs, conditions, sent = tables(spark, [obs_row("M-1", [comp_lmp("2023-11-07")])], [_condition("X", "0833")],
                                   [("p", "M-9", "n", "0822", S.template_id, "sent", datetime(2024, 1, 29, 1))])
    obs.write.parquet(str(tmp_path / "observations.parquet"))
    conditions.write.parquet(str(tmp_path / "conditions.parquet"))
    sent.write.parquet(str(tmp_path / "sent_status.parquet"))
    t = Tables(spark, str(tmp_path))
    paths = daily_run.RunPaths.for_tables(spark, str(tmp_path), S)
    assert [r["identifier"] for r in daily_run.stored_due_list(spark, t, paths, S).collect()] == ["M-1"]
    loaded = observation_load.current_readings(observation_load.stored_readings(spark, paths.observations))
    ledger = daily_run.ledger_of_day(spark, paths, S)
    filters = " ".join(opened_partitions(due.due_from_readings(loaded, t.conditions(), ledger, S)))
    assert "(visit_day#" in filters and "> 2024-01-22" in filters and "isnotnull(send_date#" in filters


def test_only_new_export_files_are_loaded(spark, tmp_path):
    export, folder = str(tmp_path / "observations.parquet"), str(tmp_path / "loaded")

    def record(name, visit):
        row = list(obs_row(name, [comp_lmp("2023-11-07")], visit=visit))
        row[0], row[1] = name, datetime(2024, 1, 30)
        return tuple(row)

    def deliver(*rows):
        tables(spark, rows)[0].coalesce(1).write.mode("append").parquet(export)
        return sorted(r["identifier"] for r in observation_load.load_new_files(spark, export, folder, S).collect())

    assert deliver(record("M-1", "2024-01-25"), record("M-2", "unknown")) == ["M-1"]
    assert deliver(record("M-1", "2024-01-25"), record("M-3", "2024-01-26")) == ["M-1", "M-3"]
    assert len(observation_load.load_new_files(spark, export, folder, S).collect()) == 2
    assert spark.read.parquet(f"{folder}/quality").where("problem = 'unparseable' and field = 'visit_date'").agg({"row_count": "sum"}).first()[0] == 1
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1


@pytest.mark.parametrize("weeks,loaded", [(27, True), ("27", True), (27.5, False), (None, False)])
def test_weeks_are_loaded_only_when_whole(spark, tmp_path, weeks, loaded):
    obs = tables(spark, [obs_row("M-1", [comp_weeks(weeks)])])[0].fillna({"observation_id": "o"})
    got = observation_load.checked_readings(obs, S).collect()
    assert [(r["weeks"], r["reason"]) for r in got] == [(27, None) if loaded else (None, "bad_weeks")]


def test_last_contact_of_a_busy_identifier(spark):
    first, last = datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 8)
    rows = [(str(i), "0000", "n", "1", "t", "sent", first) for i in range(200)]
    rows += [("a", "0000", "n", "1", "t", "sent", last), ("b", "0000", "n", "1", "t", "failed", last)] * 2
    got = ledger.last_contact_per_mother(spark.createDataFrame(rows, schemas.LEDGER)).collect()
    assert [tuple(r) for r in got] == [("0000", "t", last, "failed", 202)]
