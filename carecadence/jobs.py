"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the tables it needs with declared schemas and returns a lazy
DataFrame. Run parameters come from ``settings`` or, when omitted, from the
``carecadence.*`` session options over the defaults of ``RunSettings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.operators import (
    approx,
    cadence,
    evaluation,
    exclusions,
    followup,
    gateway,
    identity,
    ledger,
    models,
    outcomes,
    outreach,
    quality,
    readings,
    register,
)
from carecadence.plans import daily_run, recovery, replay
from carecadence.plans import due_list as due
from carecadence.plans import observation_load as loads
from carecadence.settings import RunSettings, resolve
from carecadence.sources.tables import Tables
from carecadence.sources import sinks
from carecadence.storage import checkpoint_root, content_mark, state_dir
from carecadence.streaming import jobs as stream_jobs


def observation_readings(spark: SparkSession, tables_dir: str,
                         settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return readings.observation_readings(Tables(spark, tables_dir).observations(), s)


def best_reading_per_mother(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return due.best_readings(Tables(spark, tables_dir).observations(), s)


def visit_reading_maxima(spark: SparkSession, tables_dir: str,
                         settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    r = readings.observation_readings(Tables(spark, tables_dir).observations(), s)
    return cadence.visit_reading_maxima(r, s)


def latest_pregnancy(spark: SparkSession, tables_dir: str,
                     settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    r = readings.observation_readings(Tables(spark, tables_dir).observations(), s)
    return cadence.latest_pregnancy(cadence.visit_reading_maxima(r, s))


def patient_contact_fan_out(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    obs = Tables(spark, tables_dir).observations()
    return readings.fan_out(obs.select("observation_id", "source", "patient_id", "identifier",
                                       "names", "telecoms", "district", "city")).select(
        "observation_id", "source", "patient_id", "identifier", "name", "telecom",
        "district", "city")


def closing_condition_matches(spark: SparkSession, tables_dir: str,
                              settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return exclusions.closing_condition_matches(Tables(spark, tables_dir).conditions(), s)


def contacted_today(spark: SparkSession, tables_dir: str,
                    settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return exclusions.contacted_today(Tables(spark, tables_dir).ledger(), s)


def _inputs(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return t.observations(), t.conditions(), t.ledger()


def anc_due_list(spark: SparkSession, tables_dir: str,
                 settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return due.due_list(*_inputs(spark, tables_dir), s)


def anc_due_list_literal(spark: SparkSession, tables_dir: str,
                         settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return due.due_list_literal(*_inputs(spark, tables_dir), s)


def anc_due_list_strict(spark: SparkSession, tables_dir: str,
                        settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return due.due_list_strict(*_inputs(spark, tables_dir), s)


def anc_run_total(spark: SparkSession, tables_dir: str,
                  settings: RunSettings | None = None) -> DataFrame:
    return due.run_total(anc_due_list(spark, tables_dir, settings))


def due_list_backfill(spark: SparkSession, tables_dir: str,
                      settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return due.due_list_backfill(*_inputs(spark, tables_dir), s)


def missed_reminders(spark: SparkSession, tables_dir: str,
                     settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return due.missed_reminders(*_inputs(spark, tables_dir), s)


def exclusion_audit(spark: SparkSession, tables_dir: str,
                    settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return due.exclusion_audit(*_inputs(spark, tables_dir), s)


def lost_to_follow_up(spark: SparkSession, tables_dir: str,
                      settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    t = Tables(spark, tables_dir)
    return followup.lost_to_follow_up(t.observations(), t.conditions(), s)


def stage_transitions(spark: SparkSession, tables_dir: str,
                      settings: RunSettings | None = None) -> DataFrame:
    return followup.stage_transitions(Tables(spark, tables_dir).observations(), resolve(spark, settings))


def masked_due_mothers(spark: SparkSession, tables_dir: str,
                       settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return followup.masked_due_mothers(*_inputs(spark, tables_dir), s)


# ------------------------------------------------------------------ district views
def stage_distribution_by_district(spark: SparkSession, tables_dir: str,
                                   settings: RunSettings | None = None) -> DataFrame:
    best = best_reading_per_mother(spark, tables_dir, settings)
    return best.groupBy("district", "trimester").agg(F.count(F.lit(1)).alias("mothers"))


def daily_due_counts_by_district(spark: SparkSession, tables_dir: str,
                                 settings: RunSettings | None = None) -> DataFrame:
    days = due_list_backfill(spark, tables_dir, settings)
    return days.groupBy("as_of", "district", "trimester").agg(F.count(F.lit(1)).alias("due"))


def gestational_age_disagreement(spark: SparkSession, tables_dir: str,
                                 settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return quality.ga_disagreement(observation_readings(spark, tables_dir, s), s)


# ------------------------------------------------------------------ outreach
def _resolved(spark, tables_dir, s):
    d = due.due_list(*_inputs(spark, tables_dir), s)
    answers = outreach.gateway_answers(Tables(spark, tables_dir).attempts(), s)
    return outreach.resolve_sends(d, answers, s)


def contact_split(spark: SparkSession, tables_dir: str,
                  settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return outreach.contact_split(Tables(spark, tables_dir).observations(), s)


def server_names(spark: SparkSession, tables_dir: str,
                 settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return outreach.server_names(Tables(spark, tables_dir).observations(), s)


def message_outbox(spark: SparkSession, tables_dir: str,
                   settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return outreach.message_outbox(anc_due_list(spark, tables_dir, s), s)


def retry_outbox(spark: SparkSession, tables_dir: str,
                 settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return outreach.retry_outbox(_resolved(spark, tables_dir, s), s)


def ledger_rows(spark: SparkSession, tables_dir: str,
                settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return outreach.ledger_rows(_resolved(spark, tables_dir, s), s)


def report_rows(spark: SparkSession, tables_dir: str,
                settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return outreach.report_rows(_resolved(spark, tables_dir, s), s)


def anc_preview_report(spark: SparkSession, tables_dir: str,
                       settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return outreach.preview_rows(anc_due_list(spark, tables_dir, s), s)


def send_outcomes(spark: SparkSession, tables_dir: str,
                  settings: RunSettings | None = None) -> DataFrame:
    return outcomes.send_outcomes(Tables(spark, tables_dir).attempts())


def failover_effectiveness(spark: SparkSession, tables_dir: str,
                           settings: RunSettings | None = None) -> DataFrame:
    return outcomes.failover_effectiveness(Tables(spark, tables_dir).attempts())


def number_failure_history(spark: SparkSession, tables_dir: str,
                           settings: RunSettings | None = None) -> DataFrame:
    return outcomes.number_failure_history(Tables(spark, tables_dir).attempts())


# ------------------------------------------------------------------ ledger analytics
def ledger_daily_status_counts(spark: SparkSession, tables_dir: str,
                               settings: RunSettings | None = None) -> DataFrame:
    return ledger.daily_status_counts(Tables(spark, tables_dir).ledger())


def repeat_contacts_same_day(spark: SparkSession, tables_dir: str,
                             settings: RunSettings | None = None) -> DataFrame:
    return ledger.repeat_contacts_same_day(Tables(spark, tables_dir).ledger())


def ledger_duplicate_inserts(spark: SparkSession, tables_dir: str,
                             settings: RunSettings | None = None) -> DataFrame:
    return ledger.duplicate_inserts(Tables(spark, tables_dir).ledger())


def last_contact_per_mother(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    return ledger.last_contact_per_mother(Tables(spark, tables_dir).ledger())


def template_send_summary(spark: SparkSession, tables_dir: str,
                          settings: RunSettings | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.template_send_summary(t.templates(), t.ledger())


def outreach_outcome_pivot(spark: SparkSession, tables_dir: str,
                           settings: RunSettings | None = None) -> DataFrame:
    r = Tables(spark, tables_dir).report()
    return (r.where(F.col("mode").isNull() | (F.col("mode") != "Testing"))
             .groupBy("month", "city", "outcome").agg(F.count(F.lit(1)).alias("row_count")))


def reminder_visit_followup(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    t = Tables(spark, tables_dir)
    return quality.visit_followup(t.ledger(), t.observations(), s)


def outreach_reconciliation(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return evaluation.outreach_reconciliation(t.ledger(), t.attempts(), t.report())


def reminder_effect(spark: SparkSession, tables_dir: str,
                    settings: RunSettings | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return evaluation.reminder_effect(t.report(), t.observations(), resolve(spark, settings))


# ------------------------------------------------------------------ gateway log
def gateway_log_entries(spark: SparkSession, tables_dir: str,
                        settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    log = gateway.read_landed_log(spark, Tables(spark, tables_dir).path("gateway_log"))
    return gateway.log_entries(log, s.name_key)


def gateway_log_for_day(spark: SparkSession, tables_dir: str,
                        settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    log = gateway.read_landed_log(spark, Tables(spark, tables_dir).path("gateway_log"))
    return gateway.log_for_day(log, s)


def gateway_log_reconciliation(spark: SparkSession, tables_dir: str,
                               settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    log = gateway.read_landed_log(spark, Tables(spark, tables_dir).path("gateway_log"))
    return gateway.reconcile(anc_due_list(spark, tables_dir, s), log, s)


def gateway_broadcast_daily_counts(spark: SparkSession, tables_dir: str,
                                   settings: RunSettings | None = None) -> DataFrame:
    return gateway.broadcast_daily_counts(Tables(spark, tables_dir).gateway_log())


def ledger_gateway_mismatch(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    t = Tables(spark, tables_dir)
    return gateway.ledger_without_broadcast(t.ledger(), t.gateway_log(), s.name_key)


# ------------------------------------------------------------------ data quality
def observation_quality_report(spark: SparkSession, tables_dir: str,
                               settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return quality.quality_report(Tables(spark, tables_dir).observations(), s)


def malformed_reading_quarantine(spark: SparkSession, tables_dir: str,
                                 settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return quality.malformed_readings(Tables(spark, tables_dir).observations(), s)


def duplicate_observation_rows(spark: SparkSession, tables_dir: str,
                               settings: RunSettings | None = None) -> DataFrame:
    return quality.duplicate_rows(Tables(spark, tables_dir).observations())


def late_observations(spark: SparkSession, tables_dir: str,
                      settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    return quality.late_observations(Tables(spark, tables_dir).observations(), s)


def observation_version_changes(spark: SparkSession, tables_dir: str,
                                settings: RunSettings | None = None) -> DataFrame:
    return quality.version_changes(Tables(spark, tables_dir).observations())


def observations_per_source_daily(spark: SparkSession, tables_dir: str,
                                  settings: RunSettings | None = None) -> DataFrame:
    return quality.per_source_daily(Tables(spark, tables_dir).observations())


def name_variants_per_mother(spark: SparkSession, tables_dir: str,
                             settings: RunSettings | None = None) -> DataFrame:
    return quality.name_variants(Tables(spark, tables_dir).observations())


def patient_visit_history(spark: SparkSession, tables_dir: str,
                          settings: RunSettings | None = None) -> DataFrame:
    return quality.visit_history(Tables(spark, tables_dir).observations())


def identifier_conflicts(spark: SparkSession, tables_dir: str,
                         settings: RunSettings | None = None) -> DataFrame:
    return quality.identifier_conflicts(Tables(spark, tables_dir).observations())


def invalid_contacts_by_district(spark: SparkSession, tables_dir: str,
                                 settings: RunSettings | None = None) -> DataFrame:
    return quality.invalid_contacts_by_district(Tables(spark, tables_dir).observations())


def shared_phone_numbers(spark: SparkSession, tables_dir: str,
                         settings: RunSettings | None = None) -> DataFrame:
    return quality.shared_phone_numbers(Tables(spark, tables_dir).observations())


def patient_latest_contact(spark: SparkSession, tables_dir: str,
                           settings: RunSettings | None = None) -> DataFrame:
    return daily_run.merged_contacts(spark, tables_dir)


def mother_identity_clusters(spark: SparkSession, tables_dir: str,
                             settings: RunSettings | None = None) -> DataFrame:
    return identity.identity_clusters(Tables(spark, tables_dir).observations())


def patient_master_index(spark: SparkSession, tables_dir: str,
                         settings: RunSettings | None = None) -> DataFrame:
    return identity.patient_master_index(Tables(spark, tables_dir).observations())


def pregnancy_register(spark: SparkSession, tables_dir: str,
                       settings: RunSettings | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return register.pregnancy_register(t.observations(), t.conditions(), resolve(spark, settings))


# ------------------------------------------------------------------ approximate views
def approx_distinct_mothers_by_district(spark: SparkSession, tables_dir: str,
                                        settings: RunSettings | None = None) -> DataFrame:
    obs = Tables(spark, tables_dir).observations().select("district", "identifier")
    return approx.approx_distinct(obs, ["district"], "identifier", "mothers")


def approx_gestational_age_quantiles(spark: SparkSession, tables_dir: str,
                                     settings: RunSettings | None = None) -> DataFrame:
    best = best_reading_per_mother(spark, tables_dir, settings)
    return approx.approx_quantiles(best, ["district"], "gestational_age")


def approx_daily_reach(spark: SparkSession, tables_dir: str,
                       settings: RunSettings | None = None) -> DataFrame:
    sent = (Tables(spark, tables_dir).ledger().where(F.col("status") == "sent")
            .select(F.to_date("timestamp").alias("send_date"), "template", "identifier"))
    return approx.approx_distinct(sent, ["send_date", "template"], "identifier", "reached")


# ------------------------------------------------------------------ runs and sinks
def anc_daily_run(spark: SparkSession, tables_dir: str,
                  settings: RunSettings | None = None) -> DataFrame:
    return daily_run.daily_run(spark, tables_dir, resolve(spark, settings))


def ledger_append(spark: SparkSession, tables_dir: str,
                  settings: RunSettings | None = None) -> DataFrame:
    return daily_run.ledger_after_append(spark, tables_dir, resolve(spark, settings))


def report_append(spark: SparkSession, tables_dir: str,
                  settings: RunSettings | None = None) -> DataFrame:
    return daily_run.report_after_append(spark, tables_dir, resolve(spark, settings))


def ledger_compaction(spark: SparkSession, tables_dir: str,
                      settings: RunSettings | None = None) -> DataFrame:
    return daily_run.compacted_ledger(spark, tables_dir)


def ledger_recovery(spark: SparkSession, tables_dir: str,
                    settings: RunSettings | None = None) -> DataFrame:
    """Restores unlogged sends in a copy of the exported ledger, to look over before the live one.

    ``recovery.recover_ledger`` does the same to the ledger of the daily run.
    """
    t = Tables(spark, tables_dir)
    path = state_dir(spark, tables_dir, "recovery", content_mark(spark, t.path("sent_status")))
    sinks.append_ledger(t.ledger(), path, daily_run.IMPORT_BATCH)
    return recovery.recover_ledger(spark, t.attempts(), t.observations(), path, resolve(spark, settings))


def observation_load(spark: SparkSession, tables_dir: str,
                     settings: RunSettings | None = None) -> DataFrame:
    return loads.load_new_files(spark, Tables(spark, tables_dir).path("observations"),
                                state_dir(spark, tables_dir, "observations"), resolve(spark, settings))


def outbox_dispatch(spark: SparkSession, tables_dir: str,
                    settings: RunSettings | None = None) -> DataFrame:
    return daily_run.outbox_dispatch(spark, tables_dir, resolve(spark, settings))


def reminders_lost_to_late_records(spark: SparkSession, tables_dir: str,
                                   settings: RunSettings | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replay.lost_to_late_records(t.observations(), t.conditions(), resolve(spark, settings))


def reminder_volume_forecast(spark: SparkSession, tables_dir: str,
                             settings: RunSettings | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return replay.reminder_volume_forecast(t.observations(), t.conditions(), resolve(spark, settings))


# ------------------------------------------------------------------ streaming
def send_suppression_stream(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    return stream_jobs.send_suppression(spark, tables_dir)


def ledger_stream_daily_counts(spark: SparkSession, tables_dir: str,
                               settings: RunSettings | None = None) -> DataFrame:
    return stream_jobs.ledger_daily_counts(spark, tables_dir)


def observation_stream_dedup(spark: SparkSession, tables_dir: str,
                             settings: RunSettings | None = None) -> DataFrame:
    return stream_jobs.observation_dedup(spark, tables_dir)


def gateway_log_stream_entries(spark: SparkSession, tables_dir: str,
                               settings: RunSettings | None = None) -> DataFrame:
    return stream_jobs.gateway_entries(spark, tables_dir)


def attempt_stream_outcomes(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    return stream_jobs.attempt_outcomes(spark, tables_dir)


# ------------------------------------------------------------------ prediction
def delivery_failure_model(spark: SparkSession, tables_dir: str,
                           settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    checkpoint_root(spark)
    t = Tables(spark, tables_dir)
    return models.delivery_failure_scores(t.attempts(), t.observations(), s)


def reminder_response_model(spark: SparkSession, tables_dir: str,
                            settings: RunSettings | None = None) -> DataFrame:
    s = resolve(spark, settings)
    checkpoint_root(spark)
    t = Tables(spark, tables_dir)
    return models.reminder_response_scores(t.ledger(), t.observations(), s)
