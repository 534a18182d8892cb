"""Mothers the due list does not see: lost to follow-up, moving between stages, masked by others."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.dates import parse_day
from carecadence.operators import cadence, exclusions
from carecadence.operators.readings import parsed_readings
from carecadence.plans import due_list as due
from carecadence.settings import RunSettings


def _whole_pregnancy(s: RunSettings) -> RunSettings:
    """Settings under which a visit counts for as long as a pregnancy can last."""
    return s.replace(visit_weeks=s.lookback_weeks)


def lost_to_follow_up(obs: DataFrame, conditions: DataFrame, s: RunSettings) -> DataFrame:
    """Pregnant mothers whose latest visit is longer ago than their stage allows on T."""
    best = (cadence.best_reading(parsed_readings(obs, s), _whole_pregnancy(s), since=F.col("visit_day"))
            .where(F.col("identifier").isNotNull()))
    closing = exclusions.match_keys(exclusions.closing_matches_by_day(conditions, s), "identifier", "telecom")
    visit = parse_day("visit_date")
    latest = (obs.where((visit <= F.lit(s.as_of)) & F.col("identifier").isNotNull())
                 .groupBy("identifier").agg(F.max(visit).alias("latest_visit")))
    weeks = F.element_at(F.array(*[F.lit(w) for w in s.cadence_weeks]), F.col("trimester"))
    return (exclusions.exclude_matches(best, closing).join(latest, "identifier")
            .withColumn("days_overdue", F.datediff(F.lit(s.as_of), "latest_visit") - 7 * weeks)
            .where(F.col("days_overdue") > 0)
            .select("identifier", "source", "patient_id", "name", "telecom", "district", "city",
                    "gestational_age", "trimester", "latest_visit", "days_overdue"))


def stage_transitions(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Mothers per stage at the start and end of each week, and how many of them had a visit in it."""
    start, end = s.backfill_start, s.backfill_end
    stages = (cadence.best_reading(parsed_readings(obs, s), _whole_pregnancy(s), start, end, step=7, since=F.col("visit_day"))
              .where(F.col("identifier").isNotNull())
              .select("identifier", F.col("as_of").alias("week_end"), F.col("trimester").alias("to_stage")))
    w = Window.partitionBy("identifier").orderBy("week_end")
    moves = (stages.withColumn("from_stage", F.lag("to_stage").over(w))
                   .withColumn("_before", F.lag("week_end").over(w))
                   .where(F.col("_before") == F.date_sub("week_end", 7)))
    visit = parse_day("visit_date")
    week = F.ceil(F.datediff(visit, F.lit(start)) / 7).cast("int")
    visits = (obs.where((visit > F.lit(start)) & (visit <= F.lit(end)) & F.col("identifier").isNotNull())
                 .select("identifier", F.date_add(F.lit(start), week * 7).alias("week_end")).distinct()
                 .withColumn("_came", F.lit(1)))
    return (moves.join(visits, ["identifier", "week_end"], "left")
                 .groupBy("week_end", "from_stage", "to_stage")
                 .agg(F.count(F.lit(1)).alias("mothers"), F.count("_came").alias("visited")))


def masked_due_mothers(obs: DataFrame, conditions: DataFrame, ledger: DataFrame, s: RunSettings) -> DataFrame:
    """Patients due on T who get no reminder since another mother stands under their identifier.

    The due list is worked out per patient id, then everyone whose patient id or phone stands on
    the real list is left out.
    """
    patients = due.due_from_readings(
        parsed_readings(obs.where(F.col("patient_id").isNotNull()), s),
        conditions.withColumn("identifier", F.col("patient_id")),
        ledger.withColumn("identifier", F.col("id")), s, owner="patient_id")
    reminded = exclusions.match_keys(due.due_by_day(obs, conditions, ledger, s), "patient_id", "telecom")
    reminded = reminded.where((F.col("_kind") == "identifier") | (F.col("_value") != ""))
    return exclusions.exclude_matches(patients, reminded, "patient_id").select(
        "patient_id", "identifier", "source", "name", "telecom", "district", "city", "last_mens_date",
        "gestational_age", "trimester", "last_visit_date", "next_visit_date")
