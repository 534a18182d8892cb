"""Past days worked out again with only what was known then: reminders lost to late records, and a forecast.

Both need the due list as it stood on each of many days. One plan gives them all, since a
record simply counts from the day on which it was stored.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.functions.dates import local_date
from carecadence.operators import readings
from carecadence.plans.due_list import due_from_readings
from carecadence.settings import RunSettings


def lost_to_late_records(obs: DataFrame, conditions: DataFrame, s: RunSettings) -> DataFrame:
    """Mothers whom late records cost a reminder (``lost``) or gave a needless one, per day of the backfill range.

    Compares each day's due list over all visits up to the day with the list over those that
    were stored by then. Today's contacts play no part.
    """
    parsed = readings.parsed_readings(obs, s)
    visit, stored = F.col("visit_day"), local_date("last_updated", s.tz)

    def on_list(since, change: str) -> DataFrame:
        due = due_from_readings(parsed, conditions, None, s, s.backfill_start, s.backfill_end, skip_contacted=True, since=since)
        return due.select("as_of", "identifier", F.lit(change).alias("change"), "source", "patient_id", "district")

    both = on_list(visit, "lost").unionByName(on_list(F.greatest(visit, stored), "needless"))
    alone = both.groupBy("as_of", "identifier").agg(
        F.count(F.lit(1)).alias("lists"), F.min(F.struct("change", "source", "patient_id", "district")).alias("row"))
    return alone.where("lists = 1").select("as_of", "identifier", "row.*")


def reminder_volume_forecast(obs: DataFrame, conditions: DataFrame, s: RunSettings) -> DataFrame:
    """Expected reminders per district for each of ``forecast_days`` days after ``forecast_cutoff``.

    The cadence ties reminders to weekdays, so a district's forecast for a day is its mean over
    the same weekday of the last ``forecast_weeks`` weeks, with each past day's due list as the
    service knew it then. Later records are not used. Districts without a reminder expect none.
    """
    cutoff, weeks = s.forecast_cutoff, s.forecast_weeks
    stored = local_date("last_updated", s.tz)
    known = obs.where(stored <= F.lit(cutoff))
    past = due_from_readings(readings.parsed_readings(known, s), conditions.where(stored <= F.lit(cutoff)), None, s,
                             cutoff - timedelta(days=7 * weeks - 1), cutoff, skip_contacted=True, since=stored)
    usual = (past.groupBy("district", F.dayofweek("as_of").alias("weekday"))
                 .agg((F.count(F.lit(1)) / weeks).alias("usual")))
    days = F.sequence(F.lit(cutoff + timedelta(days=1)), F.lit(cutoff + timedelta(days=s.forecast_days)))
    ahead = known.select("district").distinct().withColumn("due_date", F.explode(days))
    same = ahead["district"].eqNullSafe(usual["district"]) & (F.dayofweek("due_date") == usual["weekday"])
    return ahead.join(usual, same, "left").select(
        "due_date", ahead["district"], F.coalesce("usual", F.lit(0.0)).alias("expected"))
