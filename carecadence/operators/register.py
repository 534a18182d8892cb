"""The register of pregnancies, pieced together from all of a patient's readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.dates import parse_day, utc_date, weeks_between
from carecadence.functions.json import json_scalar
from carecadence.operators.readings import parsed_readings
from carecadence.settings import RunSettings

EVENTS = ("start", "visit", "closing")


def _patient_days(obs: DataFrame, conditions: DataFrame, s: RunSettings) -> DataFrame:
    """Per patient and day: whether a reading dates a pregnancy's start there, she had a visit, a condition closed one."""
    last = s.stage_bounds[-1] - 1
    visit, weeks = F.col("visit_day"), F.col("weeks")
    age = F.when(F.col("branch").endswith("_lmp"), weeks_between(visit, "lmp")).otherwise(weeks)
    start = F.when(F.col("branch").endswith("_lmp"), F.col("lmp")).otherwise(F.date_sub(visit, (weeks * 7).cast("int")))
    closing = F.exists("codings", lambda c: json_scalar(c, "$.code").isin(list(s.closing_codes)))
    days = {"start": parsed_readings(obs, s).where(age.between(1, last)).select("patient_id", start.alias("day")),
            "visit": obs.select("patient_id", parse_day("visit_date").alias("day")),
            "closing": conditions.where(closing).select("patient_id", utc_date("last_updated").alias("day"))}
    each = [df.select("*", *[F.lit(e == event).alias(e) for e in EVENTS]) for event, df in days.items()]
    return (reduce(DataFrame.unionByName, each).where(F.col("patient_id").isNotNull() & F.col("day").isNotNull())
            .groupBy("patient_id", "day").agg(*[F.max(e).alias(e) for e in EVENTS]))


def pregnancy_register(obs: DataFrame, conditions: DataFrame, s: RunSettings) -> DataFrame:
    """One row per pregnancy: start, due date, visits in each schedule stage and closing date.

    Readings place the start of a pregnancy on slightly different days. A start that comes
    ``pregnancy_gap`` days or more after the one before belongs to the next pregnancy. Visits and
    closing conditions count for the pregnancy that began last. Everything is first reduced to one
    row per patient and day, so a patient's history stays small however many records there are.
    """
    history = Window.partitionBy("patient_id").orderBy("day")
    before = F.last(F.when(F.col("start"), F.col("day")), ignorenulls=True).over(
        history.rowsBetween(Window.unboundedPreceding, -1))
    days = _patient_days(obs, conditions, s).withColumn("before", before)
    opens = F.col("start") & (F.col("before").isNull() | (F.datediff("day", "before") >= s.pregnancy_gap))
    days = days.withColumn("start_date", F.last(F.when(opens, F.col("day")), ignorenulls=True).over(history))
    week = weeks_between("day", "start_date")
    stages = zip((1, *s.stage_bounds), s.stage_bounds)
    visits = [F.count(F.when(F.col("visit") & (week >= low) & (week < high), 1)).alias(f"visits_{n}")
              for n, (low, high) in enumerate(stages, 1)]
    return (days.where(F.col("start_date").isNotNull()).groupBy("patient_id", "start_date")
                .agg(*visits, F.min(F.when(F.col("closing"), F.col("day"))).alias("closed_on"))
                .select("patient_id", "start_date", F.date_add("start_date", s.pregnancy_days).alias("due_date"),
                        "visits_1", "visits_2", "visits_3", "closed_on"))
