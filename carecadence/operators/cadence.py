"""Staging, best-reading selection and the reminder cadence rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.dates import parse_day
from carecadence.operators.readings import on_each_run, readings_by_span
from carecadence.settings import RunSettings

BEST_COLUMNS = ["source", "patient_id", "identifier", "name", "telecom", "district", "city",
                "last_mens_date", "last_visit_date", "gestational_age", "trimester"]

DUE_COLUMNS = ["source", "patient_id", "identifier", "name", "telecom", "district", "city",
               "last_mens_date", "gestational_age", "trimester", "last_visit_date",
               "next_visit_date"]


def stage(ga: Column, s: RunSettings) -> Column:
    """Visit-schedule stage: 0 for GA 0, 1 to 3 by band, -1 at the top bound or for NULL.

    A negative GA (an LMP in the future) is stage 1.
    """
    b1, b2, b3 = s.stage_bounds
    return (F.when(ga == 0, F.lit(0))
             .when(ga < b1, F.lit(1))
             .when(ga < b2, F.lit(2))
             .when(ga < b3, F.lit(3))
             .otherwise(F.lit(-1)))


def with_stage(df: DataFrame, s: RunSettings) -> DataFrame:
    return df.withColumn("trimester", stage(F.col("gestational_age"), s))


def best_reading_order() -> list[Column]:
    """Total order of readings within a mother: best first.

    Highest GA (NULL last), then the latest LMP and visit dates, then the
    descriptive columns as text, so the winner never depends on file order.
    """
    return [
        F.col("gestational_age").desc_nulls_last(),
        parse_day(F.col("last_mens_date")).desc_nulls_last(),
        parse_day(F.col("last_visit_date")).desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in
          ("source", "patient_id", "district", "city", "name", "telecom",
           "last_mens_date", "last_visit_date")],
    ]


def first_of_each(readings: DataFrame, *keys: str) -> DataFrame:
    """The best reading per value of ``keys``.

    The rank filter ``== 1`` lets Spark cut each group to one row before the
    shuffle, so a placeholder identifier held by many mothers sends at most
    one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*best_reading_order(), F.col("identifier").asc_nulls_last())
    return readings.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def best_reading(parsed: DataFrame, s: RunSettings, start=None, end=None, step: int = 1,
                 since: Column | None = None, owner: str = "identifier") -> DataFrame:
    """Each mother's single best reading on every run date, kept only when its stage is valid.

    Mothers are told apart by ``owner`` (all NULLs form one group). Ranking
    happens before the stage test, so one reading of 41 weeks or more removes
    the mother even when her other readings are valid.

    All readings of a mother age alike, so their order is the same on every
    date. Of those that count over the same dates only the best can win, and
    only these are repeated per date.
    """
    start, end = start or s.as_of, end or s.as_of
    spans = readings_by_span(parsed, s, start, end, step, since)
    top = on_each_run(first_of_each(spans, owner, "first_run", "last_run"), start, step)
    if end > start:
        top = first_of_each(top, "as_of", owner)
    return with_stage(top, s).where(F.col("trimester") > 0).select("as_of", *BEST_COLUMNS)


def with_cadence(df: DataFrame, s: RunSettings) -> DataFrame:
    """Add ``week_range`` (cadence in weeks) and ``day_diff`` (days since LMP + lead)."""
    c1, c2, c3 = s.cadence_weeks
    t = F.col("as_of")
    lmp = parse_day(F.col("last_mens_date"))
    return (df.withColumn("week_range", F.when(F.col("trimester") == 1, F.lit(c1))
                                         .when(F.col("trimester") == 2, F.lit(c2))
                                         .when(F.col("trimester") == 3, F.lit(c3)))
              .withColumn("day_diff", F.when(F.col("last_mens_date") == F.lit(""), F.lit(-1))
                                       .otherwise(F.datediff(t, lmp) + F.lit(s.lead_days))))


def due_rule(s: RunSettings) -> Column:
    """Anchored rule (a whole number of cadence periods since the LMP) or the weekday rule.

    Without an LMP the reminder goes out on the weekday ``stage + lead - 1``
    (Sunday = 1), which does not wrap past Saturday.
    """
    d = F.col("day_diff")
    anchored = (d > 0) & (d % (F.lit(7) * F.col("week_range")) == 0)
    weekday = (d < 0) & (F.dayofweek(F.col("as_of")) == F.col("trimester") + F.lit(s.lead_days - 1))
    return F.coalesce(anchored | weekday, F.lit(False))


def due_by_rule(best: DataFrame, s: RunSettings) -> DataFrame:
    """Mothers whose best reading makes them due on their run date, with the next visit date."""
    return (with_cadence(best, s).where(due_rule(s))
            .withColumn("next_visit_date", F.date_add(F.col("as_of"), s.lead_days))
            .select("as_of", *DUE_COLUMNS))


def visit_reading_maxima(readings: DataFrame, s: RunSettings) -> DataFrame:
    """Per patient visit, the greatest LMP text, GA and stage, each taken independently."""
    keys = ["source", "patient_id", "identifier", "name", "district", "city", "telecom",
            "last_visit_date"]
    return (with_stage(readings, s).groupBy(*keys)
            .agg(F.max("last_mens_date").alias("last_mens_date"),
                 F.max("gestational_age").alias("gestational_age"),
                 F.max("trimester").alias("trimester")))


def latest_pregnancy(maxima: DataFrame) -> DataFrame:
    """Per mother, the visit row with the latest LMP text, then highest GA and stage."""
    w = Window.partitionBy("identifier").orderBy(
        F.col("last_mens_date").desc_nulls_last(), F.col("gestational_age").desc_nulls_last(),
        F.col("trimester").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("source", "patient_id", "name", "telecom",
                                              "district", "city", "last_visit_date")])
    return (maxima.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select("identifier", "last_mens_date", "gestational_age", "trimester", "source",
                    "patient_id", "name", "telecom", "district", "city", "last_visit_date"))
