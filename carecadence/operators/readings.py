"""Gestational-age readings from the observation export.

A reading comes from one of four places: an LMP date or a reported number
of weeks, held either in a component of a panel observation or in the
observation's own value. The four sources are read in a single scan: each
row builds an array of its readings, which is exploded once, and only then
fanned out over the row's name and telecom elements.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.functions.dates import parse_day, weeks_between
from carecadence.functions.json import json_scalar
from carecadence.settings import RunSettings

BRANCHES = ("component_lmp", "component_age", "observation_lmp", "observation_age")

PATIENT_COLUMNS = ["source", "patient_id", "identifier", "name", "telecom", "district", "city"]

READING_COLUMNS = PATIENT_COLUMNS + ["last_mens_date", "last_visit_date", "gestational_age", "branch"]

COMPONENT = ("code struct<coding: array<struct<system: string, code: string>>>, valueDateTime string, "
             "valueQuantity struct<value: string>")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def name_texts(names: str = "names") -> Column:
    """``$.text`` of every name element (NULL where absent or not a scalar)."""
    return F.transform(F.col(names), lambda n: json_scalar(n, "$.text"))


def telecom_values(telecoms: str = "telecoms") -> Column:
    """``$.value`` of every telecom element (NULL where absent or not a scalar)."""
    return F.transform(F.col(telecoms), lambda t: json_scalar(t, "$.value"))


def fan_out(df: DataFrame) -> DataFrame:
    """One row per name element x telecom element of each row.

    Empty or NULL arrays drop the row, as an inner unnest does.
    """
    return (df.withColumn("name", F.explode(name_texts()))
              .withColumn("telecom", F.explode(telecom_values()))
              .drop("names", "telecoms"))


def integer_weeks(text: Column) -> Column:
    """Whole weeks from text holding an integer; anything else is NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def rounded_weeks(text: Column) -> Column:
    """Weeks from decimal text, rounded half away from zero."""
    return F.round(text.try_cast("decimal(38,9)"), 0).try_cast("long")


def reading_components(s: RunSettings) -> Column:
    """Components whose text names a reading code; only these are worth parsing.

    A code could also be written with escapes, so components with any are kept.
    """
    def may_be_one(c):
        return reduce(or_, [c.contains(text) for text in (*s.lmp_codes, *s.age_codes, "\\u")])

    return F.filter(F.coalesce(F.col("components"), F.array()), may_be_one)


def _component_readings(s: RunSettings) -> Column:
    """Readings among the components, each of which is parsed once."""
    codes = list(s.lmp_codes) + list(s.age_codes)

    def parse(c):
        return F.struct(c.alias("text"), F.from_json(c, COMPONENT).alias("is"))

    def value(c, parsed, path):
        # An object or array also parses as text; so could a string that looks like one.
        nested = parsed.startswith("{") | parsed.startswith("[")
        return F.when(nested, json_scalar(c["text"], path)).otherwise(parsed)

    def wanted(c):
        coding = F.get(c["is"]["code"]["coding"], F.lit(0))
        return (coding["system"] == F.lit(s.code_system)) & coding["code"].isin(codes)

    def reading(c):
        is_lmp = F.get(c["is"]["code"]["coding"], F.lit(0))["code"].isin(list(s.lmp_codes))
        return F.struct(
            F.when(is_lmp, F.lit("component_lmp")).otherwise(F.lit("component_age")).alias("branch"),
            F.when(is_lmp, value(c, c["is"]["valueDateTime"], "$.valueDateTime")).alias("lmp_text"),
            F.when(~is_lmp, integer_weeks(value(c, c["is"]["valueQuantity"]["value"], "$.valueQuantity.value"))).alias("weeks"),
        )

    allowed = F.col("active").isNull() | (F.col("active") == F.lit("true"))
    picked = F.transform(F.filter(F.transform(reading_components(s), parse), wanted), reading)
    return F.when(allowed, picked).otherwise(F.array())


def _top_level_reading(s: RunSettings) -> Column:
    is_lmp = F.col("code").isin(list(s.lmp_codes))
    is_age = F.col("code").isin(list(s.age_codes))
    wanted = ((F.col("code_system") == F.lit(s.code_system)) & (is_lmp | is_age)
              & (F.col("active") == F.lit("true")))
    one = F.struct(
        F.when(is_lmp, F.lit("observation_lmp")).otherwise(F.lit("observation_age")).alias("branch"),
        F.when(is_lmp, json_scalar(F.col("value_x"), "$")).alias("lmp_text"),
        F.when(~is_lmp, rounded_weeks(json_scalar(F.col("value_x"), "$.value"))).alias("weeks"),
    )
    return F.when(F.coalesce(wanted, F.lit(False)), F.array(one)).otherwise(F.array())


def day_span(last: Column, start, end, since: Column | None = None) -> Column:
    """Run dates from ``start`` to ``end`` on which a value counts that does so until ``last``.

    With ``since`` it counts from that day on. The result is the (possibly empty) array of
    those days, so one scan serves a whole range of days.
    """
    first = F.lit(start) if since is None else F.greatest(F.lit(start), since)
    last = F.least(F.lit(end), last)
    return F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def parsed_readings(obs: DataFrame, s: RunSettings) -> DataFrame:
    """One row per reading of a current record: its dates, and ``weeks`` where weeks were reported.

    The ``active`` test is the loosest of the branch tests and reaches the
    Parquet scan as a pushed filter.
    """
    rows = obs.where(F.col("active").isNull() | (F.col("active") == F.lit("true")))
    readings = F.concat(_component_readings(s), _top_level_reading(s))
    is_lmp = F.col("branch").endswith("_lmp")
    return (rows.select("last_updated", "source", "patient_id", "identifier", "names", "telecoms", "district", "city",
                        "visit_date", parse_day("visit_date").alias("visit_day"), F.explode(readings).alias("r"))
                .select("*", "r.*")
                .withColumn("lmp", parse_day("lmp_text"))
                .withColumn("last_mens_date", F.when(is_lmp, F.col("lmp_text")).otherwise(F.lit("")))
                .drop("r", "lmp_text"))


def readings_by_span(parsed: DataFrame, s: RunSettings, start=None, end=None, step: int = 1,
                     since: Column | None = None) -> DataFrame:
    """Readings with the runs they count in, from ``first_run`` to ``last_run``.

    Run 0 is on ``start`` and one follows every ``step`` days until ``end``. A reading counts on
    T when its visit falls after ``T - visit_weeks`` and an LMP after ``T - lookback_weeks``; with
    ``since``, only from that day on. ``gestational_age`` is as of ``start``.
    """
    start, end = start or s.as_of, end or s.as_of
    is_lmp = F.col("branch").endswith("_lmp")
    day, visit, lmp = F.lit(start), F.col("visit_day"), F.col("lmp")
    until = F.date_add(visit, 7 * s.visit_weeks - 1)
    until = F.when(is_lmp, F.least(until, F.date_add(lmp, 7 * s.lookback_weeks - 1))).otherwise(until)
    first = F.lit(0) if since is None else F.ceil(F.greatest(F.datediff(since, day), F.lit(0)) / step).cast("int")
    last = F.floor(F.datediff(F.least(until, F.lit(end)), day) / step).cast("int")
    r = (parsed.where((visit > F.lit(start - timedelta(days=7 * s.visit_weeks))) & (~is_lmp | lmp.isNotNull()))
               .withColumn("first_run", first).withColumn("last_run", last)
               .where(F.col("last_run") >= F.col("first_run")))
    age = F.when(is_lmp, weeks_between(day, lmp)).otherwise(F.col("weeks") + weeks_between(day, visit))
    return fan_out(r.withColumn("last_visit_date", F.col("visit_date")).withColumn("gestational_age", age)).select(
        *READING_COLUMNS, "first_run", "last_run")


def on_each_run(spans: DataFrame, start, step: int = 1) -> DataFrame:
    """Repeat each reading for the runs it counts in, aged to the run's date ``as_of``."""
    runs = spans.withColumn("_run", F.explode(F.sequence("first_run", "last_run")))
    dated = runs.withColumn("as_of", F.date_add(F.lit(start), F.col("_run") * step))
    return (dated.withColumn("gestational_age", F.col("gestational_age") + weeks_between("as_of", F.lit(start)))
                 .drop("_run", "first_run", "last_run"))


def observation_readings(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Every gestational-age reading usable on ``s.as_of``, fanned out over names and telecoms.

    LMP readings must parse and fall after ``as_of - lookback``; GA is the
    number of week boundaries from the LMP to T. Reported weeks are aged by
    the week boundaries from the visit to T and carry ``''`` as LMP text.
    Malformed values make a NULL GA (LMP readings that do not parse are
    dropped), never an error.
    """
    return readings_by_span(parsed_readings(obs, s), s).select(*READING_COLUMNS)


def strict_problems(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Malformed values among rows that qualify for a reading, with what is wrong.

    A qualifying row has a reading code in the code system and an acceptable
    ``active`` flag. Any present value that fails to parse is a problem: a
    visit date or LMP that is not ``yyyy-M-d``, or component weeks that are
    not an integer. ``''`` counts as present.
    """
    rows = obs.where(F.col("active").isNull() | (F.col("active") == F.lit("true")))
    readings = F.concat(_component_readings(s), _top_level_reading(s))
    r = rows.select("observation_id", "visit_date", F.explode(readings).alias("r")).select("*", "r.*")
    bad_visit = F.col("visit_date").isNotNull() & parse_day(F.col("visit_date")).isNull()
    bad_lmp = (F.col("branch").endswith("_lmp") & F.col("lmp_text").isNotNull()
               & parse_day(F.col("lmp_text")).isNull())
    return r.select(
        "observation_id",
        F.when(bad_visit, F.concat(F.lit("malformed visit_date: "), F.col("visit_date")))
         .when(bad_lmp, F.concat(F.lit("malformed LMP: "), F.col("lmp_text")))
         .alias("problem"),
    ).where(F.col("problem").isNotNull())


def strict_weeks_problems(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Component weeks values present but not an integer, on qualifying rows."""
    rows = obs.where(F.col("active").isNull() | (F.col("active") == F.lit("true")))

    def wanted(c):
        return ((json_scalar(c, "$.code.coding[0].system") == F.lit(s.code_system))
                & json_scalar(c, "$.code.coding[0].code").isin(list(s.age_codes)))

    values = F.transform(F.filter(reading_components(s), wanted),
                         lambda c: json_scalar(c, "$.valueQuantity.value"))
    v = rows.select("observation_id", F.explode(values).alias("weeks_text"))
    return (v.where(F.col("weeks_text").isNotNull() & ~F.col("weeks_text").rlike(INTEGER_PATTERN))
             .select("observation_id",
                     F.concat(F.lit("malformed component weeks: "), F.col("weeks_text")).alias("problem")))
