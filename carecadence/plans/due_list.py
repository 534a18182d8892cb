"""The due list: mothers to remind on a run date, or on every day of a range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.operators import cadence, exclusions, readings
from carecadence.settings import RunSettings

DUE_COLUMNS = cadence.DUE_COLUMNS


class MalformedInputError(ValueError):
    """A strict run met a value it cannot parse."""


def best_readings(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Each mother's best valid reading on T."""
    return cadence.best_reading(readings.parsed_readings(obs, s), s).drop("as_of")


def due_from_readings(parsed: DataFrame, conditions: DataFrame, ledger: DataFrame, s: RunSettings,
                      start=None, end=None, skip_contacted: bool = False, owner: str = "identifier",
                      since: Column | None = None) -> DataFrame:
    """The due list of every run date from ``start`` to ``end`` (default: T alone), tagged ``as_of``.

    One lazy plan whatever the number of days, with a single scan of each table. ``parsed`` comes
    from the export or from the table of loaded readings. With ``since``, past days are replayed:
    a reading counts from that day on, and a condition from the day it was stored.
    """
    due = cadence.due_by_rule(cadence.best_reading(parsed, s, start, end, since=since, owner=owner), s)
    closing = exclusions.closing_matches_by_day(conditions, s, start, end, replay=since is not None)
    keys = exclusions.match_keys(closing, "identifier", "telecom")
    if not skip_contacted:
        contacted = exclusions.contacted_by_day(ledger, s, start, end)
        keys = keys.unionByName(exclusions.match_keys(contacted, "identifier", "mobile_no"))
    return exclusions.exclude_matches(due, keys, owner).select("as_of", *DUE_COLUMNS)


def due_by_day(obs: DataFrame, conditions: DataFrame, ledger: DataFrame, s: RunSettings,
               start=None, end=None, skip_contacted: bool = False) -> DataFrame:
    """``due_from_readings`` over the observation export."""
    return due_from_readings(readings.parsed_readings(obs, s), conditions, ledger, s, start, end, skip_contacted)


def due_list(obs: DataFrame, conditions: DataFrame, ledger: DataFrame, s: RunSettings,
             skip_contacted: bool = False) -> DataFrame:
    """Mothers due a reminder on T, without closed pregnancies or today's contacts."""
    return due_by_day(obs, conditions, ledger, s, skip_contacted=skip_contacted).select(*DUE_COLUMNS)


def due_list_literal(obs: DataFrame, conditions: DataFrame, ledger: DataFrame,
                     s: RunSettings) -> DataFrame:
    """The due list with outer-join-then-``IS NULL`` exclusion, row multiplicity included.

    A row matched only through records lacking an identifier is kept, once
    per such record and exclusion table.
    """
    due = cadence.due_by_rule(cadence.best_reading(readings.parsed_readings(obs, s), s), s)
    closing = exclusions.closing_matches_by_day(conditions, s)
    contacted = exclusions.contacted_by_day(ledger, s)
    due = exclusions.match_multiplicity(due, closing, "identifier", "telecom", "_b")
    due = exclusions.match_multiplicity(due, contacted, "identifier", "mobile_no", "_c")
    copies = F.col("_b") * F.col("_c")
    return (due.where(copies > 0)
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), copies.cast("int"))))
               .select(*DUE_COLUMNS))


def check_strict(obs: DataFrame, s: RunSettings) -> None:
    """Raise ``MalformedInputError`` naming the first malformed value, if any.

    Only one offending row is fetched to the driver.
    """
    problems = readings.strict_problems(obs, s).unionByName(readings.strict_weeks_problems(obs, s))
    first = problems.limit(1).collect()
    if first:
        row = first[0]
        raise MalformedInputError(f"{row['problem']} (observation {row['observation_id']})")


def due_list_strict(obs: DataFrame, conditions: DataFrame, ledger: DataFrame,
                    s: RunSettings) -> DataFrame:
    """The due list, failing the whole run on any malformed date or weeks value."""
    check_strict(obs, s)
    return due_list(obs, conditions, ledger, s)


def due_list_backfill(obs: DataFrame, conditions: DataFrame, ledger: DataFrame,
                      s: RunSettings) -> DataFrame:
    """The due list of every day from ``backfill_start`` to ``backfill_end``, against the ledger as stored."""
    return due_by_day(obs, conditions, ledger, s, s.backfill_start, s.backfill_end)


def run_total(due: DataFrame) -> DataFrame:
    """One row with the number of due rows (0 when none)."""
    return due.agg(F.count(F.lit(1)).alias("total"))


def missed_reminders(obs: DataFrame, conditions: DataFrame, ledger: DataFrame,
                     s: RunSettings) -> DataFrame:
    """Due mothers (closing conditions applied) with no ledger row on T for the template."""
    due = due_list(obs, conditions, ledger, s, skip_contacted=True)
    today = (exclusions.contacted_today(ledger, s).where(F.col("identifier").isNotNull())
             .select(F.col("identifier").alias("_id")).distinct())
    return (due.where(F.col("identifier").isNotNull())
               .join(today, F.col("identifier") == today["_id"], "left_anti")
               .select(*DUE_COLUMNS))


def exclusion_audit(obs: DataFrame, conditions: DataFrame, ledger: DataFrame,
                    s: RunSettings) -> DataFrame:
    """How many mothers each step of one run keeps or removes.

    Flags are computed with left joins to deduplicated keys and counted in
    one aggregation; every step appears, with 0 when nothing matched.
    """
    best = cadence.best_reading(readings.parsed_readings(obs, s), s)
    flagged = cadence.with_cadence(best, s).withColumn("_due", cadence.due_rule(s))
    closing = exclusions.closing_condition_matches(conditions, s)
    contacted = exclusions.contacted_today(ledger, s)

    def flag(df, matches, match_col, df_col, name):
        keys = (matches.where(F.col(match_col).isNotNull())
                .select(F.col(match_col).alias(name)).distinct()
                .withColumn(name + "_hit", F.lit(True)))
        return (df.join(keys, df[df_col] == keys[name], "left")
                  .withColumn(name, F.coalesce(F.col(name + "_hit"), F.lit(False)))
                  .drop(name + "_hit"))

    f = flag(flagged, closing, "identifier", "identifier", "_c_id")
    f = flag(f, closing, "telecom", "telecom", "_c_tel")
    f = flag(f, contacted, "identifier", "identifier", "_k_id")
    f = flag(f, contacted, "mobile_no", "telecom", "_k_tel")
    due = F.col("_due")
    closed = F.col("_c_id") | F.col("_c_tel")
    open_ = due & ~closed
    counts = f.agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count(F.when(due, 1)).alias("due_by_rule"),
        F.count(F.when(due & F.col("_c_id"), 1)).alias("closed_by_identifier"),
        F.count(F.when(due & ~F.col("_c_id") & F.col("_c_tel"), 1)).alias("closed_by_telecom_only"),
        F.count(F.when(open_ & F.col("_k_id"), 1)).alias("contacted_by_identifier"),
        F.count(F.when(open_ & ~F.col("_k_id") & F.col("_k_tel"), 1)).alias("contacted_by_telecom_only"),
        F.count(F.when(open_ & ~F.col("_k_id") & ~F.col("_k_tel"), 1)).alias("due"),
    )
    steps = ["candidates", "due_by_rule", "closed_by_identifier", "closed_by_telecom_only",
             "contacted_by_identifier", "contacted_by_telecom_only", "due"]
    stack = "stack(7, " + ", ".join(f"'{n}', `{n}`" for n in steps) + ") as (step, mothers)"
    return counts.selectExpr(stack)
