"""Who must not be reminded: closed pregnancies and mothers contacted today."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.functions.dates import local_date, utc_date
from carecadence.functions.json import json_scalar
from carecadence.operators.readings import day_span
from carecadence.settings import RunSettings


def _utc_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def closing_matches_by_day(conditions: DataFrame, s: RunSettings, start=None, end=None, replay: bool = False) -> DataFrame:
    """(as_of, identifier, telecom) per condition row x closing coding x telecom element x run date.

    A coding closes the pregnancy when its ``$.code`` is exactly one of the
    closing codes, in any code system, and the condition was updated (UTC
    date) after ``as_of - lookback``. A condition without telecom elements
    yields nothing, even when it has an identifier. With ``replay``, a condition
    counts only from the local day on which it was stored.
    """
    since = local_date("last_updated", s.tz) if replay else None
    start = start or s.as_of
    end = end or s.as_of
    lookback = 7 * s.lookback_weeks
    codes = list(s.closing_codes)
    closing = F.filter(F.coalesce(F.col("codings"), F.array()),
                       lambda c: json_scalar(c, "$.code").isin(codes))
    updated = utc_date(F.col("last_updated"))
    # updated > T - lookback  <=>  T <= updated + lookback - 1
    return (conditions
            .where(F.col("last_updated") >= F.lit(_utc_midnight(start - timedelta(days=lookback - 1))))
            .select("identifier", "telecoms",
                    day_span(F.date_add(updated, lookback - 1), start, end, since).alias("_days"),
                    F.explode(closing).alias("_coding"))
            .select(F.explode("_days").alias("as_of"), "identifier", "telecoms")
            .select("as_of", "identifier",
                    F.explode(F.transform(F.col("telecoms"),
                                          lambda t: json_scalar(t, "$.value"))).alias("telecom")))


def closing_condition_matches(conditions: DataFrame, s: RunSettings) -> DataFrame:
    """(identifier, telecom) of recent closing conditions for run date T."""
    return closing_matches_by_day(conditions, s).drop("as_of")


def contacted_by_day(ledger: DataFrame, s: RunSettings, start=None, end=None) -> DataFrame:
    """(as_of, identifier, mobile_no) of ledger rows of this template written on each run date."""
    start = start or s.as_of
    end = end or s.as_of
    day = F.to_date(F.col("timestamp"))
    # The stored times are compared as they are, so the scan can skip files and row groups.
    first, after = (F.lit(f"{d} 00:00:00").cast("timestamp_ntz") for d in (start, end + timedelta(days=1)))
    return (ledger.where((F.col("template") == F.lit(s.template_id))
                         & (F.col("timestamp") >= first) & (F.col("timestamp") < after))
                  .select(day.alias("as_of"), "identifier", "mobile_no"))


def contacted_today(ledger: DataFrame, s: RunSettings) -> DataFrame:
    """Ledger rows of this template written on T (wall-clock date), any status."""
    return contacted_by_day(ledger, s).drop("as_of")


def _keys(identifier: str, phone: str):
    """Both keys by which a row can match, as (kind, value)."""
    return F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value"))
                               for kind, c in (("identifier", identifier), ("phone", phone))]))


def match_keys(matches: DataFrame, identifier: str, phone: str) -> DataFrame:
    """(_day, _kind, _value) of every identifier and phone in ``matches``, read in one pass."""
    return (matches.select(F.col("as_of").alias("_day"), _keys(identifier, phone).alias("_k"))
                   .select("_day", F.col("_k.kind").alias("_kind"), F.col("_k.value").alias("_value"))
                   .where(F.col("_value").isNotNull()))


def exclude_matches(due: DataFrame, keys: DataFrame, owner: str = "identifier") -> DataFrame:
    """Drop rows whose ``owner`` or telecom is among ``keys`` of the same run date.

    Each row looks up both of its keys in one equality join, and goes when either is found. NULL
    never matches and ``''`` matches ``''``. Rows of ``due`` must differ, as one per mother does.
    """
    known = keys.distinct().withColumn("_found", F.lit(True))
    tries = due.withColumn("_own", _keys(owner, "telecom"))
    found = tries.join(known, (F.col("as_of") == F.col("_day")) & (F.col("_own.kind") == F.col("_kind"))
                       & (F.col("_own.value") == F.col("_value")), "left")
    return (found.groupBy(*due.columns).agg(F.max("_found").alias("_found"))
                 .where(F.col("_found").isNull()).drop("_found"))


def match_multiplicity(due: DataFrame, matches: DataFrame, id_col: str, phone_col: str,
                       out: str) -> DataFrame:
    """Add ``out``: how often an outer join on (identifier OR telecom), then ``IS NULL``, keeps the row.

    With no matching row the row survives once. With matches it survives once
    per matching row whose identifier is NULL; such rows can only match by
    telecom. Counts come from two grouped equi joins instead of an OR join.
    """
    by_id = (matches.where(F.col(id_col).isNotNull())
             .groupBy(F.col("as_of").alias("_d1"), F.col(id_col).alias("_id"))
             .agg(F.count(F.lit(1)).alias("_n_id")))
    by_phone = (matches.where(F.col(phone_col).isNotNull())
                .groupBy(F.col("as_of").alias("_d2"), F.col(phone_col).alias("_phone"))
                .agg(F.count(F.lit(1)).alias("_n_phone"),
                     F.count(F.when(F.col(id_col).isNull(), F.lit(1))).alias("_n_null")))
    j = (due.join(by_id, (due["as_of"] == by_id["_d1"]) & (due["identifier"] == by_id["_id"]), "left")
            .join(by_phone, (F.col("as_of") == by_phone["_d2"]) & (F.col("telecom") == by_phone["_phone"]),
                  "left"))
    matched = F.coalesce(F.col("_n_id"), F.lit(0)) + F.coalesce(F.col("_n_phone"), F.lit(0)) > 0
    return (j.withColumn(out, F.when(matched, F.coalesce(F.col("_n_null"), F.lit(0))).otherwise(F.lit(1)))
             .drop("_d1", "_id", "_n_id", "_d2", "_phone", "_n_phone", "_n_null"))
