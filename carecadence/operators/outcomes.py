"""Send outcomes and gateway reliability, from the table of gateway calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOME_KEYS = ["run_date", "template", "patient_id"]



def _lowest_code_first():
    """Sort key under ``max``: a lower status code ranks higher, NULL lowest of all."""
    return F.coalesce(-F.col("status_code").cast("long"), F.lit(-(2 ** 62)))


def send_outcomes(attempts: DataFrame) -> DataFrame:
    """Final outcome of every send: the last attempt decides.

    One aggregation keyed by (run_date, template, patient_id); exact repeats
    cannot change a maximum, so no deduplication pass is needed, and the
    partial aggregate shrinks a hot key before the shuffle.
    """
    final = F.max(F.struct(F.col("attempt_no"), F.col("attempted_at"), _lowest_code_first().alias("k"),
                           F.col("mobile"), F.col("status_code")))
    g = attempts.groupBy(*OUTCOME_KEYS).agg(
        F.size(F.collect_set("attempt_no")).cast("long").alias("attempts"), final.alias("_f"))
    return g.select(
        *OUTCOME_KEYS, "attempts",
        F.col("_f.attempt_no").alias("final_attempt_no"),
        F.col("_f.mobile").alias("final_mobile"),
        F.col("_f.status_code").alias("final_status_code"),
        F.when(F.col("_f.status_code") == 200, F.lit("sent")).otherwise(F.lit("failed")).alias("outcome"))


def failover_effectiveness(attempts: DataFrame) -> DataFrame:
    """Per month: sends, first calls answered 500, second calls made, and second calls that got through."""
    per_send = attempts.groupBy(*OUTCOME_KEYS).agg(
        F.max((F.col("attempt_no") == 1) & (F.col("status_code") == 500)).alias("first_500"),
        F.max(F.col("attempt_no") == 2).alias("failover"),
        F.max((F.col("attempt_no") == 2) & (F.col("status_code") == 200)).alias("rescued"))
    return (per_send.groupBy(F.trunc("run_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("sends"),
                 F.count(F.when(F.col("first_500"), 1)).alias("first_500"),
                 F.count(F.when(F.col("failover"), 1)).alias("failovers"),
                 F.count(F.when(F.col("rescued"), 1)).alias("rescued")))


def number_failure_history(attempts: DataFrame) -> DataFrame:
    """Per called number: calls, failed calls (anything but 200) and the latest answer."""
    calls = attempts.dropDuplicates(["attempt_id"])
    latest = F.max(F.struct(F.col("attempted_at"), _lowest_code_first().alias("k"), F.col("status_code")))
    return (calls.groupBy("mobile")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.coalesce(F.col("status_code") != 200, F.lit(True)), 1)).alias("failures"),
                 latest.alias("_l"))
            .select("mobile", "attempts", "failures", F.col("_l.status_code").alias("last_status_code")))
