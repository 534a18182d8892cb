"""Ledger rows for messages that were sent but never logged, as after a crashed run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.functions.dates import local_time
from carecadence.operators.readings import name_texts
from carecadence.settings import RunSettings
from carecadence.sources import sinks
from carecadence.sources.schemas import LEDGER_COLUMNS

BATCH = "recovered"
GROUP = ["patient_id", "identifier", "template", "send_date"]


def unlogged_sends(attempts: DataFrame, ledger: DataFrame, obs: DataFrame, s: RunSettings) -> DataFrame:
    """One ledger row per patient, template and local day with calls but no row in ``ledger``.

    The last attempt decides the status. Calls are first merged per attempt number, so a patient
    id shared by many calls stays small.
    """
    calls = (attempts.withColumn("_at", local_time("attempted_at", s.tz))
                     .withColumn("send_date", F.to_date("_at"))
                     .groupBy(*GROUP, "attempt_no")
                     .agg(F.min(F.struct((-F.unix_micros("attempted_at")).alias("ago"), "mobile")).alias("called"),
                          F.max(F.struct("attempted_at", (-F.col("status_code")).alias("code"))).alias("answer"),
                          F.max("_at").alias("_at")))
    groups = calls.groupBy(*GROUP).agg(
        F.sort_array(F.collect_list(F.struct("attempt_no", F.col("called.mobile").alias("mobile")))).alias("numbers"),
        F.max(F.struct("attempt_no", "answer")).alias("last"), F.max("_at").alias("timestamp"))

    def text(column):
        return F.coalesce(column, F.lit("None"))  # how the ledger writes a missing value

    logged = ledger.select(text(F.col("id")).alias("_id"), text(F.col("identifier")).alias("_identifier"),
                           F.col("template").alias("_template"), F.to_date("timestamp").alias("_date")).distinct()
    missing = groups.join(logged, (text(F.col("patient_id")) == F.col("_id"))
                          & (text(F.col("identifier")) == F.col("_identifier"))
                          & F.col("template").eqNullSafe(F.col("_template")) & (F.col("send_date") == F.col("_date")),
                          "left_anti")
    names = (obs.select(F.col("patient_id").alias("_patient"), F.array_min(name_texts()).alias("name"))
                .where(F.col("_patient").isNotNull()).groupBy("_patient").agg(F.min("name").alias("name")))
    sent = F.coalesce(F.col("last.answer.code") == -200, F.lit(False))
    return missing.join(names, F.col("patient_id") == F.col("_patient"), "left").select(
        F.col("patient_id").alias("id"), "identifier", "name",
        F.concat_ws(" ", "numbers.mobile").alias("mobile_no"), "template",
        F.when(sent, "sent").otherwise("failed").alias("status"), "timestamp")


def recover_ledger(spark: SparkSession, attempts: DataFrame, obs: DataFrame, ledger_path: str,
                   s: RunSettings) -> DataFrame:
    """Append what ``ledger_path`` lacks, and return the restored rows.

    Restored rows form a batch of their own that is left out of the comparison, so a rerun
    replaces it by itself.
    """
    others = sinks.read_ledger(spark, ledger_path).where(F.col("batch") != BATCH)
    sinks.append_ledger(unlogged_sends(attempts, others, obs, s), ledger_path, BATCH)
    restored = sinks.read_ledger(spark, ledger_path).where(F.col("batch") == BATCH)
    return restored.select(*LEDGER_COLUMNS, "send_date")
