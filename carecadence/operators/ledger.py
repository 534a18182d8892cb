"""Send-ledger analytics: daily totals, repeats, last contacts and template use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.sources.schemas import LEDGER_COLUMNS


def with_send_date(ledger: DataFrame) -> DataFrame:
    """Add ``send_date``: the calendar date of the wall-clock ``timestamp``."""
    return ledger.withColumn("send_date", F.to_date(F.col("timestamp")))


def daily_status_counts(ledger: DataFrame) -> DataFrame:
    """Per (send_date, template, status): rows and distinct identifier texts."""
    return (with_send_date(ledger).groupBy("send_date", "template", "status")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("identifier").alias("identifiers")))


def repeat_contacts_same_day(ledger: DataFrame) -> DataFrame:
    """Mothers with more than one distinct ledger row on one day for one template."""
    rows = with_send_date(ledger).select(*LEDGER_COLUMNS, "send_date").distinct()
    return (rows.groupBy("send_date", "template", "identifier")
                .agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1))


def duplicate_inserts(ledger: DataFrame) -> DataFrame:
    """Ledger rows inserted more than once, identical in all seven columns."""
    return (ledger.groupBy(*LEDGER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") > 1))


def last_contact_per_mother(ledger: DataFrame) -> DataFrame:
    """Per (identifier, template): latest timestamp, its status (smallest text on a tie) and distinct rows."""
    times = (ledger.select(*LEDGER_COLUMNS).distinct()
                   .groupBy("identifier", "template", "timestamp")
                   .agg(F.min("status").alias("status"), F.count(F.lit(1)).alias("n")))
    return (times.groupBy("identifier", "template")
                 .agg(F.max(F.struct("timestamp", "status")).alias("last"), F.sum("n").alias("contacts"))
                 .select("identifier", "template", F.col("last.timestamp").alias("last_contact"),
                         F.col("last.status").alias("last_status"), "contacts"))


def template_send_summary(templates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each message template with its ledger totals, including templates never used."""
    use = (with_send_date(ledger).groupBy("template")
           .agg(F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(F.col("status") == "sent", 1)).alias("sent"),
                F.min("send_date").alias("first_send"), F.max("send_date").alias("last_send")))
    t = templates.select("template_id", "name", "status")
    j = t.join(use, t["template_id"] == use["template"], "left")
    return j.select("template_id", "name", "status",
                    F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.col("sent"), F.lit(0)).alias("sent"),
                    "first_send", "last_send")
