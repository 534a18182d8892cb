"""The messaging gateway's broadcast log: ingestion, per-day views and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.settings import RunSettings
from carecadence.sources.schemas import GATEWAY_LOG

ENTRY_COLUMNS = ["fetch_id", "broadcast_id", "send_at", "template_id", "customer_name",
                 "contact_phone_number", "status"]


def read_landed_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read landed broadcast-log fetches with the declared nested schema.

    ``fmt`` is ``parquet`` or ``json``; JSON documents are read whole
    (``multiLine``), since a pretty-printed fetch spans many lines.
    """
    reader = spark.read.schema(GATEWAY_LOG)
    if fmt == "json":
        return reader.option("multiLine", True).json(path)
    return reader.parquet(path)


def broadcasts(log: DataFrame, key: str = "customer_name") -> DataFrame:
    """One row per broadcast element of every fetch, with the element kept as ``b``."""
    return log.select("fetch_id", "fetched_at", F.explode("data").alias("b"))


def log_entries(log: DataFrame, key: str = "customer_name") -> DataFrame:
    """Flatten every broadcast of every fetch; NULL or empty ``data`` gives no rows."""
    b = broadcasts(log)
    return b.select(
        "fetch_id",
        F.col("b.id").alias("broadcast_id"),
        F.col("b.send_at").alias("send_at"),
        F.col("b.message_template.id").alias("template_id"),
        F.col("b.contact_extra").getItem(key).alias("customer_name"),
        F.col("b.contact_phone_number").alias("contact_phone_number"),
        F.col("b.status").alias("status"))


def send_day(send_at) -> F.Column:
    """Leading ``yyyy-MM-dd`` of ``send_at`` as text, with no zone shift."""
    return F.substring(send_at, 1, 10)


def log_for_day(log: DataFrame, s: RunSettings) -> DataFrame:
    """Broadcast ids and contact maps of one day (``s.day``) and template."""
    b = broadcasts(log)
    return (b.where((send_day(F.col("b.send_at")) == F.lit(s.day.isoformat()))
                    & (F.col("b.message_template.id") == F.lit(s.template_id)))
             .select(F.col("b.id").alias("broadcast_id"),
                     F.col("b.contact_extra").alias("contact_extra")))


def reconcile(due: DataFrame, log: DataFrame, s: RunSettings) -> DataFrame:
    """Per due mother, whether the log shows this template sent to her exact name on ``s.day``.

    The log side is reduced to distinct names before the join, so a name
    repeated across overlapping fetches costs one row.
    """
    names = (log_for_day(log, s)
             .select(F.col("contact_extra").getItem(s.name_key).alias("_sent_name"))
             .where(F.col("_sent_name").isNotNull()).distinct()
             .withColumn("_hit", F.lit(True)))
    j = due.join(names, due["name"] == names["_sent_name"], "left")
    return j.select("identifier", "name", F.coalesce(F.col("_hit"), F.lit(False)).alias("was_sent"))


def broadcast_daily_counts(log: DataFrame) -> DataFrame:
    """Distinct broadcasts per day, template and status, each from its newest fetch."""
    b = broadcasts(log)
    newest = F.max(F.struct(F.col("fetched_at"), F.col("fetch_id"), F.col("b.send_at").alias("send_at"),
                            F.col("b.message_template.id").alias("template_id"),
                            F.col("b.status").alias("status")))
    per = b.groupBy(F.col("b.id").alias("broadcast_id")).agg(newest.alias("n"))
    return (per.groupBy(send_day(F.col("n.send_at")).alias("day"),
                        F.col("n.template_id").alias("template_id"),
                        F.col("n.status").alias("status"))
               .agg(F.count(F.lit(1)).alias("broadcasts")))


def ledger_without_broadcast(ledger: DataFrame, log: DataFrame, key: str = "customer_name") -> DataFrame:
    """Ledger rows marked sent with no broadcast that day, template and exact name."""
    sent = (ledger.where(F.col("status") == "sent")
            .select(F.to_date("timestamp").alias("send_date"), "template", "identifier", "name")
            .distinct())
    e = (log_entries(log, key)
         .select(send_day(F.col("send_at")).alias("_day"), F.col("template_id").alias("_tpl"),
                 F.col("customer_name").alias("_name"))
         .where(F.col("_day").isNotNull() & F.col("_tpl").isNotNull() & F.col("_name").isNotNull())
         .distinct())
    cond = ((F.date_format("send_date", "yyyy-MM-dd") == e["_day"])
            & (sent["template"] == e["_tpl"]) & (sent["name"] == e["_name"]))
    return sent.join(e, cond, "left_anti")
