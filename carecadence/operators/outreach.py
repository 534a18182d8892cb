"""From due list to messages, ledger rows and report rows.

The messaging gateway's answers are a table (one row per call), so the
whole send step is joins and aggregations rather than a per-patient loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.contacts import clean_city, international, mobile_parts, server_name
from carecadence.operators.readings import telecom_values
from carecadence.settings import RunSettings

REPORT_COLUMNS = ["reported_at", "server_name", "patient_id", "identifier", "mobile", "name",
                  "district", "city", "last_mens_date", "last_visit_date", "next_visit_date",
                  "gestational_age", "trimester", "status", "date", "month", "outcome"]

LEDGER_COLUMNS = ["id", "identifier", "name", "mobile_no", "template", "status", "timestamp"]


def with_contacts(df: DataFrame, s: RunSettings, telecom: str = "telecom") -> DataFrame:
    """Add ``mobile``, ``mobile2`` and their international forms ``to_number``, ``to_number2``."""
    m1, m2 = mobile_parts(F.col(telecom))
    return (df.withColumn("mobile", m1).withColumn("mobile2", m2)
              .withColumn("to_number", international(F.col("mobile"), s.country_code))
              .withColumn("to_number2", international(F.col("mobile2"), s.country_code)))


def contact_split(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Each distinct telecom value with its one or two numbers and their international forms."""
    values = (obs.select(F.explode(telecom_values()).alias("telecom"))
                 .where(F.col("telecom").isNotNull()).distinct())
    return with_contacts(values, s).select("telecom", "mobile", "mobile2", "to_number", "to_number2")


def server_names(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Each distinct source (NULL included) with its short server name."""
    return (obs.select("source").distinct()
               .withColumn("server_name", server_name(F.col("source"), s.source_domain)))


def payload(name: Column, number: Column, s: RunSettings) -> list[Column]:
    """Message fields: recipient, template, channel, language and the two body parameters."""
    body = F.array(
        F.struct(F.lit("1").alias("key"), name.alias("value_text"),
                 F.lit("customer_name").alias("value")),
        F.struct(F.lit("2").alias("key"), F.lit(s.next_visit.isoformat()).alias("value_text"),
                 F.lit("next_visit_date").alias("value")),
    )
    return [
        name.alias("to_name"),
        number.alias("to_number"),
        F.lit(s.template_id).alias("message_template_id"),
        F.lit(s.channel_id).alias("channel_integration_id"),
        F.struct(F.lit(s.language).alias("code")).alias("language"),
        F.struct(body.alias("body")).alias("parameters"),
    ]


def message_outbox(due: DataFrame, s: RunSettings) -> DataFrame:
    """One message per due mother whose telecom yields a number to message."""
    c = with_contacts(due, s)
    return (c.where(F.col("to_number").isNotNull())
             .select("identifier", *payload(F.col("name"), F.col("to_number"), s)))


def gateway_answers(attempts: DataFrame, s: RunSettings) -> DataFrame:
    """Per (patient_id, attempt_no) of the run, the gateway's answer.

    Among a patient's calls with one attempt number on T for the template,
    the latest call decides, then the lowest code; NULL is no answer.
    """
    day = attempts.where((F.col("run_date") == F.lit(s.as_of))
                         & (F.col("template") == F.lit(s.template_id))
                         & F.col("patient_id").isNotNull())
    w = Window.partitionBy("patient_id", "attempt_no").orderBy(
        F.col("attempted_at").desc_nulls_last(), F.col("status_code").asc_nulls_last())
    return (day.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
               .groupBy("patient_id")
               .agg(F.max(F.when(F.col("attempt_no") == 1, F.col("status_code"))).alias("answer1"),
                    F.max(F.when(F.col("attempt_no") == 2, F.col("status_code"))).alias("answer2")))


def resolve_sends(due: DataFrame, answers: DataFrame, s: RunSettings, key: str = "patient_id") -> DataFrame:
    """Due rows with their numbers, whether a second call was due, and the final answer.

    ``key`` names the column by which answers belong to due rows.
    """
    c = with_contacts(due, s)
    a = answers.withColumnRenamed(key, "_answer_key")
    j = c.join(a, c[key] == a["_answer_key"], "left").drop("_answer_key")
    has_number = F.col("mobile") != F.lit("")
    retry = has_number & F.coalesce(F.col("answer1") == 500, F.lit(False)) & F.col("mobile2").isNotNull()
    return (j.withColumn("has_number", has_number)
             .withColumn("retried", retry)
             .withColumn("final_answer", F.when(~has_number, F.lit(None).cast("int"))
                                          .when(F.col("retried"), F.col("answer2"))
                                          .otherwise(F.col("answer1")))
             .withColumn("last_mobile", F.when(~has_number, F.lit(""))
                                         .when(F.col("retried"), F.col("mobile2"))
                                         .otherwise(F.col("mobile"))))


def retry_outbox(resolved: DataFrame, s: RunSettings) -> DataFrame:
    """Second-attempt messages: first number answered exactly 500 and a second number exists."""
    r = resolved.where(F.col("retried") & F.col("to_number2").isNotNull())
    return r.select("identifier", F.col("to_number2").alias("to_number"))


def ledger_rows(resolved: DataFrame, s: RunSettings) -> DataFrame:
    """One ledger row per due mother: ``sent``, ``failed`` or ``NA`` and the numbers used."""
    status = (F.when(~F.col("has_number"), F.lit("NA"))
               .when(F.coalesce(F.col("final_answer") == 200, F.lit(False)), F.lit("sent"))
               .otherwise(F.lit("failed")))
    numbers = F.when(~F.col("has_number"), F.lit("")).otherwise(
        F.concat_ws(" ", F.col("mobile"), F.col("mobile2")))
    stamp = F.lit(s.local_run_time.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return resolved.select(
        F.col("patient_id").alias("id"), "identifier", "name", numbers.alias("mobile_no"),
        F.lit(s.template_id).alias("template"), status.alias("status"), stamp.alias("timestamp"))


def _report_base(df: DataFrame, s: RunSettings, mobile: Column, status: Column) -> DataFrame:
    reported = s.local_run_time
    day = reported.date()
    label = (F.when(status == F.lit("200"), F.lit("Success"))
              .when(status == F.lit("500"), F.lit("Failed"))
              .otherwise(status))
    return df.select(
        F.lit(reported.strftime("%Y-%m-%d %H:%M:%S")).alias("reported_at"),
        server_name(F.col("source"), s.source_domain).alias("server_name"),
        "patient_id", "identifier", mobile.alias("mobile"), "name", "district",
        clean_city(F.col("city")).alias("city"), "last_mens_date", "last_visit_date",
        "next_visit_date", "gestational_age", "trimester", status.alias("status"),
        F.lit(day).alias("date"), F.lit(day.replace(day=1)).alias("month"),
        label.alias("outcome"))


def report_rows(resolved: DataFrame, s: RunSettings) -> DataFrame:
    """One report row per due mother with the last number tried and its outcome."""
    status = (F.when(~F.col("has_number"), F.lit("Not Executed"))
               .otherwise(F.coalesce(F.col("final_answer").cast("string"), F.lit(""))))
    return _report_base(resolved, s, F.col("last_mobile"), status)


def preview_rows(due: DataFrame, s: RunSettings) -> DataFrame:
    """Dry-run report rows: nothing is sent, every status is ``Not Executed``."""
    c = with_contacts(due, s)
    return (_report_base(c, s, F.col("mobile"), F.lit("Not Executed"))
            .withColumn("mode", F.lit("Testing")))
