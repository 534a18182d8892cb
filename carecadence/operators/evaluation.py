"""Whether the records of reminders agree, and whether reminders bring mothers to visits."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.dates import parse_day
from carecadence.settings import RunSettings

RECORDS = ("ledger_sent", "attempts_sent", "report_sent")


def _report_day() -> Column:
    """The report's ``date`` text as a date; NULL unless it is a real yyyy-MM-dd day."""
    return F.when(F.length("date") == 10, parse_day("date"))


def _real_rows(report: DataFrame) -> DataFrame:
    return report.where(F.col("mode").isNull() | (F.col("mode") != "Testing"))


def outreach_reconciliation(ledger: DataFrame, attempts: DataFrame, report: DataFrame) -> DataFrame:
    """Patients and days on which ledger, gateway attempts and report disagree on a reminder.

    Each column says whether that record has a reminder as sent; NULL means it has no rows for
    the patient and day. No attempts are fine for a reminder that wasn't sent. The records are
    stacked and grouped once, so each is read and shuffled once, after partial aggregation.
    """
    sent = {"ledger_sent": ledger.select(F.col("id").alias("patient_id"), F.to_date("timestamp").alias("day"),
                                         (F.col("status") == "sent").alias("sent")),
            "attempts_sent": attempts.select("patient_id", F.col("run_date").alias("day"),
                                             (F.col("status_code") == 200).alias("sent")),
            "report_sent": _real_rows(report).select("patient_id", _report_day().alias("day"),
                                                     (F.col("status") == "200").alias("sent"))
                                             .where(F.col("day").isNotNull())}
    rows = [df.select("patient_id", "day", *[(F.coalesce("sent", F.lit(False)) if r == record
                                              else F.lit(None).cast("boolean")).alias(r) for r in RECORDS])
            for record, df in sent.items()]
    patient = F.when(~F.col("patient_id").isin("", "None"), F.col("patient_id"))
    both = reduce(DataFrame.unionByName, rows).withColumn("patient_id", patient)
    agree = ((F.col("ledger_sent") == F.col("report_sent"))
             & (F.coalesce("attempts_sent", F.lit(False)) == F.col("ledger_sent")))
    return (both.groupBy("patient_id", "day").agg(*[F.max(r).alias(r) for r in RECORDS])
                .where(~F.coalesce(agree, F.lit(False))))


def reminder_effect(report: DataFrame, obs: DataFrame, s: RunSettings) -> DataFrame:
    """Per schedule stage, visits after delivered reminders beside those after undelivered ones.

    Districts differ in how often mothers come anyway. So each delivered reminder is compared
    with the undelivered ones of its own district and stage: ``expected_rate`` is the share of
    visits had the reminders not arrived. Reminders whose follow-up time isn't over are left out.
    """
    place = ["trimester", "district"]
    day = F.datediff(_report_day(), F.lit("1970-01-01").cast("date"))
    last = F.lit(s.effect_end - timedelta(days=s.followup_days))
    reminders = (_real_rows(report).where((F.col("patient_id") != "") & (_report_day() <= last))
                 .groupBy("patient_id", day.alias("day"), *place)
                 .agg(F.max(F.coalesce(F.col("status") == "200", F.lit(False))).alias("delivered")))
    visits = (obs.where(F.col("patient_id") != "")
                 .select("patient_id", F.datediff(parse_day("visit_date"), F.lit("1970-01-01").cast("date")).alias("day"))
                 .where(F.col("day").isNotNull()).distinct().withColumn("visit", F.lit(True)))
    # Reminders and visits stand in one line of days per patient; a frame of days looks ahead for a visit.
    ahead = Window.partitionBy("patient_id").orderBy("day").rangeBetween(1, s.followup_days)
    followed = (reminders.unionByName(visits, allowMissingColumns=True)
                .withColumn("followed", F.coalesce(F.max("visit").over(ahead), F.lit(False)))
                .where(F.col("delivered").isNotNull()))

    def number(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    came, delivered = F.col("followed"), F.col("delivered")
    districts = followed.groupBy(*place).agg(
        number(delivered).alias("delivered"), number(~delivered).alias("undelivered"),
        number(delivered & came).alias("came"), number(~delivered & came).alias("came_anyway"))
    comparable = F.col("undelivered") > 0
    expected = F.col("delivered") * F.col("came_anyway") / F.col("undelivered")
    return (districts.groupBy("trimester")
            .agg(F.sum("delivered").alias("delivered"), F.sum("undelivered").alias("undelivered"),
                 F.sum(F.when(comparable, F.col("delivered")).otherwise(0)).alias("compared"),
                 F.sum(F.when(comparable, F.col("came"))).alias("came"),
                 F.sum(F.when(comparable, expected)).alias("expected"))
            .select("trimester", "delivered", "undelivered", "compared",
                    F.try_divide("came", "compared").alias("visit_rate"),
                    F.try_divide("expected", "compared").alias("expected_rate")))
