"""Prediction jobs: which gateway calls will fail, and which reminded mothers will attend.

Both are Spark ML pipelines over features built with window functions and
joins. History features of a row only look at rows strictly earlier in
time, so training rows never see their own label and scored rows never see
anything after the cut-off.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.dates import parse_day
from carecadence.operators.quality import visit_followup
from carecadence.operators.readings import telecom_values
from carecadence.settings import RunSettings

FAILURE_FEATURES = ["attempt_no", "number_ok", "number_length", "number_calls_before",
                    "number_fail_rate_before", "patient_calls_before", "patient_fail_rate_before",
                    "patients_on_number", "mothers_sharing_phone", "hour",
                    "phone_without_zero", "phone_with_prefix", "phone_pairs"]


def _prior_rate(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Calls and smoothed failure rate of ``key`` over earlier training calls only."""
    is_train, failed = F.col("is_train"), F.col("is_train") * F.col("label")
    df = df.withColumn("_day", F.to_date("attempted_at"))
    # Whole days are summed before they are put in order, so one busy number doesn't fill a task with its calls.
    days_before = Window.partitionBy("_key").orderBy("_on").rowsBetween(Window.unboundedPreceding, -1)
    daily = (df.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on"))
               .agg(F.sum(is_train).alias("_calls"), F.sum(failed).alias("_fails"))
               .select("_key", "_on", F.sum("_calls").over(days_before).alias("_calls"),
                       F.sum("_fails").over(days_before).alias("_fails")))
    same_day = (Window.partitionBy(key, "_day").orderBy("attempted_at", "attempt_id")
                .rowsBetween(Window.unboundedPreceding, -1))
    df = (df.withColumn("_calls_today", F.sum(is_train).over(same_day))
            .withColumn("_fails_today", F.sum(failed).over(same_day))
            .join(daily, F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_on")), "left"))
    calls = F.coalesce("_calls", F.lit(0)) + F.coalesce("_calls_today", F.lit(0))
    fails = F.coalesce("_fails", F.lit(0)) + F.coalesce("_fails_today", F.lit(0))
    return (df.withColumn(f"{prefix}_calls_before", calls.cast("double"))
              .withColumn(f"{prefix}_fail_rate_before", ((fails + F.lit(0.15)) / (calls + F.lit(1.0))))
              .drop("_day", "_key", "_on", "_calls", "_fails", "_calls_today", "_fails_today"))


def failure_features(attempts: DataFrame, obs: DataFrame, cutoff: date) -> DataFrame:
    """One row per distinct call with its features, ``label`` (training rows only) and ``is_train``."""
    calls = attempts.dropDuplicates(["attempt_id"])
    is_train = F.col("run_date") < F.lit(cutoff)
    failed = F.coalesce(F.col("status_code") != 200, F.lit(True)).cast("double")
    df = (calls.withColumn("is_train", is_train.cast("double"))
               .withColumn("label", F.when(is_train, failed).otherwise(F.lit(0.0)))
               .withColumn("number_ok", F.col("mobile").rlike(r"^62[0-9]{8,13}$").cast("double"))
               .withColumn("number_length", F.length("mobile").cast("double"))
               .withColumn("hour", F.hour("attempted_at").cast("double")))
    df = _prior_rate(df, "mobile", "number")
    df = _prior_rate(df, "patient_id", "patient")
    sharing = (calls.where(F.col("run_date") < F.lit(cutoff))
               .groupBy("mobile").agg(F.count_distinct("patient_id").cast("double").alias("patients_on_number")))
    df = df.join(sharing, "mobile", "left")
    phones = (obs.where(F.col("identifier").isNotNull())
                 .select("identifier", F.explode(telecom_values()).alias("telecom"))
                 .where(F.col("telecom").isNotNull()).distinct()
                 .groupBy("telecom").agg(F.count(F.lit(1)).alias("_holders")))
    # How the patient's phone is written in her records: numbers typed without
    # the trunk zero or with the country code fail more often at the gateway.
    per_patient = (obs.where(F.col("patient_id").isNotNull())
                      .select("patient_id", F.explode(telecom_values()).alias("telecom")).distinct()
                      .join(phones, "telecom", "left")
                      .groupBy("patient_id")
                      .agg(F.max("_holders").cast("double").alias("mothers_sharing_phone"),
                           F.max(F.trim("telecom").rlike("^8").cast("double")).alias("phone_without_zero"),
                           F.max(F.trim("telecom").rlike(r"^\+?62").cast("double")).alias("phone_with_prefix"),
                           F.max(F.col("telecom").rlike(r"[0-9]\s*[,;| ]\s*[0-9]").cast("double")).alias("phone_pairs")))
    df = df.join(per_patient, "patient_id", "left")
    return df.fillna(0.0, subset=["patients_on_number", "mothers_sharing_phone", "phone_without_zero",
                                  "phone_with_prefix", "phone_pairs"])


def delivery_failure_scores(attempts: DataFrame, obs: DataFrame, s: RunSettings) -> DataFrame:
    """Train on calls before ``model_cutoff`` and give later calls a failure probability."""
    feats = failure_features(attempts, obs, s.model_cutoff).checkpoint()
    train = feats.where(F.col("is_train") == 1.0)
    score = feats.where(F.col("is_train") == 0.0)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FAILURE_FEATURES, outputCol="features", handleInvalid="keep"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=7),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("attempt_id", vector_to_array("probability")[1].alias("p_fail"))


RESPONSE_FEATURES = ["visits_before", "days_since_last_visit", "patient_sends_before",
                     "patient_followup_rate_before", "dow", "template_index"]


def response_features(ledger: DataFrame, obs: DataFrame, s: RunSettings) -> DataFrame:
    """One row per sent reminder with features known on its send date and, for training, its label."""
    sends = visit_followup(ledger, obs, s)
    visits = (obs.select(F.col("patient_id").alias("id"), parse_day(F.col("visit_date")).alias("visit"))
                 .where(F.col("id").isNotNull() & F.col("visit").isNotNull()).distinct())
    prior = (sends.select("id", "template", "send_date").join(visits, "id")
             .where(F.col("visit") <= F.col("send_date"))
             .groupBy("id", "template", "send_date")
             .agg(F.count(F.lit(1)).cast("double").alias("visits_before"),
                  F.datediff(F.col("send_date"), F.max("visit")).cast("double").alias("days_since_last_visit")))
    is_train = F.col("send_date") < F.lit(s.model_cutoff)
    label = F.col("followed_up").cast("double")
    # A send's label is known once its follow-up window has passed.
    known = F.date_add(F.col("send_date"), s.followup_days) < F.lit(s.model_cutoff)
    df = (sends.join(prior, ["id", "template", "send_date"], "left")
               .withColumn("is_train", (is_train & known).cast("double"))
               .withColumn("label", label)
               .withColumn("dow", F.dayofweek("send_date").cast("double")))
    # Earlier sends count once their follow-up window has closed: before that, nobody knows their outcome,
    # and one visit could set both a feature and the label.
    w = (Window.partitionBy("id").orderBy(F.unix_date("send_date"))
               .rangeBetween(Window.unboundedPreceding, -(s.followup_days + 1)))
    sends_before = F.coalesce(F.sum("is_train").over(w), F.lit(0.0))
    follow_before = F.coalesce(F.sum(F.col("is_train") * F.col("label")).over(w), F.lit(0.0))
    df = (df.withColumn("patient_sends_before", sends_before)
            .withColumn("patient_followup_rate_before", (follow_before + 0.5) / (sends_before + 1.0)))
    return df.fillna({"visits_before": 0.0, "days_since_last_visit": 365.0})


def reminder_response_scores(ledger: DataFrame, obs: DataFrame, s: RunSettings) -> DataFrame:
    """Train on reminders whose outcome is known before ``model_cutoff``; score the later ones."""
    feats = response_features(ledger, obs, s).checkpoint()
    train = feats.where(F.col("is_train") == 1.0)
    score = feats.where(F.col("send_date") >= F.lit(s.model_cutoff))
    model = Pipeline(stages=[
        StringIndexer(inputCol="template", outputCol="template_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="template_number", outputCol="template_index"),
        VectorAssembler(inputCols=RESPONSE_FEATURES, outputCol="features", handleInvalid="keep"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ]).fit(train)
    return (model.transform(score)
            .select("id", "template", "send_date", vector_to_array("probability")[1].alias("p_attend")))
