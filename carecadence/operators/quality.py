"""Load checks and data-quality views of the observation export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carecadence.functions.contacts import mobile_parts
from carecadence.functions.dates import parse_day, utc_date
from carecadence.functions.json import json_scalar, json_text
from carecadence.functions.text import normalised_name
from carecadence.operators.readings import INTEGER_PATTERN, name_texts, reading_components, telecom_values
from carecadence.settings import RunSettings

QUALITY_CHECKS = [
    ("visit_date", "missing"), ("visit_date", "unparseable"), ("identifier", "missing"),
    ("active", "not_true"), ("names", "empty"), ("telecoms", "empty"), ("source", "missing"),
    ("lmp", "unparseable"),
]


def quality_report(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Rows with each kind of missing or malformed value; every check appears, 0 included.

    All checks are counted in one pass over the export.
    """
    v = F.col("visit_date")
    lmp_row = (F.col("code_system") == F.lit(s.code_system)) & F.col("code").isin(list(s.lmp_codes))
    lmp_ok = parse_day(F.get_json_object(F.col("value_x"), "$")).isNotNull()
    flags = {
        ("visit_date", "missing"): v.isNull() | (v == ""),
        ("visit_date", "unparseable"): v.isNotNull() & (v != "") & parse_day(v).isNull(),
        ("identifier", "missing"): F.col("identifier").isNull(),
        ("active", "not_true"): F.col("active").isNotNull() & (F.col("active") != "true"),
        ("names", "empty"): F.coalesce(F.size("names"), F.lit(-1)) <= 0,
        ("telecoms", "empty"): F.coalesce(F.size("telecoms"), F.lit(-1)) <= 0,
        ("source", "missing"): F.col("source").isNull(),
        ("lmp", "unparseable"): F.coalesce(lmp_row, F.lit(False)) & ~F.coalesce(lmp_ok, F.lit(False)),
    }
    counts = obs.agg(*[F.count(F.when(flags[k], 1)).alias(f"{k[0]}__{k[1]}") for k in QUALITY_CHECKS])
    stack = "stack({}, {}) as (field, problem, row_count)".format(
        len(QUALITY_CHECKS),
        ", ".join(f"'{f}', '{p}', `{f}__{p}`" for f, p in QUALITY_CHECKS))
    return counts.selectExpr(stack)


def reading_values(obs: DataFrame, s: RunSettings, keep: Sequence[str] = ()) -> DataFrame:
    """Every LMP or weeks reading regardless of date or ``active``, with its value checked.

    Returns observation_id, last_updated, the columns in ``keep``, branch,
    raw_value (JSON text, NULL when missing), its plain ``text`` and ``ok``.
    """
    codes = list(s.lmp_codes) + list(s.age_codes)

    def wanted(c):
        return ((json_scalar(c, "$.code.coding[0].system") == F.lit(s.code_system))
                & json_scalar(c, "$.code.coding[0].code").isin(codes))

    def comp(c):
        is_lmp = json_scalar(c, "$.code.coding[0].code").isin(list(s.lmp_codes))
        path_lmp, path_age = "$.valueDateTime", "$.valueQuantity.value"
        ok = F.when(is_lmp, parse_day(json_scalar(c, path_lmp)).isNotNull()).otherwise(
            F.coalesce(json_scalar(c, path_age).rlike(INTEGER_PATTERN), F.lit(False)))
        return F.struct(
            F.when(is_lmp, F.lit("component_lmp")).otherwise(F.lit("component_age")).alias("branch"),
            F.when(is_lmp, json_text(c, path_lmp)).otherwise(json_text(c, path_age)).alias("raw_value"),
            F.when(is_lmp, json_scalar(c, path_lmp)).otherwise(json_scalar(c, path_age)).alias("text"),
            F.coalesce(ok, F.lit(False)).alias("ok"))

    is_lmp = F.col("code").isin(list(s.lmp_codes))
    top_ok = F.when(is_lmp, parse_day(json_scalar(F.col("value_x"), "$")).isNotNull()).otherwise(
        json_scalar(F.col("value_x"), "$.value").try_cast("decimal(38,9)").isNotNull())
    top = F.struct(
        F.when(is_lmp, F.lit("observation_lmp")).otherwise(F.lit("observation_age")).alias("branch"),
        F.when(is_lmp, json_text(F.col("value_x"), "$"))
         .otherwise(json_text(F.col("value_x"), "$.value")).alias("raw_value"),
        F.when(is_lmp, json_scalar(F.col("value_x"), "$"))
         .otherwise(json_scalar(F.col("value_x"), "$.value")).alias("text"),
        F.coalesce(top_ok, F.lit(False)).alias("ok"))
    top_wanted = F.coalesce((F.col("code_system") == F.lit(s.code_system)) & F.col("code").isin(codes),
                            F.lit(False))
    readings = F.concat(F.transform(F.filter(reading_components(s), wanted), comp),
                        F.when(top_wanted, F.array(top)).otherwise(F.array()))
    return (obs.select("observation_id", "last_updated", *keep, F.explode(readings).alias("r"))
               .select("observation_id", "last_updated", *keep, "r.*"))


def malformed_readings(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Readings whose value is missing or does not parse, with the raw value and the reason."""
    r = reading_values(obs, s)
    reason = F.when(F.col("branch").endswith("_lmp"), F.lit("bad_date")).otherwise(F.lit("bad_weeks"))
    return (r.where(~F.col("ok"))
             .select("observation_id", "last_updated", "branch", "raw_value", reason.alias("reason")))


def duplicate_rows(obs: DataFrame) -> DataFrame:
    """Observation rows exported more than once.

    Rows equal in (observation_id, last_updated) are exact copies, so the
    narrow key stands for all fifteen columns.
    """
    return (obs.groupBy("observation_id", "last_updated").agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1))


def late_observations(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Observations stored more than ``late_days`` after their visit date."""
    visit = parse_day(F.col("visit_date"))
    lag = F.datediff(utc_date(F.col("last_updated")), visit)
    return (obs.select("observation_id", "last_updated", visit.alias("visit_date"), lag.alias("lag_days"))
               .where(F.col("lag_days") > s.late_days)
               .dropDuplicates(["observation_id", "last_updated"]))


def version_changes(obs: DataFrame) -> DataFrame:
    """Observations stored in several versions, and whether ``active`` changed between them."""
    versions = obs.dropDuplicates(["observation_id", "last_updated"])
    some_null = F.max(F.col("active").isNull())
    some_value = F.count("active") > 0
    changed = (F.min("active") != F.max("active")) | (some_null & some_value)
    return (versions.groupBy("observation_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("last_updated").alias("first_updated"),
                 F.max("last_updated").alias("last_updated"),
                 F.coalesce(changed, F.lit(False)).alias("active_changed"))
            .where(F.col("versions") >= 2))


def per_source_daily(obs: DataFrame) -> DataFrame:
    """Stored observations per source and UTC day, with distinct patients."""
    return (obs.groupBy("source", utc_date(F.col("last_updated")).alias("day"))
               .agg(F.count(F.lit(1)).alias("row_count"),
                    F.count_distinct("patient_id").alias("patients")))


def name_variants(obs: DataFrame) -> DataFrame:
    """Mothers with several spellings of their name, and how many remain after normalising.

    Names are deduplicated per mother before the Arrow-batched normaliser
    runs, so it sees each spelling once per mother.
    """
    pairs = (obs.where(F.col("identifier").isNotNull())
                .select("identifier", F.explode(name_texts()).alias("name"))
                .where(F.col("name").isNotNull()).distinct())
    return (pairs.withColumn("norm", normalised_name(F.col("name")))
                 .groupBy("identifier")
                 .agg(F.count(F.lit(1)).alias("names"), F.count_distinct("norm").alias("normalized"))
                 .where(F.col("names") >= 2))


def visit_history(obs: DataFrame) -> DataFrame:
    """Per patient: visit days, first and last visit, and the longest gap between visits.

    Repeated visits of a day are merged before anything is sent to a patient's task.
    """
    visits = (obs.select("patient_id", parse_day(F.col("visit_date")).alias("visit"))
                 .where(F.col("patient_id").isNotNull() & F.col("visit").isNotNull())
                 .distinct())
    w = Window.partitionBy("patient_id").orderBy("visit")
    gaps = visits.withColumn("gap", F.datediff("visit", F.lag("visit").over(w)))
    return (gaps.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("visits"), F.min("visit").alias("first_visit"),
                 F.max("visit").alias("last_visit"),
                 F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_days")))


def identifier_conflicts(obs: DataFrame) -> DataFrame:
    """Identifiers seen under several patient ids or several source servers."""
    return (obs.where(F.col("identifier").isNotNull())
               .groupBy("identifier")
               .agg(F.count_distinct("patient_id").alias("patient_ids"),
                    F.count_distinct("source").alias("sources"))
               .where((F.col("patient_ids") > 1) | (F.col("sources") > 1)))


def invalid_contacts_by_district(obs: DataFrame) -> DataFrame:
    """Per district, distinct telecom values and how many yield no usable number."""
    values = (obs.select("district", F.explode(telecom_values()).alias("telecom"))
                 .where(F.col("telecom").isNotNull()).distinct())
    mobile, _ = mobile_parts(F.col("telecom"))
    return (values.groupBy("district")
            .agg(F.count(F.lit(1)).alias("telecoms"),
                 F.count(F.when(mobile == "", 1)).alias("unusable")))


def shared_phone_numbers(obs: DataFrame) -> DataFrame:
    """Numbers held by two or more distinct identifiers."""
    values = (obs.where(F.col("identifier").isNotNull())
                 .select("identifier", F.explode(telecom_values()).alias("telecom"))
                 .where(F.col("telecom").isNotNull()).distinct())
    m1, m2 = mobile_parts(F.col("telecom"))
    numbers = (values.select("identifier", F.explode(F.array(m1, m2)).alias("number"))
                     .where(F.col("number").isNotNull() & (F.col("number") != "")).distinct())
    return (numbers.groupBy("number").agg(F.count(F.lit(1)).alias("identifiers"))
                   .where(F.col("identifiers") >= 2))


def ga_disagreement(readings: DataFrame, s: RunSettings) -> DataFrame:
    """Mothers whose current readings differ in GA by ``disagreement_weeks`` or more."""
    return (readings.where(F.col("gestational_age").isNotNull())
            .groupBy("identifier")
            .agg(F.min("gestational_age").alias("min_ga"), F.max("gestational_age").alias("max_ga"),
                 F.count(F.lit(1)).alias("readings"))
            .where(F.col("max_ga") - F.col("min_ga") >= s.disagreement_weeks))


def visit_followup(ledger: DataFrame, obs: DataFrame, s: RunSettings) -> DataFrame:
    """Per sent reminder, the first visit of the patient within ``followup_days`` after it."""
    sends = (ledger.where(F.col("status") == "sent")
                   .select("id", "template", F.to_date("timestamp").alias("send_date")).distinct())
    visits = (obs.select(F.col("patient_id").alias("_pid"), parse_day(F.col("visit_date")).alias("_visit"))
                 .where(F.col("_pid").isNotNull() & F.col("_visit").isNotNull()).distinct())
    cond = ((sends["id"] == visits["_pid"]) & (visits["_visit"] > sends["send_date"])
            & (visits["_visit"] <= F.date_add(sends["send_date"], s.followup_days)))
    return (sends.join(visits, cond, "left")
                 .groupBy("id", "template", "send_date")
                 .agg(F.min("_visit").alias("first_visit_after"))
                 .withColumn("followed_up", F.col("first_visit_after").isNotNull()))


CONTACT_COLUMNS = ["patient_id", "last_updated", "identifier", "names", "telecoms", "district",
                   "city", "active"]


def latest_contacts(obs: DataFrame) -> DataFrame:
    """Per patient, the contact fields of the newest stored record.

    A maximum over (last_updated, the other fields) is commutative and
    idempotent, so merging batches in any order, or twice, gives one result.
    """
    newest = F.max(F.struct(*[F.col(c) for c in CONTACT_COLUMNS[1:]]))
    return (obs.where(F.col("patient_id").isNotNull())
               .groupBy("patient_id").agg(newest.alias("n"))
               .select("patient_id", *[F.col("n." + c).alias(c) for c in CONTACT_COLUMNS[1:]]))


def merge_contacts(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of observations into the contact table: newest record wins per patient."""
    return latest_contacts(current.select(*CONTACT_COLUMNS)
                           .unionByName(batch.select(*CONTACT_COLUMNS)))
