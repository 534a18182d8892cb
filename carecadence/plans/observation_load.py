"""Loads observation exports into a table of usable readings, stored by visit day.

Each load first stores its quality report, then the readings it cannot use with the reason, and
then the good ones. All three are kept per load, and a load replaces only its own rows. Records
that an earlier load brought are left out, so exports may overlap and come in any order.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carecadence.functions.dates import parse_day
from carecadence.operators.quality import quality_report, reading_values
from carecadence.operators.readings import integer_weeks, rounded_weeks
from carecadence.settings import RunSettings
from carecadence.sources import schemas
from carecadence.storage import data_files, exists, mark_done

RECORD = ["observation_id", "last_updated"]
STORED = ["source", "patient_id", "identifier", "names", "telecoms", "district", "city", "active", "visit_date"]
COLUMNS = [*RECORD, *STORED, "visit_day", "branch", "last_mens_date", "lmp", "weeks"]


def checked_readings(obs: DataFrame, s: RunSettings) -> DataFrame:
    """Every reading of every record version, with ``reason`` set where it cannot be used."""
    is_lmp, text = F.col("branch").endswith("_lmp"), F.col("text")
    weeks = F.when(F.col("branch") == "component_age", integer_weeks(text)).otherwise(rounded_weeks(text))
    reason = (F.when(~F.col("ok") & is_lmp, "bad_date").when(~F.col("ok"), "bad_weeks")
               .when(F.col("visit_day").isNull(), "bad_visit_date"))
    return (reading_values(obs.dropDuplicates(RECORD), s, STORED)
            .withColumn("visit_day", parse_day("visit_date"))
            .withColumn("last_mens_date", F.when(is_lmp, text).otherwise(F.lit("")))
            .withColumn("lmp", F.when(is_lmp, parse_day(text)))
            .withColumn("weeks", F.when(~is_lmp, weeks))
            .withColumn("reason", reason))


def _add(spark: SparkSession, rows: DataFrame, path: str, load: str, by_day: bool) -> None:
    """Store the rows whose records no other load has stored in ``path``.

    Where the table is partitioned by visit day, only the days in ``rows`` are compared and replaced.
    """
    named, keys = rows.withColumn("load", F.lit(load)), [*RECORD, *["visit_day"] * by_day]
    if exists(spark, path):
        stored = spark.read.schema(named.schema).parquet(path).where(F.col("load") != load)
        if by_day:  # one value per calendar day
            days = [r["visit_day"] for r in rows.select("visit_day").distinct().collect()]
            stored = stored.where(F.col("visit_day").isin(days))
        named = named.join(stored.select(*keys).distinct(), keys, "left_anti")
    named = named.select(*rows.columns, "load")
    if by_day:  # a day's rows go to the same tasks, as many as its size needs, so files stay few
        named = named.hint("rebalance", F.col("visit_day"))
    (named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy(*["visit_day"] * by_day, "load").parquet(path))


def load_observations(spark: SparkSession, obs: DataFrame, folder: str, load: str, s: RunSettings) -> DataFrame:
    """Load ``obs`` under the name ``load`` into the tables in ``folder``; returns all usable readings.

    ``load`` must be the same when a load is repeated. Loads into one folder run one at a time.
    """
    (quality_report(obs, s).withColumn("load", F.lit(load)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(f"{folder}/quality"))
    checked = checked_readings(obs, s).persist()  # parsed once for both tables
    _add(spark, checked.where(F.col("reason").isNotNull()).select(*RECORD, *STORED, "branch", "raw_value", "reason"),
         f"{folder}/quarantine", load, by_day=False)
    _add(spark, checked.where(F.col("reason").isNull()).select(*COLUMNS), f"{folder}/readings", load, by_day=True)
    checked.unpersist()
    return stored_readings(spark, folder)


def stored_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable readings in ``folder``. Filters on ``visit_day`` choose the partitions to open."""
    return spark.read.parquet(f"{folder}/readings").select(*COLUMNS)


def load_new_files(spark: SparkSession, export: str, folder: str, s: RunSettings) -> DataFrame:
    """Load the files of the observation export that ``folder`` doesn't have yet; returns all usable readings.

    A file counts as new when it was added or replaced. It is marked once its readings are
    stored, so a load that was cut off is repeated.
    """
    new = {path: mark for path, mark in data_files(spark, export).items() if not exists(spark, f"{folder}/loaded/{mark}")}
    if new:
        load = hashlib.sha1(" ".join(sorted(new.values())).encode()).hexdigest()[:16]
        load_observations(spark, spark.read.schema(schemas.OBSERVATIONS).parquet(*new), folder, load, s)
        for mark in new.values():
            mark_done(spark, f"{folder}/loaded/{mark}")
    return stored_readings(spark, folder)


def current_readings(loaded: DataFrame) -> DataFrame:
    """Loaded readings of records that count as active, as the due list takes them."""
    from_component = F.col("branch").startswith("component")
    return loaded.where((F.col("active") == "true") | (F.col("active").isNull() & from_component))
