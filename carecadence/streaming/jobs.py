"""Streaming jobs: each reads a table's files as a stream and keeps a result table current.

Aggregating jobs run a stateful streaming aggregation in ``update`` mode
and write each micro-batch's changed rows into the result table under its
batch id (``epoch``), replacing that epoch's folder if the batch is
replayed after a failure. The current value of a key is its row from the
latest epoch, so readers resolve the table with one aggregation. State and
progress live in a checkpoint under the shared checkpoint folder, so a
stopped job resumes where it left off without counting a row twice.

No watermark drops late rows: a row that arrives days late still updates
its own day's key. State therefore holds one small entry per key; for
large key spaces configure the RocksDB state store provider.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from carecadence.operators.outcomes import OUTCOME_KEYS
from carecadence.sources import schemas
from carecadence.storage import state_dir
from carecadence.streaming.least_time import LeastTime

#: Days for which once-a-day suppression remembers a key that nothing changes.
SUPPRESSION_DAYS = 90


def source(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of a landing folder, oldest first.

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream watches folders.
    """
    reader: DataStreamReader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not _is_dir(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_epoch(path: str):
    """``foreachBatch`` body: replace the result rows of this batch id."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("epoch").parquet(path))

    return write


@contextmanager
def expiring_state(spark: SparkSession):
    """For streams started inside: state in RocksDB, which expiry needs, and no batches without rows.

    Expiry makes Spark ask for such batches again and again, so a stream would never be caught up.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def run_until_caught_up(stream: DataFrame, checkpoint: str, table: str, mode: str = "update") -> None:
    """Process every available file, then stop; a later call resumes from the checkpoint."""
    q = (stream.writeStream.outputMode(mode).foreachBatch(write_epoch(table))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_per_key(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """Resolve an epoch table: per key, the values written in its latest epoch."""
    t = spark.read.parquet(table)
    newest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("epoch"))
    return t.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col("_v." + v).alias(v) for v in values])


def _paths(spark, tables_dir, name):
    return (state_dir(spark, tables_dir, "streams", name, "checkpoint"),
            state_dir(spark, tables_dir, "streams", name, "table"))


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# ---------------------------------------------------------------- ledger streams
def send_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Once-a-day suppression: one row per (identifier, template, local day) with its least timestamp.

    The least time of a key is kept as state for ``SUPPRESSION_DAYS`` after its last change. A
    batch writes only keys that are new or that an earlier row has reached, and reads no results.
    """
    checkpoint, table = _paths(spark, tables_dir, "send_suppression")
    keys = {"identifier": "string", "template": "string", "send_date": "date"}
    handled = (source(spark, _table_path(tables_dir, "sent_status"), schemas.LEDGER)
               .select("identifier", "template", F.to_date("timestamp").alias("send_date"), "timestamp"))
    firsts = handled.groupBy(*keys).transformWithStateInPandas(
        LeastTime(list(keys), SUPPRESSION_DAYS * 86_400_000), ", ".join(f"{k} {t}" for k, t in keys.items()) + ", first_seen timestamp_ntz",
        "update", "processingTime")
    with expiring_state(spark):
        run_until_caught_up(firsts, checkpoint, table)
    return spark.read.parquet(table).groupBy(*keys).agg(F.min("first_seen").alias("first_seen"))


def ledger_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ledger totals per template and status, late rows counted in their own day.

    State is kept per (day, template, status, identifier) with a running row
    count, which gives both the row total and the distinct identifiers.
    """
    checkpoint, table = _paths(spark, tables_dir, "ledger_daily_counts")
    ledger = source(spark, _table_path(tables_dir, "sent_status"), schemas.LEDGER)
    keys = ["send_date", "template", "status", "identifier"]
    per_mother = (ledger.withColumn("send_date", F.to_date("timestamp"))
                  .groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")))
    run_until_caught_up(per_mother, checkpoint, table)
    current = latest_per_key(spark, table, keys, ["rows"])
    return (current.groupBy("send_date", "template", "status")
            .agg(F.sum("rows").alias("row_count"), F.count("identifier").alias("identifiers")))


# ---------------------------------------------------------------- observation stream
def observation_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest observations into a clean table: each (observation_id, last_updated) once, every version kept.

    Appends through the Parquet file sink, whose commit log makes each
    micro-batch land exactly once even across restarts.
    """
    checkpoint, table = _paths(spark, tables_dir, "observation_dedup")
    obs = source(spark, _table_path(tables_dir, "observations"), schemas.OBSERVATIONS)
    clean = obs.dropDuplicates(["observation_id", "last_updated"])
    q = (clean.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
    q.awaitTermination()
    return spark.read.schema(schemas.OBSERVATIONS).parquet(table)


# ---------------------------------------------------------------- gateway log stream
def gateway_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broadcast once, with the number of fetches that listed it."""
    checkpoint, table = _paths(spark, tables_dir, "gateway_entries")
    log = source(spark, _table_path(tables_dir, "gateway_log"), schemas.GATEWAY_LOG)
    ids = F.array_distinct(F.transform(F.coalesce(F.col("data"), F.array()), lambda d: d["id"]))
    once_per_fetch = F.transform(ids, lambda i: F.filter(F.col("data"), lambda d: d["id"].eqNullSafe(i))[0])
    entries = (log.select(F.explode(once_per_fetch).alias("b"))
               .select(F.col("b.id").alias("broadcast_id"), F.col("b.send_at").alias("send_at"),
                       F.col("b.message_template.id").alias("template_id")))
    counted = (entries.groupBy("broadcast_id")
               .agg(F.count(F.lit(1)).alias("fetches"),
                    F.max(F.struct("send_at", "template_id")).alias("copy"))
               .select("broadcast_id", "fetches", "copy.send_at", "copy.template_id"))
    run_until_caught_up(counted, checkpoint, table)
    return latest_per_key(spark, table, ["broadcast_id"], ["send_at", "template_id", "fetches"])


# ---------------------------------------------------------------- attempt stream
def attempt_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send outcomes kept current as gateway attempts arrive; a later attempt replaces an earlier one."""
    checkpoint, table = _paths(spark, tables_dir, "attempt_outcomes")
    attempts = source(spark, _table_path(tables_dir, "send_attempts"), schemas.SEND_ATTEMPTS)
    lowest_code_first = F.coalesce(-F.col("status_code").cast("long"), F.lit(-(2 ** 62)))
    final = F.max(F.struct(F.col("attempt_no"), F.col("attempted_at"), lowest_code_first.alias("k"),
                           F.col("mobile"), F.col("status_code")))
    outcomes = (attempts.groupBy(*OUTCOME_KEYS)
                .agg(F.size(F.collect_set("attempt_no")).cast("long").alias("attempts"), final.alias("f"))
                .select(*OUTCOME_KEYS, "attempts",
                        F.col("f.attempt_no").alias("final_attempt_no"),
                        F.col("f.mobile").alias("final_mobile"),
                        F.col("f.status_code").alias("final_status_code")))
    run_until_caught_up(outcomes, checkpoint, table)
    current = latest_per_key(spark, table, OUTCOME_KEYS,
                             ["attempts", "final_attempt_no", "final_mobile", "final_status_code"])
    return current.withColumn(
        "outcome", F.when(F.col("final_status_code") == 200, F.lit("sent")).otherwise(F.lit("failed")))
