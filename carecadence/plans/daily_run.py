"""The daily reminder run as restartable, idempotent steps.

Steps, each stored before the next reads it:

1. the due list. New files of the observation export are first loaded into
   the table of readings, of which only the recent visit days are then read.
   The ledger counts as it stood before this run (the run's own batch is left
   out, so a restart sees the same list);
2. the outbox, one message per due mother, each with an idempotency key
   (template, identifier, day, attempt number);
3. the gateway attempts. Each call is noted in a journal before and after it
   is made, so a restart calls the gateway only for messages it never began;
4. ledger rows appended under the run's batch, partitioned by send date;
5. report rows appended under the run's batch, partitioned by month.

A step whose output is already committed is not redone, and the appends
replace the run's own partitions, so a repeated or restarted run writes
nothing twice. Before anything else a run mends the ledger: messages that an
earlier run sent without logging them, as its journal shows, get their rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carecadence.operators import outreach
from carecadence.operators.dispatch import deliver, offline_sender
from carecadence.plans import due_list as due
from carecadence.plans import recovery
from carecadence.plans.observation_load import current_readings, load_new_files
from carecadence.settings import RunSettings
from carecadence.sources import sinks
from carecadence.sources.schemas import LEDGER_COLUMNS
from carecadence.sources.tables import Tables
from carecadence.storage import children, content_mark, exists, mark_done, state_dir

IMPORT_BATCH = "import"


@dataclass(frozen=True)
class RunPaths:
    ledger: str
    report: str
    observations: str
    run: str

    @classmethod
    def for_tables(cls, spark: SparkSession, tables_dir: str, s: RunSettings) -> "RunPaths":
        return cls(ledger=state_dir(spark, tables_dir, "ledger"),
                   report=state_dir(spark, tables_dir, "report"),
                   observations=state_dir(spark, tables_dir, "observations"),
                   run=state_dir(spark, tables_dir, "runs", s.run_key))


def _stored(spark: SparkSession, path: str, build) -> DataFrame:
    """Write ``build()`` to ``path`` once; afterwards always read the stored copy."""
    if not exists(spark, path + "/_SUCCESS"):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _import_once(spark: SparkSession, source: str, target: str, load) -> None:
    """Run ``load`` unless it has completed for what ``source`` holds now.

    The mark is left after the import commits. A failed import leaves none, so the next run
    repeats it, and so does a grown export; both replace the rows imported before.
    """
    mark = f"{target}_imports/{content_mark(spark, source)}"
    if not exists(spark, mark):
        load()
        mark_done(spark, mark)


def ensure_ledger(spark: SparkSession, tables: Tables, paths: RunPaths) -> None:
    """Bring all rows of the exported ledger into the partitioned ledger table."""
    _import_once(spark, tables.path("sent_status"), paths.ledger,
                 lambda: sinks.append_ledger(tables.ledger(), paths.ledger, IMPORT_BATCH))


def ensure_report(spark: SparkSession, tables: Tables, paths: RunPaths) -> None:
    """Bring all rows of the exported report sheet into the partitioned report table."""
    _import_once(spark, tables.path("outreach_report"), paths.report,
                 lambda: sinks.append_report(tables.report(), paths.report, IMPORT_BATCH))


def message_key(s: RunSettings, attempt: int):
    """Idempotency key of a message: template, identifier, day and attempt number."""
    mother = F.coalesce(F.concat(F.lit("id:"), "identifier"), F.lit("none"))  # an empty identifier is not a missing one
    return F.sha2(F.concat_ws("|", F.lit(s.template_id), mother,
                              F.lit(s.as_of.isoformat()), F.lit(str(attempt))), 256)


def mend_ledger(spark: SparkSession, paths: RunPaths, s: RunSettings) -> None:
    """Log the messages of other runs that stopped after sending and before their ledger rows.

    Such a run's rows go into its own batch, which it replaces if it is ever restarted.
    """
    runs = paths.run.rpartition("/")[0]
    for key in children(spark, runs):
        run = f"{runs}/{key}"
        if key == s.run_key or exists(spark, run + "/logged") or not exists(spark, run + "/sent_journal"):
            continue
        own, due_rows = s.of_run(key), spark.read.parquet(run + "/due_list")
        answers = answers_of_attempts(spark.read.schema(ATTEMPT_SCHEMA).json(run + "/sent_journal/*/*.json"))
        begun = due_rows.withColumn("message_key", message_key(own, 1)).join(answers.select("message_key"), "message_key", "left_semi")
        sinks.append_ledger(outreach.ledger_rows(outreach.resolve_sends(begun, answers, own, "message_key"), own), paths.ledger, key)
        mark_done(spark, run + "/logged")


def ledger_of_day(spark: SparkSession, paths: RunPaths, s: RunSettings) -> DataFrame:
    """Ledger rows of the run date that other runs wrote; no other day's folders are opened."""
    return sinks.read_ledger(spark, paths.ledger).where((F.col("batch") != s.run_key) & (F.col("send_date") == F.lit(s.as_of)))


def stored_due_list(spark: SparkSession, tables: Tables, paths: RunPaths, s: RunSettings) -> DataFrame:
    ensure_ledger(spark, tables, paths)
    mend_ledger(spark, paths, s)

    def build() -> DataFrame:
        loaded = load_new_files(spark, tables.path("observations"), paths.observations, s)
        return due.due_from_readings(current_readings(loaded), tables.conditions(), ledger_of_day(spark, paths, s), s).select(*due.DUE_COLUMNS)

    return _stored(spark, paths.run + "/due_list", build)


def stored_outbox(spark: SparkSession, due_rows: DataFrame, paths: RunPaths, s: RunSettings) -> DataFrame:
    """Messages with their second number, keyed for idempotent delivery."""
    def build():
        c = outreach.with_contacts(due_rows, s)
        return (c.where(F.col("to_number").isNotNull())
                 .select(message_key(s, 1).alias("message_key"), "identifier", "patient_id",
                         "to_number", "to_number2",
                         F.to_json(F.struct(*outreach.payload(F.col("name"), F.col("to_number"), s)))
                          .alias("payload")))
    return _stored(spark, paths.run + "/outbox", build)


def answers_from_table(attempts: DataFrame, s: RunSettings) -> DataFrame:
    """Gateway answers recorded in a table of calls (patient_id, answer1, answer2)."""
    return outreach.gateway_answers(attempts, s)


def answers_of_attempts(attempts: DataFrame) -> DataFrame:
    """Answers to the first and second call of each message."""
    def answer(number: int):
        return F.max(F.when(F.col("attempt_no") == number, F.col("status_code"))).alias(f"answer{number}")

    return attempts.groupBy("message_key").agg(answer(1), answer(2))


def run_outcomes(spark: SparkSession, tables: Tables, paths: RunPaths, s: RunSettings, sender=None) -> DataFrame:
    """Due rows resolved against the gateway's answers, stored once per run.

    With a ``sender`` the outbox is sent and its attempts are the answers; without one they
    come from the table of calls. A run that has sent keeps to its own attempts.
    """
    due_rows = stored_due_list(spark, tables, paths, s)
    outbox = stored_outbox(spark, due_rows, paths, s)
    sent = paths.run + "/sent"
    if not sender and exists(spark, sent + "_journal") and not exists(spark, sent + "/_SUCCESS"):
        raise ValueError("this run has begun to send messages; restart it with its sender")
    if sender or exists(spark, sent + "/_SUCCESS"):
        answers = answers_of_attempts(dispatch(outbox, sender, sent))
        return outreach.resolve_sends(due_rows.withColumn("message_key", message_key(s, 1)), answers, s, "message_key")
    stored_answers = _stored(spark, paths.run + "/answers", lambda: answers_from_table(tables.attempts(), s))
    return outreach.resolve_sends(due_rows, stored_answers, s)


def run_ledger(spark: SparkSession, tables_dir: str, s: RunSettings, sender=None) -> DataFrame:
    """Append the run's ledger rows; returns the rows this run owns in the ledger."""
    tables = Tables(spark, tables_dir)
    paths = RunPaths.for_tables(spark, tables_dir, s)
    resolved = run_outcomes(spark, tables, paths, s, sender)
    if not exists(spark, paths.run + "/complete"):  # a complete run's rows may have been merged with others
        sinks.append_ledger(outreach.ledger_rows(resolved, s), paths.ledger, s.run_key)
        mark_done(spark, paths.run + "/logged")
        mark_done(spark, paths.run + "/complete")
    return sinks.read_ledger(spark, paths.ledger).where(F.col("batch") == F.lit(s.run_key))


def run_report(spark: SparkSession, tables_dir: str, s: RunSettings, sender=None) -> None:
    tables = Tables(spark, tables_dir)
    paths = RunPaths.for_tables(spark, tables_dir, s)
    ensure_report(spark, tables, paths)
    resolved = run_outcomes(spark, tables, paths, s, sender)
    sinks.append_report(outreach.report_rows(resolved, s), paths.report, s.run_key)


def daily_run(spark: SparkSession, tables_dir: str, s: RunSettings, sender=None) -> DataFrame:
    """Run the whole day: due list, outbox, sends, ledger and report; returns the ledger rows written.

    ``sender`` delivers the messages, see ``dispatch``.
    """
    written = run_ledger(spark, tables_dir, s, sender)
    run_report(spark, tables_dir, s, sender)
    return written.select(*LEDGER_COLUMNS, "send_date")


def ledger_after_append(spark: SparkSession, tables_dir: str, s: RunSettings) -> DataFrame:
    run_ledger(spark, tables_dir, s)
    paths = RunPaths.for_tables(spark, tables_dir, s)
    return sinks.read_ledger(spark, paths.ledger).select(*LEDGER_COLUMNS, "send_date")


def report_after_append(spark: SparkSession, tables_dir: str, s: RunSettings) -> DataFrame:
    run_report(spark, tables_dir, s)
    paths = RunPaths.for_tables(spark, tables_dir, s)
    return sinks.read_report(spark, paths.report).select(*sinks.REPORT_COLUMNS)


def merge_past_runs(spark: SparkSession, tables_dir: str, s: RunSettings) -> DataFrame:
    """Merge the ledger's files of all runs before the run date, to keep its scans fast; returns the ledger.

    Runs that stopped before their end are logged first. Run it once in a while, with no daily run under way.
    """
    paths = RunPaths.for_tables(spark, tables_dir, s)
    mend_ledger(spark, paths, s)
    unfinished = [key for key in children(spark, paths.run.rpartition("/")[0])
                  if not exists(spark, f"{paths.run.rpartition('/')[0]}/{key}/complete")]
    return sinks.merge_ledger(spark, paths.ledger, s.as_of, [IMPORT_BATCH, recovery.BATCH, *unfinished])


def compacted_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = state_dir(spark, tables_dir, "ledger_compacted")
    tables = Tables(spark, tables_dir)
    return sinks.compact_ledger(tables.ledger(), path, content_mark(spark, tables.path("sent_status")))


def merged_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the observations into the contact table and return it; the same export merges once."""
    tables = Tables(spark, tables_dir)
    return sinks.merge_contact_table(tables.observations(), state_dir(spark, tables_dir, "contacts"),
                                     content_mark(spark, tables.path("observations")))


# ----------------------------------------------------------------------- dispatch
ATTEMPT_SCHEMA = T.StructType([
    T.StructField("message_key", T.StringType()),
    T.StructField("identifier", T.StringType()),
    T.StructField("attempt_no", T.IntegerType()),
    T.StructField("to_number", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def dispatch(outbox: DataFrame, sender, path: str, connections: int | None = None) -> DataFrame:
    """Hand each message to ``sender`` and record one attempt row per call.

    ``sender(message: dict, key: str) -> int`` returns the gateway's status
    code; a 500 on the first number is retried once on the second, and an error
    it raises is recorded without stopping the others. Calls are noted in the
    journal beside ``path`` as they are made. After an interruption, messages
    noted there are not sent again; one whose answer was never noted counts as
    unanswered. ``connections`` limits how many tasks call the gateway at once;
    without it the outbox's partitions decide.
    """
    spark = outbox.sparkSession
    if not exists(spark, path + "/_SUCCESS"):
        if spark.sparkContext.getConf().get("spark.speculation", "false") == "true":
            raise RuntimeError("turn spark.speculation off: a second copy of a task would send its messages too")
        spread = outbox.repartition(connections, "message_key") if connections else outbox
        (spread.mapInPandas(deliver(sender, path + "_journal"), ATTEMPT_SCHEMA)
               .write.mode("overwrite").parquet(path))
    return spark.read.schema(ATTEMPT_SCHEMA).parquet(path)


def outbox_dispatch(spark: SparkSession, tables_dir: str, s: RunSettings, sender=offline_sender) -> DataFrame:
    tables = Tables(spark, tables_dir)
    paths = RunPaths.for_tables(spark, tables_dir, s)
    outbox = stored_outbox(spark, stored_due_list(spark, tables, paths, s), paths, s)
    return dispatch(outbox, sender, paths.run + "/dispatch")
