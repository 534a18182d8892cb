"""Where jobs keep what they write: run state, sinks and checkpoints.

Checkpoints go to the shared folder named by ``spark.checkpoint.dir``, the send
ledger and other lasting state to ``carecadence.state_dir`` or, without it, to the
same shared folder. Every executor sees both, so a lost executor loses nothing.
Only a local session without these settings gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

SUBDIR = "carecadence"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also set on the context for ``DataFrame.checkpoint``.

    The configured folder itself is returned (not the per-application
    subfolder Spark creates), so run state survives a restarted application.

    A cluster session must name it in ``spark.checkpoint.dir``; a local
    session without one gets a new scratch folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="carecadence-state-"))
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def state_root(spark: SparkSession) -> str:
    """Where the ledger, reports and run state live: the session option ``carecadence.state_dir``.

    Without it they go to the checkpoint folder, which the whole cluster shares. This is data to
    keep, unlike checkpoints, so name a folder for it where old checkpoints get deleted.
    """
    configured = spark.conf.get("carecadence.state_dir", None)
    return configured.rstrip("/") if configured else checkpoint_root(spark)


def state_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Folder for state derived from one set of input tables (ledger, reports, streams).

    The tables' full address names it, so it doesn't depend on where the job was started.
    """
    path, fs = _on_file_system(spark, tables_dir)
    tag = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return "/".join([state_root(spark), SUBDIR, tag, *parts])


def _on_file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def content_mark(spark: SparkSession, path: str) -> str:
    """A short name for what ``path`` holds now: it changes when files are added or replaced."""
    p, fs = _on_file_system(spark, path)
    whole, times = fs.getContentSummary(p), fs.getFileStatus(p).getModificationTime()
    return hashlib.sha1(f"{whole.getLength()} {whole.getFileCount()} {times}".encode()).hexdigest()[:16]


def data_files(spark: SparkSession, path: str) -> dict[str, str]:
    """The data files at ``path``, a file or a folder, each with a short name for its content's state."""
    p, fs = _on_file_system(spark, path)
    return {f.getPath().toString(): hashlib.sha1(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}".encode()).hexdigest()[:16]
            for f in fs.listStatus(p) if f.isFile() and not f.getPath().getName().startswith(("_", "."))}


def mark_done(spark: SparkSession, path: str) -> None:
    """Leave an empty file that says a step is complete."""
    p, fs = _on_file_system(spark, path)
    fs.create(p).close()


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    p, fs = _on_file_system(spark, path)
    return fs.exists(p)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in the folder ``path``; none if there is no such folder."""
    p, fs = _on_file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
