"""Jobs that keep state run in a cluster session that names only a checkpoint folder."""

import pytest

from carecadence import jobs
from carecadence.storage import state_root

WITH_STATE = [
    "anc_daily_run",
    "attempt_stream_outcomes",
    "gateway_log_stream_entries",
    "ledger_append",
    "ledger_compaction",
    "ledger_recovery",
    "ledger_stream_daily_counts",
    "observation_load",
    "observation_stream_dedup",
    "outbox_dispatch",
    "patient_latest_contact",
    "report_append",
    "send_suppression_stream",
]


@pytest.fixture
def cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster:7077")
    return spark


def test_state_lies_in_the_shared_checkpoint_folder(cluster):
    assert state_root(cluster) == cluster.sparkContext.getConf().get("spark.checkpoint.dir")


@pytest.mark.parametrize("name", WITH_STATE)
def test_job_keeps_its_state_in_the_shared_folder(cluster, sf_tiny, name):
    files = getattr(jobs, name)(cluster, sf_tiny).inputFiles()
    assert files and all(f"{state_root(cluster)}/carecadence/" in f for f in files)
