"""State that survives failures, restarts and new exports; identity chains; JSON text."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from carecadence.functions.dates import local_date
from carecadence.functions.json import json_text
from carecadence.operators.components import connected_components
from carecadence.plans import daily_run
from carecadence.settings import RunSettings
from carecadence.storage import state_dir


def test_state_folder_does_not_depend_on_working_directory(spark, tmp_path, monkeypatch):
    here = state_dir(spark, "file:///data/tables", "ledger")
    monkeypatch.chdir(tmp_path)
    assert state_dir(spark, "file:///data/tables", "ledger") == here
    assert state_dir(spark, "/data/tables", "ledger") == here


def test_missing_and_empty_identifiers_have_different_message_keys(spark):
    rows = spark.createDataFrame([(None,), ("",), ("none",)], "identifier string")
    keys = rows.select(daily_run.message_key(RunSettings(as_of=date(2024, 1, 29)), 1)).collect()
    assert len({r[0] for r in keys}) == 3


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(500)] + [(900, 901), (900, 900), (None, 3), (901, 900)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in got} == {**{i: 0 for i in range(501)}, 900: 900, 901: 900}
    assert len(got) == 503


def test_millions_of_edges_are_told_apart(spark):
    pairs = spark.range(1_300_000).select((F.col("id") * 2).alias("a"), (F.col("id") * 2 + 1).alias("b"))
    got = connected_components(pairs, "a", "b")
    wrong = F.count(F.when(F.col("component") != F.col("node") - F.col("node") % 2, 1))
    assert got.agg(F.count(F.lit(1)), wrong).first()[:] == (2_600_000, 0)


def test_json_text_is_kept_as_written(spark):
    row = spark.createDataFrame([('{"v": 28.0, "s": "a", "o": {"b": 1, "a": 2}}',)], "j string")
    assert tuple(row.select(*[json_text("j", p) for p in ("$.v", "$.s", "$.o", "$.x")]).first()) == (
        "28.0", '"a"', '{"b":1,"a":2}', None)


def test_local_date_in_a_named_zone(spark):
    at = spark.sql("select timestamp'2024-01-28 17:30:00Z' as t")
    assert at.select(local_date("t", "Asia/Jakarta"), local_date(F.col("t"), "America/New_York")).first()[:] == (
        date(2024, 1, 29), date(2024, 1, 28))
