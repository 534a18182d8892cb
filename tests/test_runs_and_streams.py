"""Idempotent sinks, streams equal to their batch jobs, and plan shape."""

from collections import Counter
from datetime import date, datetime

from pyspark.sql import functions as F

from carecadence import jobs
from carecadence.operators import identity, outcomes
from carecadence.sources import schemas
from carecadence.sources.tables import Tables


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_daily_run_twice_writes_nothing_more(spark, sf_tiny):
    first = rows(jobs.anc_daily_run(spark, sf_tiny))
    ledger_after_first = jobs.ledger_append(spark, sf_tiny).count()
    second = rows(jobs.anc_daily_run(spark, sf_tiny))
    assert first == second
    assert jobs.ledger_append(spark, sf_tiny).count() == ledger_after_first
    exported = Tables(spark, sf_tiny).ledger().count()
    assert ledger_after_first == exported + sum(first.values())


def test_report_append_adds_run_rows_once(spark, sf_tiny):
    exported = Tables(spark, sf_tiny).report().count()
    run = jobs.report_rows(spark, sf_tiny).count()
    assert jobs.report_append(spark, sf_tiny).count() == exported + run
    assert jobs.report_append(spark, sf_tiny).count() == exported + run


def test_compaction_keeps_each_distinct_row_once(spark, sf_tiny):
    ledger = Tables(spark, sf_tiny).ledger()
    first = jobs.ledger_compaction(spark, sf_tiny).count()
    assert first == ledger.distinct().count()
    assert jobs.ledger_compaction(spark, sf_tiny).count() == first


def test_streams_equal_batch_jobs(spark, sf_tiny):
    assert rows(jobs.ledger_stream_daily_counts(spark, sf_tiny)) == rows(jobs.ledger_daily_status_counts(spark, sf_tiny))
    assert rows(jobs.attempt_stream_outcomes(spark, sf_tiny)) == rows(
        outcomes.send_outcomes(Tables(spark, sf_tiny).attempts()).select(
            "run_date", "template", "patient_id", "attempts", "final_attempt_no", "final_mobile",
            "final_status_code", "outcome"))
    ledger = Tables(spark, sf_tiny).ledger()
    batch = (ledger.groupBy("identifier", "template", F.to_date("timestamp").alias("send_date"))
             .agg(F.min("timestamp").alias("first_seen")))
    assert rows(jobs.send_suppression_stream(spark, sf_tiny)) == rows(batch)
    obs = Tables(spark, sf_tiny).observations()
    assert jobs.observation_stream_dedup(spark, sf_tiny).count() == obs.dropDuplicates(
        ["observation_id", "last_updated"]).count()
    # A restarted stream has nothing new to add.
    assert jobs.observation_stream_dedup(spark, sf_tiny).count() == obs.dropDuplicates(
        ["observation_id", "last_updated"]).count()


def test_suppression_takes_the_least_time_however_late_it_comes(spark, tmp_path):
    tables_dir = str(tmp_path)

    def arrive(*rows):
        spark.createDataFrame([("p", i, "n", "1", "t", "sent", at) for i, at in rows], schemas.LEDGER).coalesce(1).write.mode(
            "append").parquet(tables_dir + "/sent_status.parquet")
        return sorted(tuple(r) for r in jobs.send_suppression_stream(spark, tables_dir).collect())

    day, noon, eight = date(2024, 1, 29), datetime(2024, 1, 29, 12), datetime(2024, 1, 29, 8)
    assert arrive(("a", noon), ("None", noon)) == [("None", "t", day, noon), ("a", "t", day, noon)]
    assert arrive(("b", datetime(2024, 2, 9)), ("a", eight), ("a", noon)) == [
        ("None", "t", day, noon), ("a", "t", day, eight), ("b", "t", date(2024, 2, 9), datetime(2024, 2, 9))]


def test_gateway_stream_counts_fetches(spark, sf_tiny):
    entries = jobs.gateway_log_entries(spark, sf_tiny)
    expected = {r["broadcast_id"]: r["n"] for r in
                entries.groupBy("broadcast_id").agg(F.count_distinct("fetch_id").alias("n")).collect()}
    got = {r["broadcast_id"]: r["fetches"] for r in jobs.gateway_log_stream_entries(spark, sf_tiny).collect()}
    assert got == expected


def test_identity_clusters_match_union_find(spark, sf_tiny):
    obs = Tables(spark, sf_tiny).observations()
    from carecadence.operators.readings import telecom_values
    edges = (obs.where(F.col("identifier").isNotNull())
                .select("identifier", F.explode_outer(telecom_values()).alias("t")).collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in edges:
        find(("i", r["identifier"]))
        if r["t"]:
            a, b = find(("i", r["identifier"])), find(("t", r["t"]))
            if a != b:
                parent[a] = b
    groups = {}
    for node in list(parent):
        if node[0] == "i":
            groups.setdefault(find(node), []).append(node[1])
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r["identifier"]: (r["cluster"], r["size"]) for r in identity.identity_clusters(obs).collect()}
    assert got == expected


def test_approx_counts_exact_on_small_groups(spark, sf_tiny):
    obs = Tables(spark, sf_tiny).observations()
    exact = {r["district"]: r["n"] for r in
             obs.groupBy("district").agg(F.count_distinct("identifier").alias("n")).collect()}
    got = {r["district"]: r["mothers"] for r in jobs.approx_distinct_mothers_by_district(spark, sf_tiny).collect()}
    assert got == exact


def test_due_list_plan_has_one_observation_scan_and_no_nested_loop(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10000)
    df = jobs.anc_due_list(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    for table in ("observations", "conditions", "sent_status"):
        assert plan.count(f"{table}.parquet") == 1
    assert "GreaterThanOrEqual(last_updated," in plan and "GreaterThanOrEqual(timestamp," in plan
    assert "WindowGroupLimit" in plan


def test_failure_model_beats_chance_on_held_out_calls(spark, sf_small):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    scores = jobs.delivery_failure_model(spark, sf_small)
    labels = (Tables(spark, sf_small).attempts().dropDuplicates(["attempt_id"])
              .select("attempt_id", F.coalesce(F.col("status_code") != 200, F.lit(True)).cast("double").alias("label")))
    joined = scores.join(labels, "attempt_id")
    assert joined.where((F.col("p_fail") < 0) | (F.col("p_fail") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail", labelCol="label").evaluate(joined)
    assert auc >= 0.65
