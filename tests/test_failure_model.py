"""Call histories of the failure model: right values, and no task with all calls of a number."""

import re
from datetime import datetime, timedelta

from carecadence.operators import models


def test_histories_are_summed_by_day(spark):
    # Made-up calls, nearly all to one number, some without a number; the last ones are to be scored.
    rows = [(f"a{i:03}", None if i % 10 == 3 else "62811" if i % 10 else "62822", datetime(2024, 1, 1) + timedelta(hours=5 * (i // 2)),
             float(i < 90), float(i % 3 == 0 and i < 90)) for i in range(120)]
    calls = spark.createDataFrame(rows, "attempt_id string, mobile string, attempted_at timestamp, is_train double, label double")
    made = models._prior_rate(calls, "mobile", "number")
    got = {r["attempt_id"]: (r["number_calls_before"], r["number_fail_rate_before"]) for r in made.collect()}
    expected = {}
    for at, row in enumerate(rows):
        before = [r for r in rows[:at] if r[1] == row[1]]
        n, failed = sum(r[3] for r in before), sum(r[3] * r[4] for r in before)
        expected[row[0]] = (n, (failed + 0.15) / (n + 1.0))
    assert got == expected and made.columns == [*calls.columns, "number_calls_before", "number_fail_rate_before"]
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and not re.search(r"\[mobile#\d+\], \[attempted_at", plan)
