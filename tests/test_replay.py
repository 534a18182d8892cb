"""Past days replayed with what was known then, on hand-made records."""

from datetime import date, datetime, timedelta

from carecadence.plans.replay import lost_to_late_records, reminder_volume_forecast
from carecadence.sources import schemas
from tests.test_due_list_cases import S, _condition, comp_lmp, comp_weeks, obs_row

# Monday 29 January 2024, and an LMP that makes a mother due on it every fourth week.
DAY, LMP = date(2024, 1, 29), "2023-11-07"


def record(name, stored, reading, visit="2024-01-25", district="North"):
    row = dict(zip(schemas.OBSERVATIONS.fieldNames(), obs_row(name, [reading], visit=visit), strict=True))
    row |= {"observation_id": f"{name}{stored}", "last_updated": stored, "district": district}
    return tuple(row.values())


def tables(spark, rows, conditions=()):
    return spark.createDataFrame(rows, schemas.OBSERVATIONS), spark.createDataFrame(list(conditions), schemas.CONDITIONS)


def test_late_records_lose_reminders_or_cause_needless_ones(spark):
    in_time, late = datetime(2024, 1, 26), datetime(2024, 1, 29, 17, 30)  # already the 30th in Jakarta
    rows = [record("on time", in_time, comp_lmp(LMP)), record("late", late, comp_lmp(LMP)),
            # Once the late reading of 41 weeks is known, this mother is no longer reminded.
            record("over", in_time, comp_lmp(LMP)), record("over", late, comp_weeks(41))]
    one_day = S.replace(backfill_start=DAY, backfill_end=DAY)
    got = lost_to_late_records(*tables(spark, rows * 2), one_day).collect()
    assert {(r["as_of"], r["identifier"], r["change"]) for r in got} == {(DAY, "late", "lost"), (DAY, "over", "needless")}
    soon = [r[:1] + (in_time,) + r[2:] for r in rows]
    assert lost_to_late_records(*tables(spark, soon), one_day).count() == 0


def test_forecast_repeats_the_weekdays_of_past_weeks(spark):
    cutoff = date(2024, 2, 4)
    rows = [record("a", datetime(2024, 1, 26), comp_lmp(LMP)), record("b", datetime(2024, 1, 26), comp_lmp(LMP)),
            record("late", datetime(2024, 2, 1), comp_lmp(LMP)), record("unknown yet", datetime(2024, 2, 5), comp_lmp(LMP), district="East"),
            record("not due", datetime(2024, 1, 26), comp_lmp("2023-11-01"), visit="2023-12-25", district=None)]
    s = S.replace(forecast_cutoff=cutoff, forecast_weeks=2)
    got = {(r["due_date"], r["district"]): r["expected"] for r in reminder_volume_forecast(*tables(spark, rows), s).collect()}
    days = [cutoff + timedelta(days=d) for d in range(1, 29)]
    assert got == {(d, name): 1.0 if name and d.weekday() == 0 else 0.0 for d in days for name in ("North", None)}
