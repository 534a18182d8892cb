"""Column expressions against hand-made values and brute-force definitions."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from carecadence.functions.dates import parse_day, weeks_between
from carecadence.functions.json import json_scalar
from carecadence.functions.text import normalise_name


def sundays_crossed(end: date, start: date) -> int:
    """Brute force: signed count of Sundays in (start, end]."""
    if end >= start:
        return sum(1 for i in range(1, (end - start).days + 1)
                   if (start + timedelta(days=i)).weekday() == 6)
    return -sundays_crossed(start, end)


def test_weeks_between_counts_sundays(spark):
    base = date(2024, 1, 1)
    pairs = [(base + timedelta(days=a), base + timedelta(days=b)) for a in range(0, 60, 3) for b in range(0, 60, 7)]
    df = spark.createDataFrame(pairs, "e date, s date")
    got = df.select("e", "s", weeks_between(F.col("e"), F.col("s")).alias("w")).collect()
    for r in got:
        assert r["w"] == sundays_crossed(r["e"], r["s"]), r


def test_saturday_to_sunday_is_one_week(spark):
    df = spark.createDataFrame([(date(2024, 1, 28), date(2024, 1, 27))], "e date, s date")
    assert df.select(weeks_between(F.col("e"), F.col("s"))).first()[0] == 1


@pytest.mark.parametrize("text,expected", [
    ("2024-01-29", date(2024, 1, 29)), ("2024-1-5", date(2024, 1, 5)), ("2024-01-29 10:00", None),
    ("2023-11-07T00:00:00+07:00", None), (" 2024-01-29", None), ("29/01/2024", None),
    ("2024-02-30", None), ("", None), ("unknown", None), (None, None)])
def test_parse_day_is_strict(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_day(F.col("t"))).first()[0] == expected


@pytest.mark.parametrize("doc,path,expected", [
    ('{"text": "Ibu A"}', "$.text", "Ibu A"), ('{"text": {"a": 1}}', "$.text", None),
    ('{"text": [1]}', "$.text", None), ('{"text": null}', "$.text", None), ('{}', "$.text", None),
    ('{"text": "{not json"}', "$.text", "{not json"), ('"2023-11-07"', "$", "2023-11-07"),
    ('null', "$", None), ('{"value": 27.5}', "$.value", "27.5")])
def test_json_scalar(spark, doc, path, expected):
    df = spark.createDataFrame([(doc,)], "j string")
    assert df.select(json_scalar(F.col("j"), path)).first()[0] == expected


def test_normalise_name():
    # Made-up names for the test.
    assert normalise_name("  SITI  Aminah ") == normalise_name("siti aminah")
    assert normalise_name("José") == normalise_name("José")
    assert normalise_name(None) is None
