"""Patient ids of one woman get one label, judged by the identifiers that the job doesn't read."""

import json
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from carecadence import jobs
from carecadence.operators import identity
from carecadence.operators.identity import patient_master_index
from carecadence.sources import schemas
from carecadence.sources.tables import Tables
from tests.test_due_list_cases import obs_row


def record(patient, name, phone, district="North"):
    # Invented patient data for the test.
    row = dict(zip(schemas.OBSERVATIONS.fieldNames(), obs_row("M", name=name), strict=True))
    telecoms = [json.dumps({"value": phone})] if phone else None
    return tuple((row | {"patient_id": patient, "telecoms": telecoms, "district": district}).values())


def test_links_need_a_name_and_a_phone_or_place(spark):
    rows = [record("a", "Siti  Ayu", "0811223344"), record("b", "SITI AYU", "62811223344; 0899887766"), record("c", "Siti Ayu", "0899887766"),
            record("d", "Dewi", "0811223344"), record("e", "Siti Ayu", "0855555555"),
            record("f", "Rina", None), record("g", "rina", None, "Puskesmas North"), record("h", "Rina", None, "South"),
            record("i", None, "0811223344"), record("j", "Rina", "0844444444"), record(None, "Rina", None), record("a", "Siti  Ayu", "0811223344")]
    got = patient_master_index(spark.createDataFrame(rows, schemas.OBSERVATIONS)).collect()
    assert sorted(map(tuple, got)) == [("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "e"), ("f", "f"), ("g", "f"),
                                       ("h", "h"), ("i", "i"), ("j", "j")]


def test_repeated_contact_data_is_normalised_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(texts: pd.Series) -> pd.Series:
        seen.add(int(texts.notna().sum()))
        return texts.str.lower()

    monkeypatch.setattr(identity, "normalised_name", F.pandas_udf(counted, "string"))
    rows = spark.createDataFrame([record("a", "Siti", "0811223344"), record("b", "SITI", "0811223344")], schemas.OBSERVATIONS)
    got = patient_master_index(rows.crossJoin(spark.range(500)).drop("id")).collect()
    assert sorted(map(tuple, got)) == [("a", "a"), ("b", "a")]
    assert seen.value == 4  # a name and a number of each patient


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_labels_agree_with_identifiers(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    known = F.upper(F.trim("identifier"))
    truth = (Tables(spark, folder).observations().select("patient_id", known.alias("identifier")).distinct()
             .where("patient_id IS NOT NULL AND identifier NOT IN ('', '0000000000000000')").collect())
    person = {r["patient_id"]: r["person"] for r in jobs.patient_master_index(spark, folder).collect()}

    def pairs(labels):
        groups = {}
        for patient, label in labels:
            groups.setdefault(label, set()).add(patient)
        return {p for group in groups.values() for p in combinations(sorted(group), 2)}

    true = pairs((r["patient_id"], r["identifier"]) for r in truth)
    found = pairs((r["patient_id"], person[r["patient_id"]]) for r in truth)
    assert len(true & found) >= 0.9 * len(true) and len(true & found) >= 0.95 * len(found), (len(true), len(found), len(true & found))
    print(scale, len(true), len(found), len(true & found))
