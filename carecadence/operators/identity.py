"""Linking a mother's records across servers through phones and names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecadence.functions.json import json_scalar
from carecadence.functions.text import normalised_name
from carecadence.operators.components import connected_components
from carecadence.operators.readings import telecom_values
from carecadence.storage import checkpoint_root


def identity_clusters(obs: DataFrame) -> DataFrame:
    """Groups of identifiers linked by shared phone values, however long the chain.

    Identifiers and phone values are the nodes of one graph. A cluster is named after its
    smallest identifier; an identifier without a phone value is a cluster of its own.
    """
    known = obs.where(F.col("identifier").isNotNull())
    # The prefixes keep both kinds of node apart and put identifiers first.
    links = (known.select(F.concat(F.lit("i"), "identifier").alias("mother"), F.explode(telecom_values()).alias("telecom"))
                  .where(F.col("telecom") != "").select("mother", F.concat(F.lit("t"), "telecom").alias("phone")))
    found = (connected_components(links, "mother", "phone").where(F.col("node").startswith("i"))
             .select(F.substring("node", 2, 2 ** 31 - 1).alias("_id"), F.substring("component", 2, 2 ** 31 - 1).alias("_first")))
    labels = (known.select("identifier").distinct().join(found, F.col("identifier") == F.col("_id"), "left")
                   .select("identifier", F.coalesce("_first", "identifier").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("identifier", F.col("label").alias("cluster"), "size")


def _known_facts(obs: DataFrame) -> DataFrame:
    """(patient_id, kind, value): the names, telecoms and districts on record for each patient.

    Records repeat the same contact data, so the JSON is parsed and the text normalised only after
    repeats are dropped. The facts are stored: the table is read once, whatever is asked of them.
    Each patient has at least one row; its value may be NULL.
    """
    checkpoint_root(obs.sparkSession)

    def of_kind(kind, column):
        return F.coalesce(F.transform(column, lambda raw: F.struct(F.lit(kind).alias("kind"), raw.alias("raw"))), F.array())

    each = F.concat(of_kind("name", F.col("names")), of_kind("telecom", F.col("telecoms")), of_kind("district", F.array("district")))
    facts = (obs.where(F.col("patient_id").isNotNull()).select("patient_id", F.inline(each)).distinct()
                .select("patient_id", "kind", "raw", F.when(F.col("kind") == "name", json_scalar("raw", "$.text"))
                        .when(F.col("kind") == "telecom", json_scalar("raw", "$.value")).alias("text")))
    district = F.trim(F.regexp_replace(F.lower("raw"), r"^\s*puskesmas\s+", ""))
    return facts.select("patient_id", "kind", F.when(F.col("kind") == "district", district)
                        .otherwise(normalised_name("text")).alias("value")).checkpoint()


def patient_master_index(obs: DataFrame) -> DataFrame:
    """Label patient ids, of any server, that belong to one woman; identifiers are not used.

    Two patient ids are linked when they share a name and a phone number: families share phones and
    many women a name, but rarely both. Women without any number are linked by name and district.
    Names compare without case, spacing and Unicode form, numbers without the country's prefix.
    ``person`` is the smallest patient id of the group.
    """
    facts = _known_facts(obs)

    def known_by(kind, name):
        return facts.where((F.col("kind") == kind) & (F.col("value") != "")).select("patient_id", F.col("value").alias(name)).distinct()

    names = known_by("name", "name")
    digits = F.explode(F.regexp_extract_all("value", F.lit(r"[0-9]{6,}"), F.lit(0)))
    numbers = (known_by("telecom", "value").select("patient_id", digits.alias("number"))
               .select("patient_id", F.regexp_replace("number", "^(?:62|0)", "").alias("number")).distinct())
    places = known_by("district", "district").join(numbers, "patient_id", "left_anti")
    # A patient and what she is known by are the nodes of one graph, so no pairs are formed.
    by_number = names.join(numbers, "patient_id").select("patient_id", F.struct(F.lit("number"), "name", "number").alias("key"))
    by_place = names.join(places, "patient_id").select("patient_id", F.struct(F.lit("place"), "name", "district").alias("key"))
    links = by_number.select("patient_id", F.to_json("key").alias("key")).unionByName(
        by_place.select("patient_id", F.to_json("key").alias("key")))
    found = (connected_components(links.select(F.concat(F.lit("i"), "patient_id").alias("patient"),
                                               F.concat(F.lit("k"), F.sha2("key", 256)).alias("key")), "patient", "key")
             .where(F.col("node").startswith("i"))
             .select(F.substring("node", 2, 2 ** 31 - 1).alias("patient_id"), F.substring("component", 2, 2 ** 31 - 1).alias("first")))
    return (facts.select("patient_id").distinct().join(found, "patient_id", "left")
                 .select("patient_id", F.coalesce("first", "patient_id").alias("person")))
