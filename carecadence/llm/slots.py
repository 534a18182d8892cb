"""Sharding through fixed virtual slots.

Records hash into a fixed number of slots, far more than there are shards. A
small map says which shard holds which slot. Balancing edits the map and moves
whole slots; no record is ever hashed anew. Maps are stored by version, so a
reader of an older version still finds every record.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from carecadence.llm.common import col

SLOTS = 8192
#: Bytes that a record takes beside its text.
RECORD_BYTES = 16
#: Shards above the mean are emptied to this share of it before slots are dealt again.
SLACK = 0.9
MAP_SCHEMA = T.StructType([T.StructField("virtual_slot", T.IntegerType()), T.StructField("shard", T.IntegerType())])


def record_bytes(text: Column) -> Column:
    """UTF-8 size of a text (null: 0) plus the fixed size of a record."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def virtual_slot(doc_id: Column, text_crc: Column, slots: int = SLOTS) -> Column:
    """The slot of a record. The text counts too, so rows that share an id spread out."""
    return F.pmod(F.xxhash64(doc_id, text_crc), F.lit(slots)).cast("int")


def slot_loads(records: DataFrame) -> dict[int, int]:
    """Bytes per occupied slot; at most one row per slot reaches the driver."""
    rows = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()
    return {r["virtual_slot"]: r["bytes"] for r in rows}


def even_map(shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The first map: slots dealt to shards in turn."""
    return {slot: slot % shards for slot in range(slots)}


def rebalance(old: dict[int, int], loads: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a slot map until the shards hold nearly the same number of bytes.

    Shards above the mean give slots away until they are a little below it; these go, largest first, to whichever shard is lightest. Slots
    of shards that no longer exist move as well. All other slots stay put.
    """
    mean = sum(loads.values()) / shards
    held: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    moving = []
    for slot, shard in old.items():
        (held[shard] if shard in held else moving).append(slot)
    total = {shard: sum(loads.get(s, 0) for s in slots) for shard, slots in held.items()}
    new = dict(old)
    for shard, slots in held.items():
        if total[shard] <= mean:
            continue
        # Large slots first, down to just below the mean; the small ones fill the last gaps.
        for slot in sorted(slots, key=lambda s: (-loads.get(s, 0), s)):
            size = loads.get(slot, 0)
            if size and total[shard] - size >= SLACK * mean:
                total[shard] -= size
                moving.append(slot)
    lightest = [(size, shard) for shard, size in total.items()]
    heapq.heapify(lightest)
    for slot in sorted(moving, key=lambda s: (-loads.get(s, 0), s)):
        size, shard = heapq.heappop(lightest)
        new[slot] = shard
        heapq.heappush(lightest, (size + loads.get(slot, 0), shard))
    return new


def store_map(spark: SparkSession, folder: str, version: int, slot_map: dict[int, int]) -> None:
    """Write a map as a version of its own; earlier versions stay as they are."""
    (spark.createDataFrame(sorted(slot_map.items()), MAP_SCHEMA).coalesce(1)
          .write.mode("errorifexists").parquet(f"{folder}/version={version}"))


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """The map of one version: one row (virtual_slot, shard) per slot."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}")


def records_of(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """Id, size, text checksum and virtual slot of every row, without the text."""
    sized = docs.select(col(doc_id).alias("doc_id"), record_bytes(col(text)).alias("size"),
                        F.crc32(F.coalesce(col(text), F.lit("")).cast("binary")).alias("text_crc32"))
    return sized.withColumn("virtual_slot", virtual_slot(F.col("doc_id"), F.col("text_crc32"), slots))


def place(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Give every record its shard and its place in it, ``slot``, counted from 0 without gaps.

    Places follow virtual slots, then ids. Each virtual slot is numbered on its own and
    then moved behind the slots before it, so no task ever holds a whole shard. Null ids
    come first; rows alike in every column are numbered in any order.
    """
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slot_map.join(counts, "virtual_slot")
                       .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # The map has one row per virtual slot, a fixed number, so it is always small enough to broadcast.
    return (records.withColumn("at", F.row_number().over(inside) - 1)
                   .join(F.broadcast(offsets), "virtual_slot")
                   .select("doc_id", "size", "text_crc32", "shard",
                           (F.col("offset") + F.col("at")).cast("long").alias("slot"), "virtual_slot"))
