"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the corpus to its
target. A document appears as often as a Poisson draw with that mean says; the draw
comes from a hash of the document, so a rerun or a retried task repeats it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carecadence.llm.common import col, shared_folder, whole_row

#: Up to so many sources, their rates (about 700 bytes each) go to every task; beyond, rows are shuffled to them.
MOST_SENT = 20_000


def tempered_targets(docs: DataFrame, source: str, size: Column, power: float = 0.5) -> DataFrame:
    """Target weight per source: its size to a power below 1, which lifts small sources."""
    return (docs.groupBy(col(source).alias("source"))
                .agg(F.sum(F.coalesce(size, F.lit(0)).cast("double")).alias("total"))
                .select("source", F.pow("total", F.lit(power)).alias("weight")))


def repetition_rates(docs: DataFrame, targets: DataFrame, source: str, size: Column,
                     growth: float = 1.0) -> DataFrame:
    """Mean repetitions per source that give it its target share of ``growth`` times the corpus.

    ``targets`` has one row (source, weight) per source. A source without a weight, or with
    one that is null or not above 0, gets rate 0; so does a source without content.
    """
    sizes = (docs.groupBy(col(source).alias("source"))
                 .agg(F.sum(F.coalesce(size, F.lit(0)).cast("double")).alias("total")))
    wanted = targets.select(F.col("source").alias("wanted"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    each = sizes.join(wanted, sizes["source"].eqNullSafe(wanted["wanted"]), "left").select(
        "source", "total", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    # One row per source, read several times from here on.
    path = shared_folder(docs.sparkSession, "source-sizes")
    each.write.parquet(path)
    each = docs.sparkSession.read.schema(each.schema).parquet(path)
    # Two numbers; shares count only sources that have something to repeat.
    whole = each.agg(F.sum("total"), F.sum(F.when(F.col("total") > 0, F.col("weight")))).first()
    scale = growth * whole[0] / whole[1] if whole[0] and whole[1] else 0.0
    return each.select("source", F.coalesce(F.try_divide(F.col("weight") * scale, "total"), F.lit(0.0)).alias("rate"))


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) from a hash of the keys, with 53 random bits."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11).cast("double") * F.lit(2.0 ** -53)


#: A larger mean is drawn as a sum of draws with this one, whose distribution stays within doubles.
_MEAN = 16.0
_TERMS = 80


def _cumulated(mean: Column) -> Column:
    """P(X <= k) for k from 0 on, for a Poisson X; 80 terms reach past 1 - 2**-53 for means up to 16."""
    def step(s: Column, k: Column) -> Column:
        term = s["term"] * mean / k
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"),
                        F.concat(s["all"], F.array(s["sum"] + term)).alias("all"))

    first = F.exp(-mean)
    start = F.struct(first.alias("term"), first.alias("sum"), F.array(first).alias("all"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, step)["all"]


def repeat_documents(docs: DataFrame, rates: DataFrame, source: str, keys: list[str], seed: int = 0) -> DataFrame:
    """Each row of ``docs`` as often as its Poisson draw says, in a globally shuffled order.

    ``rates`` has one row (source, rate) per source. ``keys`` name the columns that tell
    documents apart; rows alike in all of them share one draw. Null sources match a null
    rate row. Columns are those of ``docs``. Every row draws anew for each 16 in its rate.
    """
    parts = F.greatest(F.ceil(F.col("rate") / _MEAN), F.lit(1)).cast("int")
    tables = rates.select(F.col("source").alias("wanted"), parts.alias("parts"),
                          _cumulated(F.col("rate") / parts).alias("cumulated"))
    if rates.limit(MOST_SENT + 1).count() <= MOST_SENT:
        tables = F.broadcast(tables)
    key = F.xxhash64(F.lit(seed), *[col(k) for k in keys])
    rows = docs.select(whole_row(docs), key.alias("key"), col(source).alias("source"))
    rows = rows.join(tables, rows["source"].eqNullSafe(tables["wanted"]))
    # Inversion: the draw is the number of cumulated probabilities that lie at or below u.
    drawn = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda total, part: total + F.size(
        F.filter("cumulated", lambda c: c <= uniform(F.col("key"), part))))
    copies = rows.withColumn("drawn", drawn).select("document", "key", F.explode_outer(
        F.when(F.col("drawn") > 0, F.sequence(F.lit(1), F.col("drawn")))).alias("copy")).where(F.col("copy").isNotNull())
    # Rows go to random partitions and stand there in random order: a uniform shuffle of the whole.
    return (copies.withColumn("place", F.xxhash64(F.lit("place"), "key", "copy")).repartition("place")
                  .sortWithinPartitions("place").select("document.*"))
