"""Approximate counts and quantiles in one pass over the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Log2 of the sketch's buckets: exact on small groups, about 0.6% standard error on large ones.
SKETCH_BITS = 15


def approx_distinct(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per group, an estimate of distinct non-NULL ``value``s from sketches merged map-side."""
    sketch = F.hll_sketch_agg(value, SKETCH_BITS)
    return df.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(out))


def approx_quantiles(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group, approximate median and 90th percentile (rank error under 0.01%) and exact size."""
    q = F.percentile_approx(value, [0.5, 0.9], 10000)
    return (df.where(F.col(value).isNotNull()).groupBy(*keys)
              .agg(q.alias("_q"), F.count(F.lit(1)).alias("group_size"))
              .select(*keys, F.col("_q")[0].alias("median_ga"), F.col("_q")[1].alias("p90_ga"),
                      "group_size"))
