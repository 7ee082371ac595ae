"""Exact percentiles per group without gathering a group in one task.

Spark's exact percentile aggregate merges every distinct value of a group on
one reducer.  Here the values are sorted globally instead: a range-partitioned
sort splits even a huge group over many tasks, each row learns its position in
its group from small per-partition counts, and only the rows at the ranks an
interpolation needs are picked out by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.operators.rates import bounded_broadcast
from paymart.sources import scratch

# Bits of monotonically_increasing_id that hold the row index within a partition.
_ROW_BITS = 33

# Groups x requested ranks broadcast into the picking join.
TARGET_BROADCAST_LIMIT = 5_000_000


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """keys, n (non-null values) and one column per name in probs: the percentile with
    linear interpolation between closest ranks (rank p * (n - 1), as numpy's default)."""
    spark = df.sparkSession
    scratch.checkpoint_root(spark)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ordered = vals.orderBy(*keys, "_v").select("*", F.monotonically_increasing_id().alias("_id"))
    # Materialise once, so every branch below sees the same partitioning of the sort.
    ordered = ordered.checkpoint()
    ordered = ordered.select(
        *keys, "_v",
        F.shiftright("_id", _ROW_BITS).alias("_part"),
        F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1).alias("_row"),
    )
    per_part = ordered.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    per_part = per_part.select(
        *keys, "_part", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("n"),
    )
    positioned = ordered.join(bounded_broadcast(per_part, TARGET_BROADCAST_LIMIT), [*keys, "_part"]).select(
        *keys, "_v", (F.col("_offset") + F.col("_row") - F.col("_first")).alias("_pos")
    )
    groups = per_part.select(*keys, "n").distinct()
    wanted = []
    for name, p in probs.items():
        r = F.lit(p) * (F.col("n") - 1)
        wanted.append(groups.select(
            *keys, "n", F.lit(name).alias("_name"), F.floor(r).alias("_lo"), F.ceil(r).alias("_hi"),
            (r - F.floor(r)).alias("_frac"),
        ))
    targets = wanted[0]
    for w in wanted[1:]:
        targets = targets.unionByName(w)
    needed = targets.select(*keys, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_pos")).distinct()
    picked = positioned.join(bounded_broadcast(needed, TARGET_BROADCAST_LIMIT), [*keys, "_pos"], "left_semi")
    lo = picked.select(*keys, F.col("_pos").alias("_lo"), F.col("_v").alias("_vlo"))
    hi = picked.select(*keys, F.col("_pos").alias("_hi"), F.col("_v").alias("_vhi"))
    values = targets.join(lo, [*keys, "_lo"]).join(hi, [*keys, "_hi"]).select(
        *keys, "n", "_name", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("_q")
    )
    return values.groupBy(*keys, "n").pivot("_name", list(probs)).agg(F.first("_q"))
