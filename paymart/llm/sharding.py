"""Shuffles a corpus into training shards with a two-pass external shuffle.

Pass one scatters all rows over buckets that fit in a task's memory, by a
seeded hash.  Pass two shuffles each bucket with Fisher-Yates (Spark's shuffle
function) and deals the rows out: the row at place p of the whole order goes to
slot p // shards of shard p % shards, so the shards' row counts differ by one at
most and each shard is itself a random order of a random part of the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.common import spread


def shuffled_shards(
    docs: DataFrame, shards: int = 24, seed: int = 0, bucket_bytes: int = 16 << 20, text: str = "text"
) -> DataFrame:
    """docs with `shard` (from 0) and `slot` (from 0, without gaps, in each shard).

    Every row gets a place of its own, repeated rows, null texts and null ids
    too; columns of docs named shard or slot are replaced.  bucket_bytes bounds what a task holds at once, for texts of any length
    up to that size.  An empty table gives an empty result.
    """
    total = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text))).first()
    buckets = max(1, -(-((total[1] or 0) + 64 * total[0]) // bucket_bytes))
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.select(F.struct(*columns).alias("row"), spread(*columns, seed=seed).alias("key"))
    rows = rows.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    along = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(along), F.lit(0)).alias("start")
    )
    # A fixed number of tasks and an order within each give the seeded shuffle the same input in every run.
    full = (
        rows.repartition(buckets, "bucket").groupBy("bucket")
        .agg(F.sort_array(F.collect_list(F.struct("key", "row"))).alias("rows"))
        .sortWithinPartitions("bucket")
    )
    dealt = full.select("bucket", F.posexplode(F.shuffle("rows", F.lit(seed))).alias("at", "item"))
    place = F.col("start") + F.col("at")
    return dealt.join(starts, "bucket").select(
        "item.row.*", (place % shards).cast("int").alias("shard"), F.floor(place / shards).alias("slot")
    )


def write_shards(shuffled: DataFrame, path: str, shards: int = 24) -> None:
    """Writes the result of shuffled_shards as one folder of Parquet for each shard, rows in slot order."""
    (
        shuffled.repartitionByRange(shards * 4, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard").parquet(path)
    )
