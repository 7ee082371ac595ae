"""What the corpus operators share: documents, stored intermediates, running totals, word hashing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paymart.sources import scratch

#: The white space that separates words: a blank, and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """rows, written to the session's shared checkpoint folder and read back.

    Cuts lineage, so that an executor lost later costs no recomputation of
    what came before, and lets later reads take single columns.
    """
    path = scratch.new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread(*cols: str | Column, seed: int = 0) -> Column:
    """A 64-bit hash that orders rows as if at random, alike in every run."""
    return F.xxhash64(F.lit(seed), *cols)


def running_totals(
    rows: DataFrame, groups: Sequence[str], weight: Column, order: Sequence[str], name: str, bucket_rows: int = 20_000
) -> DataFrame:
    """Adds `name`: the sum of weight over the rows of the same group that come before each row.

    Rows are ordered by bucket, then by `order`.  The first column of `order`
    must be a hash, so that buckets of any group stay near bucket_rows rows.
    Each bucket is summed by itself and only the bucket sums, one row for each
    group and bucket, are summed along the whole group; a group with a third of
    all rows is therefore spread over all tasks.  Rows that tie in all of
    `order` still get disjoint ranges.
    """
    buckets = max(1, -(-rows.count() // bucket_rows))
    dealt = rows.withColumns({"_bucket": F.pmod(F.col(order[0]), F.lit(buckets)), "_weight": weight})
    if buckets > 1:
        # As many partitions as there are buckets at most: the same exchange serves the sums and the rows.
        dealt = dealt.repartition(*groups, "_bucket")
    sums = dealt.groupBy(*groups, "_bucket").agg(F.sum("_weight").alias("_sum"))
    along = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(g).alias(f"_of_{g}") for g in groups], F.col("_bucket").alias("_in"),
        F.coalesce(F.sum("_sum").over(along), F.lit(0)).alias("_start"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = dealt.withColumn("_before", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
    same = F.col("_bucket") == F.col("_in")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return (
        ranked.join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_before"))
        .drop("_bucket", "_weight", "_in", "_start", "_before", *[f"_of_{g}" for g in groups])
    )


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few rows, which bounds the Python objects that a task holds at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


class WordHashes(dict):
    """word (bytes) -> 64-bit hash, kept while a task runs and emptied when it holds `limit` words."""

    limit = 200_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A second hash of 64-bit hashes (an add, xor-shift and multiply finaliser)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words of the text, A-Z taken as a-z.

    A text with fewer words has its whole word sequence as its one shingle; one
    without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - width + 1)
    out = np.full(n, min(width, len(h)), np.uint64)
    for k in range(min(width, len(h))):
        out = mixed(out ^ h[k : k + n], k)
    return np.unique(out)
