"""Exact deduplication of texts with a two-pass Bloom filter.

The first pass hashes every text and marks, in a blocked Bloom filter, the bit
positions that more than one row has set.  The second pass tests each row
against it: a row with a position that nobody else set has a text that occurs
once, and passes straight through.  Only the rest, true copies and a few
accidental hits, is shuffled and grouped by the full SHA-256.

The filter is broadcast and never exceeds `filter_bytes`.  On a corpus too large
for it more rows count as possibly repeated; results stay exact, and what
shuffles is still only an id and a digest for each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.common import SPACE, stored

BLOCK_BITS = 8 * 4096  # of one bitmap made by bitmap_construct_agg


def text_digest(text: str = "text") -> Column:
    """SHA-256 of the text with each run of white space as one blank; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " "), 256))


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(blocks))


def _bits() -> list[Column]:
    """Two positions within the block, from digest bytes that have no part in choosing it."""
    spot = lambda start: F.conv(F.hex(F.substring("digest", start, 2)), 16, 10).cast("int") % BLOCK_BITS
    return [spot(1), spot(3)]


def repeat_filter(digests: DataFrame, blocks: int) -> DataFrame:
    """(block, bitmap): the positions that at least two rows have set."""
    spots = digests.select(_block(blocks).alias("block"), F.explode(F.array(*_bits())).alias("bit"))
    seen = spots.groupBy("block", "bit").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return seen.groupBy("block").agg(F.bitmap_construct_agg(F.col("bit").cast("bigint")).alias("bitmap"))


def possibly_repeated(rows: DataFrame, seen: DataFrame, blocks: int) -> DataFrame:
    """Adds `repeated`: whether the filter holds both positions of the row's digest."""
    filters = F.broadcast(seen.withColumnRenamed("block", "_block").withColumnRenamed("bitmap", "_bitmap"))
    byte = lambda bit: F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = lambda bit: F.getbit(byte(bit), bit % 8) == 1
    tested = rows.join(filters, _block(blocks) == F.col("_block"), "left")
    both = is_set(_bits()[0]) & is_set(_bits()[1])
    return tested.withColumn("repeated", F.coalesce(both, F.lit(False))).drop("_block", "_bitmap")


def _filter_blocks(rows: int, filter_bytes: int) -> int:
    return max(1, min(filter_bytes // 4096, -(-rows * 32 // BLOCK_BITS)))


def copy_groups(docs: DataFrame, filter_bytes: int = 64 << 20) -> DataFrame:
    """One row for each row of docs: doc_id, keep_id, group_size, kept, text_sha256.

    keep_id is the smallest doc_id with an equal text; rows with that id are
    kept.  Null texts equal empty ones.  Rows that repeat an id and its text are
    all counted and all kept here.  Null ids are never chosen unless a text has
    no other.  An empty table gives an empty result.
    """
    digests = stored(docs.select("doc_id", text_digest().alias("digest")), "digests")
    blocks = _filter_blocks(digests.count(), filter_bytes)
    tested = possibly_repeated(digests, repeat_filter(digests, blocks), blocks)
    single = tested.where(~F.col("repeated")).select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size")
    )
    shuffled = tested.where("repeated").select("doc_id", "digest")
    groups = shuffled.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return single.unionByName(shuffled.join(groups, "digest")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, filter_bytes: int = 64 << 20) -> DataFrame:
    """docs with one row for each distinct text, the one with the smallest doc_id.

    Rows whose text occurs once keep their place; only possible copies shuffle,
    as one candidate for each task and text.
    """
    columns = docs.columns
    digests = stored(docs.select(text_digest().alias("digest")), "digests")
    blocks = _filter_blocks(digests.count(), filter_bytes)
    hashed = docs.select("doc_id", F.struct(*columns).alias("row"), text_digest().alias("digest"))
    tested = possibly_repeated(hashed, repeat_filter(digests, blocks), blocks)
    single = tested.where(~F.col("repeated")).select("row.*")
    first = tested.where("repeated").groupBy("digest").agg(
        F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row")
    )
    return single.unionByName(first.select("row.*"))
