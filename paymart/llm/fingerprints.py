"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once.  The top bits of a hash choose one of 128
bins and each bin keeps its smallest hash.  An empty bin copies a bin that is not
empty, drawn anew for each bin by a hash of both numbers, which keeps the share of
equal bins an unbiased and low-variance estimate of Jaccard similarity (optimal
densification).  Only the low eight bits of each bin are stored; likeness()
corrects for bins that agree by accident.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.common import SPACE, stored

BINS_LOG2 = 7
BITS = 8
_BINS = 1 << BINS_LOG2


def with_fingerprint(rows: DataFrame, text: str, name: str, width: int = 5) -> DataFrame:
    """Adds the fingerprint of a text column: _BINS bytes in lowercase hex.

    Case and the kind of white space don't matter.  A text with fewer words than
    `width` has all its words as its one shingle; a null text, or one without
    words, has a fingerprint of zeros.
    """
    bin_of = lambda h: F.shiftrightunsigned(h, 64 - BINS_LOG2)
    low = lambda h: h.bitwiseAND(F.lit((1 << BITS) - 1))
    words = F.transform(
        F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SPACE), lambda w: w != ""), lambda w: F.xxhash64(w)
    )
    last = F.greatest(F.lit(0), F.size("_words") - width)
    shingles = F.when(F.size("_words") == 0, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(width)]))
    )
    # Every bin also holds the largest number that belongs to it, which comes first only where no shingle fell.
    largest = lambda h: h.bitwiseOR(F.lit((1 << (64 - BINS_LOG2)) - 1))
    blanks = F.array(*[F.lit((b << (64 - BINS_LOG2)) - 1) for b in range(1 - _BINS // 2, _BINS // 2 + 1)])
    first = lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get("_sorted", i - 1)))
    # A donor's draw with the donor's own low bits in place of the draw's: the smallest one names the byte to copy.
    drawn = lambda j: F.array_min(
        F.transform("_donors", lambda h: F.xxhash64(j, bin_of(h)).bitwiseAND(F.lit(-1 << BITS)).bitwiseOR(low(h)))
    )
    byte = lambda h: F.when(h != largest(h), low(h)).otherwise(F.coalesce(low(drawn(bin_of(h))), F.lit(0)))
    # Sorted as signed numbers, the upper half of the bins comes first.
    half = _BINS // 2
    return (
        rows.withColumn("_words", words)
        .withColumn("_sorted", F.sort_array(F.concat(shingles, blanks)))
        .withColumn("_least", F.filter("_sorted", first))
        .withColumn("_donors", F.filter("_least", lambda h: h != largest(h)))
        .withColumn("_bytes", F.transform("_least", lambda h: F.lpad(F.hex(byte(h)), 2, "0")))
        .withColumn(name, F.lower(F.concat(
            F.array_join(F.slice("_bytes", half + 1, half), ""), F.array_join(F.slice("_bytes", 1, half), "")
        )))
        .drop("_words", "_sorted", "_least", "_donors", "_bytes")
    )


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the shingle sets behind two fingerprints."""
    same = F.aggregate(
        F.sequence(F.lit(0), F.lit(_BINS - 1)), F.lit(0),
        lambda n, i: n + (F.substring(one, 2 * i + 1, F.lit(2)) == F.substring(other, 2 * i + 1, F.lit(2))).cast("int"),
    )
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (same / _BINS - chance) / (1 - chance))


def next_ids(docs: DataFrame) -> DataFrame:
    """(doc_id, next_id): the next smaller id, and for the smallest the largest, over distinct ids that aren't null.

    The ids are sorted over the whole cluster; each part finds its own
    successors, and only its last id looks at the first one of the next part.
    """
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.desc("doc_id"))
    parts = stored(ids.withColumn("part", F.spark_partition_id()), "ordered-ids")
    firsts = parts.groupBy("part").agg(F.max("doc_id").alias("first"))
    along = Window.orderBy("part")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("first").over(along), F.max("first").over(whole)).alias("after"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return parts.withColumn("inside", inside).join(after, "part").select(
        "doc_id", F.coalesce("inside", "after").alias("next_id")
    )


def with_next_opening(docs: DataFrame, share: int = 3) -> DataFrame:
    """(doc_id, text, next_id, opening): opening is what replaces the last 1/share of the text.

    It is as many characters from the start of the next document, or all of it
    if that is shorter.  Null texts count as empty; a document without an id has
    no next one.  Both joins take the texts dealt by doc_id, so Spark shuffles
    them once; openings alone travel again.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    wanted = F.floor(F.length("text") / share).cast("int")
    longest = docs.groupBy("doc_id").agg(F.max(F.floor(F.coalesce(F.length("text"), F.lit(0)) / share)).cast("int").alias("wanted"))
    asked = longest.join(next_ids(docs), "doc_id").withColumnRenamed("doc_id", "asking")
    heads = known.join(asked, known["doc_id"] == asked["next_id"]).select(
        "asking", F.struct("next_id", F.substring("text", F.lit(1), F.col("wanted")).alias("head")).alias("next")
    )
    heads = heads.groupBy("asking").agg(F.max("next").alias("next"))
    opening = F.substring("next.head", F.lit(1), wanted)
    found = known.join(heads, known["doc_id"] == heads["asking"]).select("doc_id", "text", "next.next_id", opening.alias("opening"))
    alone = texts.where("doc_id IS NULL").select("doc_id", "text", F.lit(None).cast("bigint").alias("next_id"), F.lit("").alias("opening"))
    return found.unionByName(alone)
