"""Mixes sources to target weights along a time-varying curriculum.

Each source has a weight that moves linearly from a start to an end value over
training time 0 to 1.  Its integral is the source's share of all words; the
cumulative demand D(t) says how many of its words training has asked for by
time t.  The documents of a source, in a seeded order, form a stream of words
that starts again when it ends.  A document whose middle lies at word x of that
stream is due at the time t with D(t) = x, and not at all if x lies beyond the
total demand.  Sorting by t gives the training order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.common import WORD, running_totals, spread

#: Start and end weight by a source's place in code-point order, repeating; they average 5, 2 and 1.
SCHEDULE = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def word_count(text: str = "text") -> Column:
    """Number of words in the text; null has none."""
    marks = F.translate(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WORD, "x"), " \t\n\x0b\f\r", "")
    return F.length(marks).cast("bigint")


def targets(sizes: Sequence[int], weights: Sequence[float], most: float = 3.0) -> list[float]:
    """Shares the sum of sizes by weight; none gets over `most` times its size, and the excess is shared anew."""
    out, left = [0.0] * len(sizes), [i for i, s in enumerate(sizes) if s > 0]
    rest = float(sum(sizes))
    while left:
        total = sum(weights[i] for i in left)
        full = [i for i in left if rest * weights[i] / total > most * sizes[i]]
        if not full:
            for i in left:
                out[i] = rest * weights[i] / total
            break
        for i in full:
            out[i] = most * sizes[i]
        rest -= sum(out[i] for i in full)
        left = [i for i in left if i not in full]
    return out


def source_demand(docs: DataFrame, schedule: Sequence[tuple[float, float]] = SCHEDULE, most: float = 3.0) -> DataFrame:
    """(source, source_size, target, bend) for each source of docs (source, size).

    Sources are a small dimension, so their sizes come to the driver, where the
    targets are worked out.  bend is the curvature of the demand over time.
    """
    found = [(r[0], int(r[1])) for r in docs.groupBy("source").agg(F.sum("size")).collect()]
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    ramps = [schedule[i % len(schedule)] for i in range(len(found))]
    shares = targets([s for _, s in found], [(a + b) / 2 for a, b in ramps], most)
    rows = [(name, size, share, (a - b) / (a + b)) for (name, size), share, (a, b) in zip(found, shares, ramps)]
    return docs.sparkSession.createDataFrame(rows, "source string, source_size bigint, target double, bend double")


def due_time(share: Column, bend: Column) -> Column:
    """Inverts the demand: the time t in 0..1 at which the given share of a source's words has been asked for.

    The share due by time t is (1 + bend) t - bend t^2.
    """
    up = 1 + bend
    return 2 * share / (up + F.sqrt(F.greatest(F.lit(0.0), up * up - 4 * bend * share)))


def scheduled(docs: DataFrame, seed: int = 0, schedule: Sequence[tuple[float, float]] = SCHEDULE, most: float = 3.0) -> DataFrame:
    """docs with source_size, target and times: when each document is due, once for each repeat.

    docs needs doc_id, source and size, its number of words.  A document that is not taken has an
    empty times.  Null texts and texts without words have size 0 and are never
    taken.  Null sources form a source of their own, last in order.  The order
    depends only on doc_id, text size and seed; equal rows get places of their own.
    """
    sized = docs.withColumn("_order", spread("doc_id", seed=seed))
    demand = F.broadcast(source_demand(sized.select("source", "size"), schedule, most).withColumnRenamed("source", "_source"))
    placed = running_totals(sized, ["source"], F.col("size"), ["_order", "doc_id", "size"], "_at")
    middle = F.col("_at") + F.col("size") / 2
    repeats = F.transform(
        F.sequence(F.lit(0), F.lit(int(most))), lambda k: (middle + k * F.col("source_size")) / F.col("target")
    )
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), F.filter(repeats, lambda x: x < 1)).otherwise(
        F.array().cast("array<double>")
    )
    return (
        placed.join(demand, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("times", F.transform(taken, lambda x: due_time(x, F.col("bend"))))
        .drop("_source", "_order", "_at", "bend")
    )


def mixed_corpus(docs: DataFrame, seed: int = 0, **schedule) -> DataFrame:
    """The documents that the mix takes, repeats included, range-sorted by training time; columns as in docs."""
    columns = docs.columns
    whole = docs.select("doc_id", "source", word_count().alias("size"), F.struct(*columns).alias("row"))
    times = scheduled(whole, seed, **schedule).select("row", F.explode("times").alias("_time"))
    return times.orderBy("_time", F.col("row.doc_id")).select("row.*")
