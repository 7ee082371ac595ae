"""Scores texts with a hierarchical Pitman-Yor language model.

Every word is a context, and every context is a restaurant: its customers are the
words seen right after it, its tables send one customer each to the parent
restaurant, which all contexts share and which falls back on a uniform guess over
the vocabulary.  Pairs of words, contexts and words are rows of tables, so the
number of restaurants grows with the corpus.

Seating is sampled by Gibbs sweeps.  A gamma variable drawn for each restaurant makes
its dishes independent, so that all pairs can be seated at once: the number of tables
of a pair is drawn from its distribution given the pair's customers, that variable and
the parent's probability of the word, by generalised Stirling numbers.  A pair seen
once always has one table and is only counted.  A text's score averages the predictive
probabilities of the last sweeps.

Scoring looks up frequent pairs in a table of fixed size that every task has, and
joins only the rarer ones, none of which is frequent enough to crowd a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.common import WordHashes, mixed, stored


def _tokens(texts: list[bytes | None], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in a row, each text followed by an end token, and where each text starts."""
    end = hashes[b""]
    parts = []
    for text in texts:
        words = (text or b"").lower().split()
        words.append(b"")
        parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
    starts = np.cumsum([0] + [len(p) for p in parts])[:-1]
    return np.concatenate([np.array([end], np.uint64), *parts]), starts


def _pair(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One hash for each context and word."""
    return mixed(mixed(context) ^ word)


def _pairs(texts: DataFrame) -> DataFrame:
    """(context, word, n): how often each word follows each context."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            if not batch.num_rows:
                continue
            tokens, _ = _tokens(batch.column(0).cast(pa.binary()).to_pylist(), hashes)
            context, word = tokens[:-1], tokens[1:]
            _, first, n = np.unique(_pair(context, word), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(context[first].view(np.int64)), pa.array(word[first].view(np.int64)), pa.array(n.astype(np.int64))],
                names=["context", "word", "n"],
            )

    found = texts.select("text").mapInArrow(read, "context bigint, word bigint, n bigint")
    return found.groupBy("context", "word").agg(F.sum("n").alias("n"))


@lru_cache(maxsize=4)
def _stirling(discount: float, most: int) -> list[np.ndarray]:
    """Row c - 1: logs of the weights of 1 to c tables for c customers, less the largest; for c up to `most`."""
    rows = [np.zeros(1)]
    for c in range(1, most):
        tables = np.arange(1, c + 1)
        stay = np.append(rows[-1] + np.log(c - discount * tables), -np.inf)
        row = np.logaddexp(stay, np.append(-np.inf, rows[-1]))
        rows.append(row - row.max())
    return rows


def _many(customers: np.ndarray, openness: np.ndarray, discount: float) -> np.ndarray:
    """Mean number of tables beside the first for very many customers.

    Tables of all sizes are then nearly independent Poisson counts, thinned so
    that their customers add up: openness * (1 - u) * u ** (discount - 1) = customers.
    """
    low, high = np.full(len(customers), -700.0), np.zeros(len(customers))
    for _ in range(60):
        log_u = (low + high) / 2
        over = np.log(openness) + np.log(-np.expm1(log_u)) + (discount - 1) * log_u > np.log(customers)
        low, high = np.where(over, log_u, low), np.where(over, high, log_u)
    return openness * -np.expm1(discount * low) / discount


def seat(customers: np.ndarray, openness: np.ndarray, discount: float, rng: np.random.Generator, most: int = 500) -> np.ndarray:
    """Draws the number of tables that the customers of each dish take.

    The chance of t tables is in proportion to openness ** t times the
    generalised Stirling number of customers and t.  Dishes with more than
    `most` customers follow the limit for many customers.
    """
    tables = np.ones(len(customers))
    openness = np.maximum(openness, 1e-300)
    order = np.argsort(customers, kind="stable")
    counts, first = np.unique(customers[order], return_index=True)
    for c, at in zip(counts, np.split(order, first[1:])):
        if c > most:
            at = order[np.searchsorted(customers[order], c) :]
            tables[at] = np.minimum(customers[at], 1 + rng.poisson(_many(customers[at], openness[at], discount)))
            break
        if c < 2:
            continue
        # Some million weights at a time.
        for some in np.array_split(at, 1 + len(at) * int(c) // 2_000_000):
            weight = _stirling(discount, most)[c - 1] + np.log(openness[some])[:, None] * np.arange(1, c + 1)
            weight = np.exp(weight - weight.max(1, keepdims=True)).cumsum(1)
            tables[some] = 1 + (weight < rng.random((len(some), 1)) * weight[:, -1:]).sum(1)
    return tables


def _computed(rows: DataFrame, inputs: int, name: str, compute: Callable[..., np.ndarray], seed: int = 0) -> DataFrame:
    """rows with their last `inputs` columns replaced by one, compute(*inputs, rng)."""
    names = rows.columns[:-inputs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rng = np.random.default_rng([seed, int(batch.column(0)[0].as_py()) & 0xFFFFFFFF, batch.num_rows])
                found = compute(*(c.to_numpy() for c in batch.columns[-inputs:]), rng)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-inputs], pa.array(found.astype(float))], names=[*names, name])

    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in rows.schema.fields[:-inputs])
    return rows.mapInArrow(run, f"{kept}{name} double")


@dataclass
class Model:
    """What scoring needs of the restaurants, over several samples of their seating.

    pairs has (context, word, n, tables), tables being the mean of the samples, contexts (context, customers, tables_0, ...)
    and words (word, c, own_0, ...), with a number for each sample.  own is a word's
    customers in the parent restaurant less the discount of its tables; guests and
    fresh are, for each sample, all customers there and what every word gets beside
    its own.
    """

    pairs: DataFrame
    contexts: DataFrame
    words: DataFrame
    tokens: int
    known: int
    discount: float
    guests: list[float]
    fresh: list[float]
    strength: float = 1.0

    def parent(self, k: int) -> Column:
        """The parent's probability of a word, known or not, in sample k."""
        return (F.coalesce(f"own_{k}", F.lit(0.0)) + self.fresh[k]) / (self.strength + self.guests[k])

    def openness(self, k: int) -> Column:
        """Customers of the word that the context would send on for a new table, in sample k."""
        return (self.strength + self.discount * F.coalesce(f"tables_{k}", F.lit(0.0))) * self.parent(k)

    def chance(self, own: Column | float = 0.0) -> Column:
        """Probability of a word after a context, the mean of the samples; own is what the pair itself adds."""
        shared = sum(self.openness(k) for k in range(len(self.guests))) / len(self.guests)
        return (own + shared) / (self.strength + F.coalesce("customers", F.lit(0)))

    def base(self) -> Column:
        """log10 of a word's smoothed share of all tokens."""
        return F.log10((F.coalesce("c", F.lit(0)) + 0.5) / (self.tokens + 0.5 * (self.known + 1)))

    def placed(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """pairs beside the rows of their context and word."""
        return pairs.join(self.contexts, "context", how).join(self.words, "word", how)

    def scored(self, pairs: DataFrame) -> DataFrame:
        """(context, word, score, base) of rows like self.pairs."""
        chance = self.chance(F.col("n") - self.discount * F.col("tables"))
        return self.placed(pairs).select("context", "word", F.log10(chance).alias("score"), self.base().alias("base"))


def fit(texts: DataFrame, burn_in: int = 2, samples: int = 3, seed: int = 0, strength: float = 1.0) -> Model:
    """Learns from all rows of texts (text); null texts count as empty.  An empty table gives a uniform model."""
    pairs = stored(_pairs(texts), "pairs")
    once, dishes = F.count_if(F.col("n") == 1).alias("once"), F.count(F.lit(1)).alias("dishes")
    contexts = stored(pairs.groupBy("context").agg(F.sum("n").alias("customers"), once, dishes), "contexts")
    words = stored(pairs.groupBy("word").agg(F.sum("n").alias("c"), once, dishes), "words")
    # The discount that fits how many dishes have one customer and two.
    fitted = lambda a, b: min(0.95, max(0.05, a / (a + 2 * b))) if a + b else 0.5
    ones_and_twos = lambda rows, n: rows.agg(F.count_if(F.col(n) == 1), F.count_if(F.col(n) == 2)).first()
    discount, root_discount = fitted(*ones_and_twos(pairs, "n")), fitted(*ones_and_twos(words, "dishes"))
    known, tokens, guests = words.agg(F.count(F.lit(1)), F.coalesce(F.sum("c"), F.lit(0)), F.coalesce(F.sum("dishes"), F.lit(0))).first()

    # Contexts without a pair seen twice, and words seen once, keep the tables they have.
    quiet, settled = contexts.where("dishes = once"), words.where("c = 1")
    single = settled.count()
    rng = np.random.default_rng(seed)
    # Before the first sweep every dish has one table.
    mass = lambda tables, _, rng: rng.gamma(strength / discount + tables)
    contexts = _computed(contexts.where("dishes > once").select("context", "customers", "once", F.col("dishes").alias("_t"), F.lit(0).alias("_")), 2, "mass", mass, seed)
    words = words.where("c > 1").select("word", "c", "once", (F.col("dishes") - root_discount).alias("own"))
    root_tables = float(known)
    all_guests, all_fresh, tables_kept, own_kept = [], [], [], []
    again = pairs.where("n > 1").withColumn("total", F.lit(0.0))
    for k in range(burn_in + samples):
        fresh = (strength + root_discount * root_tables) / (known + 1)
        openness = discount * F.col("mass") * (F.col("own") + fresh) / (strength + guests)
        cells = again.join(contexts.select("context", "mass"), "context").join(words.select("word", "own"), "word")
        cells = _computed(
            cells.select("context", "word", "n", "total", F.col("n").alias("_n"), openness.alias("_y")), 2, "tables",
            lambda n, y, rng: seat(n, y, discount, rng), seed + k,
        )
        if k >= burn_in:
            cells = stored(cells.withColumn("total", F.col("total") + F.col("tables")), "seated")
            again = cells.drop("tables")
        # Each table counts for its context and for its word.
        sides = F.explode(F.array(F.struct(F.lit(True).alias("ahead"), F.col("context").alias("key")), F.struct(F.lit(False).alias("ahead"), F.col("word").alias("key"))))
        sums = stored(cells.select(sides.alias("side"), "tables").groupBy("side.ahead", "side.key").agg(F.sum("tables").alias("more")), "tables")
        of = lambda ahead, name: sums.where(F.col("ahead") == ahead).select(F.col("key").alias(name), "more")
        total = F.col("once") + F.coalesce("more", F.lit(0.0))
        if k >= burn_in:
            tables_kept.append(f"tables_{k - burn_in}")
            own_kept.append(f"own_{k - burn_in}")
        seated = contexts.drop("mass").join(of(True, "context"), "context", "left").withColumn("_t", total).drop("more")
        seated = seated.withColumns({name: F.col("_t") for name in tables_kept[-1:]} if k >= burn_in else {})
        contexts = stored(_computed(
            seated.select("context", "customers", "once", *tables_kept, "_t", F.lit(0).alias("_")), 2, "mass", mass, seed + k + 1
        ), "contexts")
        root_openness = root_discount * rng.gamma(strength / root_discount + root_tables) / (known + 1)
        roots = words.drop("own").join(of(False, "word"), "word", "left").withColumn("sent", total)
        roots = stored(_computed(
            roots.select("word", "c", "once", *own_kept[: max(0, k - burn_in)], "sent", F.col("sent").alias("_n"), F.lit(root_openness).alias("_y")), 2, "seats",
            lambda n, y, rng: seat(n.astype(np.int64), y, root_discount, rng), seed + k,
        ), "words")
        guests, root_tables = (single + x for x in roots.agg(F.coalesce(F.sum("sent"), F.lit(0.0)), F.coalesce(F.sum("seats"), F.lit(0.0))).first())
        words = roots.withColumn("own", F.col("sent") - root_discount * F.col("seats")).drop("sent", "seats")
        if k >= burn_in:
            words = words.withColumn(own_kept[-1], F.col("own"))
            all_guests.append(guests)
            all_fresh.append((strength + root_discount * root_tables) / (known + 1))
    same = lambda value, names: [value.cast("double").alias(n) for n in names]
    seen_again = again.select("context", "word", "n", (F.col("total") / samples).alias("tables"))
    return Model(
        pairs.where("n = 1").withColumn("tables", F.lit(1.0)).unionByName(seen_again),
        quiet.select("context", "customers", *same(F.col("dishes"), tables_kept)).unionByName(contexts.select("context", "customers", *tables_kept)),
        settled.select("word", "c", *same(F.lit(1 - root_discount), own_kept)).unionByName(words.select("word", "c", *own_kept)),
        tokens, known, discount, all_guests, all_fresh, strength,
    )


def scores(docs: DataFrame, model: Model, frequent: int = 1_000_000) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for each row of docs.

    score is the log10 probability of the words and an end token under the
    model, base_score that of a smoothed count of single words.  A null or empty
    text is its end token alone.
    """
    # Pairs seen more often than `least`, at most `frequent` of them.
    least, room = 0, frequent
    for r in model.pairs.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= r["count"]
        if room < 0:
            least = r.n
            break
    top = model.scored(model.pairs.where(F.col("n") > least)).toArrow().combine_chunks()
    column = lambda name: top.column(name).to_numpy()
    names = _pair(column("context").view(np.uint64), column("word").view(np.uint64))
    order = np.argsort(names)
    tables = docs.sparkSession.sparkContext.broadcast((names[order], column("score")[order], column("base")[order]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, full, base = tables.value
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                tokens, starts = _tokens(part.column(2).cast(pa.binary()).to_pylist(), hashes)
                context, word = tokens[:-1], tokens[1:]
                pairs = _pair(context, word)
                spot = np.minimum(np.searchsorted(names, pairs), max(0, len(names) - 1))
                here = names[spot] == pairs if len(names) else np.zeros(len(pairs), bool)
                sums = lambda x: np.add.reduceat(np.where(here, x[spot], 0.0) if len(names) else np.zeros(len(pairs)), starts)
                rest = pa.array(np.concatenate([[0], np.cumsum(np.add.reduceat((~here).astype(np.int64), starts))]), pa.int32())
                listed = lambda x: pa.ListArray.from_arrays(rest, pa.array(x[~here].view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(1), pa.array(np.diff(np.append(starts, len(pairs)))),
                    pa.array(np.add.reduceat(here.astype(np.int64), starts)), pa.array(sums(base)), pa.array(sums(full)),
                    listed(context), listed(word),
                ], names=["row", "doc_id", "n_tokens", "known", "base", "score", "contexts", "words"])

    # Rows get numbers of their own, so that repeated ids stay apart.
    found = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            read, "row bigint, doc_id bigint, n_tokens bigint, known bigint, base double, score double, contexts array<bigint>, words array<bigint>"
        ), "frequent-pairs",
    )
    rare = found.select("row", F.explode(F.arrays_zip("contexts", "words")).alias("x")).select(
        "row", F.col("x.contexts").alias("context"), F.col("x.words").alias("word")
    )
    # Pairs that the model knows are summed by row; others keep their words, whose own rows tell their chance.
    new = lambda name: F.when(F.col("score").isNull(), F.col(name)).alias(name)
    met = rare.join(model.scored(model.pairs.where(F.col("n") <= least)), ["context", "word"], "left").groupBy("row", new("context"), new("word")).agg(
        F.count(F.lit(1)).alias("times"), F.sum("base").alias("base"), F.sum("score").alias("score")
    )
    met = stored(met, "rare-pairs")
    unseen = model.placed(met.where("word IS NOT NULL").select("row", "context", "word", "times"), "left").select(
        "row", F.when(F.col("c").isNotNull(), F.col("times")).otherwise(0).alias("times"),
        (F.col("times") * model.base()).alias("base"), (F.col("times") * F.log10(model.chance())).alias("score"),
    )
    rest = met.where("word IS NULL").select("row", "times", "base", "score").unionByName(unseen).groupBy("row").agg(
        F.sum("times").alias("_known"), F.sum("base").alias("_base"), F.sum("score").alias("_score")
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return found.drop("contexts", "words").join(rest, "row", "left").select(
        "doc_id", "n_tokens", plus("known", "_known").alias("n_known"),
        plus("base", "_base").alias("base_score"), plus("score", "_score").alias("score"),
    )
