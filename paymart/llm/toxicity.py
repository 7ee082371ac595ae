"""Scores texts for toxicity by their nearest labelled examples.

A bounded sample of labelled documents is turned into TF-IDF vectors over the
words and word beginnings in it, of either label; terms that tell the labels apart
weigh more.  An inverted index lists the examples of every term.  Long lists are cut
into blocks of a few examples and know the greatest weight in each block, which bounds
the cosines there.  A text looks only into blocks whose bound reaches its k-th best
cosine so far, so the neighbours found are exact.

Neighbours vote with weights that grow as their distance shrinks.  The votes of
the examples themselves, each left out of its own vote, calibrate the share of
toxic votes into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.common import slices, spread, stored

_EDGES = " \t.,;:!?\"'()[]{}*#%&$-_"


def features(word: bytes) -> tuple[int, ...]:
    """Hashes of a word without its punctuation, and of its first four and five letters."""
    if word.isascii():
        # Bytes and letters are the same, which saves decoding.
        plain, edges, mark = word.lower(), _EDGES.encode(), b"-"
    else:
        plain, edges, mark = word.decode("utf-8", "replace").lower(), _EDGES, "-"
    plain = plain.strip(edges)
    if not plain:
        return ()
    name = xxhash.xxh3_64_intdigest
    if len(plain) > 5:
        return name(plain) >> 1, name(plain[:4] + mark) >> 1, name(plain[:5] + mark) >> 1
    return (name(plain) >> 1, name(plain[:4] + mark) >> 1) if len(plain) == 5 else (name(plain) >> 1,)


class _WordFeatures(dict):
    """word -> its features, as term numbers of `known` if given; remembers up to `limit` words."""

    limit = 200_000

    def __init__(self, known: np.ndarray | None = None):
        self.known = None if known is None else dict(zip(known.tolist(), range(len(known))))

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = features(word)
        if self.known is not None:
            found = tuple([self.known[f] for f in found if f in self.known])
        if len(self) < self.limit:
            self[word] = found
        return found

    def count(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct features of a text in order, and how often each occurs."""
        found = np.fromiter(chain.from_iterable(map(self.__getitem__, (text or b"").split())), np.int64)
        return np.unique(found, return_counts=True)


class Neighbours:
    """Block-max inverted index over labelled TF-IDF vectors of all their terms, with calibrated votes."""

    block = 16

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]], k: int = 15, common: int = 2048):
        """examples: (id, label 0 or 1, features in order, their counts)."""
        self.k, n = k, len(examples)
        self.blocks = -(-n // self.block)
        self.ids = np.array([e[0] for e in examples], np.int64)
        self.labels = np.array([e[1] for e in examples], float)
        sizes = np.array([len(e[2]) for e in examples], np.int64)
        listed = np.concatenate([np.empty(0, np.int64), *(e[2] for e in examples)])
        self.known, term = np.unique(listed, return_inverse=True)
        at = np.repeat(np.arange(n, dtype=np.int32), sizes)
        df = np.bincount(term, minlength=len(self.known))
        hits = np.bincount(term, self.labels[at], len(self.known))
        # How many standard errors a term's share of label 1 lies off the share of all examples.
        share = (self.labels.sum() + 0.5) / (n + 1)
        tells = np.abs(hits - df * share) / np.sqrt(df * share * (1 - share))
        self.weights = ((np.log((1 + n) / (1 + df)) + 1) * (1 + tells)).astype(np.float32)
        ends = np.cumsum(sizes)
        weight = np.concatenate([np.empty(0, np.float32), *(
            self.vector(term[b - s : b], e[3]) for e, s, b in zip(examples, sizes, ends)
        )])
        # Examples of one label whose heaviest term is the same come together, so that blocks hold like ones.
        heaviest = [term[b - s : b][np.argmax(weight[b - s : b])] if s else -1 for s, b in zip(sizes, ends)]
        self.order = np.lexsort((np.array(heaviest, np.int64), self.labels))
        place = np.empty(n, np.int32)
        place[self.order] = np.arange(n)
        at = place[at]
        # The lists of the terms with most examples are laid out by block; the others hold places and weights.
        often = np.argsort(-df, kind="stable")[:common]
        self.row = np.full(len(self.known), -1, np.int32)
        self.row[often] = np.arange(len(often))
        lists = np.zeros((len(often), self.blocks * self.block), np.float32)
        long = self.row[term] >= 0
        lists[self.row[term[long]], at[long]] = weight[long]
        lists = lists.reshape(len(often), self.blocks, self.block)
        self.greatest = lists.max(2)
        self.lists = np.ascontiguousarray(lists.transpose(1, 0, 2))
        order = np.argsort(term[~long], kind="stable")
        self.at, self.weight = at[~long][order], weight[~long][order]
        self.start = np.searchsorted(term[~long][order], np.arange(len(self.known) + 1))
        self.slope, self.shift = 1.0, 0.0
        self._calibrate([(term[b - s : b], e[3]) for e, s, b in zip(examples, sizes, ends)], sizes)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Weights of unit length."""
        weights = (1 + np.log(counts)) * self.weights[terms]
        return (weights / (np.sqrt((weights**2).sum()) or 1.0)).astype(np.float32)

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the k greatest cosines to each text (terms, counts), and these; equal ones by number.

        k must not exceed the number of examples.
        """
        rows = []
        short = np.zeros((len(texts), self.blocks * self.block), np.float32)
        shared = np.zeros((len(texts), len(self.greatest)), np.float32)
        for i, (terms, counts) in enumerate(texts):
            weight, row = self.vector(terms, counts), self.row[terms]
            rows.append(row[row >= 0])
            shared[i, rows[-1]] = weight[row >= 0]
            terms, weight = terms[row < 0], weight[row < 0]
            sizes = self.start[terms + 1] - self.start[terms]
            place = np.arange(sizes.sum()) + np.repeat(self.start[terms] - np.cumsum(sizes) + sizes, sizes)
            if len(place):
                short[i] = np.bincount(self.at[place], self.weight[place] * np.repeat(weight, sizes), short.shape[1])
        short[:, len(self.ids) :] = -np.inf
        short = short.reshape(len(texts), self.blocks, self.block)
        # Rounding may put a sum above its bound by a little.
        bounds = shared @ self.greatest + short.max(2) + 1e-5
        # The blocks with the greatest bounds give k cosines, which the others must reach.
        ahead = min(self.blocks, 1 + -(-k // self.block))
        first = np.argpartition(-bounds, ahead - 1, axis=1)[:, :ahead]
        least = np.empty(len(texts))
        for i, blocks in enumerate(first):
            sums = short[i, blocks] + np.tensordot(shared[i, rows[i]], self.lists[blocks[:, None], rows[i]], (0, 1))
            least[i] = np.partition(sums, -k, axis=None)[-k] - 1e-5
        found = np.full(short.shape, -np.inf, np.float32)
        for b, lists in enumerate(self.lists):
            some = np.flatnonzero(bounds[:, b] >= least)
            found[some, b] = short[some, b] + shared[some] @ lists
        found = found.reshape(len(texts), -1)
        least = np.partition(found, -k, axis=1)[:, -k]
        places, near = np.empty((len(texts), k), np.int64), np.empty((len(texts), k))
        for i, cosines in enumerate(found):
            at = np.flatnonzero(cosines >= least[i])
            at = at[np.lexsort((self.order[at], -cosines[at]))[:k]]
            places[i], near[i] = self.order[at], cosines[at]
        return places, near

    def _votes(self, places: np.ndarray, near: np.ndarray) -> np.ndarray:
        """Log odds of the toxic votes among the nearest examples; a vote weighs its cosine over its distance."""
        weight = np.maximum(0, near) / (0.1 + np.maximum(0, 1 - near))
        toxic = (weight * self.labels[places]).sum(1)
        return np.log((toxic + 0.05) / (weight.sum(1) - toxic + 0.05))

    def _calibrate(self, texts: list, sizes: np.ndarray) -> None:
        """Fits probability = logistic(slope * vote + shift) to the examples' own votes, by Newton's method."""
        plain = self.labels[sizes == 0]
        # The share among all examples counts as one more; without any, nothing speaks for label 1.
        self.prior = float(plain.sum() + (self.labels.mean() if len(self.labels) else 0.0)) / (len(plain) + 1)
        if not len(self.labels) or self.labels.min() == self.labels.max():
            return
        votes = []
        for a in range(0, len(texts), 250):
            places, near = self.nearest(texts[a : a + 250], min(self.k + 1, len(texts)))
            near[places == np.arange(a, a + len(places))[:, None]] = 0
            votes.append(self._votes(places, near))
        x, fit = np.stack([np.concatenate(votes), np.ones(len(texts))], 1), np.array([1.0, 0.0])
        x, labels = x[sizes > 0], self.labels[sizes > 0]
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            pull = x.T @ (labels - p) - 1e-2 * (fit - [1, 0])
            fit = fit + np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-2 * np.eye(2), pull).clip(-1, 1)
        self.slope, self.shift = max(1e-3, float(fit[0])), float(fit[1])

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, list[list[int]]]:
        """For each text the probability of label 1 and the ids of the nearest examples, nearest first."""
        if not len(self.ids) or not texts:
            return np.full(len(texts), self.prior), [[] for _ in texts]
        places, near = self.nearest(texts, min(self.k, len(self.ids)))
        chance = 1 / (1 + np.exp(-np.clip(self.slope * self._votes(places, near) + self.shift, -30, 30)))
        return np.where(near[:, 0] > 0, chance, self.prior), [self.ids[p[c > 0]].tolist() for p, c in zip(places, near)]


def labelled_sample(docs: DataFrame, labels: DataFrame, eligible: Column | None = None, examples: int = 4_000) -> DataFrame:
    """Up to `examples` documents with a toxic label, chosen by a hash of their id: doc_id, toxic, text."""
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    known = known.where(eligible) if eligible is not None else known
    chosen = known.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(spread("doc_id"), "doc_id").limit(examples)
    # At most `examples` rows of 16 bytes.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")


def fit(sample: DataFrame, k: int = 15) -> Neighbours:
    """Builds the index from rows (doc_id, toxic, text), whose number must be bounded."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _WordFeatures()
        for batch in slices(batches):
            found = [words.count(t) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array([f for f, _ in found], pa.list_(pa.int64())),
                pa.array([n for _, n in found], pa.list_(pa.int64())),
            ], names=["doc_id", "toxic", "features", "counts"])

    rows = sample.mapInArrow(read, "doc_id bigint, toxic int, features array<bigint>, counts array<bigint>").toArrow()
    ids, toxic, found, counts = (rows.column(i) for i in range(4))
    examples = [(i.as_py(), y.as_py(), f.values.to_numpy(), n.values.to_numpy()) for i, y, f, n in zip(ids, toxic, found, counts)]
    return Neighbours(sorted(examples, key=lambda e: e[:2]), k)


def scores(docs: DataFrame, model: Neighbours) -> DataFrame:
    """(doc_id, score, evidence) for each row of docs, from its text alone.

    score is the probability of label 1; evidence lists the nearest examples.
    Null and empty texts, and texts without any term of an example, get the share
    of label 1 among examples that are alike in that.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        words = _WordFeatures(index.known)
        for batch in slices(batches):
            chances, evidence = index.score([words.count(t) for t in batch.column(1).cast(pa.binary()).to_pylist()])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(chances, pa.float64()), pa.array(evidence, pa.list_(pa.int64())),
            ], names=["doc_id", "score", "evidence"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, score double, evidence array<bigint>")


def drop_toxic(docs: DataFrame, model: Neighbours, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold; columns as in docs."""
    shared, schema = docs.sparkSession.sparkContext.broadcast(model), docs.schema

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        words = _WordFeatures(index.known)
        for batch in slices(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield batch.filter(pa.array(index.score([words.count(t) for t in texts])[0] < threshold))

    return docs.mapInArrow(keep, schema)
