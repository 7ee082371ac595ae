"""Groups documents whose word n-gram sets overlap, by a signature-tree join.

Where the work goes: two sets of similarity t or more differ in at most a known
number d of elements.  Dealing every set's elements into more than d parts by
hash leaves at least one part equal in both, so documents without an equal part
can't be similar.  The documents that have a part in common meet in a block, named after the
first of them: a lossless split of the join over the cluster.  Blocks are small
because whole parts must agree, not single n-grams.

Each block is joined with a signature tree.  Its leaves hold documents of
neighbouring sizes; every node has the OR of its documents' bitmaps and their
range of sizes.  A dual traversal starts at the pair (root, root) and drops a
pair of nodes when even the largest overlap that their bitmaps and sizes allow is
too small, or when all their documents are already known to be linked.  The rest
are compared exactly.

A block with more n-grams than a task should hold is cut into tiles, each pair of
which is joined by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paymart.llm.common import WordHashes, mixed, shingle_set, stored
from paymart.operators.graph import connected_components

_LEAF = 16


def class_starts(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """First sizes of the size classes; a set's partners are in its own or the next class."""
    starts = [1]
    while starts[-1] < largest:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * max(130, 10_400 // percent) // 100)))
    return np.array(starts, np.int64)


def part_keys(grams: np.ndarray, percent: int, starts: np.ndarray) -> np.ndarray:
    """Hashes of the parts of a set, such that any two sets of similarity percent/100 or more share one.

    Sets meet in the size class of the larger one.  With d the most elements in
    which two sets of that class can differ, a set is dealt into d + 1 + spare
    parts.  At most d of them differ, so if it has no more than `spare` empty
    parts, one equal part is not empty.  Otherwise it adds the parts of another
    dealing, until one has few enough empty parts.
    """
    n = len(grams)
    if not n:
        return np.empty(0, np.uint64)
    own = int(np.searchsorted(starts, n, "right")) - 1
    keys = []
    for c in (own, own + 1) if 100 * n >= percent * int(starts[own + 1]) else (own,):
        most = 2 * (int(starts[c + 1]) - 1) * (100 - percent) // (100 + percent)
        spare = most * (100 - percent) // 150 + (2 if most > 40 else 0)
        parts = most + 1 + spare
        for dealing in range(10_000):
            h = mixed(grams, 2 * dealing + 1)
            part = (h >> np.uint64(32)).astype(np.int64) % parts
            filled = np.flatnonzero(np.bincount(part, minlength=parts))
            # Sums of 32-bit halves stay exact in doubles.
            low = np.bincount(part, (grams & np.uint64(0xFFFFFFFF)).astype(float), parts)[filled].astype(np.uint64)
            high = np.bincount(part, (grams >> np.uint64(32)).astype(float), parts)[filled].astype(np.uint64)
            keys.append(mixed(mixed(mixed(low, c) ^ high, dealing) ^ filled.astype(np.uint64), 7))
            if parts - len(filled) <= spare:
                break
    return np.concatenate(keys)


class SignatureTree:
    """Finds which of the sets are linked, directly or through others."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0])))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets], np.int64)
        self.group = np.arange(len(sets))
        words = max(1, 2 ** int(np.ceil(np.log2(4 * self.sizes.mean() / 64))))
        bits = np.zeros((len(sets), words), np.uint64)
        for row, grams in zip(bits, self.sets):
            spot = mixed(grams, 99) % np.uint64(64 * words)
            np.bitwise_or.at(row, (spot >> np.uint64(6)).astype(np.int64), np.uint64(1) << (spot & np.uint64(63)))
        shared = self.sizes - np.bitwise_count(bits).sum(1, dtype=np.int64)  # elements that fall on a taken bit
        self.levels = [(bits, self.sizes, self.sizes, shared, 1)]
        while len(self.levels[-1][0]) > 1:
            below = self.levels[-1]
            at = np.arange(0, len(below[0]), _LEAF)
            fold = lambda f, k: f.reduceat(below[k], at, axis=0)
            self.levels.append((fold(np.bitwise_or, 0), fold(np.minimum, 1), fold(np.maximum, 2), fold(np.maximum, 3), below[4] * _LEAF))

    def _one_group(self, level: int, i: int, j: int) -> bool:
        span = self.levels[level][4]
        a, b = self.group[i * span : (i + 1) * span], self.group[j * span : (j + 1) * span]
        return a[0] == b[0] and (a == a[0]).all() and (b == b[0]).all()

    def _may_link(self, level: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Matrix: whether the largest overlap possible between two nodes' sets is enough for a link."""
        bits, low, high, shared, _ = self.levels[level]
        common = np.bitwise_count(bits[left][:, None] & bits[right][None]).sum(2, dtype=np.int64)
        most = common + np.minimum(shared[left][:, None], shared[right][None])
        most = np.minimum(most, np.minimum(high[left][:, None], high[right][None]))
        # overlap / (sizes - overlap) >= p/100, for the smallest sizes of both
        return (100 + self.percent) * most >= self.percent * (low[left][:, None] + low[right][None])

    def _compare(self, i: int, j: int) -> None:
        if self.group[i] == self.group[j]:
            return
        a, b = self.sets[i], self.sets[j]
        both = np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b)
        if 100 * both >= self.percent * (len(a) + len(b) - both):
            self.group[self.group == self.group[j]] = self.group[i]

    def groups(self) -> np.ndarray:
        """For each set in the order given, a number that linked sets have in common."""
        todo = [(len(self.levels) - 1, 0, 0)]
        while todo:
            level, i, j = todo.pop()
            if level == 0:
                self._compare(i, j)
            elif not self._one_group(level, i, j):
                n = len(self.levels[level - 1][0])
                left = np.arange(i * _LEAF, min(n, (i + 1) * _LEAF))
                right = np.arange(j * _LEAF, min(n, (j + 1) * _LEAF))
                for a, b in zip(*np.nonzero(self._may_link(level - 1, left, right))):
                    if left[a] < right[b] or left[a] == right[b] and level > 1:
                        todo.append((level - 1, int(left[a]), int(right[b])))
        out = np.empty_like(self.group)
        out[self.order] = self.group
        return out


def _read_sets(docs: DataFrame, width: int, make, schema: str) -> DataFrame:
    """Applies make(ids, sets) -> columns to the shingle sets of all documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, names = WordHashes(), [c.split()[0] for c in schema.split(", ")]
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = [shingle_set(t, width, hashes) for t in part.column(1).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in make(part.column(0), sets)], names=names)

    return docs.select("doc_id", "text").mapInArrow(read, schema)


def _named_sets(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, grams) of each document; equal sets have equal grams, a hash."""
    hashed = lambda sets: np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64).view(np.int64)
    sizes = lambda sets: np.array([len(s) for s in sets], np.int64)
    return _read_sets(docs, width, lambda ids, sets: (ids, sizes(sets), hashed(sets)), "doc_id bigint, n_shingles bigint, grams bigint")


def _keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(grams, key): all part keys of each document's set."""

    def make(ids: pa.Array, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        keys = [part_keys(s, percent, starts) for s in sets]
        names = np.array([xxhash.xxh3_64_intdigest(s) for s in sets], np.uint64)
        return np.repeat(names, [len(k) for k in keys]).view(np.int64), np.concatenate(keys).view(np.int64)

    starts = class_starts(percent)
    return _read_sets(docs, width, make, "grams bigint, key bigint")


def _block_links(width: int, percent: int):
    def join(table: pa.Table) -> pa.Table:
        hashes = WordHashes()
        ids = table.column("doc_id").to_numpy()
        sets = [shingle_set(t, width, hashes) for t in table.column("text").cast(pa.binary()).to_pylist()]
        group = SignatureTree(sets, percent).groups()
        lead = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(lead, group, ids)
        return pa.table({"src": ids, "dst": lead[group]})

    return join


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, tile_grams: int = 4_000_000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of docs.

    Two documents link when the Jaccard similarity of their sets of distinct
    `width`-word shingles is at least percent/100; component_id is the smallest
    doc_id that links reach.  A text with fewer words is one shingle; a null,
    empty or blank text has none and links with nothing.  Rows that repeat an id
    are told apart by their text only and so share a component.  An empty table
    gives an empty result.
    """
    sets = stored(_named_sets(docs, width), "gram-sets")
    # Streams through each key's rows in order; a large group has many keys, spread over all tasks.
    first = F.first("grams").over(Window.partitionBy("key").orderBy("grams").rowsBetween(Window.unboundedPreceding, 0))
    meeting = _keys(docs, width, percent).select(F.col("grams").alias("src"), first.alias("dst")).where("src != dst")
    meeting = stored(meeting.distinct(), "meeting-sets")
    blocks = meeting.unionByName(meeting.select(F.col("dst").alias("src"), "dst").distinct())
    leads = sets.where("n_shingles > 0").groupBy("grams", "n_shingles").agg(F.min("doc_id").alias("lead"))
    members = stored(
        leads.join(blocks, F.col("grams") == F.col("src")).select("lead", "n_shingles", F.col("dst").alias("component")), "blocks"
    )
    tiles = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / tile_grams).cast("int").alias("tiles"))
    dealt = members.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("lead"), F.col("tiles")).cast("int"))
    pairs = F.when(F.col("tiles") == 1, F.array(F.struct(F.lit(0).alias("a"), F.lit(0).alias("b")))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: t != F.col("tile")),
            lambda t: F.struct(F.least(t, "tile").alias("a"), F.greatest(t, "tile").alias("b")),
        )
    )
    # The number of dealt rows grows with the corpus, so they are not broadcast even while they are few.
    texts = docs.select("doc_id", "text").join(
        dealt.select("lead", "component", F.explode(pairs).alias("pair")).hint("merge"), F.col("doc_id") == F.col("lead")
    )
    links = texts.select("component", "pair", "doc_id", "text").groupBy("component", "pair").applyInArrow(
        _block_links(width, percent), "src bigint, dst bigint"
    )
    joined = connected_components(links.where("src != dst"))
    parts = leads.join(joined, F.col("lead") == F.col("node"), "left").select(
        "grams", F.coalesce("component", "lead").alias("component_id")
    )
    return sets.join(parts, "grams", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """docs with one document of each group of similar ones, that with the smallest doc_id; columns as in docs."""
    groups = similar_groups(docs, width, percent)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")
