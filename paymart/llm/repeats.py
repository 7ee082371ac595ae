"""Removes long passages that occur more than once anywhere in a corpus.

A passage of `length` bytes that starts at two places is cut at both.  The work is
spread over the cluster by content: of all 100-byte strings in a window of `length`
bytes the one with the smallest hash is the window's anchor, and neighbouring
windows with one anchor form a fragment.  Equal windows have equal anchors at equal
places, so only fragments with a common anchor need comparing.  If they are all the
same string, everything in them is repeated.  Where they differ, each distinct one
is fetched once.  Those that agree with another one on a string nearly as long as a
window may have one in common, and a block of such fragments gets a suffix array:

The Burrows-Wheeler transform and the longest common prefixes of the whole
collection grow column by column.  Each round puts the next symbol (from the right)
of every fragment into the transform, and the suffixes that this makes longer into
their sorted place, with sequential passes over the arrays.  In the end a window is
repeated if its suffix shares `length` bytes with a neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.common import mixed, slices, stored

_ANCHOR = 100
_SYMBOL = 4  # bytes that the suffix arrays take as one symbol
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _gram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of `width` bytes."""
    powers = lambda base: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(data), base, np.uint64)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE)[:-1])])
    return mixed((sums[width:] - sums[:-width]) * powers(_INVERSE)[: len(data) - width + 1])


def fragments(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(anchor, content, start, windows, place) of each fragment: text[start : start + windows - 1 + length].

    place is where its anchor starts within it.
    """
    last = len(text) - length
    if last < 0:
        return
    anchor = min(_ANCHOR, length)
    span = length - anchor + 1
    hashes = _gram_hashes(np.frombuffer(text, np.uint8), anchor)
    start, at = 0, int(hashes[:span].argmin())
    while start <= last:
        entering = hashes[start + span : at + span] < hashes[at]
        lower = int(entering.argmax()) if len(entering) else 0
        if len(entering) and entering[lower]:
            end, following = start + lower, start + lower + span
        else:
            end = min(at, last)
            following = at + 1 + int(hashes[at + 1 : at + 1 + span].argmin()) if end < last else at
        yield int(hashes[at]) >> 1, xxhash.xxh3_64_intdigest(text[start : end + length], at - start) >> 1, start, end - start + 1, at - start
        start, at = end + 1, following


def _symbols(text: bytes, lead: int) -> np.ndarray:
    """The text from byte `lead` on as whole symbols of _SYMBOL bytes."""
    return np.frombuffer(text, f"<u{_SYMBOL}", (len(text) - lead) // _SYMBOL, lead)


def repeated_suffixes(strings: list[np.ndarray], length: int) -> list[np.ndarray]:
    """For each string of symbols, whether the `length` symbols from each of its places on also start elsewhere in the collection."""
    m, sizes = len(strings), np.array([len(s) for s in strings])
    found, dense = np.unique(np.concatenate(strings), return_inverse=True)
    # Numbers of 16 bits are sorted by counting.
    kind = np.uint16 if len(found) < 0xFFFF else np.uint32
    none = np.iinfo(kind).max
    symbols = np.full((int(sizes.max()), m), none, kind)  # column j: what stands j + 1 places before each end
    for i, s in enumerate(np.split(dense.astype(kind), np.cumsum(sizes)[:-1])):
        symbols[: len(s), i] = s[::-1]
    transform, common = np.full(m, none, kind), np.zeros(m + 1, np.int32)  # common[p]: shared with the suffix before p
    at = np.arange(m)  # where each string's latest suffix stands
    for j, column in enumerate(symbols):
        live = np.flatnonzero(j < sizes)
        transform[at[live]] = column[live]
        order = np.argsort(transform, kind="stable")
        latest = np.zeros(len(order), bool)
        latest[at[live]] = True
        new = np.flatnonzero(latest[order])
        live = live[np.argsort(at[live])]
        live = live[np.searchsorted(at[live], order[new])]

        def shared(k: np.ndarray) -> np.ndarray:
            """Common prefix of the suffixes that entries k - 1 and k of the sorted transform lead to."""
            out = np.zeros(len(k), np.int32)
            inside = np.flatnonzero((k > 0) & (k < len(order)))
            before, after = order[k[inside] - 1], order[k[inside]]
            same = (transform[before] == transform[after]) & (transform[after] != none)
            inside, bounds = inside[same], np.stack([before[same] + 1, after[same] + 1], 1).reshape(-1)
            if len(inside):
                out[inside] = 1 + np.minimum.reduceat(common, bounds)[::2]
            return out

        with_previous, with_next = shared(new), shared(new + 1)
        at[live] = new + m
        old = np.ones(len(order) + len(new), bool)
        old[at[live]] = False
        grown, longer = np.full(len(old), none, kind), np.zeros(len(old) + 1, np.int32)
        grown[old], longer[:-1][old] = transform, common[:-1]
        transform, common = grown, longer
        common[at[live] + 1] = with_next
        common[at[live]] = with_previous
    order = np.argsort(transform, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    out, at = [np.zeros(len(s), bool) for s in strings], np.arange(m)
    for j in range(len(symbols)):
        live = np.flatnonzero(j < sizes)
        at[live] = rank[at[live]] + m
        if j + 1 >= length:
            for i in live[np.maximum(common[at[live]], common[at[live] + 1]) >= length]:
                out[i][sizes[i] - j - 1] = True
    return out


def repeated_starts(texts: list[bytes], anchors: list[int], length: int) -> list[np.ndarray]:
    """For each text, whether the window of `length` bytes from each of its places on occurs in another one too.

    anchors says where each text's anchor starts.  Windows that are equal lie
    alike around it, so symbols counted from there are equal as well: all whole
    ones in a window, of which the suffix array finds the repeated runs.  The few
    bytes around each run decide between the windows that have it in common.
    """
    if length < 2 * _SYMBOL:
        marks = repeated_suffixes([np.frombuffer(t, np.uint8) for t in texts], length)
        return [m[: len(t) - length + 1] for m, t in zip(marks, texts)]
    leads, whole = [a % _SYMBOL for a in anchors], (length - _SYMBOL + 1) // _SYMBOL
    marks = repeated_suffixes([_symbols(t, a) for t, a in zip(texts, leads)], whole)
    out, seen = [np.zeros(len(t) - length + 1, bool) for t in texts], {}
    for i, (text, lead) in enumerate(zip(texts, leads)):
        firsts = np.flatnonzero(marks[i]) * _SYMBOL + lead
        starts = (firsts[:, None] - np.arange(_SYMBOL)[::-1]).reshape(-1)
        for start in starts[(starts >= 0) & (starts < len(out[i]))].tolist():
            other = seen.setdefault(xxhash.xxh3_128_digest(text[start : start + length]), (i, start))
            if other != (i, start):
                out[i][start] = out[other[0]][other[1]] = True
    return out


def _runs(marks: np.ndarray) -> np.ndarray:
    """First and last place of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], marks.astype(np.int8), [0]])))
    return np.stack([edges[::2], edges[1::2] - 1], 1)


def _agreeing(texts: DataFrame, length: int) -> DataFrame:
    """The fragments that may have a window in common with another one of their anchor, cut to where it may lie.

    A window starts at most `slack` bytes before the anchor.  Wherever it does, it
    holds the whole of one of a few slightly shorter strings, which start at fixed
    steps before the anchor.  skipped is how many bytes were cut off in front.
    """
    slack = length - min(_ANCHOR, length)
    step = max(1, slack // 12)
    size = length - step + 1
    inside = F.filter(
        F.sequence(F.lit(0), F.lit(slack // step)),
        lambda k: (F.col("place") >= k * step) & (F.col("place") - k * step + size <= F.length("text")),
    )
    parts = F.transform(inside, lambda k: F.struct(k.alias("k"), F.xxhash64(k, F.substring("text", F.col("place") - k * step + 1, F.lit(size))).alias("part")))
    each = texts.select("anchor", "content", F.explode(parts).alias("p")).select("anchor", "content", "p.k", "p.part")
    common = each.groupBy("anchor", "part").count().where("count > 1").select("anchor", "part")
    reach = each.join(common, ["anchor", "part"]).groupBy("anchor", "content").agg(F.min("k").alias("least"), F.max("k").alias("most"))
    first = F.greatest(F.lit(0), F.col("place") - (F.col("most") + 1) * step + 1)
    return texts.join(reach, ["anchor", "content"]).withColumn("skipped", first).select(
        "anchor", "content", "skipped", (F.col("place") - F.col("skipped")).alias("place"),
        F.substring("text", F.col("skipped") + 1, F.col("place") - F.col("least") * step + length - F.col("skipped")).alias("text"),
    )


def repeated_windows(docs: DataFrame, length: int, block: int = 256, largest: int = 20_000) -> DataFrame:
    """(row, first, last): ranges of starts of repeated windows; docs has row and text as bytes."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [(row, *f) for row, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()) for f in fragments(text, length)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["row", "anchor", "content", "start", "windows", "place"])

    found = stored(docs.mapInArrow(split, "row bigint, anchor bigint, content bigint, start bigint, windows bigint, place bigint"), "fragments")
    anchors = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ")
    ).where("n > 1").select("anchor", "differ")
    # Stored, so that the join has a shuffle of its own, in which Spark splits a frequent anchor.
    hits = stored(found.join(stored(anchors, "common-anchors"), "anchor"), "common-fragments")
    distinct = hits.where("differ").groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "start", "windows", "place")).alias("at")
    )
    asked = distinct.groupBy("at.row").agg(F.collect_list(F.struct("anchor", "content", "n", "at.start", "at.windows", "at.place")).alias("asked"))
    texts = docs.join(asked, "row").select("text", F.explode("asked").alias("a")).select(
        "a.anchor", "a.content", "a.n", "a.windows", F.col("a.place").cast("int").alias("place"),
        F.substring("text", F.col("a.start").cast("int") + 1, (F.col("a.windows") + length - 1).cast("int")).alias("text"),
    )
    texts = stored(texts, "distinct-fragments")
    several = texts.where("n > 1").select("anchor", "content", F.lit(0).cast("bigint").alias("first"), (F.col("windows") - 1).alias("last"))
    texts = stored(_agreeing(texts, length), "agreeing-fragments")
    large = texts.groupBy("anchor").count().where(F.col("count") > largest).select("anchor")
    blocks = max(1, texts.count() // block)

    def compare(table: pa.Table) -> pa.Table:
        marks = repeated_starts(table.column("text").to_pylist(), table.column("place").to_pylist(), length)
        runs = [_runs(m) for m in marks]
        of = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        places = np.concatenate([*runs, np.empty((0, 2), np.int64)]).astype(np.int64) + table.column("skipped").to_numpy()[of][:, None]
        return pa.table({"anchor": table.column("anchor").take(pa.array(of)), "content": table.column("content").take(pa.array(of)), "first": places[:, 0], "last": places[:, 1]})

    compared = texts.join(large, "anchor", "left_anti").select(
        F.pmod(F.xxhash64("anchor"), F.lit(blocks)).alias("block"), "anchor", "content", "skipped", "place", "text"
    ).groupBy("block").applyInArrow(compare, "anchor bigint, content bigint, first bigint, last bigint")
    # An anchor with more distinct fragments than a task should hold: count its windows one by one instead.
    each = texts.join(large, "anchor", "left_semi").select(
        "anchor", "content", "skipped", F.explode(F.sequence(F.lit(0), F.length("text") - length)).alias("at"), "text"
    ).select("anchor", "content", (F.col("skipped") + F.col("at")).alias("at"), F.unhex(F.sha2(F.substring("text", F.col("at") + 1, F.lit(length)), 256)).alias("window"))
    common = each.groupBy("anchor", "window").count().where("count > 1").select("anchor", "window")
    single = each.join(common, ["anchor", "window"]).select(
        "anchor", "content", F.col("at").cast("bigint").alias("first"), F.col("at").cast("bigint").alias("last")
    )
    marks = several.unionByName(compared).unionByName(single)
    return hits.where("NOT differ").select("row", F.col("start").alias("first"), (F.col("start") + F.col("windows") - 1).alias("last")).unionByName(
        hits.where("differ").join(marks, ["anchor", "content"]).select(
            "row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last")
        )
    )


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of docs.

    Every byte that lies in a string of `length` UTF-8 bytes which also starts
    anywhere else, in the same document or another, is removed; kept is what
    remains, as bytes.  A null text counts as empty, and rows that repeat a text
    of `length` bytes or more lose all of it.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("row", F.xxhash64("doc_id", "text"))
    ranges = repeated_windows(texts.select("row", "text"), length)
    by_row = ranges.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, ranges in zip(*(batch.column(k).to_pylist() for k in range(3))):
                change = np.zeros(len(text) + 1, np.int64)
                for r in ranges or ():
                    change[r["first"]] += 1
                    change[r["last"] + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                rows.append((doc_id, len(text), int(gone.sum()), len(_runs(gone)), np.frombuffer(text, np.uint8)[~gone].tobytes() if ranges else text))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(by_row, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    )
