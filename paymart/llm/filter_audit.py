"""What each of several filters removes when they run in any order.

Every document gets a mask of the filters that it fails.  Masks follow from the
text alone but for one filter, which removes copies: texts go into compressed
tries whose ends hold the smallest document id, first in every task that reads
documents, then, one row for each text and task, in ranges of the sorted texts.
The masks' counts give the result of all orders at once.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.common import slices, stored

#: Bytes of text in one trie.  Full tries are emptied.
TRIE_BYTES = 32 << 20
#: A prefix that starts more than this share of all text is made longer, to spread what it starts.
LARGEST_SHARE = 0.001

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"

#: Filters by letter: whether a text (UTF-8) with these words fails.
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": lambda text, words: len(words) < 200,
    "B": lambda text, words: 100 * len(set(words)) < 50 * len(words),
    "C": lambda text, words: 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 2 * len(text.decode("utf-8", "replace")),
    "D": lambda text, words: len(text.translate(None, _SYMBOLS)) < len(text),
}


class _End:
    """Where a text ends in a trie: its mask, its smallest id and how many rows of each part have that id."""

    __slots__ = ("mask", "id", "rows")

    def __init__(self, mask: int, id: int):
        self.mask, self.id, self.rows = mask, id, {}


class Trie:
    """A compressed trie: every edge holds the bytes that lead to the next branching or end."""

    def __init__(self):
        self.root = [None, {}]  # a node: its end, if a text ends here, and [bytes, node] by first byte
        self.held = 0

    def node(self, text: bytes) -> list:
        """The node at the text's end, made if there is none."""
        node, at = self.root, 0
        while at < len(text):
            edge = node[1].get(text[at])
            if edge is None:
                node[1][text[at]] = edge = [text[at:], [None, {}]]
                self.held += len(edge[0]) + 200
            elif not text.startswith(edge[0], at):
                shared = _shared(edge[0], text, at)
                rest, below = edge[0][shared:], edge[1]
                edge[0], edge[1] = edge[0][:shared], [None, {rest[0]: [rest, below]}]
                self.held += 200
            at += len(edge[0])
            node = edge[1]
        return node

    def ends(self) -> Iterator[tuple[bytes, _End]]:
        waiting = [(b"", self.root)]
        while waiting:
            text, (end, edges) = waiting.pop()
            if end is not None:
                yield text, end
            waiting.extend((text + label, node) for label, node in edges.values())


def _shared(label: bytes, text: bytes, at: int) -> int:
    """How many bytes label and text[at:] have in common at their start."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


_MARKED = pa.schema([("id", pa.int64()), ("part", pa.string()), ("rows", pa.int64()), ("mask", pa.int32()), ("text", pa.binary())])


def _insert(batches: Iterator[pa.RecordBatch], filters, copy_bit: int, last: bool) -> Iterator[pa.RecordBatch]:
    """Puts (id, part, rows, mask, text) rows into tries and returns them with their masks.

    Rows with a smaller id for the same text in their trie are copies and lose
    their text.  The others keep it unless this is the last pass.  A trie is
    emptied between different texts only, so rows sorted by text meet in one.
    """
    trie, before, done = Trie(), None, []

    def rows(found):
        return pa.RecordBatch.from_pylist([dict(zip(_MARKED.names, r)) for r in found], _MARKED)

    def emptied():
        out, size = [], 0
        for text, end in trie.ends():
            out.extend((end.id, part, n, end.mask, None if last else text) for part, n in end.rows.items())
            size += 0 if last else len(text)
            if len(out) >= 5000 or size >= 4 << 20:
                yield rows(out)
                out, size = [], 0
        if out:
            yield rows(out)

    for batch in slices(batches):
        for id, part, n, mask, text in zip(*(column.to_pylist() for column in batch.columns)):
            if trie.held > TRIE_BYTES and text != before:
                yield from emptied()
                trie = Trie()
            before = text
            node = trie.node(text)
            end = node[0]
            if end is None:
                if mask is None:
                    words = text.split()
                    mask = sum(1 << i for i, fails in enumerate(filters) if fails(text, words))
                end = node[0] = _End(mask, id)
            elif id < end.id:
                done.extend((end.id, p, k, end.mask | copy_bit, None) for p, k in end.rows.items())
                end.id, end.rows = id, {}
            if id == end.id:
                end.rows[part] = end.rows.get(part, 0) + n
            else:
                done.append((id, part, n, end.mask | copy_bit, None))
        if len(done) >= 5000:
            yield rows(done)
            done = []
    if done:
        yield rows(done)
    yield from emptied()


def _prefix(texts: DataFrame, total: int) -> Column:
    """The start of each text, long enough that few texts share it unless they are equal.

    Starts with 32 bytes and doubles them for prefixes of more than
    LARGEST_SHARE of all bytes, which at most 1 / LARGEST_SHARE can be.
    """
    width, longer, steps = 32, F.lit(True), []
    while True:
        start = F.substring("text", 1, width)
        heavy = (
            texts.where(longer & (F.length("text") > width)).groupBy(start.alias("start"))
            .agg(F.sum(F.length("text")).alias("bytes")).where(F.col("bytes") > max(TRIE_BYTES, LARGEST_SHARE * total)).collect()
        )
        if not heavy:
            break
        longer = start.isin([h["start"] for h in heavy])
        steps.append((longer, 2 * width))
        width *= 2
    key = F.substring("text", 1, 32)
    for longer, width in steps:
        key = F.when(longer, F.substring("text", 1, width)).otherwise(key)
    return key


def failure_masks(
    docs: DataFrame, part: Column, filters: Mapping[str, Callable[[bytes, list[bytes]], bool]] = TEXT_FILTERS
) -> DataFrame:
    """(id, part, rows, mask): the filters that documents fail, as bits in the order given; the next bit marks copies.

    A copy has the same text as a document with a smaller doc_id.  Null text is
    empty.  Documents without an id come after all others and are no copies of
    each other; nor are rows that repeat an id and its text.
    """
    checks, copy_bit = list(filters.values()), 1 << len(filters)
    schema = "id bigint, part string, rows bigint, mask int, text binary"
    read = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("id"), F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        F.lit(1).cast("bigint").alias("rows"), F.lit(None).cast("int").alias("mask"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    first = stored(read.mapInArrow(lambda batches: _insert(batches, checks, copy_bit, last=False), schema), "first-masks")
    texts = first.where(F.col("text").isNotNull())
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ranged = texts.repartitionByRange(max(1, -(-total // TRIE_BYTES)), _prefix(texts, total)).sortWithinPartitions("text")
    last = ranged.mapInArrow(lambda batches: _insert(batches, checks, copy_bit, last=True), schema)
    return first.where(F.col("text").isNull()).unionByName(last).drop("text")


def _orders(letters: str) -> Column:
    """Every step of every order of the filters: the filter's bit and those of the filters before it."""
    steps = []
    for order in permutations(range(len(letters))):
        before = 0
        for step, place in enumerate(order, 1):
            steps.append({"filter_order": "".join(letters[i] for i in order), "step": step, "bit": 1 << place, "before": before})
            before |= 1 << place
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order string, step int, bit int, before int>>")


def audit(docs: DataFrame, labels: DataFrame, part: Column, filters=TEXT_FILTERS, copies: str = "E") -> DataFrame:
    """Counts for every part, order of the filters and step of that order.

    kept: documents left after the step; removed: by it; redundant: those that
    fail its filter but were removed before; unique_fails: those that fail no
    other filter; good_lost and toxic_lost: removed ones with that label;
    shapley: what the filter removes, summed over all orders.  A document with
    several labels has each of them.  Without documents there are no rows.
    """
    marked = failure_masks(docs, part, filters).groupBy("id", "part", "mask").agg(F.sum("rows").alias("rows"))
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    having = lambda label: F.coalesce(F.sum(F.when(F.col(label), F.col("rows"))), F.lit(0)).alias(label)
    counts = marked.join(marks, "id", "left").groupBy("part", "mask").agg(F.sum("rows").alias("rows"), having("good"), having("toxic"))
    steps = counts.select("*", F.explode(_orders("".join(filters) + copies)).alias("at")).select("*", "at.*")
    mask, bit, before = F.col("mask"), F.col("bit"), F.col("before")
    fails, gone = mask.bitwiseAND(bit) != 0, mask.bitwiseAND(before) != 0
    total = lambda when, what="rows": F.coalesce(F.sum(F.when(when, F.col(what))), F.lit(0)).cast("bigint")
    # Of all orders, those that start with this filter among the failed ones are one in as many as are failed.
    all_orders = F.factorial(F.lit(len(filters) + 1))
    first_of_failed = F.sum(F.when(fails, F.col("rows") * (all_orders / F.bit_count("mask")).cast("bigint")))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(mask == bit).alias("unique_fails"), total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"), F.coalesce(first_of_failed, F.lit(0)).cast("bigint").alias("shapley"),
    )
