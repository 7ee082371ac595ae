"""Packs tokenised documents into training sequences by length patterns.

Only the histogram of piece lengths, which has one entry for each length up to
the sequence size, is needed to plan the packing, whatever the corpus size:

1. Lengths are grouped into coarse steps, and every pattern of up to four steps
   that fills a sequence is enumerated.
2. Non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram; the counts are rounded down.
3. Patterns are filled with exact lengths, the last one as tight as possible,
   and the residual lengths go, longest first, where they leave least room.

The plan says, for ranges of documents of one length, which sequences they go
to.  Each task looks its own rows up in it; no rows are gathered.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.common import running_totals, spread, stored

SEQUENCE = 2048
END_ID = 0
_BLANKS = "\t-\r \x85\xa0  -     　"
#: A text's words with the blank before them, and runs of blanks; no token crosses their borders.
_CHUNK = re.compile(f" ?[^{_BLANKS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


class TokenIds(dict):
    """chunk of text -> its token ids as little-endian 32-bit integers; remembers up to `limit` chunks."""

    limit = 400_000

    def __init__(self, folder: str):
        import tiktoken

        self.folder = folder
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(chunk)).tobytes()
        if len(self) < self.limit:
            self[chunk] = ids
        return ids

    def of(self, text: str) -> bytes:
        if _SPECIAL in text:
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            return array("I", whole.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.__getitem__, _CHUNK.findall(text)))


_PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("token_ids", pa.binary()),
])


def token_pieces(docs: DataFrame, size: int = SEQUENCE, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, token_ids): documents as token ids with an end id, cut where longer than size.

    Only the first piece of a cut document may be shorter than size.  A null or
    empty text is the end id alone.  token_ids holds little-endian 32-bit ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenIds(tokenizer_dir or os.environ["TOKENIZER_DIR"])
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, rows = batch.slice(at, 500), []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    tokens = ids.of(text or "") + end
                    n = len(tokens) // 4
                    cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                    rows += [(doc_id, k, a, b - a, tokens[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _PIECES.types)], schema=_PIECES)

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, piece int, start bigint, length int, token_ids binary"
    )


def patterns(steps: int, most: int = 4) -> list[tuple[int, ...]]:
    """All non-increasing tuples of 1 to `most` positive numbers that add up to steps."""

    def grow(rest: int, top: int, parts: int) -> Iterator[tuple[int, ...]]:
        if rest <= top:
            yield (rest,)
        if parts > 1:
            for first in range(min(top, rest - 1), 0, -1):
                if first * parts < rest:
                    break
                for tail in grow(rest - first, first, parts - 1):
                    yield (first, *tail)

    return list(grow(steps, steps, most))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tol: float = 1e-9) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tol *= max(1.0, float(np.abs(b).max(initial=0))) * a.shape[0]
    for _ in range(10 * a.shape[0]):
        slope = a.T @ (b - a @ x)
        slope[active] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= tol:
            break
        active[best] = True
        while active.any():
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                x = trial
                break
            step = (x[low] / np.maximum(x[low] - trial[low], 1e-300)).min()
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
    return x


class Plan:
    """Which sequences the documents of each length go to.

    runs: rows (length, first rank, sequence, documents in each sequence,
    offset of the first): ranks of that length from the first on.
    """

    def __init__(self, counts: np.ndarray, size: int = SEQUENCE, step: int = 32):
        self.size, self.left = size, np.array(counts, np.int64)
        self.given = np.zeros(size + 1, np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.gaps: list[int] = []
        self.open: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)
        self._fill_patterns(step)
        self._fill_rest()
        self.runs.sort()

    def _place(self, length: int, first: int, n: int, each: int, offset: int) -> None:
        """n documents of the length, `each` in every sequence from `first` on."""
        self.runs.append((length, int(self.given[length]), first, each, offset))
        self.given[length] += n
        self.left[length] -= n

    def _offer(self, free: int, first: int, n: int) -> None:
        if free and n:
            if free not in self.open:
                self.gaps.insert(bisect_left(self.gaps, free), free)
            self.open.setdefault(free, []).append((first, n))

    def _longest(self, most: int, least: int = 1) -> int:
        """The longest length from least to most of which documents are left, or 0."""
        found = np.flatnonzero(self.left[least : most + 1])
        return least + int(found[-1]) if len(found) else 0

    def _fill_patterns(self, step: int) -> None:
        steps = self.size // step
        coarse = np.add.reduceat(self.left[1:], range(0, self.size, step)).astype(float)
        shapes = patterns(steps)
        uses = np.zeros((steps, len(shapes)))
        for k, shape in enumerate(shapes):
            np.add.at(uses[:, k], np.array(shape) - 1, 1)
        repeats = np.floor(non_negative_least_squares(uses, coarse)).astype(np.int64)
        for k in np.flatnonzero(repeats):
            todo = int(repeats[k])
            while todo:
                free, lengths = self.size, []
                for s in shapes[k][:-1]:
                    lengths.append(self._longest(min(free, s * step), (s - 1) * step + 1))
                    free -= lengths[-1]
                lengths.append(self._longest(free))
                if not all(lengths):
                    break
                need = {x: lengths.count(x) for x in lengths}
                n = min(todo, *(int(self.left[x]) // c for x, c in need.items()))
                if not n:
                    break
                at = 0
                for x in lengths:
                    self._place(x, self.sequences, n, 1, at)
                    at += x
                self._offer(self.size - at, self.sequences, n)
                self.sequences += n
                todo -= n

    def _fill_rest(self) -> None:
        while length := self._longest(self.size):
            k = bisect_left(self.gaps, length)
            if k == len(self.gaps):
                each = self.size // length
                n = -(-int(self.left[length]) // each)
                self._offer(self.size, self.sequences, n)
                self.sequences += n
                continue
            free, spans = self.gaps[k], self.open[self.gaps[k]]
            first, n = spans.pop()
            if not spans:
                del self.open[free], self.gaps[k]
            each = min(free // length, int(self.left[length]))
            used = min(n, int(self.left[length]) // each)
            self._place(length, first, used * each, each, self.size - free)
            self._offer(free - each * length, first, used)
            self._offer(free, first + used, n - used)


def packed(docs: DataFrame, size: int = SEQUENCE, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of documents with their place: doc_id, piece, start, length, token_ids, sequence_id, offset.

    Sequences hold at most size tokens, without gaps from offset 0.  Documents
    with equal ids are packed like any others.  An empty table gives no pieces.
    """
    return placed(token_pieces(docs, size, tokenizer_dir), size)


def placed(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to pieces (doc_id, piece, length and any other columns).

    All columns are stored and shuffled, so leave out what is not needed.
    """
    columns = pieces.columns
    pieces = stored(pieces, "token-pieces")
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `size` rows
        counts[length] = n
    plan = np.array(Plan(counts, size).runs, np.int64).reshape(-1, 5)
    starts = plan[:, 0] * 2**48 + plan[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length, rank):
        import pandas as pd

        run = np.searchsorted(starts, length.to_numpy(np.int64) * 2**48 + rank.to_numpy(np.int64), "right") - 1
        _, first, sequence, each, offset = plan[run].T
        at = rank.to_numpy(np.int64) - first
        return pd.DataFrame({"sequence_id": sequence + at // each, "offset": offset + at % each * length.to_numpy(np.int64)})

    keyed = pieces.withColumn("_order", spread("doc_id", "piece"))
    ranked = running_totals(keyed, ["length"], F.lit(1), ["_order", "doc_id", "piece"], "_rank")
    return ranked.withColumn("_place", place("length", "_rank")).select(*columns, "_place.sequence_id", "_place.offset")


