"""Counts of the filter audit on small made-up documents, against running every order of filters."""

import itertools
import random

import pyarrow as pa
from pyspark.sql import functions as F

from paymart.llm import filter_audit

SCHEMA = "doc_id bigint, text string, source string, id string, mask int, part string, rows int"


def _documents():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    texts = [None, "", "short", "Has $ sign", "AAA BBB", "x " * 300, "é" * 50, "long " * 100_000]
    texts += [" ".join(rng.choices(words, k=n)) for n in (199, 200, 400) for _ in range(3)]
    texts += [texts[-1] + end for end in ("a", "b", "ab", " #")]
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", "", None])) for i in range(200)]
    return rows + rows[:9] + [(None, "short", "a"), (None, "only without id", "a"), (None, "only without id", "a")]


def _expected(rows, labels):
    at = lambda i: float("inf") if i is None else i
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(first.get(text or "", float("inf")), at(i))
    marked = []
    for i, text, source in rows:
        text = text or ""
        words = text.split()
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                 any(c in "#$%&*|" for c in text), at(i) > first[text]]
        marked.append((source or "", "".join(c for c, f in zip("ABCDE", fails) if f), labels.get(i, (0, 0))))
    out, removed = {}, {}
    for order in map("".join, itertools.permutations("ABCDE")):
        for part in {m[0] for m in marked}:
            left, gone = [m for m in marked if m[0] == part], []
            for step, letter in enumerate(order, 1):
                now, left = [m for m in left if letter in m[1]], [m for m in left if letter not in m[1]]
                out[part, order, step] = [len(left), len(now), sum(letter in m[1] for m in gone), sum(m[:2] == (part, letter) for m in marked),
                                          sum(m[2][0] for m in now), sum(m[2][1] for m in now)]
                removed[part, letter] = removed.get((part, letter), 0) + len(now)
                gone += now
    return {k: (*v, removed[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order(spark):
    rows = _documents()
    docs = spark.createDataFrame([(*r, "x", 1, "y", 2) for r in rows], SCHEMA).repartition(5)
    labels = {i: (int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 200, 2)}
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()] + [(0, 1, 1), (None, 1, 1), (1, None, None)], "doc_id bigint, quality int, toxic int")
    found = filter_audit.audit(docs, marks, F.col("source")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == _expected(rows, labels)
    assert filter_audit.audit(docs.where("false"), marks, F.col("source")).count() == 0


def test_small_tries_find_all_copies_of_sorted_texts(monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 500)
    rng = random.Random(5)
    texts = sorted(rng.choice([b"", b"a", b"ab", b"abc", b"b" * 40, b"b" * 41, b"c" * 900]) + bytes([97 + rng.randrange(3)]) for _ in range(400))
    rows = [{"id": rng.randrange(300), "part": "p", "rows": 1, "mask": None, "text": t} for t in texts]
    out = [r for b in filter_audit._insert(iter([pa.RecordBatch.from_pylist(rows, filter_audit._MARKED)]), [], 1, last=True) for r in b.to_pylist()]
    first = {}
    for r in rows:
        first[r["text"]] = min(r["id"], first.get(r["text"], 300))
    assert sum(r["rows"] for r in out) == 400
    assert sum(r["rows"] for r in out if r["mask"] == 0) == sum(r["id"] == first[r["text"]] for r in rows)


def test_prefixes_grow_where_many_texts_start_alike(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "TRIE_BYTES", 2000)
    texts = spark.createDataFrame([(bytearray(b"s" * 100 + str(i).encode()),) for i in range(100)] + [(bytearray(b"t"),)], "text binary")
    lengths = {r[0] for r in texts.select(F.length(filter_audit._prefix(texts, 10_000))).collect()}
    assert lengths == {1, 101, 102}
