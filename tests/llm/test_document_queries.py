"""Named corpus jobs on a small table of made-up documents, against brute force."""

import hashlib
import os
import random
import re
import zlib
from array import array
from collections import Counter
from math import log10

import pytest

from paymart.llm import fingerprints, queries


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeé$") for _ in range(rng.randint(1, 6))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 8, 60, 300, 3000]))) for _ in range(60)]
    texts += [None, "", " ", "one", texts[3], texts[4] + " more", "x" * 5000, "Token: abcdefgh12 " + "0af3" * 9]
    rows = [(7 * i % 97, t, f"s{i % 4}" if i % 9 else None) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, {i: (t or "", s) for i, t, s in rows}


def _rows(found):
    return {r["doc_id"]: r for r in found.collect()}


def test_packed_sequences(spark, corpus):
    from tokenizers import Tokenizer

    folder, docs = corpus
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = {}, {}
    for r in queries.packed_sequences(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length, r.ids_crc32))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, (text, _) in docs.items():
        ids, want = [*encoder.encode(text, add_special_tokens=False).ids, 0], []
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
            want.append((k, a, b - a, zlib.crc32(array("I", ids[a:b]).tobytes())))
        assert sorted(pieces[i]) == want
    for spans in places.values():
        ends = [0, *(a + n for a, n in sorted(spans))]
        assert [a for a, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 2048
    total = sum(n for spans in places.values() for _, n in spans)
    assert len(places) <= -(-total // 2048) + 1


def test_document_fingerprints(spark, corpus):
    folder, docs = corpus
    found, order = _rows(queries.document_fingerprints(spark, folder)), sorted(docs, reverse=True)

    def shingles(text):
        words = text.lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    likeness = lambda a, b: len(a & b) / len(a | b) if a | b else 1.0
    errors = []
    for i, after in zip(order, order[1:] + order[:1]):
        text, following = docs[i][0], docs[after][0]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert found[i].n_chars == len(text) and found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors.append(abs(found[i].near_edited - likeness(shingles(text), shingles(edited))))
        errors.append(abs(found[i].near_next - likeness(shingles(text), shingles(following))))
    assert max(errors) < 0.2 and sum(errors) / len(errors) < 0.03


def test_fingerprint_bins_are_found_without_a_search(spark):
    """Searching a map for each of the bins took a third of the time."""
    rows = spark.createDataFrame([(" x  Y\tz ",), ("",), (None,)], "text string")
    marked = fingerprints.with_fingerprint(rows, "text", "mark")
    assert [r.mark for r in marked.collect()] == ["1a" * 128, "00" * 128, "00" * 128]
    assert "map_from_arrays" not in marked._jdf.queryExecution().optimizedPlan().toString()


def test_secret_report(spark, corpus):
    folder, docs = corpus
    found = _rows(queries.secret_report(spark, folder))
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, (text, _) in docs.items():
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if m.end() - m.start() >= 16]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if m.end() - m.start() >= 32]
        want = ",".join(s for _, _, s in sorted(spans))
        assert found[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert [found[i].n_assign, found[i].n_access, found[i].n_hex] == [sum(k == n for _, k, _ in spans) for n in range(3)]


def test_source_mix(spark, corpus):
    folder, docs = corpus
    found = _rows(queries.source_mix(spark, folder))
    sizes = {i: len(t.split()) for i, (t, _) in docs.items()}
    sources = sorted({s for _, s in docs.values() if s is not None}) + [None]
    have = {s: sum(sizes[i] for i in docs if docs[i][1] == s) for s in sources}
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sources)}
    target, free, rest = {}, set(sources), float(sum(have.values()))
    while free:
        share = {s: rest * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * have[s]}
        for s in over or free:
            target[s] = 3.0 * have[s] if over else share[s]
        rest -= sum(target[s] for s in over)
        free = free - over if over else set()
    taken = Counter()
    for i, r in found.items():
        assert (r["size"], r.source_size) == (sizes[i], have[docs[i][1]]) and r.target == pytest.approx(target[docs[i][1]])
        assert r.taken <= 3 * r["size"]
        taken[docs[i][1]] += r.taken
    longest = max(sizes.values())
    assert all(abs(taken[s] - target[s]) <= 2 * longest for s in sources)


def test_repeated_text(spark, tmp_path):
    base = "".join(random.Random(1).choices("abcdefgh ", k=3000))
    texts = [base[:399] + "1", "2" + base[:399], base[1000:1400] + "3", "é" + base[1000:1400], base[2000:2700] + "|" + base[2100:2600], None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    data = [(t or "").encode() for t in texts]
    starts = Counter(b[k : k + 400] for b in data for k in range(len(b) - 399))
    for i, r in _rows(queries.repeated_text(spark, str(tmp_path))).items():
        gone = sorted({x for k in range(len(data[i]) - 399) if starts[data[i][k : k + 400]] > 1 for x in range(k, k + 400)})
        kept = bytes(c for k, c in enumerate(data[i]) if k not in set(gone))
        runs = sum(x - 1 not in set(gone) for x in gone)
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(data[i]), len(gone), runs, hashlib.sha256(kept).hexdigest())


def test_language_model_base_scores(spark, corpus):
    folder, docs = corpus
    lower = lambda t: "".join(c.lower() if c.isascii() else c for c in t).split()
    tokens = {i: [*lower(t), None] for i, (t, _) in docs.items()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in docs}
    counts = Counter(w for i in docs if not held[i] for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    for i, r in _rows(queries.language_model_scores(spark, folder)).items():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[i], len(tokens[i]), n)
        assert r.n_known == sum(counts[w] > 0 for w in tokens[i])
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens[i]))
