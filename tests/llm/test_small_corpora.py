"""Every corpus operator on small made-up texts, against brute force, with odd rows among them."""

import base64
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paymart.llm import exact_dedup, fingerprints, jaccard_join, language_model, mixing, packing, repeats, secrets, sharding, toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, shard int"


def corpus(spark, texts):
    """Documents with null languages and columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, None, f"s{i % 3}" if i % 7 else None, None, "r", 9) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    long = [" ".join(rng.choice(words) for _ in range(rng.choice([3, 40, 90, 400]))) for _ in range(40)]
    near = [t.replace(t.split()[-1], "changed") for t in long[:12]]
    odd = [None, "", " \n ", "one", "one", "one\t", "x " * 3000, long[3].replace(" ", "\n")]
    return list(enumerate([*long, *near, *long[5:9], *odd]))


def test_exact_copies(spark, texts):
    same = {}
    for i, t in texts:
        same.setdefault(" ".join(("." + (t or "") + ".").split()), []).append(i)
    groups = {i: (min(g), len(g)) for g in same.values() for i in g}
    found = exact_dedup.copy_groups(corpus(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == groups
    kept = exact_dedup.drop_copies(corpus(spark, texts))
    assert kept.columns == corpus(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g) for g in same.values())
    assert exact_dedup.copy_groups(corpus(spark, [])).count() == 0


@pytest.mark.parametrize("tile", [4_000_000, 300])
def test_similar_groups(spark, texts, tile):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = jaccard_join.similar_groups(corpus(spark, texts), 3, 80, tile_grams=tile).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_sets_share_a_part():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        starts = jaccard_join.class_starts(percent)
        for n in (1, 4, 5, 9, 10, 30, 100, 700):
            one = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
            drop = n * (100 - percent) // 100
            assert set(jaccard_join.part_keys(one, percent, starts)) & set(jaccard_join.part_keys(one[drop:], percent, starts))


def test_repeated_passages(spark, texts):
    length, data = 60, {i: (t or "").encode() for i, t in texts}
    starts = Counter(b[k : k + length] for b in data.values() for k in range(len(b) - length + 1))
    found = {r.doc_id: r for r in repeats.without_repeats(corpus(spark, texts), length).collect()}
    for i, b in data.items():
        gone = {x for k in range(len(b) - length + 1) if starts[b[k : k + length]] > 1 for x in range(k, k + length)}
        assert bytes(found[i].kept) == bytes(c for k, c in enumerate(b) if k not in gone)
        assert found[i].n_removed == len(gone)
    few = {(r.row, k) for r in repeats.repeated_windows(_bytes(spark, data), length, largest=1).collect() for k in range(r["first"], r["last"] + 1)}
    assert few == {(i, k) for i, b in data.items() for k in range(len(b) - length + 1) if starts[b[k : k + length]] > 1}


def _bytes(spark, data):
    return spark.createDataFrame([(i, b) for i, b in data.items()], "row bigint, text binary")


def test_mix_and_packing(spark, texts):
    docs = corpus(spark, texts)
    sized = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    rows = mixing.scheduled(sized).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in texts}
    assert all(len(r.times) <= 3 and all(0 <= t <= 1 for t in r.times) for r in rows)
    assert mixing.targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert mixing.mixed_corpus(docs).columns == docs.columns
    packed = packing.packed(docs, size=512).collect()
    by_doc, places = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        by_doc[r.doc_id] = by_doc.get(r.doc_id, b"") + bytes(r.token_ids)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    ids = packing.TokenIds(__import__("os").environ["TOKENIZER_DIR"])
    assert by_doc == {i: ids.of(t or "") + bytes(4) for i, t in texts}
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 512
    assert packing.packed(corpus(spark, [])).count() == 0


def test_shards(spark, texts):
    rows = sharding.shuffled_shards(corpus(spark, texts), 5, bucket_bytes=4000).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, _ in texts]
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_fingerprints_estimate_similarity(spark):
    words = [f"w{k}" for k in range(2000)]
    pairs = spark.createDataFrame([(" ".join(words[:1000]), " ".join(words[k : 1000 + k])) for k in (0, 100, 300, 900)] + [(None, "")], "a string, b string")
    marked = fingerprints.with_fingerprint(fingerprints.with_fingerprint(pairs, "a", "x"), "b", "y")
    found = [r[0] for r in marked.select(fingerprints.likeness(F.col("x"), F.col("y"))).collect()]
    assert found == pytest.approx([1, 0.82, 0.54, 0.05, 1], abs=0.13)


def test_secrets():
    # Made-up credentials: a key-like DER sequence and an unsigned token.
    der = b"\x30\x1c\x02\x01\x00\x04\x17" + bytes(range(23))
    header = base64.urlsafe_b64encode(b'{"alg":"none"}').decode().rstrip("=")
    text = f"é password = 'abcdefgh1' token: short {base64.b64encode(der).decode()} and {header}.e30.x " + "AKIA" + "Z" * 12 + " " + "0f" * 16
    found = {kind: text[a:b] for a, b, kind in secrets.find(text)}
    assert set(found) == {"assign", "access", "hex", "der_key", "signed_token"}
    assert found["assign"] == "password = 'abcdefgh1" and found["der_key"] == base64.b64encode(der).decode()
    assert secrets.find("") == [] and secrets.find("plain " + "word" * 20) == []


def test_nearest_examples_are_exact_and_toxic_texts_are_found(spark):
    rng = random.Random(2)
    plain = [f"w{k}" for k in range(200)]
    bad = [f"nasty{k}" for k in range(8)]  # stands for insults
    rows = [(i, " ".join(rng.choices(plain, k=40) + (rng.choices(bad, k=3) if i % 4 == 0 else []))) for i in range(400)]
    docs = corpus(spark, [*rows, (1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)] + [(301, 1, None)], "doc_id bigint, quality int, toxic int")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    found = {r.doc_id: r.score for r in toxicity.scores(docs, model).collect()}
    assert len(found) == 402 and all((found[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) and found[1000] < 0.5
    examples = [(i, i % 2, np.unique(rng.choices(range(30), k=5))) for i in range(300)]
    index = toxicity.Neighbours([(i, y, t, np.ones(len(t), int)) for i, y, t in examples], k=7, common=9)
    dense = np.zeros((300, 30))
    for i, _, terms in examples:
        at = np.searchsorted(index.known, terms)
        dense[i, at] = index.vector(at, np.ones(len(at)))
    asked = [(np.searchsorted(index.known, t), np.ones(len(t))) for _, _, t in examples[:20]]
    for k in (1, 7, 40, 300):
        places, near = index.nearest(asked, k)
        cosines = dense[:20] @ dense.T
        assert near == pytest.approx(-np.sort(-cosines, axis=1)[:, :k], abs=1e-5)
        assert np.take_along_axis(cosines, places, 1) == pytest.approx(near, abs=1e-5)
        assert all(len(set(p)) == k for p in places.tolist())


def test_language_model_prefers_what_it_has_seen(spark):
    docs = corpus(spark, [(i, "the cat sat on the mat") for i in range(30)] + [(90, None), (91, "mat the on zebra")])
    model = language_model.fit(docs.where("doc_id < 30"))
    found = {r.doc_id: r for r in language_model.scores(docs, model, frequent=3).collect()}
    assert model.tokens == 30 * 7 and found[91].n_known == 4 and found[90].n_tokens == 1
    assert found[0].score > found[0].base_score and found[0].score / 7 > found[91].score / 5
