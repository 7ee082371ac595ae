"""The language model on small made-up texts."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from paymart.llm import language_model


def test_every_preceding_word_is_a_context(spark):
    # Made-up texts: each of 200 words is always followed by a partner of its own.
    texts = [(i, f"left{i} right{i} " * 3) for i in range(200)]
    model = language_model.fit(spark.createDataFrame(texts, "doc_id bigint, text string"))
    assert model.contexts.count() == 401  # the end of a text is a context too
    asked = [(2 * i + k, f"left{i} right{(i + k) % 200}") for i in range(200) for k in (0, 1)]
    docs = spark.createDataFrame(asked, "doc_id bigint, text string")
    for frequent in (0, 50, 1_000_000):
        got = {r.doc_id: r for r in language_model.scores(docs, model, frequent).collect()}
        assert len(got) == 400 and all(r.n_tokens == r.n_known == 3 for r in got.values())
        assert all(got[2 * i].score > got[2 * i + 1].score + 1 for i in range(200))


def test_chances_after_a_context_add_up_to_one(spark):
    # Made-up text; "zzz" stands for all words that the model does not know.
    texts = spark.createDataFrame([("a b a c a b b c d a b a b",), (None,), ("d d a b",)], "text string")
    model = language_model.fit(texts)
    words = ["a", "b", "c", "d", "zzz"]
    docs = spark.createDataFrame([(i, f"{w}") for i, w in enumerate(words)] + [(9, "")], "doc_id bigint, text string")
    for context in ("a", "d"):
        key = language_model._tokens([context.encode()], language_model.WordHashes())[0][1:2].view("int64")[0]
        hashes = language_model._tokens([" ".join(words).encode()], language_model.WordHashes())[0][1:].view("int64")
        asked = spark.createDataFrame([(int(key), int(w)) for w in hashes], "context bigint, word bigint")
        seen = model.scored(model.pairs.where(F.col("context") == int(key)))
        unseen = model.placed(asked.join(seen, ["context", "word"], "left_anti"), "left").select(F.log10(model.chance()).alias("score"))
        assert abs(sum(10**r.score for r in seen.select("score").unionByName(unseen).collect()) - 1) < 1e-9
    assert all(r.score < 0 for r in language_model.scores(docs, model).collect())


def test_a_model_without_texts_is_uniform(spark):
    model = language_model.fit(spark.createDataFrame([], "text string"))
    docs = spark.createDataFrame([(1, "any word"), (2, None)], "doc_id bigint, text string")
    assert {r.doc_id: (r.n_tokens, r.n_known, r.score) for r in language_model.scores(docs, model).collect()} == {1: (3, 0, 0.0), 2: (1, 0, 0.0)}


def test_tables_follow_their_distribution():
    # Brute force: seat five customers in every possible way; a new table has weight openness, an old one its size less the discount.
    discount, openness, chances = 0.6, 0.7, np.zeros(6)
    for choices in product(*(range(i + 1) for i in range(5))):
        sizes, weight = [], 1.0
        for place in choices:
            if place > len(sizes):
                weight = 0.0
                break
            if place == len(sizes):
                sizes.append(1)
                weight *= openness
            else:
                weight *= sizes[place] - discount
                sizes[place] += 1
        chances[len(sizes)] += weight
    chances /= chances.sum()
    n, y = np.full(200_000, 5), np.full(200_000, openness)
    drawn = language_model.seat(n, y, discount, np.random.default_rng(1)).astype(int)
    assert np.allclose(np.bincount(drawn, minlength=6) / len(n), chances, atol=0.005)


def test_many_customers_take_about_as_many_tables_as_counted_exactly():
    for discount, openness in ((0.5, 0.2), (0.5, 40.0), (0.8, 3.0), (0.8, 300.0)):
        n, y, rng = np.full(2000, 1500), np.full(2000, openness), np.random.default_rng(1)
        exact, limit = (language_model.seat(n, y, discount, rng, most).mean() for most in (1500, 500))
        assert abs(exact - limit) < 0.1 * exact + 0.5
