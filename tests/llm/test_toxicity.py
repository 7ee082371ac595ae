"""Toxicity scores on small made-up texts."""

import corpus_pipeline
from paymart.llm import toxicity


def test_toxic_texts_of_words_that_clean_texts_use_too_are_found(spark):
    # Made-up examples: every word is as frequent in clean texts, only toxic ones have both of a pair.
    pairs = [(f"quill{chr(97 + i)}", f"marsh{chr(97 + i)}") for i in range(10)]
    rows = []
    for i, (a, b) in enumerate(pairs * 3):
        other = pairs[(i + 1) % 10][1]
        rows += [(3 * i, 1, f"{a} {b}"), (3 * i + 1, 0, f"{a} garden"), (3 * i + 2, 0, f"{other} window")]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, toxic int, text string"))
    asked = [(i, f"{a} {b}") for i, (a, b) in enumerate(pairs)] + [(100 + i, f"{a} garden") for i, (a, _) in enumerate(pairs)]
    got = {r.doc_id: r for r in toxicity.scores(spark.createDataFrame(asked, "doc_id bigint, text string"), model).collect()}
    assert all(r.evidence and (r.score >= 0.5) == (i < 100) for i, r in got.items())


def test_a_toxic_word_of_a_single_example_is_searched(spark):
    # Made-up examples: one toxic text has a word that no other has.
    rows = [(i, 0, f"plain text number{i}") for i in range(30)] + [(30, 1, "vexmor")]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, toxic int, text string"))
    assert toxicity.scores(spark.createDataFrame([(1, "vexmor")], "doc_id bigint, text string"), model).first().evidence == [30]


def test_nothing_is_dropped_without_labels(spark, tmp_path):
    # Made-up documents, and a table of labels without rows.
    docs = spark.createDataFrame([(1, "some words"), (2, ""), (3, None)], "doc_id bigint, text string")
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)).count() == 3
