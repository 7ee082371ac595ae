"""The corpus pipeline on made-up documents with odd rows among them."""

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_stages_keep_clean_documents_once(spark, tmp_path):
    rng = random.Random(3)
    text = lambda: " ".join(f"word{rng.randrange(500)}" for _ in range(60))
    clean = [(i, text()) for i in range(40)]
    # "vexmor" stands for an insult.
    toxic = [(100 + i, f"{text()} vexmor vexmor vexmor") for i in range(20)]
    copies = [(200, clean[0][1]), (201, clean[1][1].replace(" ", "\n")), (202, clean[2][1] + " more")]
    odd = [(300, None), (301, ""), (None, text()), (5, clean[5][1])]
    rows = [(i, t, None, None if (i or 0) % 5 == 0 else f"s{i % 2}", None) for i, t in clean + toxic + copies + odd]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = [(i, 1, int(i >= 100)) for i, _ in clean + toxic]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda rows: {r.doc_id for r in rows.select("doc_id").collect()}
    for name in ("toxicity", "exact dedup", "near copies"):
        docs = stages[name](spark, docs, str(tmp_path))
        assert docs.schema.names == SCHEMA.replace(" bigint", "").replace(" string", "").split(", ")
        if name == "toxicity":
            assert not ids(docs) & {i for i, _ in toxic}
    kept = ids(docs)
    assert set(range(3, 40)) <= kept and None in kept
    assert len(kept & {0, 200}) == len(kept & {1, 201}) == len(kept & {2, 202}) == 1


def test_an_empty_table_gives_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
