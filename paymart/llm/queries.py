"""Named corpus jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paymart.llm import (
    exact_dedup, filter_audit, fingerprints, jaccard_join, language_model, main_text, mixing, packing, repeats, secrets, sharding,
    toxicity, whitening,
)
from paymart.llm.common import documents, stored


def _fifth(of: int) -> Column:
    """Whether a document belongs to the given one of five folds."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == of


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fifth."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels, ~_fifth(0)))
    return toxicity.scores(docs, model).select(
        "doc_id", _fifth(0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.copy_groups(documents(spark, tables_dir))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    found = secrets.secret_spans(documents(spark, tables_dir))
    base = F.filter("spans", lambda s: s["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the training mix takes, and when each repeat is due."""
    sized = stored(documents(spark, tables_dir).select("doc_id", "source", mixing.word_count().alias("size")), "sizes")
    return mixing.scheduled(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("times")).alias("taken"), "times"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    pieces = packing.token_pieces(documents(spark, tables_dir)).select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), F.crc32("token_ids").alias("ids_crc32")
    )
    return packing.placed(pieces)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(documents(spark, tables_dir), width=3, percent=90)


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a shuffled corpus of 24 shards."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffled_shards(documents(spark, tables_dir), shards=24).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and how like it an edited version and the next document are."""
    docs = fingerprints.with_next_opening(documents(spark, tables_dir))
    cut = F.length("text") - F.floor(F.length("text") / 3)
    edited = docs.withColumn("edited", F.concat(F.substring("text", F.lit(1), cut.cast("int")), "opening"))
    digests = edited.select(
        "doc_id", "next_id", "text", "edited", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    marked = fingerprints.with_fingerprint(digests, "text", "fingerprint").drop("text")
    marked = stored(fingerprints.with_fingerprint(marked, "edited", "edited_fingerprint").drop("edited"), "fingerprints")
    following = marked.groupBy(F.col("doc_id").alias("_next")).agg(F.max("fingerprint").alias("_fingerprint"))
    return marked.join(following, F.col("next_id") == F.col("_next"), "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(fingerprints.likeness(F.col("fingerprint"), F.col("_fingerprint")), F.lit(0.0)).alias("near_next"),
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model of all but the held-out fifth."""
    docs = documents(spark, tables_dir)
    model = language_model.fit(docs.where(~_fifth(1)))
    return language_model.scores(docs, model).select(
        "doc_id", _fifth(1).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score", "score",
    )


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes that occur again."""
    return repeats.without_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest components of every complete embedding, each scaled to variance 1.

    Entries are taken in steps of 1/1024 and as integers, so that sums are exact.
    """
    vectors = spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("bigint") + 100_000)
    found = whitening.whiten(whitening.usable_vectors(vectors).select("vec_id", steps.alias("steps")), "steps")
    apart = F.zip_with("steps", F.lit(found.sums or [0]), lambda x, s: x * found.count - s)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda total, d: total + d * d)
    shares = F.lit(found.explained or [0.0])
    return found.rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(found.count).cast("bigint").alias("n"), "deviation", "whitened",
        shares[F.col("place")].alias("explained"), F.lit(found.identity_error).alias("identity_error"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = spark.read.parquet(f"{tables_dir.rstrip('/')}/pages.parquet")
    texts = pages.select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order that they can run in."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return filter_audit.audit(documents(spark, tables_dir), labels, F.col("source"))
