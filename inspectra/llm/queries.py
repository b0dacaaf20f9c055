"""The corpus operators over the tables of a data folder, with production settings.

Each function takes ``(spark, data_dir)``, reads whole tables, and returns a row
per document, piece or leak, with digests in place of texts and token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm import (decontaminate, divergence, language_model, licenses, packing, records, search, secrets,
                           simhash, suffixes, toxicity)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 4096 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"), length=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, and all spans as kind:start:end."""
    found = secrets.scan_secrets(_table(spark, data_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = ["assign", "access", "hex"]
    return found.select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter("secrets", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the edits between them."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id that it reaches through close fingerprints."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that earlier documents have."""
    found = suffixes.remove_repeats(_table(spark, data_dir, "documents"), length=50)
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements of every document."""
    joined = lambda c: F.array_join(c, ",").alias(c)
    return licenses.scan_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined("base_labels"), joined("labels"), "score")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of every document under an exact unigram and a filtered n-gram model."""
    return language_model.score_texts(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of every labelled category, and whether it counts as toxic."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_chain(docs, _table(spark, data_dir, "labels"))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", F.col("quality").alias("quality_score"), F.col("toxic").alias("toxic_score"),
                         (F.col("toxic") >= toxicity.TOXIC).alias("toxic"))


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids, written to record files and read back through their index."""
    folder = records.write_records(_table(spark, data_dir, "documents"), end_id=2)
    found = records.read_records(records.read_index(spark, folder), folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return divergence.judge_quality(_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), k=10)
