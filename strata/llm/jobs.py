"""One job per operator, applied to the whole tables of a folder."""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    centroids,
    chat_format,
    decontamination,
    fill_middle,
    language_id,
    language_model,
    mixing,
    near_duplicates,
    quality,
    secret_scan,
    token_counts,
    token_files,
    warc_bundles,
)
from strata.llm.storage import stored
from strata.operators.joins import bounded_broadcast
from strata.sources.tables import read_table, work_dir

#: Share of the mixture's tokens by domain of the labelled documents.
DOMAIN_WEIGHTS = {"prose": 0.95, "junk": 0.05, "toxic": 0.0}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer's file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, with one kept document each."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.near_duplicate_groups(docs, work_dir(spark), width=3, percent=85)


def language_filter(docs: DataFrame) -> language_id.LanguageFilter:
    """A language filter learned from three quarters of the labelled documents; the rest stay held out."""
    return language_id.learn_languages(docs.where(~held_out()))


def held_out() -> Column:
    """Whether a document's language is never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents")
    found = language_id.identify_languages(docs.select("doc_id", "text"), language_filter(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def labelled_domains(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents to learn the domains toxic, junk and prose from: drawn from the labels, then looked up."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "prose")
    drawn = mixing.training_rows(labels.select("doc_id", domain.alias("domain")))
    return docs.select("doc_id", "text").join(bounded_broadcast(drawn), "doc_id").select("text", "domain", "weight")


def mixture_rates(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Rate and copies of every document in a mixture of mostly clean prose without toxic text."""
    docs = read_table(spark, folder, "documents")
    labelled = labelled_domains(docs, read_table(spark, folder, "labels"))
    return mixing.mixing_rates(docs, labelled, DOMAIN_WEIGHTS, work_dir(spark), tokenizer_json=tokenizer_file("word_bpe_49k.json", tokenizers))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with other numbers, names and units."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return decontamination.leaked_items(docs, benchmark, work_dir(spark))


def token_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Documents encoded to ORC token files, read back with their place and checksum."""
    path = f"{work_dir(spark)}/tokens"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to seekable WARC bundles and read back, one record each."""
    out = work_dir(spark)
    records = warc_bundles.planned_records(read_table(spark, folder, "pages"), out)
    index = warc_bundles.write_bundles(records, out, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    read = warc_bundles.read_records(index, out)
    return read.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per base kind, and all spans as ``kind:start:end``."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    base = of("assign", "access", "hex")
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document, against references learned from those labelled good."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    good = docs.join(bounded_broadcast(labels.where("quality = 1 and toxic = 0").select("doc_id")), "doc_id", "left_semi")
    return quality.judge_quality(docs, quality.learn_references(good))


def conversation_formats(conversations: DataFrame, out: str) -> DataFrame:
    """Conversations formatted for training, stored under ``out`` and read back as digests."""
    return chat_format.conversation_digests(stored(chat_format.format_turns(conversations), f"{out}/turns"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, from vectors drawn by a hash of their ids."""
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    found = centroids.cluster_vectors(read_table(spark, folder, "embeddings"), drawn, work_dir(spark), clusters=8, rounds=10, width=64, scale=1024)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them; the rest stay held out."""
    docs = read_table(spark, folder, "documents")
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    scores = language_model.score_texts(docs, ~held, work_dir(spark))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def middle_filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for fill-in-middle training and restored from the result, as digests."""
    found = fill_middle.restore_texts(fill_middle.fill_middle(read_table(spark, folder, "documents"), seed=7))
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("output", "restored")]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
