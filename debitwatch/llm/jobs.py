"""Batch jobs that run each operator with its production settings over full input tables.

The data directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``<table>.parquet``. Jobs return one row per document or page, with digests replacing large outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.llm.bpe import encode_documents
from debitwatch.llm.decontamination import find_contamination
from debitwatch.llm.perplexity_filter import PerplexityFilter
from debitwatch.llm.ppm import train_ppm
from debitwatch.llm.quality_rules import RiskControlledFilter, with_quality_metrics
from debitwatch.llm.repeats import SubstringDeduplicator
from debitwatch.llm.scoring import score_documents
from debitwatch.llm.secret_scan import (
    SECRET_KINDS,
    NOVEL,
    PATTERNS,
    find_common_identifiers,
    scan_secrets,
)
from debitwatch.llm.simhash import SimHash
from debitwatch.llm.toxicity import ToxicityModel
from debitwatch.llm.unigrams import train_unigrams
from debitwatch.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls

TOKENIZER_FILE = "word_bpe_49k.json"
NEAR_DUPLICATE_DETECTOR = SimHash(shingle_words=4, max_distance=4)
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def compute_ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a PPM model and a unigram baseline.

    Both models are trained on four of five folds; the remaining fold is held out.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(1), "text"
    )
    train_df = documents.where(~F.col("held_out"))
    baseline = train_unigrams(train_df)
    return score_documents(documents, [baseline, train_ppm(train_df)]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(baseline.counts.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        F.col("ppm_score").alias("score"),
        "bits_per_byte",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply its language's certified cutoffs."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = with_quality_metrics(documents).drop("text")
    classified_df = RiskControlledFilter().screen(
        metrics_df, read_table(spark, data_dir, "labels")
    )
    return classified_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document using fixed patterns and compression novelty.

    A pattern's span covers the full match, so an assignment's span includes the variable name.
    """

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        rank = F.array_position(F.lit(list(SECRET_KINDS)), kind).alias("rank")
        span = F.concat_ws(":", kind, start, secret["end"]).alias("span")
        return F.struct(start.alias("start"), rank, span)

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    def count_secrets(kind: str) -> Column:
        matching_secrets = F.filter("secrets", lambda secret: secret["kind"] == kind)
        return F.size(matching_secrets).cast("long").alias(f"n_{kind}")

    documents = read_table(spark, data_dir, "documents")
    pattern_matches = F.filter("secrets", lambda secret: secret["kind"] != NOVEL)
    return scan_secrets(documents, find_common_identifiers(documents)).select(
        "doc_id",
        *map(count_secrets, PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(NOVEL),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    components = NEAR_DUPLICATE_DETECTOR.components(
        read_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one of five label folds."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = ToxicityModel.train(
        documents, read_table(spark, data_dir, "labels").where(~_is_held_out(0))
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(documents).select("doc_id", _is_held_out(0), "score", predicted)


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using the site rules, falling back to the wildcard blocklist."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "decided_by"
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    role = F.when(F.col("trained_on"), "training").otherwise("scored").alias("role")
    classified_df = PerplexityFilter().classify(documents, labels)
    return classified_df.select(
        "doc_id", "lang", "perplexity", "cutoff", "kept", "bucket", role
    )


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_documents(
        documents, resolve_tokenizer_file(tokenizer_dir), with_decoded=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every duplicated 400-byte substring and return per-document removal statistics.

    Repeated passages of over 50 words can be shorter than 400 bytes, so they are counted as well.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = SubstringDeduplicator(window=400, passage_words=51).remove(
        documents
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.size("passages").cast("long").alias("n_passages"),
        "n_passage_bytes",
        (F.size("passages") > 0).alias("has_repeated_passage"),
    )


def _is_held_out(fold: int) -> Column:
    """Return whether a document is in the given fold (of five). Null ids belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold).alias("held_out")
    )
