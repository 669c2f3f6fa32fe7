"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes a Spark session, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. All but the last return the columns of ``documents``.
Every stage ignores extra input columns regardless of their names, processes texts without
truncation, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debitwatch.llm.bpe import encode_documents
from debitwatch.llm.decontamination import find_contamination
from debitwatch.llm.jobs import (
    NEAR_DUPLICATE_DETECTOR,
    read_table,
    resolve_tokenizer_file,
)
from debitwatch.llm.quality_rules import RiskControlledFilter, with_quality_metrics
from debitwatch.llm.secret_scan import find_common_identifiers, scan_secrets
from debitwatch.session import build_session
from debitwatch.storage import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, using thresholds certified on the labelled data.

    Null and empty texts are dropped. A null language forms its own stratum, a null id is treated
    as unlabelled, and duplicate rows get the same result.
    """
    metrics_df = with_quality_metrics(docs.select(DOCUMENT_COLUMNS))
    screened_df = RiskControlledFilter().screen(
        metrics_df, read_table(spark, sf_dir, "labels")
    )
    return screened_df.where("kept").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group of near duplicates.

    Exact duplicates collapse to one row. All null and empty texts form a single group.
    """
    return NEAR_DUPLICATE_DETECTOR.deduplicate(docs.select(DOCUMENT_COLUMNS))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark passage. Null or empty texts and duplicates are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    scanned = find_contamination(docs.select(DOCUMENT_COLUMNS), benchmark)
    return scanned.where(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for redacted rows.

    No rows are dropped. Rows without secrets are unchanged, including their nulls.
    """
    scanned = scan_secrets(docs.select(DOCUMENT_COLUMNS), find_common_identifiers(docs))
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("n_chars")
    )
    redacted = scanned.withColumns({"text": F.col("redacted"), "n_chars": n_chars})
    return redacted.select(DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, language, source and token ids. Null or empty texts have no tokens."""
    encoded = encode_documents(docs.select(DOCUMENT_COLUMNS), resolve_tokenizer_file())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", n_tokens, "token_ids")


PIPELINE_STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids"
    )
    options = parser.parse_args()
    run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
