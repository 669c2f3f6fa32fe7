"""Test the pipeline on synthetic cases and the jobs on the sample tables."""

import os
import subprocess
import sys
from hashlib import sha256
from pathlib import Path
from textwrap import dedent

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from debitwatch.llm import jobs
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    create_dataframe,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
)

BENCHMARK_QUESTION = "which of these nine rivers is the longest one in the whole valley"
CLEAN_TEXTS = [generate_text(seed, 300) for seed in range(80)]
# The corrupted texts and the password are synthetic test data.
DIRTY_TEXTS = [
    generate_text(100, 60).replace(" ", "$$ "),
    generate_text(101, 60).replace(" ", "### "),
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].replace(" ", "  "),
    f"{generate_text(102, 60)} {BENCHMARK_QUESTION}?",
    f"{generate_text(103, 60)} password=hunter2hunter",
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, CLEAN_TEXTS + DIRTY_TEXTS + EDGE_CASE_TEXTS),
        "labels": create_dataframe(
            spark, [(i, int(i < 80)) for i in range(81)], "doc_id long, quality int"
        ),
        "benchmark": create_dataframe(
            spark,
            [(9, BENCHMARK_QUESTION), (10, BENCHMARK_QUESTION)],
            "item_id long, text string",
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def digest(text):
    return sha256(text.encode()).hexdigest()


def test_pipeline_applies_all_stages(spark, data_dir):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_file())
    expected = dict(enumerate(CLEAN_TEXTS)) | {
        85: f"{generate_text(103, 60)} password=[SECRET]"
    }
    results = (
        corpus_pipeline.run(spark, data_dir).select("doc_id", "token_ids").collect()
    )
    assert sorted(results) == [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    "stage, rows_out", [*zip(dict(corpus_pipeline.PIPELINE_STAGES), [4, 8, 12, 12, 12])]
)
def test_stages_handle_edge_case_rows(spark, data_dir, stage, rows_out):
    run_stage = dict(corpus_pipeline.PIPELINE_STAGES)[stage]
    base_df = add_duplicate_and_null_id_rows(
        documents(spark, [CLEAN_TEXTS[0], generate_text(1, 200_000), *EDGE_CASE_TEXTS])
    )
    docs_df = add_conflicting_columns(
        base_df, "kept", "contaminated", "secrets", "token_ids", "fingerprint"
    )
    result_df = run_stage(spark, docs_df, data_dir)
    empty_df = run_stage(spark, docs_df.limit(0), data_dir)
    assert (len(result_df.collect()), empty_df.count()) == (rows_out, 0)
    assert result_df.dtypes == empty_df.dtypes
    assert result_df.dtypes == base_df.dtypes or stage == "bpe_encoding"


def test_jobs_compute_expected_digests(spark, data_dir):
    end = len(DIRTY_TEXTS[5])
    secrets = index_by_doc_id(jobs.find_secret_spans(spark, data_dir))[85]
    assert (secrets.n_assign, secrets.base_sha256) == (
        1,
        digest(f"assign:{end - 22}:{end}"),
    )
    overlap = index_by_doc_id(jobs.benchmark_overlap(spark, data_dir))[84]
    assert (overlap.n_hit, overlap.n_items, overlap.items_sha256) == (
        13,
        2,
        digest("10,9"),
    )
    token_ids = (
        Tokenizer.from_file(jobs.resolve_tokenizer_file()).encode(CLEAN_TEXTS[0]).ids
    )
    tokens = index_by_doc_id(jobs.compute_token_digests(spark, data_dir))[0]
    assert tokens.ids_sha256 == digest(" ".join(map(str, token_ids)))


def test_toxicity_error_rate_on_held_out_sample(spark, large_sample_dir):
    labels_df = jobs.read_table(spark, large_sample_dir, "labels")
    held_out_df = (
        jobs.score_toxicity(spark, large_sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = {
        row[:2]: row[2]
        for row in held_out_df.groupBy("toxic", "predicted").count().collect()
    }
    assert (
        confusion_matrix.get((0, 1), 0) + confusion_matrix.get((1, 0), 0)
        <= 0.1 * confusion_matrix[1, 1]
    )


@pytest.mark.parametrize(
    "job, bad_kept", [(jobs.quality_verdicts, 0.02), (jobs.perplexity_verdicts, 0.3)]
)
def test_filters_retain_high_quality_sample_documents(
    spark, large_sample_dir, job, bad_kept
):
    labels_df = jobs.read_table(spark, large_sample_dir, "labels")
    labelled_df = job(spark, large_sample_dir).join(labels_df, "doc_id")
    verdicts_df = labelled_df.selectExpr("quality", "int(kept) kept")
    retention_rates = dict(verdicts_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] >= 0.95 and retention_rates[0] <= bad_kept


def test_workers_run_without_library_installed(data_dir, tmp_path):
    script = f"""
        import sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        from debitwatch.llm.jobs import benchmark_overlap
        from debitwatch.session import build_session
        spark = build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}})
        assert benchmark_overlap(spark, {data_dir!r}).where("contaminated").count() == 1
    """
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", dedent(script)]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
