"""Test quality metrics against a pure-Python reference, and the calibrated cutoffs' risk bounds."""

import random
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from debitwatch.llm.quality_rules import (
    RiskControlledFilter,
    binomial_cdf,
    with_quality_metrics,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    create_dataframe,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_stutters": sum(a == b for a, b in zip(words, words[1:])),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def generate_text_with_symbols(seed, interval):
    # Synthetic text, deliberately corrupted for these tests.
    words = split_words(generate_text(seed, 60))
    return " ".join(word + "#" * (i % interval == 0) for i, word in enumerate(words))


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (7, 8, 9, 19, 20)),
        "x\n\n \nx\nx \nx\r\n \nx",
        *(
            "".join(rng.choices(["a ", "b ", "<a>\n"], [9, 9, 1], k=n))
            for n in range(5, 120, 3)
        ),
        generate_text(1, 150_000) + " " + generate_text(1, 30),
        "w" * 2_000_000,
    ]
    metrics = index_by_doc_id(
        with_quality_metrics(documents(spark, texts)).drop("text")
    )
    for doc_id, text in enumerate(texts):
        expected = reference_quality_metrics(text)
        assert {name: metrics[doc_id][name] for name in expected} == expected


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 200), (40, 1000), (4500, 92_000)]
    cdf_col = binomial_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in (
        create_dataframe(spark, cases, "k long, n long").select("*", cdf_col).collect()
    ):
        numerator, term = 0, comb(n, k) * 19 ** (n - k)
        for j in range(k, -1, -1):
            numerator = numerator + term
            term = term * 19 * j // (n - j + 1)
        assert actual == pytest.approx(numerator / 20**n, rel=1e-8)


def test_calibrates_cutoffs_only_for_strata_with_enough_labels(spark):
    groups = [
        ("plain", 1, 120, lambda seed: generate_text(seed, 60)),
        ("plain", 0, 20, lambda seed: generate_text_with_symbols(seed, 3)),
        (None, 1, 120, lambda seed: generate_text_with_symbols(seed, 3)),
        (None, 0, 20, lambda seed: generate_text_with_symbols(seed, 1)),
        ("scarce", 1, 70, lambda seed: generate_text(seed, 60)),
        ("scarce", 0, 20, lambda seed: generate_text_with_symbols(seed, 1)),
    ]
    cases = [
        (make_text(seed), lang, label)
        for lang, label, size, make_text in groups
        for seed in range(size)
    ]
    texts, langs, labels = zip(*cases)
    metrics_df = with_quality_metrics(documents(spark, texts, langs))
    cutoffs_df = RiskControlledFilter().calibrate(
        metrics_df, create_dataframe(spark, enumerate(labels), LABELS_SCHEMA)
    )
    # 0.95 ** 70 is significant at 5%, but not after Bonferroni correction across the three strata.
    assert {row.stratum for row in cutoffs_df.collect()} == {'["plain"]', "[null]"}
    assert cutoffs_df.first().p_value == pytest.approx(0.95**120)
    for doc_id, row in index_by_doc_id(
        RiskControlledFilter().judge(metrics_df, cutoffs_df)
    ).items():
        assert row.kept == (labels[doc_id] == 1 or row.lang == "scarce")
        assert row.failed_rules == ([] if row.kept else ["symbols"])


def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    good_texts = [
        (
            generate_text_with_symbols(seed, 2)
            if seed % 10 == 0
            else generate_text(seed, 60)
        )
        for seed in range(300)
    ]
    texts = good_texts + [generate_text_with_symbols(seed, 3) for seed in range(200)]
    labels_df = create_dataframe(
        spark, [(doc_id, int(doc_id < 300)) for doc_id in range(500)], LABELS_SCHEMA
    )
    result_df = RiskControlledFilter().screen(
        with_quality_metrics(documents(spark, texts)), labels_df
    )
    assert result_df.where("NOT kept").count() == 0


def test_duplicate_labels_do_not_inflate_sample_size(spark):
    docs_df = add_duplicate_and_null_id_rows(
        documents(spark, [generate_text_with_symbols(0, 1), generate_text(1, 60), None])
    )
    docs_df = add_conflicting_columns(
        docs_df, "kept", "n_words", "stratum", "step", "base_failed", "quality"
    )
    labels_df = create_dataframe(
        spark, [(0, 0), (None, 1), (2, None), *[(1, 1)] * 500], LABELS_SCHEMA
    )
    results = (
        RiskControlledFilter()
        .screen(with_quality_metrics(docs_df), labels_df)
        .collect()
    )
    assert Counter((row.doc_id, row.kept, row.step) for row in results) == Counter(
        [(0, True, "extra")] * 2
        + [(None, True, "extra"), (1, True, "extra"), (2, False, "extra")]
    )


def test_empty_tables(spark):
    metrics_df = with_quality_metrics(documents(spark, []))
    assert (
        RiskControlledFilter()
        .screen(metrics_df, create_dataframe(spark, [], LABELS_SCHEMA))
        .select("kept")
        .count()
        == 0
    )
