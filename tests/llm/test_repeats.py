"""Test suffix sorting and substring deduplication against brute-force references."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from debitwatch.llm.jobs import repeated_passages
from debitwatch.llm.repeats import SubstringDeduplicator
from debitwatch.llm.suffix_array import DIFFERENCE_COVER, PERIOD, SuffixSorter
from debitwatch.operators.joins import skew_join
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
)

BYTE_PATTERN_STRATEGY = st.lists(
    st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=9
).map(bytes)
PERIODIC_TEXTS_STRATEGY = st.lists(
    st.builds(bytes.__mul__, BYTE_PATTERN_STRATEGY, st.integers(1, 90)),
    min_size=1,
    max_size=6,
)


def reference_repeat_removal(texts, window):
    """Yield the removed byte spans and the remaining bytes for each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = b"x" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield [match.span() for match in re.finditer(b"x+", removal_mask)], kept_bytes


def assert_removal_matches_reference(spark, deduplicator, texts):
    results = index_by_doc_id(deduplicator.remove(documents(spark, texts)))
    for doc_id, (expected_spans, expected_bytes) in enumerate(
        reference_repeat_removal(texts, deduplicator.window)
    ):
        row = results[doc_id]
        assert ([tuple(span) for span in row.removed], bytes(row.kept)) == (
            expected_spans,
            expected_bytes,
        )
        assert row.n_bytes - row.n_removed == len(expected_bytes)


def reference_repeated_passages(texts, ngram_size):
    """Yield the byte spans covered by repeated n-grams of ``ngram_size`` words for each text."""
    texts = [(text or "").encode() for text in texts]
    words_by_doc = [list(re.finditer(rb"\S+", text)) for text in texts]
    ngrams_by_doc = [
        [words[i : i + ngram_size] for i in range(len(words) - ngram_size + 1)]
        for words in words_by_doc
    ]
    ngram_counts = Counter(
        tuple(word[0] for word in ngram) for ngrams in ngrams_by_doc for ngram in ngrams
    )
    for text, ngrams in zip(texts, ngrams_by_doc):
        coverage_mask = bytearray(len(text))
        for ngram in ngrams:
            if ngram_counts[tuple(word[0] for word in ngram)] > 1:
                coverage_mask[ngram[0].start() : ngram[-1].end()] = b"x" * (
                    ngram[-1].end() - ngram[0].start()
                )
        yield [match.span() for match in re.finditer(b"x+", coverage_mask)]


def assert_passages_match_reference(spark, deduplicator, texts):
    results = index_by_doc_id(deduplicator.remove(documents(spark, texts)))
    expected_removals = reference_repeat_removal(texts, deduplicator.window)
    for doc_id, passages in enumerate(
        reference_repeated_passages(texts, deduplicator.passage_words)
    ):
        row = results[doc_id]
        assert [tuple(span) for span in row.passages] == passages
        assert row.n_passage_bytes == sum(end - start for start, end in passages)
        assert ([tuple(span) for span in row.removed], bytes(row.kept)) == next(
            expected_removals
        )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(text=PERIODIC_TEXTS_STRATEGY.map(b"".join), every=st.integers(1, 3))
def test_concatenated_buckets_match_suffix_array(text, every):
    suffix_mask = np.arange(len(text)) % every == 0
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        suffix_mask, bucket_size=20
    )
    expected = sorted(range(0, len(text), every), key=lambda start: text[start:])
    assert np.concatenate(list(buckets)).tolist() == expected


def test_substring_removal_matches_reference(spark):
    rng = random.Random(1)
    at_limit, below_limit, split_text = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (400, 399, 500)
    )
    texts = [
        f"{generate_text(n, 150)}{n}{at_limit}{n}{generate_text(-n, 99)}{n}{below_limit}{n}"
        for n in range(1, 4)
    ]
    texts += [
        split_text[:250],
        split_text[250:],
        split_text,
        at_limit,
        "x" * 400,
        "y" * 401,
        "ab " * 3000,
    ]
    texts += [
        generate_text(7, 9000),
        generate_text(7, 9000).replace("\n", "!", 300),
        generate_text(8, 100) * 2,
        *EDGE_CASE_TEXTS,
    ]
    assert_removal_matches_reference(
        spark, SubstringDeduplicator(shard_bytes=50_000, block_bytes=70_000), texts
    )


def test_repartitioning_skewed_anchors_preserves_matches(spark):
    rng = random.Random(2)

    def generate_noise():
        return "".join(rng.choices("ab", k=rng.randint(0, 40)))

    passages = [
        "a passage that a great many documents share, in full",
        "and a shorter one",
    ]
    texts = [
        generate_noise() + rng.choice(passages) + generate_noise() for _ in range(300)
    ]
    deduplicator = SubstringDeduplicator(
        window=50, anchor_length=6, shard_bytes=2000, block_bytes=9000
    )
    assert_removal_matches_reference(spark, deduplicator, texts + texts[:20])


def test_handles_long_texts_duplicates_conflicting_columns_and_empty_tables(spark):
    long_text = generate_text(1, 800_000)
    docs_df = add_duplicate_and_null_id_rows(
        documents(spark, [generate_text(0, 100), f"{long_text}#{long_text[:450]}"])
    )
    results = (
        SubstringDeduplicator()
        .remove(add_conflicting_columns(docs_df, "kept", "n_bytes", "start"))
        .collect()
    )
    expected_removed = {
        0: len(generate_text(0, 100).encode()),
        1: 2 * len(long_text[:450].encode()),
    }
    assert len(results) == 4
    assert all(
        row.n_removed == expected_removed[row.doc_id or 0] and row.start == "extra"
        for row in results
    )
    assert SubstringDeduplicator().remove(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        SubstringDeduplicator(window=1)


def test_duplicates_within_a_block_do_not_inflate_join_size(spark, monkeypatch):
    join_results = {}

    def spy_skew_join(left, right, on, how="inner"):
        join_results[on] = skew_join(left, right, on, how)
        return join_results[on]

    monkeypatch.setattr("debitwatch.llm.repeats.skew_join", spy_skew_join)
    texts = [f"{n} {generate_text(1, 400)} {n}" for n in range(400)]
    assert_removal_matches_reference(spark, SubstringDeduplicator(), texts)
    assert join_results["digest"].count() <= 3 * len(texts)


def test_reports_passages_over_50_words_even_if_too_short_to_remove(spark, tmp_path):
    above_limit, at_limit = (
        " ".join(f"{c}{n}" for n in range(k)) for c, k in (("a", 51), ("b", 50))
    )
    texts = [
        f"one {above_limit} two",
        f"three {above_limit}",
        f"four {at_limit} five",
        at_limit,
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = sorted(repeated_passages(spark, str(tmp_path)).collect())
    passage_stats = [
        (row.has_repeated_passage, row.n_passages, row.n_passage_bytes)
        for row in results
    ]
    assert passage_stats == [(True, 1, len(above_limit))] * 2 + [(False, 0, 0)] * 3
    assert [row.n_removed for row in results] == [0] * 5


def test_repeated_passages_match_reference(spark):
    shared = generate_text(11, 51)
    boundary_words = generate_text(12, 60).split()
    numbers = " ".join(map(str, range(70_000)))
    texts = [
        f"{generate_text(n, 70)} {shared}\n{generate_text(n + 20, 9)}"
        for n in range(1, 4)
    ]
    texts += [
        " \t".join(shared.split()),
        shared.upper(),
        f"x{shared}",
        "a " * 51,
        "b " * 52,
    ]
    texts += [
        " ".join(part)
        for part in (boundary_words[:30], boundary_words[30:], boundary_words)
    ]
    texts += [
        numbers,
        numbers[185_000:186_000],
        f"{generate_text(8, 100)} " * 2,
        *EDGE_CASE_TEXTS,
    ]
    deduplicator = SubstringDeduplicator(
        passage_words=51, shard_bytes=50_000, block_bytes=70_000
    )
    assert_passages_match_reference(spark, deduplicator, texts)


def test_repartitioning_skewed_passages_preserves_matches(spark):
    rng = random.Random(3)

    def generate_noise():
        return " ".join(rng.choices(["a", "bé", "c"], k=rng.randint(0, 15)))

    texts = [
        f"{generate_noise()} {generate_text(1, rng.choice([11, 14]))} {generate_noise()}"
        for _ in range(300)
    ]
    deduplicator = SubstringDeduplicator(
        passage_words=16, shard_bytes=2000, block_bytes=9000
    )
    assert_passages_match_reference(spark, deduplicator, texts + texts[:20])


def test_passage_detection_handles_blank_texts_conflicting_columns_and_empty_tables(
    spark,
):
    deduplicator = SubstringDeduplicator(passage_words=2)
    docs_df = add_conflicting_columns(
        documents(spark, [None, "", " \n"]), "passages", "passage"
    )
    results = deduplicator.remove(docs_df).collect()
    assert [(row.passages, row.passage) for row in results] == [([], "extra")] * 3
    assert deduplicator.remove(docs_df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        SubstringDeduplicator(passage_words=1)
