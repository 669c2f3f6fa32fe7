"""Test the PPM model and unigram baseline against pure-Python reference implementations."""

from collections import Counter, defaultdict
from math import log2, log10

import numpy as np
import pytest

from debitwatch.llm.ppm import (
    ALPHABET_SIZE,
    END,
    METHOD_C,
    METHOD_D,
    START,
    ContextTrie,
    train_ppm,
)
from debitwatch.llm.scoring import score_documents
from debitwatch.llm.unigrams import train_unigrams
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
    split_words,
)

TRAINING_TEXTS = [
    *(generate_text(seed, 150) for seed in range(12)),
    None,
    "Two  WORDS\n",
    generate_text(0, 150),
]
EVALUATION_TEXTS = [
    *(generate_text(seed, 80, 900) for seed in range(10, 16)),
    *EDGE_CASE_TEXTS,
]


def get_context_symbol_pairs(text, order):
    normalized = "".join(f"{word} " for word in split_words(lower_ascii(text))).encode()
    stream = bytes([START] * order) + normalized + bytes([END])
    return [(stream[i - order : i], stream[i]) for i in range(order, len(stream))]


def train_reference_ppm(training_texts, order, method):
    context_counts = defaultdict(Counter)
    for text in training_texts:
        for context, symbol in get_context_symbol_pairs(text, order):
            for offset in range(order + 1):
                context_counts[context[offset:]][symbol] += 1

    def probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for offset in range(order + 1):
            counts = {
                s: n
                for s, n in context_counts[context[offset:]].items()
                if s not in excluded
            }
            total = sum(counts.values())
            distinct = len(counts)
            if symbol in counts and method is METHOD_C:
                return escape_prob * counts[symbol] / (total + distinct)
            if symbol in counts:
                return escape_prob * (2 * counts[symbol] - 1) / (2 * total)
            if counts:
                escape_prob *= distinct / (
                    total + distinct if method is METHOD_C else 2 * total
                )
            excluded |= set(counts)
        return escape_prob / (ALPHABET_SIZE - len(excluded))

    return lambda text: sum(
        log10(probability(*pair)) for pair in get_context_symbol_pairs(text, order)
    )


@pytest.mark.parametrize("order, method", [(4, METHOD_D), (7, METHOD_C)])
def test_sharded_ppm_matches_reference(spark, order, method):
    model = train_ppm(
        documents(spark, TRAINING_TEXTS), order=order, escape=method, keys_per_shard=200
    )
    scored = index_by_doc_id(
        score_documents(documents(spark, EVALUATION_TEXTS), [model], block_bytes=900)
    )
    reference_score = train_reference_ppm(TRAINING_TEXTS, order, method)
    assert model.counts.router.shards > 1
    for doc_id, text in enumerate(EVALUATION_TEXTS):
        expected_bits = (
            -reference_score(text)
            * log2(10)
            / len(get_context_symbol_pairs(text, order))
        )
        assert scored[doc_id].ppm_score == pytest.approx(reference_score(text))
        assert scored[doc_id].bits_per_byte == pytest.approx(expected_bits)


@pytest.mark.parametrize("method", [METHOD_C, METHOD_D])
@pytest.mark.parametrize("context", [b"ba ", b"xba", b"qqq", bytes([START] * 3)])
def test_probabilities_sum_to_one_with_exclusion(method, context):
    ngram_counts = Counter(
        int.from_bytes(prefix + bytes([symbol]))
        for text in TRAINING_TEXTS
        for prefix, symbol in get_context_symbol_pairs(text, 3)
    )
    counts = np.array(list(ngram_counts), np.uint64), np.array(
        list(ngram_counts.values()), np.uint64
    )
    ngrams = np.arange(ALPHABET_SIZE, dtype=np.uint64) + (int.from_bytes(context) << 8)
    scores = ContextTrie(counts, counts, 3, method).log10_probability(ngrams)
    assert (10**scores).sum() == pytest.approx(1)


def test_unigram_scores_match_additive_smoothing_formula(spark):
    def tokenize(text):
        return [*split_words(lower_ascii(text)), None]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    model = train_unigrams(documents(spark, TRAINING_TEXTS), keys_per_shard=50)
    scored = index_by_doc_id(
        score_documents(documents(spark, EVALUATION_TEXTS), [model], block_bytes=900)
    )
    assert (model.counts.total, model.counts.distinct) == (counts.total(), len(counts))
    for doc_id, text in enumerate(EVALUATION_TEXTS):
        token_counts, row = [counts[token] for token in tokenize(text)], scored[doc_id]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.unigram_score == pytest.approx(
            sum(log10((n + 0.5) / smoothed_total) for n in token_counts)
        )


def test_handles_long_texts_duplicates_and_conflicting_columns(spark):
    texts = [generate_text(1, 40), "la mo " * 500_000, "la mo " * 2, "la mo " * 3]
    docs_df = add_conflicting_columns(
        add_duplicate_and_null_id_rows(documents(spark, texts)), "PPM_score", "packed"
    )
    scored = score_documents(docs_df, [train_ppm(docs_df)]).collect()
    scores = {row.doc_id: row.ppm_score for row in scored}
    assert len(scored) == 6 and scores[0] == scores[None]
    assert scores[1] == pytest.approx(scores[2] + 499_998 * (scores[3] - scores[2]))
    assert {(row.packed, row["a.b c"]) for row in scored} == {("extra", "extra")}


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    models = [train_ppm(empty_df), train_unigrams(empty_df)]
    row = score_documents(documents(spark, ["ab"]), models).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (2, 0, 0)
    assert row.ppm_score == pytest.approx(-4 * log10(ALPHABET_SIZE))
    assert score_documents(empty_df, models).count() == 0
