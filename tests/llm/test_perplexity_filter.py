"""Test the sharded Kneser-Ney model against a recursive reference, and per-language cutoffs."""

from collections import Counter, defaultdict
from math import log10

import pytest

from debitwatch.llm.kneser_ney import KneserNeyModel
from debitwatch.llm.perplexity_filter import PerplexityFilter
from debitwatch.llm.shards import ShardedCounts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_dataframe,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def get_training_ids(labels_df):
    return {
        row.doc_id
        for row in labels_df.where("quality = 1 AND hash(doc_id) % 3 != 0").collect()
    }


class ReferenceKneserNey:
    def __init__(self, texts, order):
        counts = Counter(
            word for text in texts for word in split_words(lower_ascii(text))
        )
        self.order = order
        self.words = {word for word, n in counts.items() if n > 1}
        self.rare_words = len(counts) - len(self.words) + 1
        self.followers = defaultdict(dict)
        self.discounts = {}
        ngrams = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for size in range(order, 0, -1):
            n = Counter(ngrams.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[size] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in ngrams.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngrams = Counter(ngram[1:] for ngram in ngrams)

    def ngrams(self, text):
        word_tokens = (
            word if word in self.words else "<unk>"
            for word in split_words(lower_ascii(text))
        )
        tokens = [*["<s>"] * (self.order - 1), *word_tokens, "</s>"]
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 2)
        lower_order_prob = self.probability(ngram[1:])
        counts = self.followers[ngram[:-1]]
        if not counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(counts.values())

    def log10_perplexity(self, text):
        ngrams = self.ngrams(text)
        oov_penalty = sum(ngram[-1] == "<unk>" for ngram in ngrams) * log10(
            self.rare_words
        )
        return (
            oov_penalty - sum(log10(self.probability(ngram)) for ngram in ngrams)
        ) / len(ngrams)


@pytest.mark.parametrize("order", [2, 3])
def test_sharded_model_matches_reference(spark, order):
    training_texts = [*(generate_text(seed, 200, 1500) for seed in range(40)), None]
    texts = [
        *(generate_text(seed, 40, 3000) for seed in range(38, 44)),
        *EDGE_CASE_TEXTS,
    ]
    model = KneserNeyModel.train(
        documents(spark, training_texts), order=order, keys_per_shard=1000
    )
    reference = ReferenceKneserNey(training_texts, order)
    results = model.log10_perplexities(
        add_duplicate_and_null_id_rows(documents(spark, texts))
    ).collect()
    assert model.counts.router.shards > 1 and len(results) == len(texts) + 1
    for key, score in results:
        assert score == pytest.approx(reference.log10_perplexity(texts[key.id or 0]))


def test_rejects_corrupted_text_using_per_language_cutoffs(spark):
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [
        generate_text(seed, 60, 50).replace(" ", "%% ") for seed in range(10)
    ]
    small_vocab_texts = [generate_text(seed, 150, 50) for seed in range(10, 130)]
    large_vocab_texts = [generate_text(seed, 150, 5000) for seed in range(130, 250)]
    docs_df = documents(
        spark,
        corrupted_texts + small_vocab_texts + large_vocab_texts,
        ["easy"] * 130 + [None] * 120,
    )
    labels_df = create_dataframe(
        spark, [(doc_id, int(doc_id >= 10)) for doc_id in range(250)], LABELS_SCHEMA
    )
    classified = PerplexityFilter().classify(docs_df, labels_df).collect()
    assert {row.doc_id for row in classified if row.trained_on} == get_training_ids(
        labels_df
    )
    assert {row.doc_id for row in classified if not row.kept} == set(range(10))
    cutoffs = {row.lang: row.cutoff for row in classified}
    assert cutoffs[None] > 3 * cutoffs["easy"]
    bucket_counts = Counter(row.bucket for row in classified if row.lang is None)
    assert all(
        38 <= bucket_counts[bucket] <= 42 for bucket in ("head", "middle", "tail")
    )


def test_handles_edge_case_rows_without_training_data(spark):
    texts = [generate_text(1, 30), generate_text(2, 400_000), *EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(
        add_duplicate_and_null_id_rows(documents(spark, texts)), "kept", "level", "good"
    )
    labels_df = create_dataframe(
        spark, [(None, 1), (0, None), (1, 1), (1, 0)], LABELS_SCHEMA
    )
    classified = PerplexityFilter().classify(docs_df, labels_df).collect()
    verdicts = [(row.kept, round(row.perplexity, 4)) for row in classified]
    assert verdicts == [(True, 2)] * (len(texts) + 2)
    assert (
        PerplexityFilter().classify(docs_df.limit(0), labels_df.limit(0)).count() == 0
    )


def test_trains_on_all_eligible_documents_in_large_corpus(spark):
    docs_df = documents(spark, [f"word{i} word{i}" for i in range(9000)])
    labels_df = create_dataframe(
        spark, [(doc_id, 1) for doc_id in range(9000)], LABELS_SCHEMA
    )
    training_rows = (
        PerplexityFilter().classify(docs_df, labels_df).where("trained_on").collect()
    )
    assert {row.doc_id for row in training_rows} == get_training_ids(labels_df)
    assert len({row.perplexity for row in training_rows}) == 1


def test_lookups_are_batched_per_shard_and_chunk(spark, monkeypatch):
    join_results = []
    original_join = ShardedCounts.join

    def spy_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(ShardedCounts, "join", spy_join)
    docs_df = documents(
        spark, [generate_text(seed, 200, 1500) for seed in range(40)]
    ).coalesce(1)
    model = KneserNeyModel.train(docs_df, keys_per_shard=1000)
    scores = dict(model.log10_perplexities(docs_df).collect())
    assert len(scores) == 40
    assert join_results[0].count() == model.counts.router.shards > 1
    assert dict(model.log10_perplexities(docs_df.union(docs_df)).collect()) == scores
