"""Test automaton-based contamination detection against brute-force n-gram matching."""

import random
import re

import pytest

from debitwatch.llm.decontamination import find_contamination
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    create_dataframe,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_overlap(text, items):
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        ngram_size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(matched_ids),
        bool(matched_positions),
    )


@pytest.mark.parametrize("automaton_bytes", [2**19, 300])
def test_matches_brute_force_reference(spark, automaton_bytes):
    rng = random.Random(3)

    def make_text(num_words):
        return "".join(
            rng.choice(["a", "A", "é"]) + rng.choice(" _-\n") for _ in range(num_words)
        )

    items = [
        *enumerate(make_text(n) for n in [6, 9, 10, 11, 25] * 3),
        (9, make_text(5)),
    ]
    items += [(20, None), (21, "?!"), (22, "One"), (23, "École")]
    texts = [
        *(make_text(n) for n in range(60)),
        *EDGE_CASE_TEXTS,
        "someone, ones",
        "École.",
    ]
    benchmark_df = create_dataframe(spark, items, BENCHMARK_SCHEMA)
    result_df = find_contamination(
        documents(spark, texts), benchmark_df, automaton_bytes=automaton_bytes
    )
    for doc_id, row in index_by_doc_id(result_df).items():
        summary = row.n_words, row.n_hit, row.item_ids, row.contaminated
        assert summary == reference_overlap(texts[doc_id], items)
        for match in row.matches:
            matched_words = tokenize(row.text)[match.first_word : match.end_word]
            assert tokenize(row.text[match.start : match.end]) == matched_words


def test_question_and_answer_offsets_refer_to_original_text(spark):
    benchmark_df = create_dataframe(
        spark, [(None, "où est la gare", "Tout droit")], "id long, q string, a string"
    )
    texts = ["😀 Hé: OÙ? Où  est -- LA gare?! Là, tout\ndroit.", "où est", "la gare"]
    rows_by_id = index_by_doc_id(
        find_contamination(
            documents(spark, texts), benchmark_df, "text", "id", ["q", "a"]
        )
    )
    passages = [texts[0][match.start : match.end] for match in rows_by_id[0].matches]
    assert passages == ["Où  est -- LA gare", "tout\ndroit"]
    assert [rows_by_id[doc_id].item_ids for doc_id in range(3)] == [[""], [], []]


def test_handles_long_texts_duplicates_column_conflicts_and_empty_inputs(spark):
    benchmark_df = create_dataframe(spark, [(1, "the needle")] * 2, BENCHMARK_SCHEMA)
    df = add_duplicate_and_null_id_rows(
        documents(spark, ["the needle", generate_text(1, 500_000) + " The needle"])
    )
    df = add_conflicting_columns(df, "matches", "n_words", "item_id", "contaminated")
    assert [row.n_hit for row in find_contamination(df, benchmark_df).collect()] == [
        2
    ] * 4
    assert (
        find_contamination(df, benchmark_df.limit(0)).where("NOT contaminated").count()
        == 4
    )
    assert find_contamination(df.limit(0), benchmark_df).count() == 0
