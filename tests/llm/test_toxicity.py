"""Test features against hand-computed values, and held-out accuracy. The insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from debitwatch.llm.toxicity import ToxicityModel
from debitwatch.llm.toxicity_features import FEATURES, FOLDS, Lexicon
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    create_dataframe,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed):
    """Generate a text. Every fourth seed adds synthetic insults that are in no built-in lexicon."""
    insults = random.Random(seed).choices(["grunk", "snarfle", "blörk", "vexwit"], k=2)
    return " ".join(
        [generate_text(seed, 30 + seed % 50), *(insults if seed % 4 == 0 else [])]
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)),
        (None, 1),
        (1, None),
        (0, 0),
    ]
    docs_df = add_duplicate_and_null_id_rows(
        documents(spark, [example(seed) for seed in range(400)])
    )
    return ToxicityModel.train(
        add_conflicting_columns(docs_df, "label"),
        create_dataframe(spark, labels, LABELS_SCHEMA),
        rounds=5,
    )


def test_features_match_expected_values():
    lexicon = Lexicon(
        pa.array(["grunk"]), np.array([[0.5], [0.0]]).repeat(FOLDS + 1, axis=1)
    )
    texts = pa.array(["YOU utter 1d1ot!!", "grunk, moooron", "you", ""])
    features = {
        name: list(values) for name, values in zip(FEATURES, lexicon.features(texts))
    }
    assert features["insult_density"] == [1 / 3, 1 / 2, 0, 0]
    assert features["word_max"] == [0, 0.5, 0, 0]
    assert features["second_person_proximity"] == [1 / 2, 0, 0, 0]
    assert features["capital_rate"] == [3 / 15, 0, 0, 0]
    assert features["exclamation_rate"] == [2 / 3, 0, 0, 0]
    assert features["obfuscation_rate"] == [1 / 3, 1 / 2, 0, 0]


def test_learns_corpus_specific_insults(spark, model):
    scored = index_by_doc_id(
        model.score(documents(spark, [example(seed) for seed in range(400, 600)]))
    )
    assert all(
        (row.score >= 0.5) == (doc_id % 4 == 0) for doc_id, row in scored.items()
    )
    assert np.all(np.diff(model.calibration.predictions.toArray()) >= 0)


def test_returns_valid_probabilities_for_edge_case_rows(spark, model):
    texts = [example(1000), generate_text(1, 400_000), *EDGE_CASE_TEXTS]
    docs_df = add_duplicate_and_null_id_rows(documents(spark, texts))
    scored = model.score(
        add_conflicting_columns(docs_df, "score", "features", "probability")
    ).collect()
    assert len(scored) == len(texts) + 2
    assert all(0 <= row.score <= 1 and row.features == "extra" for row in scored)
    assert {row.doc_id for row in scored if row.score >= 0.5} == {0, None}
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = documents(spark, ["a", None])
    constant_model = ToxicityModel.train(
        docs_df, create_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert [row.score for row in constant_model.score(docs_df).collect()] == [score] * 2
