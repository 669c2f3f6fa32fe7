"""Test the batched BPE implementation against the ``tokenizers`` package."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from debitwatch.llm.bpe import (
    BytePairCodec,
    MergeTable,
    decode_documents,
    encode_documents,
)
from debitwatch.llm.jobs import resolve_tokenizer_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    create_dataframe,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
)

EDGE_CASE_STRINGS = [
    "aaa",
    "aaaa",
    "!!!",
    "'s",
    "I'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    " ",
    "\n",
    "\u0301",
]
TEXT_STRATEGY = st.lists(st.one_of(st.text(), st.sampled_from(EDGE_CASE_STRINGS))).map(
    "".join
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def codec_and_package(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return BytePairCodec.from_file(path), Tokenizer.from_file(path)


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1))
def test_encode_and_decode_match_reference_tokenizer(codec_and_package, texts):
    codec, reference = codec_and_package
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == expected
    assert codec.decode(token_ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_newly_formed_lower_rank_pair_merges_first():
    # With a=0, b=1, ab=2 and aba=3, "abab" becomes [aba, b] rather than [ab, ab].
    table = MergeTable(
        left=np.array([2, 0]), right=np.array([0, 1]), merged=np.array([3, 2])
    )
    symbols, _ = table.apply(np.array([0, 1, 0, 1]), np.zeros(4, np.int32))
    assert symbols.tolist() == [3, 1]


def test_encode_documents_handles_edge_cases(spark):
    reference = Tokenizer.from_file(resolve_tokenizer_file())
    long_word = "".join(random.Random(1).choices("etaoin", k=20_000))
    texts = [
        generate_text(0, 50),
        generate_text(1, 200_000),
        long_word,
        "a" * 100_001,
        *EDGE_CASE_TEXTS,
    ]
    df = add_conflicting_columns(
        add_duplicate_and_null_id_rows(documents(spark, texts)), "token_ids", "decoded"
    )
    encoded_rows = encode_documents(
        df, resolve_tokenizer_file(), with_decoded=True
    ).collect()
    assert len(encoded_rows) == len(texts) + 2
    for row in encoded_rows:
        assert (
            row.token_ids
            == reference.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == reference.decode(row.token_ids, skip_special_tokens=False)
    assert encode_documents(df.limit(0), resolve_tokenizer_file()).count() == 0


def test_byte_level_vocabulary_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    decoded_df = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_TEXTS), path), path
    )
    assert all(row.decoded == (row.text or "") for row in decoded_df.collect())
    invalid_ids_df = create_dataframe(
        spark, [(None,), ([None, -1, 64, 10**12],)], "token_ids array<long>"
    )
    assert [
        row.decoded for row in decode_documents(invalid_ids_df, path).collect()
    ] == ["", "a"]
