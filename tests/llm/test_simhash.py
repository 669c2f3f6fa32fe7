"""Test SimHash fingerprints and connected components against per-bit and all-pairs references."""

import random
from itertools import combinations

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from debitwatch.llm.simhash import SimHash
from debitwatch.storage import materialize
from tests.llm.texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    create_dataframe,
    lower_ascii,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    component_ids = list(range(len(fingerprints)))
    for a, b in combinations(range(len(component_ids)), 2):
        distance = ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        if distance <= max_distance and component_ids[a] != component_ids[b]:
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


def test_components_match_all_pairs_reference(spark):
    near_duplicates = [
        generate_text(seed, 400) + " more" * n_extra
        for seed in range(8)
        for n_extra in range(0, 12, 2)
    ]
    texts = [
        *near_duplicates,
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "A B\tC D  E",
        generate_text(99, 70_000),
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    results = index_by_doc_id(SimHash().components(documents(spark, texts)))
    assert [results[i].fingerprint % 2**64 for i in range(len(texts))] == fingerprints
    assert [
        results[i].component_id for i in range(len(texts))
    ] == reference_connected_components(fingerprints, 4)


@pytest.mark.parametrize(
    "simhash",
    [SimHash(tile_points=8), SimHash(segment_bits=8, max_distance=3, tile_points=200)],
)
def test_components_match_reference_with_skewed_buckets(spark, simhash):
    rng = random.Random(5)

    def flip_bits(bits, n_flips):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_flips))

    unsigned = [rng.getrandbits(64) for _ in range(150)]
    unsigned += [flip_bits(bits, rng.randint(3, 5)) for bits in unsigned]
    unsigned += [flip_bits(unsigned[0], rng.randint(1, 5)) for _ in range(150)]
    fingerprints = sorted({bits - 2**63 for bits in unsigned})
    roots = reference_connected_components(fingerprints, simhash.max_distance)
    result_df = simhash.linked_groups(
        create_dataframe(spark, zip(fingerprints), "fingerprint long")
    )
    assert dict(result_df.collect()) == {
        fingerprints[i]: fingerprints[root] for i, root in enumerate(roots) if root != i
    }


def test_deduplicate_keeps_one_row_per_component(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    expected_rows = [
        (3, a, "de", None, 1),
        (3, b, "en", "web", 1),
        (None, c, None, None, None),
    ]
    expected_rows.append((7, None, "en", "web", None))
    duplicate_rows = [
        expected_rows[0],
        expected_rows[2],
        (3, a, "en", None, 1),
        (None, a, "de", None, 1),
    ]
    duplicate_rows += [
        (4, a.upper().replace("Ö", "ö").replace("É", "é"), "en", "web", 1),
        (8, "", "", "", 0),
    ]
    docs_df = add_conflicting_columns(
        create_dataframe(spark, duplicate_rows + expected_rows, DOCUMENTS_SCHEMA),
        "fingerprint",
        "group",
        "leader",
    )
    result_df = SimHash().deduplicate(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted((row[:5] for row in result_df.collect()), key=str) == sorted(
        expected_rows, key=str
    )
    component_ids = [
        row.component_id for row in SimHash().components(docs_df).collect()
    ]
    assert sorted(component_ids, key=str) == [3] * 6 + [7] * 2 + [None] * 2


def test_empty_table(spark):
    assert SimHash().deduplicate(documents(spark, [])).count() == 0


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Capture the physical plan of each materialized DataFrame, keyed by its purpose."""
    plans = {}

    def explain_and_materialize(df, purpose):
        df.explain()
        plans[purpose] = capsys.readouterr().out
        return materialize(df, purpose)

    monkeypatch.setattr("debitwatch.llm.simhash.materialize", explain_and_materialize)
    return plans


def test_deduplicate_does_not_broadcast_grid_points(spark, stored_plans):
    SimHash().deduplicate(
        documents(spark, [generate_text(seed, 50) for seed in range(3)])
    )
    assert "Join" in stored_plans["stars"] and "Broadcast" not in stored_plans["stars"]


def test_components_does_not_broadcast_grid_points(spark, stored_plans):
    result_df = SimHash().components(
        documents(spark, [generate_text(seed % 2, 50) for seed in range(3)])
    )
    assert {row.doc_id: row.component_id for row in result_df.collect()} == {
        0: 0,
        1: 1,
        2: 0,
    }
    assert "Join" in stored_plans["stars"] and "Broadcast" not in stored_plans["stars"]


@pytest.mark.parametrize("operation", [SimHash.components, SimHash.deduplicate])
def test_documents_are_never_broadcast(spark, monkeypatch, capsys, operation):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    result_df = operation(
        SimHash(), documents(spark, [generate_text(seed % 2, 50) for seed in range(3)])
    )
    assert {row.doc_id for row in result_df.collect()} >= {0, 1}
    result_df.explain()
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_partition_count_scales_with_fingerprint_count(
    spark, monkeypatch, stored_plans
):
    monkeypatch.setattr("debitwatch.llm.simhash.ROWS_PER_TASK", 31)
    SimHash().linked_groups(
        spark.range(11).select(F.xxhash64("id").alias("fingerprint"))
    )
    assert ", 11), REPARTITION_BY_NUM" in stored_plans["stars"]
