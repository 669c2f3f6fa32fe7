"""Test pattern matches against hand-computed spans, and novelty detection on random keys and code.

All credentials in this module are fake test data.
"""

import random
import string
from hashlib import sha256

from debitwatch.llm.jobs import find_secret_spans
from debitwatch.llm.secret_scan import find_common_identifiers, scan_secrets
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
    add_duplicate_and_null_id_rows,
)

HEX = "0123456789abcdef01234567"


def spans(spark, texts, **scan_options):
    scanned = index_by_doc_id(scan_secrets(documents(spark, texts), **scan_options))
    return [
        [tuple(secret)[:3] for secret in scanned[doc_id].secrets]
        for doc_id in range(len(texts))
    ]


def test_pattern_spans(spark):
    expected = {
        "é😀 PassWord = 'hunter2'": [("assign", 15, 22)],
        "token=short secret:\tabcdefgh": [],
        "token=token :abcdefgh": [],
        "to\u212aen=abcdefgh": [],
        f'"apikey": "{HEX}"': [("assign", 11, 35), ("hex", 11, 35), ("novel", 11, 35)],
        f"x{HEX[1:]}x {HEX.upper()}": [],
        f"AKIA{'A' * 15} xAKIA{'A' * 16}": [("access", 21, 41)],
    }
    assert spans(spark, list(expected)) == list(expected.values())


def test_random_keys_are_flagged_only_in_sensitive_context(spark):
    rng = random.Random(7)
    alphabets = [string.ascii_letters + string.digits, "0123456789ABCDEF"]
    keys = ["".join(rng.choices(alphabets[i % 2], k=20 + i)) for i in range(60)]
    header = "Authorization: Bearer "
    texts = [
        f"{header}{key}\n{generate_text(key, i * 5)}" for i, key in enumerate(keys)
    ]
    assert spans(spark, texts) == [
        [("novel", len(header), len(header + key))] for key in keys
    ]
    assert not any(spans(spark, [f"the parcel number is {key}" for key in keys]))


def test_identifiers_and_placeholders_are_not_flagged(spark):
    lines = [
        "auth = getAuthorizationHeader(request)",
        "key -> YOUR_ACCESS_Token_here",
        "session.createConnectionFactory(config)",
        "Bearer xxxxxxxxxxxxxxxxxxxxxxxx1",
        "private DefaultCredentialsProvider2 provider;",
    ]
    assert not any(spans(spark, [*lines, "\n".join(lines)]))


def test_learns_common_identifiers_but_not_keys_from_corpus(spark):
    texts = ["auth: quzbyWompfJigvex", "auth: Zq8vB2xkLm49TtyP1wRd"] * 3
    identifiers = find_common_identifiers(documents(spark, texts))
    assert identifiers == ["quzbyWompfJigvex"]
    assert all(spans(spark, texts))
    assert list(map(bool, spans(spark, texts[:2], identifiers=identifiers))) == [
        False,
        True,
    ]


def test_flags_every_occurrence_of_a_repeated_key(spark):
    (actual,) = spans(
        spark, ["cookie Zq8vB2xkLm49TtyP1wRd, again: cookie Zq8vB2xkLm49TtyP1wRd"]
    )
    assert actual == [("novel", 7, 27), ("novel", 43, 63)]


def test_redacts_secrets_and_handles_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    texts = [f"é token={HEX}.x and {HEX}", f"{long_text} {HEX}", *EDGE_CASE_TEXTS]
    docs_df = add_conflicting_columns(
        add_duplicate_and_null_id_rows(documents(spark, texts)), "secrets", "redacted"
    )
    scanned = scan_secrets(docs_df).collect()
    expected = dict(
        enumerate(
            ["é token=[SECRET] and [SECRET]", f"{long_text} [SECRET]", *EDGE_CASE_TEXTS]
        )
    )
    assert len(scanned) == len(texts) + 2
    assert all(row.redacted == expected[row.doc_id or 0] for row in scanned)
    assert (
        scan_secrets(
            docs_df.limit(0), find_common_identifiers(docs_df.limit(0))
        ).count()
        == 0
    )


def test_job_reports_full_matches_sorted_by_start_offset(spark, tmp_path):
    expected = {
        "é😀 PassWord = 'hunter2'": "assign:3:22",
        f'"apikey": "{HEX}"': "assign:1:35,hex:11:35",
        f"{HEX}api_key=AKIA{'A' * 16}": "hex:0:25,assign:24:52,access:32:52",
        "token=short\0\r\nsecret==abcde": "assign:14:27",
        None: "",
    }
    documents(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    results = index_by_doc_id(find_secret_spans(spark, str(tmp_path)))
    for doc_id, base_spans in enumerate(expected.values()):
        row = results[doc_id]
        assert row.base_sha256 == sha256(base_spans.encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if not span.startswith("novel")
        ] == base_spans.split(",")
        assert all(
            row[f"n_{kind}"] == base_spans.count(kind)
            for kind in ("assign", "access", "hex")
        )
