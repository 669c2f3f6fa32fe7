"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from debitwatch.storage import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two  WORDS\n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße e\u0301",
    "nul\x00inside and\u00a0no-break\u2003em\x1cseparator\u0085next",
    "😀 日本語のテキスト 😀😀",
]


def create_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    return create_small_df(
        spark, [dict(zip(struct.names, row)) for row in rows], struct
    ).coalesce(3)


def documents(spark, texts, langs=None):
    """Create a documents DataFrame from texts, with sequential IDs starting at 0."""
    langs = langs or ["en"] * len(texts)
    rows = [
        (doc_id, text, langs[doc_id], "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df, *column_names):
    """Add constant columns with the given names, plus names that may collide or need quoting."""
    column_names = dict.fromkeys(
        [*column_names, "key", "key_hash", "row", "block", "id", "a.b c"]
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in column_names))


def add_duplicate_and_null_id_rows(df):
    """Append two copies of document 0: one exact, and one with all columns but ``text`` null."""
    first_doc_df = df.where("doc_id = 0")
    return df.unionByName(first_doc_df).unionByName(
        first_doc_df.select("text"), allowMissingColumns=True
    )


def generate_text(seed, n_words, vocab_size=400):
    """Generate synthetic lowercase words with a Zipf-like distribution, 12 words per line."""
    syllables = ["ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vö", "zé"]
    vocab = [
        "".join(syllables[int(digit)] for digit in str(rank))
        for rank in range(vocab_size)
    ]
    words = random.Random(seed).choices(
        vocab, [1 / (rank + 5) for rank in range(vocab_size)], k=n_words
    )
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n_words, 12))


def lower_ascii(text):
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").encode().lower().decode()


def split_words(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def index_by_doc_id(df):
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}
