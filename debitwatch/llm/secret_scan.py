"""Compression-based secret detection.

Identifiers reuse words from the surrounding text and from other code, so they compress well, while
random keys do not. Each candidate in a sensitive context is appended to its surrounding text and
compressed with zstandard, using a dictionary of identifiers. It is reported if the compressed size
grows by nearly its full length. Matches of three fixed regex patterns are always reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.batches import Columns, apply_chunked_udf
from debitwatch.llm.frames import whole_text, with_struct_fields

# Secret kind -> (regex, capture group of the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
NOVEL = "novel"
SECRET_KINDS = (*PATTERNS, NOVEL)

# Text that typically precedes a credential: a sensitive keyword or the username in a URL.
SENSITIVE_CONTEXT_PATTERN = (
    r"(?i:passw|passphrase|pwd|secret|token|key|auth|bearer|credential|private|signature|session"
    r"|cookie|webhook)|://[^/:@\s]+:"
)

# Common words in identifiers and placeholders in code and configuration.
IDENTIFIER_WORDS = """
    access account address admin api application authentication authorization base bearer bucket
    buffer cache callback certificate change client config configuration connection context
    controller cookie create credentials current data database default delete description
    development directory dummy element enabled encryption endpoint environment error example
    expiration factory field file format from function generate get handler hash header here host
    identifier index input insert instance interface key length load local manager message method
    name number object options output parameter password path placeholder private production
    project property provider public read refresh region replace request required resource response
    result sample secret server service session settings signature storage string test timeout
    token type update user username validate value variable version with your
""".split()

MAX_IDENTIFIER_CHARS = 64
_IDENTIFIER_PATTERN = r"\b[A-Za-z][a-z]++(?:_[a-z]{2,}+|[A-Z][a-z]{2,}+){1,8}+\b"
_SECRET_SCHEMA = (
    "struct<kind string, start long, end long, novelty double, match_start long>"
)
_RESULT_SCHEMA = f"secrets array<{_SECRET_SCHEMA}>, redacted string"


class Secret(NamedTuple):
    """A detected secret, located by an end-exclusive span of code points.

    ``novelty`` is the number of compressed bytes it adds per character. ``match_start`` is the
    start of the full regex match, which for an assignment is at the name.
    """

    kind: str
    start: int
    end: int
    novelty: float
    match_start: int


def find_common_identifiers(
    documents: DataFrame, text: str = "text", limit: int = 2000
) -> list[str]:
    """Return the top ``limit`` snake_case and camelCase identifiers by document frequency.

    An identifier must appear in at least two documents. It must also consist of words, so that a
    widely copied key is not mistaken for a common identifier.
    """
    names = F.array_distinct(
        F.regexp_extract_all(whole_text(text), F.lit(_IDENTIFIER_PATTERN), 0)
    )
    identifiers_df = documents.select(F.explode(names).alias("name"))
    counts_df = (
        identifiers_df.where(F.length("name") <= MAX_IDENTIFIER_CHARS)
        .groupBy("name")
        .count()
    )
    ranked_df = counts_df.where(F.col("count") > 1).orderBy(F.desc("count"), "name")
    return [row.name for row in ranked_df.take(limit)]


def scan_secrets(
    documents: DataFrame,
    identifiers: Sequence[str] = (),
    text: str = "text",
    min_novelty: float = 0.7,
    min_length: int = 12,
    context_chars: int = 1024,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Add ``secrets``, ordered by start and kind, and the ``redacted`` text.

    A ``novel`` secret has at least ``min_length`` characters from two or more character classes
    and closely follows a sensitive keyword. It must also add at least ``min_novelty`` compressed
    bytes per character, given ``identifiers`` and ``context_chars`` characters of context on each
    side. The same string may be reported under multiple kinds.

    Null and empty texts have no secrets and are returned unchanged. Long texts are not truncated,
    and overlapping spans are replaced by a single placeholder.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        scanner = SecretScanner(identifiers, min_novelty, min_length, context_chars)
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for i in scanner.worth_scanning(texts):
            content = texts[i].as_py()
            if findings := scanner.scan(content):
                secrets[i], redacted[i] = findings, _redact(
                    content, findings, placeholder
                )
        return secrets, redacted

    scanned_df = with_struct_fields(
        documents, apply_chunked_udf(whole_text(text), scan_batch, _RESULT_SCHEMA)
    )
    return scanned_df.withColumn(
        "redacted", F.coalesce("redacted", F.col(text).cast("string"))
    )


class SecretScanner:
    """Detects secrets in one text at a time."""

    _LOOK_BACK_CHARS = 48

    def __init__(
        self,
        identifiers: Sequence[str],
        min_novelty: float,
        min_length: int,
        context_chars: int,
    ) -> None:
        self._min_novelty = min_novelty
        self._context_chars = context_chars
        self._candidate = re.compile(rf"[A-Za-z0-9+/_-]{{{min_length},}}=*")
        self._sensitive = re.compile(SENSITIVE_CONTEXT_PATTERN, re.ASCII)
        case_variants = (f"_{w}_{w.upper()}_{w.title()}-{w}-" for w in IDENTIFIER_WORDS)
        dict_content = " ".join([*reversed(identifiers), *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        # Use zstd's optimal parser because it supports matches as short as three bytes.
        parameters = zstandard.ZstdCompressionParameters.from_level(
            16, source_size=4 * context_chars, dict_size=len(dict_content), min_match=3
        )
        dictionary.precompute_compress(compression_params=parameters)
        self._compress = zstandard.ZstdCompressor(dict_data=dictionary).compress
        # Without a preamble, a short context is stored uncompressed and the overhead of the
        # entropy coding tables is attributed to the candidate.
        self._preamble = " ".join(IDENTIFIER_WORDS[::8]).encode()

    @staticmethod
    def worth_scanning(texts: pa.Array) -> list[int]:
        """Return the indices of texts that match a secret pattern or contain sensitive context."""
        prefilter = "|".join(
            [
                SENSITIVE_CONTEXT_PATTERN,
                *(pattern for pattern, _, _ in PATTERNS.values()),
            ]
        )
        return np.flatnonzero(pc.match_substring_regex(texts, prefilter)).tolist()

    def scan(self, text: str) -> list[Secret]:
        """Return the secrets detected by pattern or novelty score, ordered by start and kind."""
        candidates = self._candidates(text)
        scored = (
            Secret(NOVEL, *span, self.novelty(text, *span), span[0])
            for span in candidates
        )
        novel_secrets = (
            secret for secret in scored if secret.novelty >= self._min_novelty
        )
        findings = [*self._pattern_secrets(text), *novel_secrets]
        return sorted(
            findings, key=lambda secret: (secret.start, SECRET_KINDS.index(secret.kind))
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the span's marginal compressed size in bytes per character.

        Copies of the candidate are removed from the context so they cannot lower its score.
        """
        candidate = text[start:end]
        snippet = text[max(0, start - self._context_chars) : end + self._context_chars]
        context = self._preamble + snippet.replace(candidate, "").encode()
        added_bytes = len(self._compress(context + candidate.encode())) - len(
            self._compress(context)
        )
        return added_bytes / len(candidate)

    def _pattern_secrets(self, text: str) -> Iterator[Secret]:
        for kind, (pattern, group, min_length) in PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[group]) >= min_length:
                    span = match.span(group)
                    yield Secret(kind, *span, self.novelty(text, *span), match.start())

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        for match in self._candidate.finditer(text):
            start = match.start()
            if self._sensitive.search(
                text, max(0, start - self._LOOK_BACK_CHARS), start
            ):
                char_classes = str.islower, str.isupper, str.isdigit
                if sum(any(map(in_class, match[0])) for in_class in char_classes) > 1:
                    yield match.span()


def _redact(text: str, secrets: Sequence[Secret], placeholder: str) -> str:
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], placeholder]
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])
