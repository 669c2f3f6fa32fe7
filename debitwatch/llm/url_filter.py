"""URL allowlist and blocklist filtering with a bit-parallel wildcard automaton.

Rules are compiled to globs, which are concatenated into a single multi-word bit vector with one
bit per pattern position (Shift-And, Baeza-Yates and Gonnet, 1992). One shift and two masks then
advance every pattern by a byte, for a whole batch of URLs, without any backtracking.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from debitwatch.llm.arrays import as_bytes, sizes_to_offsets
from debitwatch.llm.batches import Columns, apply_chunked_udf
from debitwatch.llm.frames import whole_text, with_struct_fields

ALLOW, BLOCK = "allow", "block"
MAX_POSITIONS = 2**20
"""Maximum number of pattern bytes per automaton. At this limit the masks take 64 MiB."""

_HOST_AND_PATH = re.compile(rb"://([^/?#]*)([^?#]*)")
# Separate host and path with a byte that never occurs in UTF-8, so no wildcard spans both.
_BOUNDARY = b"\xff"
_ANY_RUN, _ANY_CHARACTER = 256, 257
_WILDCARDS = {ord("*"): _ANY_RUN, ord("?"): _ANY_CHARACTER}
_CONTINUATION_BYTES = np.arange(0x80, 0xC0)
_LEADING_BYTES = np.setdiff1d(np.arange(_BOUNDARY[0]), _CONTINUATION_BYTES)
_STATE_WORDS_PER_STEP = 2**17
_RESULT_SCHEMA = "host string, path string, rule string, canonical_url string, decided_by string, verdict string"


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def globs(self) -> list[list[int]]:
        """Compile the rule to patterns of bytes and wildcards."""
        exact = [*self.host.encode().lower(), *_BOUNDARY, *self.path.encode(), _ANY_RUN]
        return [exact, [_ANY_RUN, ord("."), *exact]]


@dataclass(frozen=True)
class GlobRule:
    """Matches the full host and path, with ``*`` for any characters and ``?`` for exactly one."""

    verdict: str
    host: str = "*"
    path: str = "*"

    def globs(self) -> list[list[int]]:
        """Compile the rule to a single pattern of bytes and wildcards."""
        encoded = self.host.encode().lower() + _BOUNDARY + self.path.encode()
        return [[_WILDCARDS.get(byte, byte) for byte in encoded]]


# Keywords for gambling, adult, advertising and spam sites, matched as whole words in the host name.
BLOCKED_HOST_WORDS = (
    "ads adult bets betting casino pills poker porn spam tracker xxx".split()
)
# Paths of sign-in pages, carts and downloads, which contain no prose.
BLOCKED_PATHS = (
    "*/wp-admin/*",
    "*/login",
    "*/cart",
    "*/checkout",
    "*.apk",
    "*.exe",
    "*.zip",
)

DEFAULT_GLOBS = (
    *(
        GlobRule(BLOCK, host=f"{prefix}{word}{suffix}")
        for word in BLOCKED_HOST_WORDS
        for prefix in ("", "*.", "*-")
        for suffix in (".*", "-*")
    ),
    *(GlobRule(BLOCK, path=path) for path in BLOCKED_PATHS),
)


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    globs: Sequence[GlobRule] = DEFAULT_GLOBS,
    url_column: str = "url",
    default_verdict: str = ALLOW,
) -> DataFrame:
    """Add each URL's components, its matching rule and a ``verdict``.

    - ``host`` (A-Z lower-cased) and ``path``: from the raw URL, without query and fragment;
    - ``rule``: the longest site rule that matches them, or null;
    - ``canonical_url``: also without user info, port, trailing dot, escapes and dot segments;
    - ``decided_by``: ``rule`` if set, else the first rule to match the canonical URL, or null.

    Site rules take precedence over globs, then longer rules over shorter, then block over allow.
    If no rule matches, ``default_verdict`` applies. A null URL, or one without ``://``, has an empty
    host and path; an empty host is blocked unless a rule matches. URLs are never truncated.
    """
    rules = sorted(
        [*site_rules, *globs],
        key=lambda r: (
            isinstance(r, GlobRule),
            -len(r.host + r.path),
            r.verdict != BLOCK,
            r.host,
        ),
    )
    matcher = pages.sparkSession.sparkContext.broadcast(
        ShiftAndMatcher([r.globs() for r in rules])
    )
    rule_names = np.array([*(rule.host + rule.path for rule in rules), None])
    verdicts = np.array([*(rule.verdict for rule in rules), default_verdict], object)

    def classify_chunk(urls: pa.Array) -> Columns:
        raw_parts = [_split_url(url) for url in as_bytes(urls)]
        canonical_parts = [_canonicalize_url(*parts) for parts in raw_parts]
        canonical_matches = matcher.value.first_rule(
            [_BOUNDARY.join(parts) for parts in canonical_parts]
        )
        raw_matches = canonical_matches.copy()
        changed_indices = [
            i for i, parts in enumerate(raw_parts) if parts != canonical_parts[i]
        ]
        raw_matches[changed_indices] = matcher.value.first_rule(
            [_BOUNDARY.join(raw_parts[i]) for i in changed_indices]
        )
        is_site_match = raw_matches < len(site_rules)
        final_matches = np.where(is_site_match, raw_matches, canonical_matches)
        hosts, paths = map(list, zip(*raw_parts))
        is_invalid = (final_matches == len(rules)) & [not host for host in hosts]
        return (
            hosts,
            paths,
            rule_names[np.where(is_site_match, raw_matches, len(rules))],
            [host + path for host, path in canonical_parts],
            rule_names[final_matches],
            np.where(is_invalid, BLOCK, verdicts[final_matches]),
        )

    return with_struct_fields(
        pages, apply_chunked_udf(whole_text(url_column), classify_chunk, _RESULT_SCHEMA)
    )


class ShiftAndMatcher:
    """Matches entire input strings against the globs of many rules at once.

    Each glob has a start bit and one bit per byte, set while the input so far matches the glob up
    to that position. A ``*`` wildcard needs no bit: it adds a self-loop to the preceding state.
    """

    def __init__(self, rules: Sequence[Sequence[Sequence[int]]]) -> None:
        globs = [
            (rule_index, glob)
            for rule_index, rule_globs in enumerate(rules)
            for glob in rule_globs
        ]
        num_positions = sum(1 + len(glob) - glob.count(_ANY_RUN) for _, glob in globs)
        if num_positions > MAX_POSITIONS:
            raise ValueError(
                f"the rules take {num_positions} positions; at most {MAX_POSITIONS} fit"
            )
        num_words = num_positions // 64 + 1
        self._advance, self._stay = np.zeros((2, 256, num_words), np.uint64)
        self._start, self._accept = np.zeros((2, num_words), np.uint64)
        self._rule_at = np.zeros(64 * num_words + 1, np.int32)
        self._no_rule = len(rules)
        position = 0
        for rule_index, glob in globs:
            _set_bit(self._start, position)
            for symbol in glob:
                position += symbol != _ANY_RUN
                if symbol == _ANY_RUN:
                    _set_bit(self._stay, position, slice(None))
                elif symbol == _ANY_CHARACTER:
                    _set_bit(self._advance, position, _LEADING_BYTES)
                    _set_bit(self._stay, position, _CONTINUATION_BYTES)
                else:
                    _set_bit(self._advance, position, symbol)
            _set_bit(self._accept, position)
            self._rule_at[position] = rule_index
            position += 1

    def first_rule(self, inputs: Sequence[bytes]) -> np.ndarray:
        """Return the index of each input's first matching rule, or the rule count if none match."""
        rule_indices = np.empty(len(inputs), np.int64)
        chunk_size = max(1, _STATE_WORDS_PER_STEP // len(self._start))
        for offset in range(0, len(inputs), chunk_size):
            accepted = self._run(inputs[offset : offset + chunk_size]) & self._accept
            word_indices = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_indices)), word_indices]
            lowest_set_bit = 64 * word_indices + np.bitwise_count(~bits & (bits - 1))
            rule_indices[offset : offset + chunk_size] = np.where(
                bits != 0, self._rule_at[lowest_set_bit], self._no_rule
            )
        return rule_indices

    def _run(self, inputs: Sequence[bytes]) -> np.ndarray:
        """Return the final states. Inputs are run longest first, so active ones form a prefix."""
        data = np.frombuffer(b"".join(inputs), np.uint8)
        lengths = np.array([len(value) for value in inputs])
        order = np.argsort(-lengths)
        starts = sizes_to_offsets(lengths)[order]
        states = np.tile(self._start, (len(inputs), 1))
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        for offset, num_active in enumerate(active_counts):
            state = states[:num_active]
            symbols = data[starts[:num_active] + offset]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state &= self._stay[symbols]
            state |= shifted & self._advance[symbols]
        return states[np.argsort(order)]


def _set_bit(
    masks: np.ndarray, position: int, *symbols: int | slice | np.ndarray
) -> None:
    masks[*symbols, position // 64] |= np.uint64(1 << position % 64)


def _split_url(url: bytes) -> tuple[bytes, bytes]:
    match = _HOST_AND_PATH.search(url)
    return (match[1].lower(), match[2]) if match else (b"", b"")


def _canonicalize_url(host: bytes, path: bytes) -> tuple[bytes, bytes]:
    """Normalize the host and path so that equivalent URLs cannot bypass a rule."""
    hostname = re.sub(r":\d*\Z", "", host.decode().rpartition("@")[2])
    decoded_path = unquote(path.decode())
    normalized_path = posixpath.normpath("/" + decoded_path.lstrip("/"))
    if decoded_path.endswith(("/", "/.", "/..")) and normalized_path != "/":
        normalized_path += "/"
    return unquote(hostname).lower().rstrip(".").encode(), normalized_path.encode()
