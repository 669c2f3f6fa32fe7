"""Dense feature extraction and lexicons for toxicity classification."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.arrays import CASE_PRESERVING_TABLE, TokenizedTexts, find_run_starts
from debitwatch.llm.batches import Columns, flat_map_chunks

# Seed lexicon of common insults in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch dumb fool freak idiot imbecile jerk loser moron scum stupid
    abschaum arschloch depp dummkopf trottel abruti connard crétin imbécile ordure salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
""".split()
# Second-person words in the same languages.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch
    tu toi ton vous votre tú usted ustedes vosotros
""".split()
# Map leetspeak digits and symbols back to letters, and remove separators inserted between letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")
_OBFUSCATION_PATTERN = "|".join(
    [r"\pL[0-9@$!*._-]+\pL|\pL[0-9]|[0-9]\pL", *(3 * c for c in string.ascii_lowercase)]
)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”‘’…"

STEM_CHARS = 5
MAX_TERM_CHARS = 40
FOLDS = 4
_NEARBY_WORDS = 4
_Z_SCORE = 1.96

FEATURES = (
    *(
        f"{kind}_{stat}"
        for kind in ("insult", "word", "stem")
        for stat in ("density", "sum", "max")
    ),
    "second_person_density",
    "second_person_proximity",
    "addressed_hits",
    "capital_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
    "log_words",
)


class _Tokens:
    """Dictionary-encoded tokens of a batch of texts. Properties are computed per distinct token."""

    def __init__(self, texts: pa.Array) -> None:
        words = TokenizedTexts(texts, CASE_PRESERVING_TABLE)
        self.counts = words.counts
        self.owners = words.owners()
        self.spellings, self.indices = words.dictionary()
        normalized = pc.utf8_trim(
            pc.utf8_lower(self.spellings), _EDGE_PUNCTUATION
        ).cast(pa.string())
        self.obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
        deobfuscated = [
            re.sub(r"(.)\1\1+", r"\1", word.translate(_LEETSPEAK_TABLE))
            for word in normalized.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            normalized, self.obfuscated, pa.array(deobfuscated, pa.string())
        )
        # Stems get a trailing space so they never collide with whole words.
        self.stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(self.plain, 0, STEM_CHARS), "", " "
        )

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum values over each text's tokens, given one value per distinct token."""
        return np.bincount(
            self.owners, np.asarray(vocab_values)[self.indices], len(self.counts)
        )

    def where(self, vocab_mask: pa.Array | np.ndarray) -> np.ndarray:
        """Return the positions of matching tokens, given a mask over the distinct tokens."""
        return np.flatnonzero(np.asarray(vocab_mask)[self.indices])


@dataclass(frozen=True)
class Lexicon:
    """Words and stems that indicate toxicity, each with weights from 0 to 1.

    ``weights`` has one row per term plus a final row of zeros. Column f is fitted with fold f held
    out, and the last column on all folds. Training texts use their out-of-fold weights to avoid
    target leakage, which would make the trees rely too heavily on the lexicon.
    """

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def learn(cls, examples: DataFrame, toxic_share: float, max_terms: int) -> Lexicon:
        """Learn terms with an unusually high toxicity rate from rows of ``text`` and ``label``.

        A weight is the Wilson lower bound of that rate, rescaled from [``toxic_share``, 1] to [0, 1].
        """

        def compute_weight(held_out_fold: int) -> Column:
            folds = [fold for fold in range(FOLDS) if fold != held_out_fold]
            toxic, clean = (
                sum(F.sum(f"{name}{f}") for f in folds) for name in ("toxic", "clean")
            )
            margin = _Z_SCORE * F.sqrt(
                F.try_divide(toxic * clean, toxic + clean) + _Z_SCORE**2 / 4
            )
            lower_bound = (toxic + _Z_SCORE**2 / 2 - margin) / (
                toxic + clean + _Z_SCORE**2
            )
            lift = (lower_bound - toxic_share) / (1 - toxic_share)
            return F.when((lift >= 0.25) & (toxic > 2), lift).otherwise(0.0)

        counts_schema = ", ".join(
            f"{name}{f} long" for name in ("clean", "toxic") for f in range(FOLDS)
        )
        top_terms = (
            flat_map_chunks(
                examples.select("text", "label"),
                _count_terms,
                f"term string, {counts_schema}",
            )
            .groupBy("term")
            .agg(F.array(*map(compute_weight, range(FOLDS + 1))).alias("weights"))
            .where(F.array_max("weights") > 0)
            .orderBy(F.array_max("weights").desc(), "term")
            .take(max_terms)
        )
        weights = np.array([*(row.weights for row in top_terms), [0.0] * (FOLDS + 1)])
        return cls(pa.array([row.term for row in top_terms], pa.string()), weights)

    def features(self, texts: pa.Array, in_training: bool = False) -> list[np.ndarray]:
        """Compute ``FEATURES`` for each text. Texts with no words get all zeros."""
        tokens, num_texts = _Tokens(texts), len(texts)
        word_counts = np.maximum(tokens.counts, 1)
        is_insult = np.asarray(pc.is_in(tokens.plain, pa.array(INSULTS)))
        word_rows, stem_rows = (
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
            for terms in (tokens.plain, tokens.stems)
        )
        hits = tokens.where(
            is_insult | (np.minimum(word_rows, stem_rows) < len(self.terms))
        )
        text_indices = tokens.owners[hits]
        token_ids = tokens.indices[hits]
        weight_column = _assign_folds(texts)[text_indices] if in_training else FOLDS
        hit_weights = [
            is_insult[token_ids].astype(np.float64),
            self.weights[word_rows[token_ids], weight_column],
            self.weights[stem_rows[token_ids], weight_column],
        ]

        def sum_by_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, values, num_texts).astype(np.float64)

        def max_by_text(values: np.ndarray) -> np.ndarray:
            result = np.zeros(num_texts)
            np.maximum.at(result, text_indices, values)
            return result

        def count_matches(pattern: str) -> np.ndarray:
            return pc.count_substring_regex(tokens.spellings, pattern).to_numpy()

        second_person_hits = tokens.where(
            pc.is_in(tokens.plain, pa.array(SECOND_PERSON))
        )
        max_weights = np.max(hit_weights, axis=0)
        distances = _compute_nearest_distances(hits, second_person_hits, tokens.owners)
        lengths = pc.utf8_length(tokens.spellings).to_numpy()
        uppercase_counts = count_matches(r"\p{Lu}")
        char_counts = np.maximum(tokens.total(lengths), 1)
        return [
            *(
                f
                for w in hit_weights
                for f in (
                    sum_by_text(w) / word_counts,
                    sum_by_text(w**2),
                    max_by_text(w),
                )
            ),
            np.bincount(tokens.owners[second_person_hits], minlength=num_texts)
            / word_counts,
            max_by_text(max_weights / np.maximum(distances, 1)),
            sum_by_text(max_weights * (distances <= _NEARBY_WORDS)),
            tokens.total(uppercase_counts) / char_counts,
            tokens.total((uppercase_counts > 2) & (2 * uppercase_counts > lengths))
            / word_counts,
            tokens.total(count_matches("[[:punct:]]")) / char_counts,
            tokens.total(count_matches("[!?]")) / word_counts,
            tokens.total(tokens.obfuscated) / word_counts,
            sum_by_text(max_weights * np.asarray(tokens.obfuscated)[token_ids]),
            np.log1p(tokens.counts),
        ]


def _assign_folds(texts: pa.Array) -> np.ndarray:
    """Assign folds by content hash, so duplicate texts cannot leak across folds."""
    return np.array([crc32(text.as_buffer()) % FOLDS for text in texts])


def _count_terms(texts: pa.Array, labels: pa.Array) -> Columns:
    """Return each term with its document frequency by label and fold."""
    tokens = _Tokens(texts)
    encoded = pa.concat_arrays([tokens.plain, tokens.stems]).dictionary_encode()
    terms = encoded.dictionary
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    occurrences = np.sort(
        term_ids.reshape(2, -1)[:, tokens.indices] * len(texts) + tokens.owners,
        axis=None,
    )
    term_indices, text_indices = np.divmod(
        occurrences[find_run_starts(occurrences)], len(texts)
    )
    label_fold_ids = labels.to_numpy().astype(np.int64) * FOLDS + _assign_folds(texts)
    counts = np.bincount(
        label_fold_ids[text_indices] * len(terms) + term_indices,
        minlength=2 * FOLDS * len(terms),
    )
    within_max_length = pc.utf8_length(terms).to_numpy() <= MAX_TERM_CHARS
    return (
        terms.filter(within_max_length),
        *counts.reshape(2 * FOLDS, -1)[:, within_max_length],
    )


def _compute_nearest_distances(
    positions: np.ndarray, targets: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each position's distance to the nearest target in the same text, or inf if none."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    nearest = targets.take(
        np.searchsorted(targets, positions) + [[-1], [0]], mode="clip"
    )
    return np.where(
        text_indices[nearest] == text_indices[positions],
        abs(nearest - positions),
        np.inf,
    ).min(axis=0)
