"""Tokenizer steps that precede BPE merges: special token handling, normalization and splitting.

The ``tokenizers`` package runs the normalizer and pre-tokenizer declared in ``tokenizer.json``, as
they depend on its Unicode tables. That is slow, and most text is Latin letters optionally followed
by punctuation. Such text takes a fast path that uses a precomputed character translation table.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from debitwatch.llm.arrays import as_objects, sizes_to_offsets

SPECIAL_TOKEN_MARKER = " "
"""Prefix that distinguishes a special token from an ordinary word with the same text."""

# Basic Latin to Latin Extended-B, a range with no combining characters.
_LATIN = "".join(map(chr, range(0x21, 0x250)))


class PreTokenizer:
    """Splits texts into the words that BPE merges are applied to.

    Attributes:
        ignores_white_space: whether whitespace-separated segments can be split independently.
        decoder: the decoder declared in the tokenizer config, if any.
    """

    def __init__(self, config: dict) -> None:
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model))
        self.decoder = tokenizer.decoder
        self._normalise = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )

        probe = "a b\t1\n.\r,\v;\f:  c"
        segment_words = [
            word for segment in probe.split() for word in self._words(segment)
        ]
        no_whitespace = all(token.split() == [token] for token in special_tokens)
        self.ignores_white_space = no_whitespace and self._words(probe) == segment_words

        letters = self._spellings("a", apart_from=".")
        punctuation = self._spellings(".", apart_from="a")
        self._spelling = str.maketrans(letters | punctuation)
        self._plain_form = None
        if self.ignores_white_space and letters and punctuation:
            pattern = "^(?P<letters>[{}]+)(?P<signs>[{}]*)$".format(
                *(re.escape("".join(chars)) for chars in (letters, punctuation))
            )
            if not any(re.search(pattern, f"a{token}") for token in special_tokens):
                self._plain_form = pattern

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words and prefixed special tokens. Words may be empty."""
        if self._plain_form is None:
            return self._split_each(texts)
        matches = pc.extract_regex(texts, self._plain_form)
        is_plain = np.asarray(matches.is_valid())
        pairs = np.column_stack(
            [as_objects(group) for group in matches.drop_null().flatten()]
        )
        translated = " ".join(pairs.ravel()).translate(self._spelling).split(" ")
        plain_words = pa.ListArray.from_arrays(
            sizes_to_offsets(np.full(len(pairs), 2)), translated
        )
        combined = pa.concat_arrays(
            [self._split_each(texts.filter(~is_plain)), plain_words]
        )
        return combined.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _split_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._words, as_objects(texts)), pa.list_(pa.string()))

    def _words(self, text: str) -> list[str]:
        words = []
        for index, part in enumerate(self._special.split(text)):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + part)
            else:
                words += (word for word, _ in self._pre_tokenize(self._normalise(part)))
        return words

    def _spellings(self, sample: str, apart_from: str) -> dict[str, str]:
        """Map characters that attach to ``sample`` but not ``apart_from`` to their output form."""
        translations = {}
        for char in _LATIN:
            sample_words = self._words(f"{sample}{char}{sample}")
            boundary_probe = apart_from + char
            if len(sample_words) == 1 and len(self._words(boundary_probe)) == 2:
                translations[char] = sample_words[0][1:-1]
        return translations
