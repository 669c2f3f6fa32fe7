"""Detect benchmark contamination in documents using Aho-Corasick matching.

Questions, answers and documents are normalised the same way: A-Z is lower-cased, and every
non-alphanumeric ASCII character is a word delimiter. Each sliding window of a benchmark item is a
pattern. The automaton scans each text once, and matches are mapped back to code point offsets in
the original text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.arrays import TokenizedTexts, build_translation_table
from debitwatch.llm.batches import Columns, apply_chunked_udf
from debitwatch.llm.frames import temp_column_name, whole_text, with_struct_fields
from debitwatch.storage import IterationCheckpoint, materialize

_ALPHANUMERIC_TABLE = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_MATCHES_SCHEMA = "array<struct<first_word long, end_word long, item_id string, start long, end long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 2**19,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    - ``matches``: each maximal span of words covered by one item's windows, as word indices and as
      code point offsets in the original text (end-exclusive);
    - ``n_words``, ``n_hit`` (words in any match) and ``contaminated`` (at least one match);
    - ``item_ids``: the matched item ids, as sorted distinct strings.

    ``item_text_columns`` lists the benchmark's text columns, such as question and answer. An item
    text shorter than a window is treated as a single window, and one with no words never matches.
    A null item id is treated as "". Null and empty documents have no words and are not
    contaminated. Texts are never truncated.

    An automaton uses about 500 times its items' size in memory on each worker. A benchmark larger
    than ``automaton_bytes`` is therefore split into batches, each with its own automaton and pass
    over the documents. Batching does not affect the result.
    """
    spark = documents.sparkSession
    previous_matches_column = temp_column_name()
    item_text = F.explode(F.array(*map(whole_text, item_text_columns)))
    items = benchmark.select(
        whole_text(item_id_column).alias("id"), item_text.alias("text")
    )
    scanned_df = documents.drop("matches").withColumn(
        "matches", F.array().cast(_MATCHES_SCHEMA)
    )
    checkpoint = IterationCheckpoint("scanned")
    for batch_index, batch in enumerate(_iter_item_batches(items, automaton_bytes)):
        if batch_index:
            scanned_df = checkpoint.store(scanned_df)
        matcher = spark.sparkContext.broadcast(WindowMatcher(batch, window_words))
        scan_result = apply_chunked_udf(
            whole_text(text_column),
            lambda texts, matcher=matcher: matcher.value.scan(texts),
            f"n_words long, matches {_MATCHES_SCHEMA}",
        )
        scanned_df = with_struct_fields(
            scanned_df.withColumnRenamed("matches", previous_matches_column),
            scan_result,
        )
        scanned_df = scanned_df.withColumn(
            "matches", F.concat(previous_matches_column, "matches")
        ).drop(previous_matches_column)
    summary = F.struct(
        F.sort_array("matches").alias("matches"),
        _count_covered_words(F.sort_array("matches")).alias("n_hit"),
        F.sort_array(F.array_distinct("matches.item_id")).alias("item_ids"),
        (F.size("matches") > 0).alias("contaminated"),
    )
    return with_struct_fields(scanned_df, summary)


class WindowMatcher:
    """Aho-Corasick matcher for a batch of benchmark items.

    Only the items are broadcast; each worker builds the automaton once, on first use.
    """

    def __init__(self, items: Sequence[tuple[str, str]], window_words: int) -> None:
        self._items = items
        self._window_words = window_words

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        words = TokenizedTexts(
            pa.array([text for _, text in self._items], pa.string()),
            _ALPHANUMERIC_TABLE,
        )
        item_ids_by_pattern = defaultdict(set)
        for (item_id, _), first_word, n_words in zip(
            self._items, words.first, words.counts.tolist()
        ):
            window_size = min(n_words, self._window_words)
            for start in (
                range(first_word, first_word + n_words - window_size + 1)
                if n_words
                else ()
            ):
                window = words.data[
                    words.offsets[start] : words.offsets[start + window_size]
                ]
                item_ids_by_pattern[_to_symbol_string(window), window_size].add(item_id)
        automaton = ahocorasick.Automaton()
        for (pattern, window_size), item_ids in item_ids_by_pattern.items():
            automaton.add_word(pattern, (window_size, tuple(item_ids)))
        automaton.make_automaton()
        return automaton

    def scan(self, texts: pa.Array) -> Columns:
        """Return the word count and matches for each text."""
        words = TokenizedTexts(texts, _ALPHANUMERIC_TABLE)
        matches = [[]] * len(texts)
        if len(self._automaton):
            for text_index, normalised in enumerate(words.normalised_texts()):
                if hits := list(self._automaton.iter(_to_symbol_string(normalised))):
                    matches[text_index] = _resolve_match_spans(
                        hits, words, text_index, texts[text_index]
                    )
        return words.counts, matches


def _iter_item_batches(
    items: DataFrame, max_bytes: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield items in batches of about ``max_bytes``, computing the total size before collecting."""
    items = materialize(items.distinct(), "items")
    total_bytes = items.agg(
        F.sum(F.octet_length("id") + F.octet_length("text"))
    ).first()[0]
    n_batches = ceil((total_bytes or 1) / max_bytes)
    for batch_index in range(n_batches):
        batch_df = items.where(
            F.pmod(F.xxhash64("id"), F.lit(n_batches)) == batch_index
        )
        yield [tuple(item) for item in batch_df.collect()]


def _to_symbol_string(normalised_text: bytes) -> str:
    """Decode to one character per byte, with a leading space so that only whole words match."""
    return " " + normalised_text.decode("latin-1")


def _resolve_match_spans(
    hits: list[tuple], words: TokenizedTexts, text_index: int, original_text: pa.Scalar
) -> list[tuple]:
    """Merge each item's overlapping or adjacent windows and map them to original text offsets."""
    word_offset = words.first[text_index]
    end_bytes = words.offsets[word_offset] + np.array([end for end, _ in hits])
    end_words = np.searchsorted(words.offsets, end_bytes) - word_offset
    spans_by_item = defaultdict(list)
    for end, (_, (window_size, item_ids)) in zip(end_words.tolist(), hits):
        for item_id in item_ids:
            item_spans, start = spans_by_item[item_id], end - window_size
            while item_spans and item_spans[-1][1] >= start:
                start = min(start, item_spans.pop()[0])
            item_spans.append((start, end, item_id))
    word_spans = [span for item_spans in spans_by_item.values() for span in item_spans]
    starts, ends, _ = zip(*word_spans)
    byte_offsets = words.source_range(
        text_index, word_offset + np.array(starts), word_offset + np.array(ends) - 1
    )
    continuation_offsets = np.flatnonzero(
        np.frombuffer(original_text.as_buffer(), np.uint8) >> 6 == 0b10
    )
    code_point_offsets = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    return [
        (*span, *offsets)
        for span, offsets in zip(word_spans, code_point_offsets.T.tolist())
    ]


def _count_covered_words(sorted_matches: Column) -> Column:
    def add_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end_word"])
        n_covered = (
            acc["words"] + max_end - F.greatest(acc["reach"], match["first_word"])
        )
        return F.struct(n_covered.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    initial_state = F.struct(zero.alias("words"), zero.alias("reach"))
    return F.aggregate(sorted_matches, initial_state, add_match)["words"]
