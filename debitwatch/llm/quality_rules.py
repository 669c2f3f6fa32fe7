"""Quality rules calibrated to bound the false rejection rate, using only Spark built-in functions.

Each rule compares a ratio with a nominal threshold. The thresholds are scaled per stratum (e.g.
language) using a labelled calibration set that was held out when the rules were chosen
("Learn then Test", Angelopoulos et al., 2021):

1. The candidates are a fixed grid of threshold scale factors.
2. Each candidate gets an exact binomial p-value for the null hypothesis that the combined rules
   exceed the maximum false rejection rate in the stratum.
3. The significance level is Bonferroni-corrected across strata. Within a stratum, fixed-sequence
   testing from loosest to strictest needs no further correction.
4. The certified candidate with the fewest misclassified calibration documents is selected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import log, log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitwatch.llm.frames import aggregate_label_range, whole_text, with_struct_fields
from debitwatch.operators.joins import skew_join
from debitwatch.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Threshold grid: step n scales the limits by 2 ** (n / 8), from 0.25x to 32x.
_STEPS_PER_DOUBLING = 8
_STRICTEST = -16
_LOOSEST = 40
_TERMS_PER_PASS = 4096


@dataclass(frozen=True)
class QualityRule:
    """Rejects documents whose ratio of ``measure`` to ``per`` exceeds a scaled ``limit``."""

    name: str
    measure: str
    per: str
    limit: float

    def step(self) -> Column:
        """Return the strictest grid step at which a document passes this rule."""
        ratio_to_limit = F.try_divide(F.col(self.measure), F.col(self.per) * self.limit)
        step = F.greatest(
            F.ceil(F.log2(ratio_to_limit) * _STEPS_PER_DOUBLING), F.lit(_STRICTEST)
        )
        return F.least(step, F.lit(_LOOSEST + 1))


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", 0.1),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    QualityRule("repeated_passages", "n_repeat_words", "n_words", 0.15),
    QualityRule("stutter", "n_stutters", "n_words", 0.1),
    QualityRule("capitals", "n_capitals", "word_chars", 0.2),
    QualityRule("exclamations", "n_exclamations", "n_words", 0.2),
    QualityRule("long_words", "word_chars", "n_words", 10.0),
)


def with_quality_metrics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the metric columns used by the quality rules. Words are split on ASCII whitespace.

    - ``n_words``, ``word_chars``: the number of words and their total length in code points.
    - ``n_stutters``: words equal to the preceding word.
    - ``n_symbols``, ``n_capitals``, ``n_exclamations``: character counts.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and how many duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once in the text.
    - ``base_failed``: fewer than 20 words, or over 30% repeated. Not affected by calibration.

    Null and empty texts get zero counts and fail. The worst-case cost is O(n log n) for n words.
    """
    content = whole_text(text)

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_symbols": F.regexp_count(content, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")),
            "n_exclamations": F.regexp_count(content, F.lit("!")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(content, F.lit(WORD_PATTERN), 0)
    all_lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = _let(
        all_words,
        lambda words: _let(all_lines, lambda lines: build_metrics(words, lines)),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return (
        with_struct_fields(documents, metrics)
        .drop("base_failed")
        .withColumn("base_failed", base_failed)
    )


@dataclass(frozen=True)
class RiskControlledFilter:
    """Calibrates rule thresholds and applies them to documents with quality metrics.

    With probability ``confidence``, the false rejection rate among good documents that pass the
    base checks is at most ``max_false_rejection`` in all strata simultaneously. This assumes
    that the labelled documents are an independent sample of their stratum.

    Attributes:
        strata: the columns to stratify by. Null is treated as a separate value.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = QUALITY_RULES

    def screen(self, metrics_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Calibrate on the labelled documents and evaluate all documents, computing metrics once."""
        metrics_df = materialize(metrics_df, "measures")
        return self.judge(metrics_df, self.calibrate(metrics_df, labels_df))

    def calibrate(
        self,
        metrics_df: DataFrame,
        labels_df: DataFrame,
        id_column: str = "doc_id",
        label: str = "quality",
    ) -> DataFrame:
        """Return one row of cutoffs and test statistics per stratum that has a certified step.

        Label 1 means good. Null ids and labels are ignored. Ids are deduplicated per stratum: an
        id is good if any of its labels is, and its worst-scoring text is used. Ties between steps
        are broken in favour of the loosest.
        """
        grid_df = materialize(
            self._ladder(metrics_df, labels_df, id_column, label), "ladder"
        )
        alpha = (1 - self.confidence) / max(
            grid_df.select("stratum").distinct().count(), 1
        )
        n_good_rejected = F.col("good_rejected")
        n_good = F.col("good")
        below_max_rate = n_good_rejected < n_good * self.max_false_rejection
        p_value = F.when(
            below_max_rate,
            binomial_cdf(n_good_rejected, n_good, self.max_false_rejection),
        )
        loosest_first = Window.partitionBy("stratum").orderBy(F.desc("step"))
        error_score = n_good_rejected - F.col("bad_rejected")
        best_first = Window.partitionBy("stratum").orderBy(error_score, F.desc("step"))
        scale_factor = F.pow(2.0, F.col("step") / _STEPS_PER_DOUBLING)
        cutoffs_df = (
            grid_df.withColumn("p_value", p_value.otherwise(1.0))
            .withColumn("certified", F.max("p_value").over(loosest_first) <= alpha)
            .where("certified")
            .withColumn("choice", F.row_number().over(best_first))
            .where(F.col("choice") == 1)
            .withColumn(
                "cutoffs",
                F.struct(*((scale_factor * r.limit).alias(r.name) for r in self.rules)),
            )
        )
        return materialize(cutoffs_df.drop("certified", "choice"), "cutoffs")

    def judge(self, metrics_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
        """Add ``failed_rules`` and ``kept``, which is true if all rules and base checks pass.

        No rule fails in a stratum without certified cutoffs, e.g. one with too few labels.
        """
        rule_names = F.array(*(F.lit(rule.name) for rule in self.rules))
        steps_df = metrics_df.drop("failed_rules", "kept").select(
            F.struct("*").alias("row"),
            self._stratum(),
            F.array(*(rule.step() for rule in self.rules)).alias("needed"),
        )
        failed_rules = F.filter(
            rule_names, lambda _, i: F.get("needed", i) > F.col("step")
        )
        return skew_join(
            steps_df, cutoffs_df.select("stratum", "step"), "stratum", "left"
        ).select(
            "row.*",
            failed_rules.alias("failed_rules"),
            (~F.col("row.base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        )

    def _stratum(self) -> Column:
        values = F.array(*(F.col(name).cast("string") for name in self.strata))
        return F.to_json(values).alias("stratum")

    def _ladder(
        self, metrics_df: DataFrame, labels_df: DataFrame, id_column: str, label: str
    ) -> DataFrame:
        """Count total and rejected documents by label for each stratum and grid step."""
        min_passing_step = F.array_max(F.array(*(rule.step() for rule in self.rules)))
        steps_df = (
            metrics_df.where(~F.col("base_failed"))
            .select(
                F.col(id_column).cast("long").alias("id"),
                self._stratum(),
                min_passing_step.alias("needed"),
            )
            .groupBy("id", "stratum")
            .agg(F.max("needed").alias("needed"))
        )
        is_good = F.col("greatest") == 1
        is_rejected = F.col("needed") > F.col("step")
        return (
            skew_join(
                steps_df, aggregate_label_range(labels_df, id_column, label), "id"
            )
            .groupBy("stratum", "needed")
            .agg(F.count_if(is_good).alias("good"), F.count_if(~is_good).alias("bad"))
            .withColumn(
                "step", F.explode(F.sequence(F.lit(_STRICTEST), F.lit(_LOOSEST)))
            )
            .groupBy("stratum", "step")
            .agg(
                F.sum("good").alias("good"),
                F.sum(F.col("good") * is_rejected.cast("long")).alias("good_rejected"),
                F.sum("bad").alias("bad"),
                F.sum(F.col("bad") * is_rejected.cast("long")).alias("bad_rejected"),
            )
        )


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the exact binomial probability P(X <= successes). Requires successes < trials.

    Each term is derived from the previous one in log space to avoid intermediate underflow.
    """

    def add_term(acc: Column, k: Column) -> Column:
        next_log_term = (
            acc["log_term"] + F.log((trials - k) / (k + 1)) + log(p) - log1p(-p)
        )
        return F.struct(
            next_log_term.alias("log_term"),
            (acc["sum"] + F.exp(acc["log_term"])).alias("sum"),
        )

    def add_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk_end = F.least(chunk_start + _TERMS_PER_PASS - 1, successes)
        return F.aggregate(F.sequence(chunk_start, chunk_end), acc, add_term)

    initial = F.struct((trials * log1p(-p)).alias("log_term"), F.lit(0.0).alias("sum"))
    chunk_starts = F.sequence(F.lit(0), successes, F.lit(_TERMS_PER_PASS))
    return F.aggregate(chunk_starts, initial, add_chunk)["sum"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, as Spark would recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, skipping the sort if all n-gram hashes differ."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW_WORDS))
    )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start, WINDOW_WORDS), " ")
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def find_repeated_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(ngrams, i - 1)
            next_ngram = F.get(ngrams, i + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        def capped_gap(start: Column, i: Column) -> Column:
            return F.least(F.get(positions, i + 1) - start, F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(positions, capped_gap), F.lit(0), lambda acc, x: acc + x
        )

    repeated_starts = _let(
        F.sort_array(F.transform(starts, build_ngram)), find_repeated_starts
    )
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(_let(repeated_starts, count_covered_words))
    )
