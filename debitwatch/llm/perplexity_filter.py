"""Quality filter that keeps documents with low perplexity under a model trained on trusted text.

Perplexities are not comparable across languages, so each language has its own cutoffs (as in Wenzek
et al., "CCNet", 2020). Cutoffs are exact quantiles over all documents, computed on fine log-scale
bins that reduce a language of any size to a few thousand counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.frames import aggregate_label_range, row_key, whole_text
from debitwatch.llm.kneser_ney import KneserNeyModel
from debitwatch.operators.joins import build_bloom_filter, skew_join, union_all
from debitwatch.session import default_setting
from debitwatch.storage import materialize, materialize_with_count

_LEVELS_PER_DECADE = 1000
_FOLDS = 3
_SCORING_PASSES = 3
# Each text's identifier is sent to every shard it queries, so fewer, larger shards shuffle less.
_NGRAMS_PER_SHARD = 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class PerplexityFilter:
    """Trains on trusted documents (those labelled good), then scores and classifies all documents.

    A language's cutoff is the greater of two perplexity quantiles, so only its highest-perplexity
    documents are rejected, and only if they score worse than trusted text.

    Attributes:
        corpus_quantile: Quantile over all documents in the language.
        trusted_quantile: Quantile over the language's held-out trusted documents. A third of the
            trusted documents is held out for this, and the model is trained on the rest.
        order: Number of words per n-gram.
    """

    corpus_quantile: float = 0.85
    trusted_quantile: float = 0.999
    order: int = 3
    id_column: str = "doc_id"
    text: str = "text"
    language: str = "lang"
    label: str = "quality"

    def classify(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the id, language, ``perplexity``, ``cutoff`` and ``kept`` flag for each row.

        ``trained_on`` flags training documents, whose perplexities are biased low and not
        comparable. ``bucket`` is the document's tercile within its language: head, middle or tail.

        Null languages form their own group. Rows tied with the cutoff are kept. A null or empty
        text is scored as a single end-of-text token, and long texts are not truncated. Duplicate
        rows are deduplicated for training, but each is classified and counted. A document is
        trusted if all its non-null labels are 1; with no trusted documents, all perplexities are
        equal and all rows are kept. Other input columns are ignored.
        """
        trusted_ids = aggregate_label_range(labels, self.id_column, self.label).where(
            F.col("least") == 1
        )
        is_training = (F.pmod(F.hash("id"), F.lit(_FOLDS)) != 0).alias("trained_on")
        trusted_ids, n_trusted = materialize_with_count(
            trusted_ids.select("id", is_training), "good-ids"
        )
        keyed_df = documents.select(
            row_key(self.id_column, self.text).alias("key"),
            F.struct(F.col(self.language).cast("string").alias("name")).alias(
                "language"
            ),
            whole_text(self.text).alias("text"),
        ).withColumn("id", F.col("key.id"))
        with default_setting(documents.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
            scores = self._score(
                documents,
                self._train(keyed_df, trusted_ids.where("trained_on"), n_trusted),
            )

        flagged_df = skew_join(
            keyed_df.drop("text"),
            trusted_ids.withColumn("good", F.lit(True)),
            "id",
            "left",
        )
        scored_df = skew_join(
            flagged_df.fillna({"good": False, "trained_on": False}), scores, "key"
        )
        level = F.ceil(F.col("log10_perplexity") * _LEVELS_PER_DECADE)
        return self._judge(
            materialize(scored_df.withColumn("level", level), "perplexities")
        )

    def _train(
        self, keyed_df: DataFrame, train_ids: DataFrame, estimated_count: int
    ) -> KneserNeyModel:
        """Train on one text for each id in ``train_ids``.

        A Bloom filter sized for ``estimated_count`` ids drops most other texts before the shuffle.
        """
        matched_df = build_bloom_filter(train_ids, "id", estimated_count)(
            keyed_df
        ).join(train_ids, "id", "left_semi")
        train_df = materialize(
            matched_df.groupBy("id").agg(F.max("text").alias("text")), "trusted"
        )
        return KneserNeyModel.train(
            train_df, order=self.order, keys_per_shard=_NGRAMS_PER_SHARD
        )

    def _score(self, documents: DataFrame, model: KneserNeyModel) -> DataFrame:
        """Score in several passes to limit disk usage, since the n-gram shuffle is corpus-sized."""
        assigned_pass = F.pmod(
            F.xxhash64(F.col(self.id_column).cast("long")), F.lit(_SCORING_PASSES)
        )
        batches = (
            documents.where(assigned_pass == pass_index)
            for pass_index in range(_SCORING_PASSES)
        )
        return union_all(
            materialize(
                model.log10_perplexities(batch_df, self.id_column, self.text), "scores"
            )
            for batch_df in batches
        )

    def _judge(self, scored_df: DataFrame) -> DataFrame:
        def quantile(fraction: float, condition: str = "true") -> Column:
            """Compute an exact quantile. Spark merges counts per level, so memory stays bounded."""
            return F.expr(
                f"percentile_disc({fraction}) WITHIN GROUP (ORDER BY if({condition}, level, NULL))"
            )

        trusted_cutoff = quantile(
            self.trusted_quantile, condition="good AND NOT trained_on"
        )
        cutoffs = scored_df.groupBy("language").agg(
            quantile(1 / 3).alias("head"),
            quantile(2 / 3).alias("middle"),
            F.greatest(quantile(self.corpus_quantile), trusted_cutoff).alias("cutoff"),
        )
        level = F.col("level")
        bucket = F.when(level <= F.col("head"), "head").when(
            level <= F.col("middle"), "middle"
        )
        return skew_join(scored_df, materialize(cutoffs, "cutoffs"), "language").select(
            F.col("id").alias(self.id_column),
            F.col("language.name").alias(self.language),
            "trained_on",
            F.pow(10.0, "log10_perplexity").alias("perplexity"),
            bucket.otherwise("tail").alias("bucket"),
            F.pow(10.0, F.col("cutoff") / _LEVELS_PER_DECADE).alias("cutoff"),
            (level <= F.col("cutoff")).alias("kept"),
        )
