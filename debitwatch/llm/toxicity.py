"""Toxicity scoring with gradient-boosted trees on dense text features and isotonic calibration.

Text is the only input. The lexicon is learned from the labels, so it adapts to the languages and
insults in the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debitwatch.llm.batches import apply_chunked_udf
from debitwatch.llm.frames import (
    aggregate_label_range,
    sample_ids,
    whole_text,
    with_struct_fields,
)
from debitwatch.llm.toxicity_features import FEATURES, Lexicon
from debitwatch.storage import materialize

_CALIBRATION_FOLDS = 4
_EXAMPLES_PER_TASK = 20_000
# Weight of the raw score, blended in to preserve ranking where the calibration curve is flat.
_TIE_BREAK = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    Attributes:
        toxic_share: fraction of examples labelled toxic. Used as a constant score when ``trees``
            is None, e.g. when the training set doesn't contain both classes.
        calibration: None if the calibration set doesn't contain both classes.
    """

    toxic_share: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label_column: str = "toxic",
        max_examples: int = 30_000,
        max_terms: int = 20_000,
        rounds: int = 20,
        max_depth: int = 3,
    ) -> ToxicityModel:
        """Train on a sample of at most ``max_examples`` labelled documents.

        The trees are fitted on three quarters of the sample and calibrated on the rest. Null ids
        and labels are ignored. Each id yields one example, which uses its lexicographically
        greatest text and is toxic if any of its labels is 1. With no examples, every score is 0.
        """
        sampled_labels = sample_ids(
            aggregate_label_range(labels, id_column, label_column), max_examples
        )
        texts = documents.select(
            F.col(id_column).cast("long").alias("id"),
            whole_text(text_column).alias("text"),
        )
        examples = materialize(
            texts.join(F.broadcast(sampled_labels), "id")
            .groupBy("id", (F.col("greatest") == 1).cast("double").alias("label"))
            .agg(F.max("text").alias("text"))
            .withColumn(
                "calibrates", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
            ),
            "examples",
        )
        class_counts = examples.groupBy("calibrates", "label").count().collect()
        num_examples = sum(row["count"] for row in class_counts)
        toxic_share = sum(row["count"] * row.label for row in class_counts) / max(
            num_examples, 1
        )
        if sum(not row.calibrates for row in class_counts) < 2:
            return cls(toxic_share)

        lexicon = Lexicon.learn(examples, toxic_share, max_terms)
        features_df = materialize(
            _with_features(examples, lexicon, in_training=True), "features"
        )
        # Deterministic partitioning and row order make the sampled split points reproducible.
        num_partitions = 1 + num_examples // _EXAMPLES_PER_TASK
        features_df = features_df.repartition(
            num_partitions, "id"
        ).sortWithinPartitions("id")
        classifier = GBTClassifier(
            maxIter=rounds,
            maxDepth=max_depth,
            minInstancesPerNode=2,
            maxBins=128,
            seed=0,
        )
        trees = classifier.fit(features_df.where(~F.col("calibrates")))
        if sum(row.calibrates for row in class_counts) < 2:
            return cls(toxic_share, lexicon, trees)
        isotonic = IsotonicRegression(featuresCol="raw_score", predictionCol="score")
        calibration = isotonic.fit(
            _with_raw_score(features_df.where("calibrates"), trees)
        )
        return cls(toxic_share, lexicon, trees, calibration)

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic.

        Null and empty texts are scored with all-zero features. Identical texts get the same score.
        """
        documents = documents.drop("score")
        if self.trees is None:
            return documents.withColumn("score", F.lit(self.toxic_share))
        input_df = documents.select(
            F.struct("*").alias("row"), whole_text(text_column).alias("text")
        )
        scored_df = _with_raw_score(_with_features(input_df, self.lexicon), self.trees)
        if self.calibration is None:
            return scored_df.select("row.*", F.col("raw_score").alias("score"))
        score = (1 - _TIE_BREAK) * F.col("score") + _TIE_BREAK * F.col("raw_score")
        return self.calibration.transform(scored_df).select(
            "row.*", score.alias("score")
        )


def _with_features(
    df: DataFrame, lexicon: Lexicon, in_training: bool = False
) -> DataFrame:
    """Replace the ``text`` column with a ``features`` vector."""
    schema = ", ".join(f"{name} double" for name in FEATURES)
    values = apply_chunked_udf(
        F.col("text"), lambda texts: lexicon.features(texts, in_training), schema
    )
    vector = array_to_vector(F.array(*FEATURES))
    return (
        with_struct_fields(df, values)
        .withColumn("features", vector)
        .drop("text", *FEATURES)
    )


def _with_raw_score(features_df: DataFrame, trees: GBTClassificationModel) -> DataFrame:
    probability = vector_to_array(F.col("probability"))[1]
    return trees.transform(features_df).withColumn("raw_score", probability)
