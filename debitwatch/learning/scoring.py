"""Logistic regression trained on analyst labels to rank debits by fraud probability."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debitwatch.functions.operations import WITHDRAW, is_rejected
from debitwatch.learning import habits

_RIDGE_PENALTY = 1e-3
_MAX_AMOUNT_EXCESS = 4.0
_METRIC_DECIMALS = 4


def _build_feature_columns() -> dict[str, Column]:
    hour = F.hour("trans_date")
    card_debits = F.col("card_debits")
    log_excess = habits.log_amount() - F.col("mean_log_amt")
    city_share = F.col("city_debits") / card_debits
    return {
        "is_night": hour < 6,
        "is_dusk_or_dawn": hour.isin(6, 22, 23),
        "is_withdrawal": F.col("oper_type") == WITHDRAW,
        "is_rejected": is_rejected(),
        "amount_excess": F.least(
            F.greatest(log_excess, F.lit(0.0)), F.lit(_MAX_AMOUNT_EXCESS)
        ),
        "card_activity": F.log(card_debits),
        "city_rarity": 1 - city_share,
        "is_away": city_share < 0.5,
        "day_part_rarity": 1 - habits.day_part_debit_count() / card_debits,
        "visit_repeats": 1 - 1 / F.col("visit_debits"),
        "repeats_away": (1 - city_share) * (1 - 1 / F.col("visit_debits")),
        "visit_reject_share": F.col("visit_rejections") / F.col("visit_debits"),
    }


def extract_debit_features(
    debits: DataFrame, history: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` and each debit's features, filling null features with 0."""
    features = (
        F.coalesce(c.cast("double"), F.lit(0.0)).alias(n)
        for n, c in _build_feature_columns().items()
    )
    specs = (
        habits.card_profile(),
        habits.card_city_profile(),
        habits.card_terminal_day_profile(),
    )
    return habits.with_profiles(debits, history, *specs).select(
        *passthrough_cols, *features
    )


def train(labelled_df: DataFrame) -> PipelineModel:
    """Fit the model on debit features, using ``is_fraud`` as the label.

    Iteratively reweighted least squares (IRLS) converges in a few passes and uses no randomness.
    Unless both classes are present, the returned model scores every debit 0.5.
    """
    train_df = labelled_df.withColumn("label", F.col("is_fraud").cast("double"))
    if train_df.select("label").distinct().count() < 2:
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0.5D AS score FROM __THIS__")]
        )
    assembler = VectorAssembler(
        inputCols=list(_build_feature_columns()), outputCol="features"
    )
    glr = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, predictionCol="score"
    )
    return Pipeline(stages=[assembler, glr]).fit(train_df)


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add ``score``, the predicted fraud probability from 0 to 1, to the debit features."""
    return model.transform(features_df).withColumn(
        "score", F.round("score", habits.STABLE_DIGITS)
    )


def quality(scored_df: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC of the labelled debits.

    AUC is computed from a score histogram with at most 10,001 bins. It is null unless both classes
    are present.
    """
    positives = F.col("fraud_labels")
    negatives = F.col("clean_labels")
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    return (
        scored_df.where(F.col("is_fraud").isNotNull())
        .groupBy(F.round("score", _METRIC_DECIMALS).alias("bin"))
        .agg(
            F.count_if(F.col("is_fraud")).alias("fraud_labels"),
            F.count_if(~F.col("is_fraud")).alias("clean_labels"),
        )
        .withColumn("wins", positives * negatives_below)
        .agg(
            F.sum(positives).alias("fraud_labels"),
            F.sum(negatives).alias("clean_labels"),
            F.try_divide(
                F.try_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)
            ).alias("roc_area"),
        )
    )
