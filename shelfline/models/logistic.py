"""Fit logistic regression models with Spark ML and evaluate them on held-out data."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, floor, greatest, least, lit

from shelfline.functions.measures import ratio, total
from shelfline.sources.storage import persisted

Features = Mapping[str, Column]

log = logging.getLogger(__name__)

# Bin width in log-odds for computing ROC AUC. Ranking bins avoids a global sort of the held-out rows.
_BIN_WIDTH = 0.001


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression: an intercept and a weight for each named feature."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self, features: Features) -> Column:
        """Return the predicted probability as a native column expression."""
        score = sum(
            (
                features[name].cast("double") * weight
                for name, weight in self.weights.items()
            ),
            lit(0.0),
        )
        return 1 / (1 + exp(-self.intercept - score))


def log_odds(probability: Column, margin: float = 1e-9) -> Column:
    """Return the log-odds of a probability after clipping it to [margin, 1 - margin]."""
    clipped = least(greatest(probability, lit(margin)), lit(1 - margin))
    return F.log(clipped / (1 - clipped))


def fit_logistic(
    train_df: DataFrame, label_col: str, features: Features
) -> LogisticModel:
    """Fit a lightly regularised logistic regression of a boolean label on non-null features.

    If there is only one class or every feature is constant, return an intercept-only model with the smoothed base rate.
    """
    feature_cols = [
        feature.cast("double").alias(name) for name, feature in features.items()
    ]
    with persisted(
        train_df.select(col(label_col).cast("double").alias("label"), *feature_cols)
    ) as features_df:
        variance_checks = [(F.min(name) < F.max(name)).alias(name) for name in features]
        stats = features_df.agg(
            count("*").alias("rows"),
            total("label").alias("positives"),
            *variance_checks
        ).first()
        positives = stats["positives"]
        negatives = stats["rows"] - stats["positives"]
        feature_names = [name for name in features if stats[name]]
        if not (feature_names and positives and negatives):
            log.warning(
                "Nothing tells the examples of %s apart, so all rows get the same risk",
                label_col,
            )
            return LogisticModel(math.log((positives + 1) / (negatives + 1)), {})
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1 / min(positives, negatives), tol=1e-4
        )
        model = estimator.fit(
            VectorAssembler(inputCols=feature_names, outputCol="features").transform(
                features_df
            )
        )
    return LogisticModel(
        model.intercept, dict(zip(feature_names, model.coefficients.toArray().tolist()))
    )


def evaluate_risk_scores(scored: DataFrame, label_col: str, risk_col: str) -> DataFrame:
    """Return one row of metrics over the labelled rows: ROC AUC, mean predicted risk and observed positive rate.

    `constant_risk` flags a model that gives every row the same score, such as one trained on a single class.
    """
    positives = col("positives")
    negatives = col("negatives")
    negatives_ranked_below = (
        F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    )
    row_count = total(positives + negatives)
    return (
        scored.dropna(subset=label_col)
        .groupBy(floor(log_odds(col(risk_col)) / _BIN_WIDTH).alias("bin"))
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
            F.sum(risk_col).alias("risk"),
            F.min(risk_col).alias("lowest"),
            F.max(risk_col).alias("highest"),
        )
        .withColumn("pairs_in_order", positives * negatives_ranked_below)
        .agg(
            row_count.alias("scored_rows"),
            ratio(F.sum(positives), row_count).alias("true_share"),
            ratio(F.sum("risk"), row_count).alias("mean_risk"),
            ratio(
                F.sum("pairs_in_order"),
                F.sum(positives).cast("double") * F.sum(negatives),
            ).alias("roc_auc"),
            (F.min("lowest") == F.max("highest")).alias("constant_risk"),
        )
    )
