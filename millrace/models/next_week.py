"""Predict whether each user purchases or churns in the week after a cutoff date.

Models are trained on user snapshots taken one and two weeks before the cutoff, each labeled with
the following week's outcome. Events after the cutoff are used only for evaluation.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.events import count_event_type, event_rows
from millrace.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

WEEK = 7
TRAINING_WEEKS = 2
RECENT_DAYS = 21

# Only users active within this many days are eligible for churn prediction.
ACTIVE_DAYS = 14


@dataclass(frozen=True)
class EvaluationMetrics:
    """Model metrics for the held-out week. ROC AUC is None unless both classes are present."""

    users: int
    actual_share: float | None
    mean_chance: float | None
    area_under_roc: float | None


@dataclass(frozen=True)
class Prediction:
    """Per-user predicted probabilities and actual outcomes, with their evaluation metrics."""

    rows: DataFrame
    quality: EvaluationMetrics


def predict_purchases(events: DataFrame, cutoff: date) -> Prediction:
    """Return the purchase ``score`` and ``purchased`` label for each user seen by ``cutoff``."""
    labeled_df = build_user_snapshots(events, cutoff).withColumn(
        "outcome", F.col("next_purchases") > 0
    )
    scored_df = _fit_and_score(labeled_df)
    predictions_df = scored_df.select(
        "user_id",
        F.col("purchases").alias("past_purchases"),
        F.col("outcome").alias("purchased"),
        F.col("chance").alias("score"),
    )
    return Prediction(predictions_df, _evaluate(scored_df, "Purchase"))


def predict_churn(events: DataFrame, cutoff: date) -> Prediction:
    """Return the churn ``risk`` and ``churned`` label for users recently active at ``cutoff``."""
    active_df = build_user_snapshots(events, cutoff).filter(
        F.col("idle_days") < ACTIVE_DAYS
    )
    scored_df = _fit_and_score(active_df.withColumn("outcome", F.col("next_rows") == 0))
    predictions_df = scored_df.select(
        "user_id",
        "idle_days",
        F.col("outcome").alias("churned"),
        F.col("chance").alias("risk"),
    )
    return Prediction(predictions_df, _evaluate(scored_df, "Churn"))


def build_user_snapshots(events: DataFrame, cutoff: date) -> DataFrame:
    """Compute user totals as of ``weeks_back`` weeks before the cutoff and for the following week.

    Only the ``next_`` columns at ``weeks_back`` 0 use events after the cutoff.
    """
    daily_activity_df = (
        events.filter(
            F.isnotnull("user_id") & (F.col("date") <= F.date_add(F.lit(cutoff), WEEK))
        )
        .groupBy("user_id", "date")
        .agg(
            event_rows(),
            count_event_type("purchase").alias("purchases"),
            count_event_type("click").alias("clicks"),
            count_event_type("login").alias("logins"),
        )
        .withColumn("days", F.lit(1))
    )
    age = F.datediff(F.lit(cutoff), "date") - WEEK * F.col("weeks_back")
    is_past = age >= 0
    is_recent = age.between(0, RECENT_DAYS - 1)
    is_next_week = age.between(-WEEK, -1)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    lifetime_cols = ("event_rows", "purchases", "clicks", "logins", "days")
    return (
        daily_activity_df.withColumn(
            "weeks_back", F.explode(F.lit(list(range(TRAINING_WEEKS + 1))))
        )
        .groupBy("user_id", "weeks_back")
        .agg(
            *(sum_if(column, is_past).alias(column) for column in lifetime_cols),
            sum_if("event_rows", is_recent).alias("recent_rows"),
            sum_if("days", is_recent).alias("recent_days"),
            sum_if("days", age.between(0, WEEK - 1)).alias("last_week_days"),
            F.min(F.when(is_past, age)).alias("idle_days"),
            F.max(age).alias("known_days"),
            sum_if("event_rows", is_next_week).alias("next_rows"),
            sum_if("purchases", is_next_week).alias("next_purchases"),
        )
        .dropna(subset="idle_days")
    )


def _build_features() -> dict[str, Column]:
    """Build feature columns, log-scaling counts and smoothing rates to limit outlier influence."""
    event_count = F.col("event_rows")
    return {
        "f_last_week_days": F.log1p("last_week_days"),
        "f_recent_days": F.log1p("recent_days"),
        "f_recent_rows": F.log1p("recent_rows"),
        "f_rows_per_day": F.log(event_count / F.col("days")),
        "f_purchase_rate": F.log((F.col("purchases") + 0.3) / (event_count + 10)),
        "f_click_rate": F.log((F.col("clicks") + 1) / (event_count + 4)),
        "f_login_rate": F.log((F.col("logins") + 1) / (event_count + 4)),
        "f_idle_days": F.least("idle_days", F.lit(RECENT_DAYS)),
        "f_is_new": (F.col("known_days") < WEEK).cast("int"),
    }


def _fit_and_score(snapshots_df: DataFrame) -> DataFrame:
    """Train on earlier snapshots and add the predicted probability, ``chance``, to current ones."""
    features = _build_features()
    features_df = materialize(snapshots_df, "snapshots").withColumns(features)
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(features_df.withColumn("label", F.col("outcome").cast("double")))
    train_df = assembled_df.filter(F.col("weeks_back") > 0)
    current_df = assembled_df.filter(F.col("weeks_back") == 0)

    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("outcome")
    ).first()
    if num_positives in (0, num_examples):
        log.warning(
            "The history holds only one outcome; every user gets the smoothed base rate"
        )
        return current_df.withColumn(
            "chance", F.lit((num_positives + 1) / (num_examples + 2))
        )
    # Logistic regression via iteratively reweighted least squares, which needs only a few passes.
    with cached(train_df.select("features", "label")) as df:
        model = GeneralizedLinearRegression(
            family="binomial", regParam=0.005, tol=1e-4
        ).fit(df)
    weights = model.coefficients.toArray().tolist()
    terms = (weight * F.col(name) for weight, name in zip(weights, features))
    return current_df.withColumn(
        "chance", 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    )


def _evaluate(scored_df: DataFrame, model_name: str) -> EvaluationMetrics:
    num_users, positive_rate, mean_score = scored_df.agg(
        F.count("*"), F.avg("label"), F.avg("chance")
    ).first()
    auc = None
    if num_users and 0 < positive_rate < 1:
        auc = BinaryClassificationEvaluator(rawPredictionCol="chance").evaluate(
            scored_df
        )
    metrics = EvaluationMetrics(num_users, positive_rate, mean_score, auc)
    log.info("%s model on the held-out week: %s", model_name, metrics)
    return metrics
