"""Models train only on historical data and generalize to a holdout week."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace import schemas
from millrace.models.forecast import forecast_volumes
from millrace.models.next_week import predict_churn, predict_purchases
from millrace.models.segments import segment_users
from millrace.plans import insights, insights_sql
from millrace.plans.defaults import DEFAULT_HISTORY_END
from millrace.sources.export import Export
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    event,
    create_df,
    collect_rows,
)

VOLUME_SCHEMA = "country_name string, date date, event_rows long"


def area_under_roc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize(
    ("plan", "chance", "facts"),
    [
        (insights.purchase_propensity, "score", insights_sql.PURCHASE_OUTCOMES),
        (insights.user_churn_risk, "risk", insights_sql.CHURN_OUTCOMES),
    ],
    ids=["purchase", "churn"],
)
def test_probabilities_are_valid_and_actuals_match_sql(
    spark, export_dir, plan, chance, facts
):
    result_df = plan(spark, export_dir)
    assert_matches_sql(result_df.drop(chance), export_dir, facts)
    assert all(0 <= row[-1] <= 1 for row in collect_rows(result_df))


@pytest.mark.parametrize(
    ("predict", "scale", "least_area", "most_bias"),
    [
        (predict_purchases, "sf0.01", 0.7, 0.05),
        (predict_purchases, "sf0.1", 0.7, 0.05),
        (predict_churn, "sf0.01", 0.6, 0.12),
        (predict_churn, "sf0.1", 0.7, 0.12),
    ],
)
def test_holdout_auc_and_bias_meet_thresholds(
    spark, data_dir, predict, scale, least_area, most_bias
):
    prediction = predict(Export(spark, data_dir / scale).events(), DEFAULT_HISTORY_END)
    *_, labels, scores = map(np.array, zip(*collect_rows(prediction.rows)))
    auc = area_under_roc(labels, scores)
    assert auc >= least_area
    assert abs(scores.mean() - labels.mean()) <= most_bias
    assert prediction.quality.area_under_roc == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize("predict", [predict_purchases, predict_churn])
def test_model_learns_user_behaviour_despite_outliers_and_nulls(spark, predict):
    rng, events = random.Random(0), []
    for user_index in range(300):
        visit_rate = rng.choice([0.05, 0.6])
        purchase_rate = rng.choice([0.02, 0.7])
        for day_offset in range(-42, 1):
            if rng.random() < visit_rate:
                event_type = "purchase" if rng.random() < purchase_rate else "view"
                events.append(
                    event("e", str(user_index), event_type, at(days=day_offset))
                )
    events += [event(None, "shared", "purchase", at(days=-15))] * (len(events) // 2)
    events += [
        event("e", None, "view", at()),
        event("e", "undated", "view", None),
        (None,) * 5,
    ]
    events += [
        event("e", "", None, at(days=-9_500)),
        event("e", "0", "view", at(days=3_650)),
    ]

    metrics = predict(
        create_df(spark, events, schemas.EVENT), DEFAULT_HISTORY_END
    ).quality
    assert metrics.area_under_roc > 0.85
    assert metrics.mean_chance == pytest.approx(metrics.actual_share, abs=0.05)


@pytest.mark.parametrize("predict", [predict_purchases, predict_churn])
def test_future_events_do_not_leak_into_predictions(spark, sample_export, predict):
    def get_scores(df):
        return {
            row[0]: row[-1]
            for row in collect_rows(predict(df, DEFAULT_HISTORY_END).rows)
        }

    df = Export(spark, sample_export).events()
    assert get_scores(df) == pytest.approx(
        get_scores(df.filter(F.col("date") <= DEFAULT_HISTORY_END))
    )


def test_users_are_assigned_to_nearest_of_four_centroids(spark, export_dir):
    result_df = insights.user_behaviour_segments(spark, export_dir)
    assert_matches_sql(result_df.drop("segment"), export_dir, insights_sql.TYPE_SHARES)
    if rows := collect_rows(result_df.drop("user_id")):
        features = np.array(rows)[:, :-1]
        segments = np.array(rows)[:, -1].astype(int)
        assert set(segments) == {0, 1, 2, 3}
        assert len(set(rows)) == len(np.unique(features, axis=0))
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(4)]
        )
        nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
        assert (nearest == segments).mean() >= 0.98


@pytest.mark.parametrize("views", [[5], [0, 100, 101, 102]])
def test_up_to_four_distinct_feature_vectors_get_separate_segments(spark, views):
    user_types = {str(count): ["click"] + ["view"] * count for count in views}
    events = [
        event("e", user_id, kind, at())
        for user_id in user_types
        for kind in user_types[user_id]
    ]
    segments_df = segment_users(create_df(spark, events, schemas.EVENT)).select(
        "segment"
    )
    assert_rows_equal(segments_df, [(segment,) for segment in range(len(views))])


def test_country_forecasts_are_valid_and_actuals_match_sql(spark, export_dir):
    result_df = insights.country_activity_forecast(spark, export_dir)
    assert_matches_sql(
        result_df.drop("forecast_rows"), export_dir, insights_sql.HELD_OUT_VOLUMES
    )
    assert all(0 <= row[-1] < np.inf for row in collect_rows(result_df))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, scale):
    rows = collect_rows(insights.country_activity_forecast(spark, data_dir / scale))
    actual, previous_week, forecast = np.array([row[2:] for row in rows]).T
    assert np.abs(forecast - actual).sum() < np.abs(previous_week - actual).sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def get_base_volume(day):
        return 100 + 20 * day.weekday()

    days = [DEFAULT_HISTORY_END + timedelta(days=offset) for offset in range(-55, 8)]
    volumes = {
        day: get_base_volume(day) if day <= DEFAULT_HISTORY_END else 10**6
        for day in days
    }
    volumes |= {
        DEFAULT_HISTORY_END - timedelta(days=days_ago): 5_000 for days_ago in (2, 10)
    }
    volumes_df = create_df(
        spark, [("Aye", *volume) for volume in volumes.items()], VOLUME_SCHEMA
    )
    assert_rows_equal(
        forecast_volumes(volumes_df, DEFAULT_HISTORY_END).rows.select(
            "date", "forecast_rows"
        ),
        [(day, float(get_base_volume(day))) for day in days[-7:]],
    )
