"""Tests for model accuracy on the holdout period and for data leakage from it."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, when

from tests.comparing import assert_same_rows
from tests.rows import at, day, session, table, values
from tidemart.domain import PRODUCTS
from tidemart.models import (
    cart_propensity,
    next_product,
    quote_amount,
    return_propensity,
    segments,
)
from tidemart.models.forecast import forecast_traffic
from tidemart.models.holdout import get_holdout_start, starts_before
from tidemart.plans import predictions
from tidemart.schemas import SESSION_SCHEMA
from tidemart.sources.tables import read_sessions


@pytest.fixture(scope="module")
def history(sample_data) -> pd.DataFrame:
    """Return the sample sessions sorted by start time, with `days_ago` relative to the last day."""
    sessions = pd.read_parquet(f"{sample_data}/action_users.parquet")
    session_dates = sessions.session_start.dt.normalize()
    sessions["days_ago"] = (session_dates.max() - session_dates).dt.days
    return sessions.sort_values(["session_start", "session_id"])


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_cart_model_meets_auc_and_calibration_thresholds(spark, sample_data, history):
    scored = to_pandas(predictions.cart_propensity_model(spark, sample_data))
    assert len(scored) == ((history.days_ago < 14) & history.name_link.notna()).sum()
    assert roc_auc(scored.carted, scored.probability) >= 0.65
    assert abs(scored.probability.mean() - scored.carted.mean()) <= 0.04


def test_return_model_meets_auc_threshold_for_known_users(spark, sample_data, history):
    scored = to_pandas(
        predictions.return_propensity_model(spark, sample_data)
    ).set_index("user_id")
    past_session_counts = history[history.days_ago >= 14].groupby("user_id").size()
    assert scored.past_sessions.to_dict() == past_session_counts.to_dict()
    assert list(scored.returned) == list(
        scored.index.isin(history[history.days_ago < 14].user_id)
    )
    assert roc_auc(scored.returned, scored.probability) >= 0.75


def test_price_model_beats_product_median_baseline(spark, sample_data, history):
    scored = to_pandas(predictions.quote_amount_model(spark, sample_data))
    assert (
        np.isfinite(scored.predicted_amount).all()
        and (scored.predicted_amount > 0).all()
    )
    priced = scored[scored.purchase_amount.astype(float) > 0]
    train_quotes = history[
        (history.days_ago >= 14) & (history.action_type == "calculation")
    ]
    amounts = train_quotes.purchase_amount.astype(float)
    medians = amounts[amounts > 0].groupby(train_quotes.name_link).median()

    def mean_abs_log_error(prediction: pd.Series) -> float:
        return np.abs(np.log(prediction / priced.purchase_amount.astype(float))).mean()

    assert mean_abs_log_error(priced.predicted_amount) <= 0.95 * mean_abs_log_error(
        priced.name_link.map(medians)
    )


def test_recommendations_beat_popularity_baseline(spark, sample_data, history):
    recommendations = to_pandas(
        predictions.next_product_model(spark, sample_data)
    ).sort_values("place")
    product_sessions = history[history.name_link.isin(PRODUCTS)]
    train = product_sessions[product_sessions.days_ago >= 14]
    by_user = recommendations.groupby("user_id")
    assert by_user.name_link.nunique().to_dict() == dict.fromkeys(train.user_id, 3)
    assert by_user.score.is_monotonic_decreasing.all()

    holdout = product_sessions[
        (product_sessions.days_ago < 14) & product_sessions.user_id.isin(train.user_id)
    ]
    actual_products = holdout.groupby("user_id").name_link.first()
    hit_rate = (
        by_user.name_link.first()[actual_products.index] == actual_products
    ).mean()
    assert hit_rate >= (actual_products == train.name_link.mode()[0]).mean() + 0.10


def test_segments_form_compact_clusters(spark, sample_data, history):
    users = to_pandas(predictions.user_segments(spark, sample_data))
    assert dict(zip(users.user_id, users.sessions)) == Counter(history.user_id)
    log_amounts = np.log1p(users.amount.astype(float))
    features = np.c_[
        np.log(users.sessions), users.calculation_share, users.cart_share, log_amounts
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert ((features - centroids[users.segment]) ** 2).sum() <= 0.40 * (
        features**2
    ).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_data, history):
    forecast = to_pandas(predictions.traffic_forecast(spark, sample_data))
    counts = Counter(zip(history.traffic_source, history.name_link, history.days_ago))
    ages = [(forecast.session_date.max() - date).days for date in forecast.session_date]
    keys = list(zip(forecast.traffic_source, forecast.name_link, ages))
    assert list(forecast.sessions) == [counts[key] for key in keys]
    baseline = [counts[source, product, 14 + age % 7] for source, product, age in keys]
    total_abs_error = (forecast.forecast - forecast.sessions).abs().sum()
    assert total_abs_error <= 0.90 * (forecast.sessions - baseline).abs().sum()


@pytest.mark.parametrize(
    ("model", "tampering", "kept"),
    [
        (
            cart_propensity,
            {"action_type": "'add to cart'"},
            ["session_id", "probability"],
        ),
        (quote_amount, {"purchase_amount": "1"}, ["session_id", "predicted_amount"]),
        (return_propensity, {"user_id": "user_id + 1"}, ["user_id", "probability"]),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tiny_data, folder, model, tampering, kept
):
    sessions_df = read_sessions(spark, tiny_data)
    cutoff = get_holdout_start(sessions_df)
    tampered_df = sessions_df.withColumns(
        {
            column: when(starts_before(cutoff), col(column)).otherwise(
                expr(replacement_expr)
            )
            for column, replacement_expr in tampering.items()
        }
    )
    scored_dfs = []
    for name, df in {"real": sessions_df, "tampered": tampered_df}.items():
        model.train(df, cutoff, folder / name)
        scored_dfs.append(model.score(df, cutoff, folder / name).select(*kept))
    assert_same_rows(*scored_dfs)


def test_models_handle_empty_training_set_and_unseen_categories(spark, folder):
    unseen_row = session(
        2, device=None, traffic_source=None, name_link="new", action_type=None
    )
    sessions_df = table(spark, [session(amount="2000"), unseen_row], SESSION_SCHEMA)
    cutoff = get_holdout_start(sessions_df)
    cart_propensity.train(sessions_df, cutoff, folder / "cart")
    scored_df = cart_propensity.score(sessions_df, cutoff, folder / "cart")
    assert values(scored_df, "probability") == pytest.approx([0.5, 0.5])
    quote_amount.train(sessions_df, cutoff, folder / "price")
    scored_df = quote_amount.score(sessions_df, cutoff, folder / "price")
    assert values(scored_df, "predicted_amount") == pytest.approx([15750])


def test_recommendations_rank_viewed_product_before_popular_products(spark, folder):
    viewed_products = ["ДМС", "ОСАГО", "ОСАГО", "ОСАГО", "КАСКО", "КАСКО", "unknown"]
    rows = [
        session(user_id, name_link=product)
        for user_id, product in enumerate(viewed_products)
    ]
    next_product.train(table(spark, rows, SESSION_SCHEMA), day(1), folder)
    recommendations_df = next_product.recommend(folder)
    assert values(recommendations_df.where("user_id = 0"), "place", "name_link") == [
        (1, "ДМС"),
        (2, "ОСАГО"),
        (3, "КАСКО"),
    ]
    assert recommendations_df.where("user_id = 6").isEmpty()


def test_saved_model_assigns_new_user_to_segment_of_identical_profile(spark, folder):
    rows = [session(1), session(2, amount="900"), session(3, action_type="add to cart")]
    profiles_df = segments.build_user_profiles(table(spark, rows, SESSION_SCHEMA))
    segments.train(profiles_df, folder / "model")
    new_profile_df = segments.build_user_profiles(
        table(spark, [session(9, amount="900")], SESSION_SCHEMA)
    )
    assigned_df = segments.assign_segments(
        profiles_df.union(new_profile_df), folder / "model"
    )
    segment_by_user = dict(values(assigned_df, "user_id", "segment"))
    assert (
        segment_by_user[9] == segment_by_user[2]
        and len(set(segment_by_user.values())) == 3
    )


def test_forecast_captures_weekly_seasonality_and_ignores_traffic_spike(spark):
    volumes = {offset: 4 if offset % 7 == 0 else 10 for offset in range(28)} | {24: 60}
    rows = [
        session(user_id, str(offset), at(days=offset))
        for offset, volume in volumes.items()
        for user_id in range(volume)
    ]
    forecast_df = forecast_traffic(table(spark, rows, SESSION_SCHEMA), day(28), days=7)
    by_day = dict(values(forecast_df, "session_date", "forecast"))
    assert list(by_day.values()) == pytest.approx([4] + [10] * 6)
