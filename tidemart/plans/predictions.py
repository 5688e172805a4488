"""Plans that train, save and apply each model. The last two weeks are held out from training."""

from pyspark.sql import DataFrame, SparkSession

from tidemart.models import (
    cart_propensity,
    next_product,
    quote_amount,
    return_propensity,
    segments,
)
from tidemart.models.forecast import forecast_traffic
from tidemart.models.holdout import get_holdout_start
from tidemart.sources.tables import read_sessions
from tidemart.sources.workspace import materialize, allocate_scratch_folder


def cart_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the add-to-cart probability of each product session in the holdout period."""
    sessions_df = read_sessions(spark, data_dir)
    model_dir = allocate_scratch_folder(spark, "cart-model")
    cutoff = get_holdout_start(sessions_df)
    cart_propensity.train(sessions_df, cutoff, model_dir)
    return cart_propensity.score(sessions_df, cutoff, model_dir)


def quote_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each quote in the holdout period."""
    sessions_df = read_sessions(spark, data_dir)
    model_dir = allocate_scratch_folder(spark, "price-model")
    cutoff = get_holdout_start(sessions_df)
    quote_amount.train(sessions_df, cutoff, model_dir)
    return quote_amount.score(sessions_df, cutoff, model_dir)


def return_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known user's probability of returning within two weeks."""
    sessions_df = read_sessions(spark, data_dir)
    model_dir = allocate_scratch_folder(spark, "return-model")
    cutoff = get_holdout_start(sessions_df)
    return_propensity.train(sessions_df, cutoff, model_dir)
    return return_propensity.score(sessions_df, cutoff, model_dir)


def next_product_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three products for each returning user."""
    sessions_df = read_sessions(spark, data_dir)
    model_dir = allocate_scratch_folder(spark, "product-model")
    next_product.train(sessions_df, get_holdout_start(sessions_df), model_dir)
    return next_product.recommend(model_dir)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five behavioural segments, training on all sessions with no holdout."""
    profiles_df = materialize(
        segments.build_user_profiles(read_sessions(spark, data_dir)), "user-profiles"
    )
    model_dir = allocate_scratch_folder(spark, "segment-model")
    segments.train(profiles_df, model_dir)
    return segments.assign_segments(profiles_df, model_dir)


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast session counts per channel and product for the holdout period."""
    sessions_df = read_sessions(spark, data_dir)
    return forecast_traffic(sessions_df, get_holdout_start(sessions_df))
