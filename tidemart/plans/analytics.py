"""Exact dashboard metrics for traffic, users, products and journeys."""

from pyspark.sql import DataFrame, SparkSession

from tidemart.reports import journeys, products, traffic, users
from tidemart.sources.tables import read_sessions


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly drill-down cube by channel, device and product."""
    return traffic.build_segment_cube(read_sessions(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session duration percentiles and bounce rates by device and channel."""
    return traffic.calculate_duration_percentiles(read_sessions(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per hour."""
    return traffic.count_concurrent_sessions(read_sessions(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each channel's daily traffic."""
    return traffic.detect_volume_anomalies(read_sessions(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling daily, weekly and monthly active users."""
    return users.count_active_users(read_sessions(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention by acquisition channel."""
    return users.calculate_cohort_retention(read_sessions(spark, data_dir))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user on recency, frequency and monetary value (quoted amount)."""
    return users.calculate_rfm_scores(read_sessions(spark, data_dir))


def robot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's peak hour of activity and flag bots."""
    return users.detect_bot_users(read_sessions(spark, data_dir))


def product_amount_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling 7-day and month-to-date amounts per product."""
    return products.compute_amount_trend(read_sessions(spark, data_dir))


def top_users_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by amount for each product and month."""
    return products.get_top_users(read_sessions(spark, data_dir))


def product_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage (view, quote, add to cart) per product."""
    return products.compute_funnel(read_sessions(spark, data_dir))


def abandoned_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes with no subsequent add-to-cart event."""
    return products.find_abandoned_quotes(read_sessions(spark, data_dir))


def cart_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily cart value per product from each user's latest quote."""
    return products.calculate_cart_values(read_sessions(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for product pairs with users in common."""
    return products.calculate_product_affinity(read_sessions(spark, data_dir))


def visit_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stitch each user's sessions into visits."""
    return journeys.stitch_visits(read_sessions(spark, data_dir))


def session_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product and action transitions between each user's consecutive sessions."""
    return journeys.count_transitions(read_sessions(spark, data_dir))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute add-to-cart events to channels with first-touch, last-touch and linear models."""
    return journeys.compute_touch_attribution(read_sessions(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: the drop in add-to-cart probability without it."""
    return journeys.compute_markov_attribution(read_sessions(spark, data_dir))
