"""Plans that compute approximate dashboard metrics in bounded memory."""

from pyspark.sql import DataFrame, SparkSession

from tidemart.reports import estimates
from tidemart.sources.tables import read_lake, read_sessions
from tidemart.sources.workspace import allocate_scratch_folder


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct user count for each row of the daily marts."""
    return estimates.estimate_daily_users(read_lake(spark, data_dir))


def approx_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly, monthly and overall reach per product from stored daily sketches."""
    sketch_dir = allocate_scratch_folder(spark, "user-summaries")
    sketch_dir.append(estimates.build_user_sketches(read_lake(spark, data_dir)).write)
    return estimates.estimate_reach(sketch_dir.read(estimates.USER_SKETCH_SCHEMA))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of quoted prices per product and month."""
    return estimates.estimate_amount_quantiles(read_sessions(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users that account for a large share of the lake's rows."""
    return estimates.find_heavy_hitters(read_lake(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of traffic channels."""
    return estimates.estimate_audience_overlap(read_lake(spark, data_dir))
