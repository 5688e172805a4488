"""Behavioural segmentation: k-means on each user's session count, action mix and quoted amount."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, count, expr, lit, struct
from pyspark.sql.types import ArrayType, DoubleType

from tidemart.domain import CALCULATION
from tidemart.functions.amounts import sum_amounts
from tidemart.functions.sessions import has_action, is_cart
from tidemart.schemas import build_schema
from tidemart.sources.files import Location

_FEATURES = ["ln(sessions)", "calculation_share", "cart_share", "log1p(amount)"]
_VECTOR_TYPE = ArrayType(DoubleType())
_MODEL_SCHEMA = build_schema(
    means=_VECTOR_TYPE, deviations=_VECTOR_TYPE, centres=ArrayType(_VECTOR_TYPE)
)


def build_user_profiles(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, calculation and cart shares, and total positive amount per user."""
    return sessions.groupBy("user_id").agg(
        count("*").alias("sessions"),
        avg(has_action(CALCULATION).cast("int")).alias("calculation_share"),
        avg(is_cart().cast("int")).alias("cart_share"),
        sum_amounts(expr("if(purchase_amount > 0, purchase_amount, NULL)")).alias(
            "amount"
        ),
    )


def train(profiles: DataFrame, model: Location, segments: int = 5) -> None:
    """Fit the feature scaling and cluster centres, and save both as one row in a new folder."""
    feature_stats = profiles.selectExpr(
        f"array({', '.join(f'avg({feature})' for feature in _FEATURES)}) AS means",
        f"array({', '.join(f'stddev_pop({feature})' for feature in _FEATURES)}) AS deviations",
    )
    means, stddevs = feature_stats.first()
    points = profiles.select(
        array(*_standardise_features(means, stddevs)).alias("point")
    )
    centres = [row.point for row in points.distinct().take(segments + 1)]
    if len(centres) > segments:
        kmeans = KMeans(k=segments, maxIter=50, tol=0.01, seed=0)
        kmeans_model = kmeans.fit(
            points.select(array_to_vector(points.point).alias("features"))
        )
        centres = [centre.tolist() for centre in kmeans_model.clusterCenters()]
    model_params = struct(lit(means), lit(stddevs), lit(sorted(centres))).cast(
        _MODEL_SCHEMA
    )
    single_row_df = model.spark.range(1, numPartitions=1)
    single_row_df.select(model_params.alias("model")).select("model.*").write.parquet(
        model.uri
    )


def assign_segments(profiles: DataFrame, model: Location) -> DataFrame:
    """Assign each profile, of a known or new user, to the `segment` with the nearest centre."""
    means, stddevs, centres = model.read(_MODEL_SCHEMA).first()
    features = _standardise_features(means, stddevs)
    squared_distances = [
        sum((feature - coord) ** 2 for feature, coord in zip(features, centre))
        for centre in centres
    ]
    return (
        profiles.withColumn(
            "distances", array(*squared_distances).cast("array<double>")
        )
        .withColumn(
            "segment", expr("int(array_position(distances, array_min(distances))) - 1")
        )
        .drop("distances")
    )


def _standardise_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (expr(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(_FEATURES, means, stddevs)
    ]
