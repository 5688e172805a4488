"""Next-product recommendations for returning users.

A user's preferences are their recency-weighted product distribution, smoothed with the global
distribution. The score is the resulting probability that their next session is for the product.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from tidemart.domain import PRODUCTS
from tidemart.functions.times import utc_date
from tidemart.models.holdout import starts_before
from tidemart.sources.files import Location

_HALF_LIFE_DAYS = 45

# Strength of the global prior, as an equivalent number of undecayed user sessions.
_PRIOR_SESSIONS = 0.5


def train(sessions: DataFrame, cutoff: date, model: Location) -> None:
    """Compute and save per-user and global product weights from the sessions before `cutoff`."""
    age_days = datediff(lit(cutoff), utc_date("session_start"))
    history = sessions.filter(starts_before(cutoff) & col("name_link").isin(*PRODUCTS))
    weighted_df = history.withColumn("weight", F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    product_sums = [
        F.sum(when(col("name_link") == product, col("weight"))) for product in PRODUCTS
    ]
    weights = map_from_arrays(
        lit(list(PRODUCTS)), array(*map(zeroifnull, product_sums))
    )
    agg_exprs = [weights.alias("weights"), F.sum("weight").alias("total")]
    weighted_df.groupBy("user_id").agg(*agg_exprs).write.parquet((model / "users").uri)
    weighted_df.agg(*agg_exprs).write.parquet((model / "everyone").uri)


def recommend(model: Location, places: int = 3) -> DataFrame:
    """Return the top `places` products for each user in a saved model."""
    weights_schema = "weights map<string, double>, total double"
    global_prior = (
        (model / "everyone")
        .read(weights_schema)
        .select(struct("weights", "total"))
        .scalar()
    )
    score = f"""(weights[product] + {_PRIOR_SESSIONS} * everyone.weights[product] / everyone.total)
                / (total + {_PRIOR_SESSIONS})"""
    ranked = f"sort_array(transform(map_keys(weights), product -> struct({score}, product)), false)"
    return (
        (model / "users")
        .read(f"user_id bigint, {weights_schema}")
        .withColumn("everyone", global_prior)
        .selectExpr(
            "user_id", f"posexplode(slice({ranked}, 1, {places:d})) AS (rank, offer)"
        )
        .selectExpr("user_id", "rank + 1", "offer.*")
        .toDF("user_id", "place", "score", "name_link")
        .select("user_id", "place", "name_link", "score")
    )
