"""Predict the quoted amount of a price calculation.

The log price is modelled as the product's median plus a device effect and a user effect. Each
effect is the mean residual after the preceding terms, shrunk towards zero for groups with few
quotes. The model is saved as one table per term.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, ln
from pyspark.sql.types import DoubleType, StructType

from tidemart.domain import MAX_BASE_PRICE, MIN_BASE_PRICE, PRODUCTS
from tidemart.functions.sessions import is_quote, price_factor
from tidemart.models.holdout import starts_before
from tidemart.operators.joins import SideTable
from tidemart.schemas import SESSION_SCHEMA, SESSION_KEY, build_schema
from tidemart.sources.files import Location

# Prior weight of each effect, expressed as a number of quotes with zero residual.
_SHRINKAGE = {"device": 10, "user_id": 1}

# Clip log residuals to [-1, 1] (a factor of e either way) to limit the influence of outliers.
_RESIDUAL = "greatest(-1, least(1, ln(purchase_amount) - log_price))"


def train(sessions: DataFrame, cutoff: date, model: Location) -> None:
    """Fit and save the model using quotes with a positive amount that start before `cutoff`."""
    quotes = (
        _get_baseline_quotes(sessions)
        .filter(starts_before(cutoff))
        .filter("purchase_amount > 0")
    )
    effect_exprs = {
        "name_link": "approx_percentile(ln(purchase_amount) - log_price, 0.5, 1000)",
        **{
            key: f"sum({_RESIDUAL}) / (count(*) + {prior})"
            for key, prior in _SHRINKAGE.items()
        },
    }
    for key, effect_expr in effect_exprs.items():
        quotes.groupBy(key).agg(expr(effect_expr).alias("effect")).write.parquet(
            (model / key).uri
        )
        quotes = _apply_effect(quotes, model, key)


def score(sessions: DataFrame, cutoff: date, model: Location) -> DataFrame:
    """Return the actual and predicted amounts for quotes that start on or after `cutoff`."""
    quotes = _get_baseline_quotes(sessions).filter(~starts_before(cutoff))
    for key in ("name_link", *_SHRINKAGE):
        quotes = _apply_effect(quotes, model, key)
    predicted_amount = exp("log_price").alias("predicted_amount")
    return quotes.select(*SESSION_KEY, "name_link", "purchase_amount", predicted_amount)


def _get_baseline_quotes(sessions: DataFrame) -> DataFrame:
    """Return quotes for known products, with `log_price` initialised from the range midpoint."""
    midpoint_price = price_factor() * (MIN_BASE_PRICE + MAX_BASE_PRICE) / 2
    quotes = sessions.filter(is_quote() & col("name_link").isin(*PRODUCTS))
    return quotes.withColumn("log_price", ln(midpoint_price))


def _apply_effect(quotes: DataFrame, model: Location, key: str) -> DataFrame:
    effects = SideTable.at(
        model / key,
        build_schema(StructType([SESSION_SCHEMA[key]]), effect=DoubleType()),
    )
    joined = effects.join_to(quotes, [key], "left")
    return joined.withColumn("log_price", expr("log_price + coalesce(effect, 0)")).drop(
        "effect"
    )
