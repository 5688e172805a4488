"""Column expressions over the nine session fields."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    create_map,
    equal_null,
    expr,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from tidemart.domain import (
    ADD_TO_CART,
    CALCULATION,
    MAX_BASE_PRICE,
    MIN_BASE_PRICE,
    PRICE_FACTORS,
    MIN_PRODUCT_SESSION_DURATION,
)
from tidemart.functions.amounts import parse_amount
from tidemart.functions.times import to_micros, micros_between, parse_instant
from tidemart.schemas import SESSION_FIELDS


def has_action(action: str) -> Column:
    """Return whether `action_type` equals `action`, using null-safe equality."""
    return equal_null("action_type", lit(action))


def is_cart() -> Column:
    """Return whether the session ended in an add-to-cart action."""
    return has_action(ADD_TO_CART)


def is_quote() -> Column:
    """Return whether the session ended in a price calculation for a product."""
    return has_action(CALCULATION) & isnotnull("name_link")


def has_key() -> Column:
    """Return whether both session key columns are non-null."""
    return expr("user_id IS NOT NULL AND session_id IS NOT NULL")


def is_empty() -> Column:
    """Return whether all nine fields are null, as in lake rows for deletes or malformed messages."""
    return expr(" AND ".join(f"{name} IS NULL" for name in SESSION_FIELDS))


def duration_micros() -> Column:
    """Return the session duration in microseconds; negative if the end precedes the start."""
    return micros_between("session_start", "session_end")


def is_bounce() -> Column:
    """Return whether the session was too short to reach a product."""
    return duration_micros() < to_micros(MIN_PRODUCT_SESSION_DURATION)


def parse_typed_fields() -> dict[str, Column]:
    """Return expressions that parse the three string-encoded fields; invalid values become null."""
    return {
        "session_start": parse_instant(col("session_start")),
        "session_end": parse_instant(col("session_end")),
        "purchase_amount": parse_amount(col("purchase_amount")),
    }


def price_factor(factors: Mapping[str, int] = PRICE_FACTORS) -> Column:
    """Look up the price factor for the session's product; null if the product is unknown."""
    factor_map = create_map(*[lit(item) for entry in factors.items() for item in entry])
    return try_element_at(factor_map, col("name_link"))


def classify_price_outlier(
    amount: Column, factors: Mapping[str, int] = PRICE_FACTORS
) -> Column:
    """Return 'too_low' or 'too_high' if `amount` is outside the product's price range, else null."""
    factor = price_factor(factors)
    return when(amount < factor * MIN_BASE_PRICE, "too_low").when(
        amount > factor * MAX_BASE_PRICE, "too_high"
    )
