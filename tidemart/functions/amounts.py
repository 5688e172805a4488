"""Monetary amount expressions. Sums use decimals, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    when,
)

from tidemart.schemas import AMOUNT_TYPE, AMOUNT_TOTAL_TYPE

_MANTISSA = r"\A\s*+([+-]?+(?:\d++\.?+\d*+|\.\d++))"
_DECIMAL_PATTERN = rf"{_MANTISSA}\s*+\z"
_SCIENTIFIC_PATTERN = rf"{_MANTISSA}[eE]([+-]?\d++)\s*+\z"


def parse_amount(text: Column) -> Column:
    """Parse trimmed text as a decimal rounded half up to cents; null if invalid or on overflow."""
    numeric_text = when(text.rlike(_DECIMAL_PATTERN), text).when(
        text.rlike(_SCIENTIFIC_PATTERN), _clamp_exponent(text)
    )
    return numeric_text.try_cast(AMOUNT_TYPE)


def _clamp_exponent(text: Column) -> Column:
    """The same amount with a modest exponent; rounding 1e-999999999 would stall its task.

    Once an exponent moves every digit out of an amount's range, a larger one changes nothing.
    """
    mantissa, exponent = (
        regexp_extract(text, _SCIENTIFIC_PATTERN, group) for group in (1, 2)
    )
    max_exponent = when(
        mantissa.rlike("[1-9]"), length(mantissa) + AMOUNT_TYPE.precision
    ).otherwise(0)
    clamped_exponent = greatest(
        -max_exponent, least(max_exponent, exponent.try_cast("double"))
    ).cast("int")
    return concat_ws("e", mantissa, clamped_exponent)


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `AMOUNT_TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(AMOUNT_TOTAL_TYPE)


def sum_amounts(amount: Column | str) -> Column:
    """Return an aggregate expression for the exact sum of the amounts, or 0 if there are none."""
    return amount_or_zero(F.sum(amount))
