"""Tests for approximate metrics and Markov attribution against exact reference values."""

import pytest

from tests.rows import session, table, values
from tidemart.reports.journeys import compute_markov_attribution
from tidemart.schemas import SESSION_SCHEMA
from tidemart.sources.tables import read_sessions


def is_within_tolerance(estimate: int, expected: int, scale: int) -> bool:
    return abs(estimate - expected) <= max(2, 0.05 * scale)


def test_removal_effect_is_null_without_conversions(spark):
    attribution_df = compute_markov_attribution(
        table(spark, [session()], SESSION_SCHEMA)
    )
    assert values(attribution_df) == [("direct", 1, 0, None)]
