"""Tests for timestamp parsing, amount parsing and UTC date functions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.rows import at, table, values
from tidemart.functions.amounts import parse_amount
from tidemart.functions.times import (
    timestamp_from_millis,
    parse_instant,
    utc_date,
    utc_midnight,
    utc_month,
    utc_week,
)
from tidemart.session import build_object_store_settings

AMOUNT_CASES = {
    "1.50": "1.50",
    " 1.005\n": "1.01",
    "-1.005": "-1.01",
    "+.5": "0.50",
    "7.": "7.00",
    "1e3": "1000.00",
    "9999999999999999.994": "9999999999999999.99",
    **dict.fromkeys(
        ["9999999999999999.995", "", "NAN", "7 420,50", "1d", "١٢", "1e999999999"]
    ),
    **dict.fromkeys(["1e-999999999", "0e99999999999"], "0.00"),
    **dict.fromkeys(["1e00001", "0." + "0" * 20_000 + "1e20002"], "10.00"),
}
TIMESTAMP_CASES = {
    "2025-03-09T02:30:00Z": at(hours=2.5),
    "2025-03-09T03:00:00.5+03:00": at(seconds=0.5),
    "2025-03-09T00:00:00.0000019999Z": at(microseconds=1),
    "2025-03-09T00:00:00": None,
    "2025-03-09 00:00:00Z": None,
    "2025-03-09T00:00:00Z\n": None,
    "2025-03-09T00:00:00.Z": None,
    "2025-03-09T24:00:00Z": None,
    "2025-02-29T00:00:00Z": None,
    "infinity": None,
    "": None,
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_are_strict_and_return_null_for_invalid_input(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)

    def parse_all(texts, parser) -> dict:
        df = table(spark, [{"text": text} for text in texts], "text string")
        return dict(values(df.withColumn("value", parser(col("text")))))

    expected_amounts = {
        text: amount and Decimal(amount) for text, amount in AMOUNT_CASES.items()
    }
    assert parse_all(AMOUNT_CASES, parse_amount) == expected_amounts
    assert parse_all(TIMESTAMP_CASES, parse_instant) == TIMESTAMP_CASES


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_utc_date_functions_ignore_session_time_zone(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc)
    timestamps_df = table(
        spark, [{"t": before_epoch}, {"t": at(days=1)}], "t timestamp"
    )
    periods_df = timestamps_df.select(
        utc_date("t"), utc_week("t"), utc_month("t")
    ).toDF("d", "w", "m")
    assert values(periods_df) == [
        (date(1969, 12, 31), date(1969, 12, 29), date(1969, 12, 1)),
        (date(2025, 3, 10), date(2025, 3, 10), date(2025, 3, 1)),
    ]
    assert values(periods_df.withColumn("t", utc_midnight("d")), "t")[1] == at(days=1)


def test_timestamp_from_millis_returns_null_on_overflow(spark):
    assert spark.range(1).select(timestamp_from_millis(lit(2**62))).first()[0] is None


def test_object_store_access_and_secret_keys_must_be_set_together():
    assert build_object_store_settings() == {}
    # The endpoint and credentials are dummy values.
    settings = build_object_store_settings(
        "http://store.invalid", "made-up-id", "made-up-secret"
    )
    assert settings["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert settings["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    with pytest.raises(ValueError, match="together"):
        build_object_store_settings(access_key="made-up-id")
