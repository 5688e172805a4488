"""Streaming jobs that correlate a user's sessions: sessionization and conversion tracking.

Spark's session windows and stream-stream joins need a watermark, which drops late data. These
jobs keep their state in their output tables instead: each micro-batch reads the stored rows for
its keys and time range, merges them with the new rows and upserts the changes.
"""

from contextlib import AbstractContextManager, nullcontext
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, least, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from tidemart.domain import VISIT_INACTIVITY_GAP
from tidemart.functions.amounts import sum_amounts
from tidemart.functions.sessions import is_cart, is_quote
from tidemart.functions.times import HOUR, to_micros, micros_between, period_index
from tidemart.operators.ordered import OrderedGroups, nearest_non_null
from tidemart.schemas import AMOUNT_TYPE, AMOUNT_TOTAL_TYPE, SESSION_KEY, build_schema
from tidemart.sources.files import Location
from tidemart.sources.tables import create_empty_df
from tidemart.sources.workspace import cached
from tidemart.streaming.runner import StreamRunner
from tidemart.streaming.upserts import UpsertTable, build_key_time_filter

_VISIT_SCHEMA = build_schema(
    user_id=LongType(),
    first_start=TimestampType(),
    last_start=TimestampType(),
    sessions=LongType(),
    carts=LongType(),
    amount=AMOUNT_TOTAL_TYPE,
)
_QUOTE_OR_CART_SCHEMA = build_schema(
    user_id=LongType(),
    session_id=StringType(),
    name_link=StringType(),
    session_start=TimestampType(),
    purchase_amount=AMOUNT_TYPE,
    is_quote=BooleanType(),
    cart_start=TimestampType(),
)
_EVENT_KEY = ["session_start", *SESSION_KEY, "name_link"]
_USER_PRODUCT_KEY = ["user_id", "name_link"]

# Let AQE coalesce a small cached batch, regardless of the number of shuffle partitions.
_CACHE_COALESCING_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Spark's default, INT96, has no statistics, so a timestamp filter would scan the full history.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class VisitSessionizer:
    """Groups each user's sessions into visits, with at most `pause` between consecutive starts."""

    def __init__(self, root: Location, pause: timedelta = VISIT_INACTIVITY_GAP):
        self.pause = pause
        self.table = UpsertTable(
            root, _VISIT_SCHEMA, ["last_start", "first_start", "user_id"]
        )

    def start(self, sessions: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the query. The `sessions` stream must not contain duplicates."""
        partial_visits_df = sessions.select(
            "user_id",
            col("session_start").alias("first_start"),
            col("session_start").alias("last_start"),
            lit(1).alias("sessions"),
            is_cart().cast("int").alias("carts"),
            col("purchase_amount").alias("amount"),
        )
        return runner.start(
            partial_visits_df.writeStream.foreachBatch(self._merge),
            _CACHE_COALESCING_SETTINGS,
        )

    def read(self) -> DataFrame:
        """Read all visits, including those still open."""
        return self.table.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        # Sessions in the same time bucket of length `pause` always share a visit. Pre-aggregating
        # them limits skew: the window function sees one new row per user and bucket.
        time_bucket = period_index("first_start", self.pause)
        with cached(_merge_partial_visits(batch_df, time_bucket)) as new_df:
            key_time_filter = build_key_time_filter(
                new_df, ["user_id"], "first_start", "last_start", self.pause
            )
            existing_df = self.table.read(before=batch_id, narrowing=key_time_filter)
            self.table.upsert(
                self._joined(new_df.unionByName(existing_df)),
                batch_id,
                removed=existing_df,
            )

    def _joined(self, partial_visits_df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("first_start")
        previous_end = F.max("last_start").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = micros_between(previous_end, "first_start") > to_micros(
            self.pause
        )
        numbered_df = partial_visits_df.withColumn(
            "after_pause", exceeds_gap
        ).withColumn("pauses", count_if("after_pause").over(user_window))
        return _merge_partial_visits(numbered_df, col("pauses"))


def _merge_partial_visits(partial_visits_df: DataFrame, visit_key: Column) -> DataFrame:
    return (
        partial_visits_df.groupBy("user_id", visit_key.alias("visit"))
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("sessions").alias("sessions"),
            F.sum("carts").alias("carts"),
            sum_amounts("amount").alias("amount"),
        )
        .drop("visit")
    )


class QuoteConversionTracker:
    """Matches each quote to the user's next cart for the same product within `horizon`."""

    def __init__(self, root: Location, horizon: timedelta = HOUR):
        self.horizon = horizon
        self.table = UpsertTable(root, _QUOTE_OR_CART_SCHEMA, _EVENT_KEY)

    def start(self, sessions: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the query. The `sessions` stream must not contain duplicates."""
        events_df = (
            sessions.filter(is_quote() | (is_cart() & isnotnull("name_link")))
            .withColumns(
                {"is_quote": is_quote(), "cart_start": lit(None).cast("timestamp")}
            )
            .select(*_QUOTE_OR_CART_SCHEMA.fieldNames())
        )
        writer = events_df.writeStream.foreachBatch(self._match)
        return runner.start(
            writer, _CACHE_COALESCING_SETTINGS | _TIMESTAMP_PUSHDOWN_SETTINGS
        )

    def read(self) -> DataFrame:
        """Read all quotes. `cart_start` is null for quotes with no matching cart."""
        quotes_df = self.table.read().filter("is_quote").drop("is_quote")
        return quotes_df.withColumnRenamed("session_start", "quote_start")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        within_horizon = micros_between("session_start", "next_cart") <= to_micros(
            self.horizon
        )
        first_cart_start = least(
            "cart_start", when(within_horizon & col("is_quote"), col("next_cart"))
        )
        with cached(batch_df), self._stored_near(batch_df, batch_id) as existing_df:
            events_df = batch_df.withColumn("is_new", lit(True)).unionByName(
                existing_df, allowMissingColumns=True
            )
            # Carts sort first on ties, so a quote never matches a cart with the same start time.
            changed_df = (
                OrderedGroups.of(
                    events_df,
                    _USER_PRODUCT_KEY,
                    ["session_start", "is_quote", "session_id"],
                )
                .looking_ahead(
                    next_cart=nearest_non_null(
                        expr("if(is_quote, NULL, session_start)")
                    )
                )
                .rows.filter(
                    col("is_new") | ~first_cart_start.eqNullSafe(col("cart_start"))
                )
                .withColumn("cart_start", first_cart_start)
            )
            self.table.upsert(changed_df, batch_id)

    def _stored_near(
        self, batch_df: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        """Read the stored quotes and carts that could match the batch, and cache them for reuse."""
        spark = batch_df.sparkSession
        if batch_id == 0:
            return nullcontext(create_empty_df(spark, _QUOTE_OR_CART_SCHEMA))
        # Use the stream's own SparkSession, whose settings coalesce the cached partitions.
        table = UpsertTable(
            Location(spark, self.table.root.uri), _QUOTE_OR_CART_SCHEMA, _EVENT_KEY
        )
        key_time_filter = build_key_time_filter(
            batch_df, _USER_PRODUCT_KEY, "session_start", "session_start", self.horizon
        )
        return cached(table.read(before=batch_id, narrowing=key_time_filter))
