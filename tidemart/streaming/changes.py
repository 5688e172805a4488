"""Streaming jobs that consume the session table's change data capture (CDC) messages."""

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType

from tidemart.domain import PRICE_FACTORS
from tidemart.functions.amounts import parse_amount
from tidemart.functions.flags import first_that_holds
from tidemart.functions.sessions import is_quote, classify_price_outlier
from tidemart.operators.changes import (
    SESSION_KEY_SCHEMA,
    parse_changes,
    get_latest_changes,
    precedence,
)
from tidemart.operators.envelope import extract_after_images
from tidemart.schemas import (
    AMOUNT_TYPE,
    MESSAGE_SCHEMA,
    POSITION_SCHEMA,
    POSITION_FIELDS,
    SESSION_KEY,
    RAW_SESSION_SCHEMA,
    build_schema,
)
from tidemart.sources.files import Location
from tidemart.streaming.runner import (
    ROCKSDB_STATE_SETTINGS,
    StreamRunner,
    build_append_writer,
)
from tidemart.streaming.upserts import UpsertTable

REPLICA_SCHEMA = build_schema(
    RAW_SESSION_SCHEMA,
    build_schema(lsn=LongType(), is_deleted=BooleanType()),
    POSITION_SCHEMA,
)
CLEAN_MESSAGE_SCHEMA = build_schema(
    SESSION_KEY_SCHEMA, build_schema(lsn=LongType(), op=StringType()), MESSAGE_SCHEMA
)
PRICE_ALERT_SCHEMA = build_schema(
    POSITION_SCHEMA,
    SESSION_KEY_SCHEMA,
    name_link=StringType(),
    amount=AMOUNT_TYPE,
    alert=StringType(),
)


def get_replica_table(root: Location) -> UpsertTable:
    """Return the replica table: the latest row per session key by commit order, not arrival."""
    return UpsertTable(root, REPLICA_SCHEMA, SESSION_KEY, precedence())


def maintain_replica(
    messages: DataFrame, root: Location, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each batch into the replica, keeping tombstones so stale changes can't undo deletes."""
    replica = get_replica_table(root)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        replica.upsert(get_latest_changes(batch_df), batch_id)

    return runner.start(messages.writeStream.foreachBatch(upsert_batch))


def pass_once(
    messages: DataFrame, clean_log: Location, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate CDC messages and append them to `clean_log`, preserving their original bytes.

    Duplicates can arrive arbitrarily late, so the state store keeps an entry for every change.
    Each task first deduplicates its own rows statelessly, so that a heavily duplicated change does
    not skew the shuffle. Structured Streaming has no built-in operator for this map-side step.
    """
    dedup_key = [*SESSION_KEY, "lsn", "op"]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch).append_column(
                "row", pa.array(range(batch.num_rows))
            )
            first_rows = indexed.group_by(dedup_key, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    changes_df = parse_changes(messages, SESSION_KEY_SCHEMA).select(
        *CLEAN_MESSAGE_SCHEMA.fieldNames()
    )
    deduplicated_df = changes_df.mapInArrow(
        deduplicate_batches, CLEAN_MESSAGE_SCHEMA
    ).dropDuplicates(dedup_key)
    return runner.start(
        build_append_writer(deduplicated_df, clean_log), ROCKSDB_STATE_SETTINGS
    )


def build_price_alerts(
    messages: DataFrame, factors: Mapping[str, int] = PRICE_FACTORS
) -> DataFrame:
    """Return alerts for quotes of known products with a missing, unparseable or outlier price."""
    price_checks = {
        "missing": isnull("purchase_amount"),
        "unreadable": isnull("amount"),
    }
    alert = coalesce(
        first_that_holds(price_checks), classify_price_outlier(col("amount"), factors)
    )
    return (
        extract_after_images(messages, keep=POSITION_FIELDS)
        .filter(is_quote() & col("name_link").isin(*factors))
        .withColumn("amount", parse_amount(col("purchase_amount")))
        .withColumn("alert", alert)
        .filter("alert IS NOT NULL")
        .select(*PRICE_ALERT_SCHEMA.fieldNames())
    )


def raise_price_alerts(
    messages: DataFrame,
    alerts: Location,
    runner: StreamRunner,
    factors: Mapping[str, int] = PRICE_FACTORS,
) -> StreamingQuery:
    """Append the output of `build_price_alerts` to the `alerts` table exactly once."""
    return runner.start(
        build_append_writer(build_price_alerts(messages, factors), alerts)
    )
