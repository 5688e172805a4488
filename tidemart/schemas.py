"""Schemas for the source table, its batches and change log, the data lake and the marts."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `parts`, followed by the named columns."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


AMOUNT_TYPE = DecimalType(18, 2)
AMOUNT_TOTAL_TYPE = DecimalType(28, 2)

# Grain: one row per session, each with a single action.
SESSION_SCHEMA = build_schema(
    user_id=LongType(),
    session_id=StringType(),
    traffic_source=StringType(),
    session_start=TimestampType(),
    session_end=TimestampType(),
    device=StringType(),
    name_link=StringType(),
    action_type=StringType(),
    purchase_amount=AMOUNT_TYPE,
)
SESSION_TABLE = "action_users"
SESSION_FIELDS = SESSION_SCHEMA.fieldNames()
SESSION_KEY = ["user_id", "session_id"]
SESSION_VALUE_FIELDS = [name for name in SESSION_FIELDS if name not in SESSION_KEY]
SESSION_ORDER = ["session_start", "session_id"]

# The source table's constraints. Lengths are in code points.
REQUIRED_COLUMNS = ["user_id", "session_id", "session_start", "session_end"]
LENGTH_LIMITS = {
    "session_id": 255,
    "traffic_source": 100,
    "device": 100,
    "action_type": 50,
}

# Messages and the lake store timestamps and amounts as strings, so bad values never fail ingestion.
RAW_SESSION_SCHEMA = build_schema(
    user_id=LongType(), **dict.fromkeys(SESSION_FIELDS[1:], StringType())
)

BATCH_SCHEMA = build_schema(
    build_schema(row_no=LongType(), batch_date=DateType()), SESSION_SCHEMA
)
LAKE_SCHEMA = build_schema(RAW_SESSION_SCHEMA, event_date=DateType())
ERASURE_REQUEST_SCHEMA = build_schema(
    request_id=LongType(), requested_at=TimestampType(), user_id=LongType()
)

POSITION_SCHEMA = build_schema(msg_partition=LongType(), msg_offset=LongType())
POSITION_FIELDS = POSITION_SCHEMA.fieldNames()
MESSAGE_SCHEMA = build_schema(
    POSITION_SCHEMA,
    msg_time=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)


@dataclass(frozen=True)
class Mart:
    """Definition of a daily data mart: the session field it groups by and its target table."""

    name: str
    table: str
    session_field: str
    label_column: str
    count_column: str = "users_amount"
    amount_column: str | None = None

    @property
    def schema(self) -> StructType:
        """The schema of the mart's table."""
        columns = {self.label_column: StringType(), self.count_column: IntegerType()}
        if self.amount_column:
            columns[self.amount_column] = DoubleType()
        return build_schema(load_date=DateType(), **columns)


# Dashboards depend on these table and column names, including the misspelling "acton".
DEVICE_MART = Mart("device", "data_mart_device", "device", "device")
ACTION_MART = Mart("action", "data_mart_acton", "action_type", "action_type")
TRAFFIC_MART = Mart("traffic", "data_mart_traffic", "traffic_source", "traffic_source")
PURCHASES_MART = Mart(
    "purchases",
    "data_mart_purchases",
    session_field="name_link",
    label_column="name_product",
    count_column="product_count",
    amount_column="product_amount",
)
COUNT_MARTS = (DEVICE_MART, ACTION_MART, TRAFFIC_MART)
MARTS = (*COUNT_MARTS, PURCHASES_MART)
