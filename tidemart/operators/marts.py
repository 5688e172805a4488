"""Aggregations for the four daily marts.

The device, action and traffic marts count rows per label, including null. The purchases mart
counts and sums amounts per product; unparseable amounts are counted but excluded from the sum.

"Totals" are the rows of all four in one table: `mart`, `load_date`, `label`, `row_count`, `amount`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, when
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructType

from tidemart.functions.amounts import sum_amounts, parse_amount
from tidemart.functions.times import utc_date
from tidemart.operators.changes import deduplicate_changes
from tidemart.schemas import (
    AMOUNT_TOTAL_TYPE,
    MARTS,
    PURCHASES_MART,
    Mart,
    build_schema,
)

TOTALS_SCHEMA = build_schema(
    mart=StringType(),
    load_date=DateType(),
    label=StringType(),
    row_count=LongType(),
    amount=DoubleType(),
)

SQL_VIEW = "purchase_view"

PURCHASES_DEFINITION = f"""
    SELECT event_date AS load_date,
           name_link AS name_product,
           count(purchase_amount) AS product_count,
           coalesce(sum(amount), 0) AS product_amount
    FROM {SQL_VIEW}
    WHERE name_link IS NOT NULL
    GROUP BY ALL
"""

_LABEL_FIELDS = [mart.session_field for mart in MARTS]
_IS_PURCHASES = f"mart = '{PURCHASES_MART.name}'"
_MEASURES = {"sessions": LongType(), "quotes": LongType(), "amount": AMOUNT_TOTAL_TYPE}

# Partial aggregates for one combination of labels, later rolled up into the daily marts.
SUBTOTAL_SCHEMA = build_schema(
    **dict.fromkeys(_LABEL_FIELDS, StringType()), **_MEASURES
)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. A value that cannot be cast fails the job."""
    cast_exprs = []
    for field in schema.fields:
        name = field.name
        data_type = field.dataType.simpleString()
        error_expr = (
            f"raise_error(concat('{name} does not fit {data_type}: ', string({name})))"
        )
        cast_exprs.append(
            f"if({name} IS NULL, NULL, coalesce(try_cast({name} AS {data_type}), {error_expr})) AS {name}"
        )
    return df.selectExpr(*cast_exprs)


def build_daily_mart(lake_df: DataFrame, mart: Mart) -> DataFrame:
    """Aggregate by `event_date` into a mart's table schema, reading only the required columns."""
    measures = [count("*").alias(mart.count_column)]
    if mart == PURCHASES_MART:
        lake_df = lake_df.filter(isnotnull(mart.session_field))
        measures = [
            count("purchase_amount").alias(mart.count_column),
            sum_amounts(_amount()).alias(mart.amount_column),
        ]
    load_date = col("event_date").alias("load_date")
    label = col(mart.session_field).alias(mart.label_column)
    return conform_to_schema(
        lake_df.groupBy(load_date, label).agg(*measures), mart.schema
    )


def build_sql_mart(
    lake_df: DataFrame, query: str, mart: Mart = PURCHASES_MART
) -> DataFrame:
    """Run a SQL query over `purchase_view` and cast the result to the mart's table schema.

    The view has the lake's columns plus `amount`, the purchase amount as a decimal if parseable.
    """
    lake_df.withColumn("amount", _amount()).createOrReplaceTempView(SQL_VIEW)
    return conform_to_schema(lake_df.sparkSession.sql(query), mart.schema)


def explode_by_mart(
    df: DataFrame, marts: Sequence[Mart], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot each row into one row per applicable mart, with `id_columns`, `mart` and `label`."""
    labels = [col(mart.session_field).alias(mart.name) for mart in marts]
    unpivoted = df.unpivot(list(id_columns), labels, "mart", "label")
    return unpivoted.filter(f"label IS NOT NULL OR NOT {_IS_PURCHASES}")


def compute_mart_totals(lake_df: DataFrame) -> DataFrame:
    """Compute the totals for every `event_date` in a single pass."""
    return roll_up_subtotals(compute_subtotals(lake_df))


def compute_subtotals(lake_df: DataFrame, *keys: str) -> DataFrame:
    """Compute exact `SUBTOTAL_SCHEMA` rows per `load_date` and `keys`.

    Pre-aggregating leaves few rows to unpivot across the four marts.
    """
    return _aggregate_signed_rows(lake_df.withColumn("sign", lit(1)), *keys)


def roll_up_subtotals(subtotals: DataFrame) -> DataFrame:
    """Roll up subtotals into totals per mart, load date and label."""
    return (
        explode_by_mart(subtotals, MARTS, ["load_date", *_MEASURES])
        .groupBy("mart", "load_date", "label")
        .agg(
            expr(f"sum(if({_IS_PURCHASES}, quotes, sessions)) AS row_count"),
            expr(
                f"if({_IS_PURCHASES}, double(coalesce(sum(amount), 0)), NULL) AS amount"
            ),
        )
    )


def compute_mart_deltas(messages: DataFrame) -> DataFrame:
    """Compute the net effect of each day's change events on the totals.

    Creates and updates add their after-image, updates and deletes retract their before-image,
    and snapshot reads are ignored. Duplicate deliveries are applied only once.
    """

    def select_image(name: str, ops: str) -> Column:
        fields = struct(
            *[f"{name}.{field}" for field in (*_LABEL_FIELDS, "purchase_amount")]
        )
        return when(col("op").isin(*ops) & isnotnull(name), fields).alias(name)

    event_date = utc_date("msg_time").alias("event_date")
    changes = deduplicate_changes(
        messages,
        [event_date, select_image("after", "cu"), select_image("before", "ud")],
    )
    signed_df = changes.selectExpr(
        "event_date", "stack(2, 1, after, -1, before) AS (sign, image)"
    )
    images = signed_df.filter("image IS NOT NULL").select(
        "event_date", "sign", "image.*"
    )
    return roll_up_subtotals(_aggregate_signed_rows(images))


def to_mart_rows(totals: DataFrame, mart: Mart) -> DataFrame:
    """Filter the totals to one mart and convert them to its table schema."""
    column_mapping = {"label": mart.label_column, "row_count": mart.count_column}
    if mart.amount_column:
        column_mapping["amount"] = mart.amount_column
    return conform_to_schema(
        totals.filter(f"mart = '{mart.name}'").withColumnsRenamed(column_mapping),
        mart.schema,
    )


def fill_null_labels(mart_df: DataFrame, mart: Mart) -> DataFrame:
    """Replace null labels with the empty string and re-aggregate the mart's measures."""
    grouped = mart_df.fillna("", [mart.label_column]).groupBy(
        "load_date", mart.label_column
    )
    measures = filter(None, [mart.count_column, mart.amount_column])
    return conform_to_schema(
        grouped.agg(*[F.sum(name).alias(name) for name in measures]), mart.schema
    )


def to_totals(mart_df: DataFrame, mart: Mart) -> DataFrame:
    """Convert rows from a mart's table schema to the totals schema."""
    return mart_df.selectExpr(
        f"'{mart.name}' AS mart",
        "load_date",
        f"{mart.label_column} AS label",
        f"bigint({mart.count_column}) AS row_count",
        f"double({mart.amount_column or 'NULL'}) AS amount",
    )


def _amount() -> Column:
    return parse_amount(col("purchase_amount"))


def _aggregate_signed_rows(signed_df: DataFrame, *keys: str) -> DataFrame:
    return (
        signed_df.withColumn("amount", _amount())
        .groupBy(col("event_date").alias("load_date"), *keys, *_LABEL_FIELDS)
        .agg(
            expr("sum(sign) AS sessions"),
            expr("sum(if(purchase_amount IS NULL, 0, sign)) AS quotes"),
            expr("sum(if(sign < 0, -amount, amount)) AS amount"),
        )
    )
