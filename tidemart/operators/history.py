"""Derive version history, field changes, sequence errors and daily balances from the CDC log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    inline,
    lead,
    max_by,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from tidemart.functions.amounts import amount_or_zero, parse_amount
from tidemart.functions.times import timestamp_from_millis, utc_date
from tidemart.operators.changes import after_image_value_columns, deduplicate_changes
from tidemart.operators.joins import prefilter_by_keys
from tidemart.operators.ordered import OrderedGroups, nearest_non_null, total
from tidemart.schemas import (
    SESSION_FIELDS,
    SESSION_KEY,
    RAW_SESSION_SCHEMA,
    SESSION_VALUE_FIELDS,
    build_schema,
)
from tidemart.sources.workspace import materialize

HISTORY_SCHEMA = build_schema(
    RAW_SESSION_SCHEMA,
    lsn=LongType(),
    version_no=IntegerType(),
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    next_lsn=LongType(),
    next_op=StringType(),
    is_current=BooleanType(),
)

_SEQUENCE_ERROR_EXPR = """
    CASE WHEN op = 'c' AND previous.op != 'd' THEN 'create_on_live'
         WHEN op IN ('c', 'r') THEN NULL
         WHEN previous IS NULL OR previous.op = 'd' THEN 'change_on_absent'
         WHEN op = 'u' AND before IS NULL THEN 'no_before'
         WHEN previous.after != before THEN 'before_mismatch' END
"""


def build_version_history(messages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: each version is valid from its commit to the next change's."""
    valid_from = timestamp_from_millis(col("committed_ms")).alias("valid_from")
    changes = materialize(
        deduplicate_changes(messages, ["op", valid_from, *after_image_value_columns()]),
        "changes",
    )
    return (
        OrderedGroups.of(changes, SESSION_KEY, ["lsn"])
        .looking_back(earlier_versions=total(expr("int(op != 'd')")))
        .looking_ahead(next=nearest_non_null(struct("lsn", "op", "valid_from")))
        .rows.filter("op != 'd'")
        .selectExpr(
            *SESSION_FIELDS,
            "lsn",
            "int(earlier_versions + 1) AS version_no",
            "valid_from",
            "next.valid_from AS valid_to",
            "next.lsn AS next_lsn",
            "next.op AS next_op",
            "next IS NULL AS is_current",
        )
    )


def get_field_changes(messages: DataFrame) -> DataFrame:
    """Return one row per update and field whose raw text changed, with the old and new values."""
    value_pairs = ", ".join(
        f"named_struct('field_name', '{name}', 'old_value', before.{name},"
        f" 'new_value', after.{name})"
        for name in SESSION_VALUE_FIELDS
    )
    # Compare the row images before deduplicating, so that only the differences are shuffled.
    field_diffs = expr(
        f"""CASE WHEN op = 'u' AND before IS NOT NULL
                 THEN filter(array({value_pairs}), pair -> NOT pair.old_value <=> pair.new_value) END"""
    )
    changes = deduplicate_changes(messages, [field_diffs.alias("edits")])
    return changes.select(*SESSION_KEY, "lsn", inline("edits"))


def find_sequence_errors(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Find changes that are inconsistent with the previous one, which indicates a lost change.

    `sessions` is the table snapshot just before the log begins. Its keys are added as snapshot
    reads with no `lsn` or row image: they sort first and mark a key as existing, but their values
    are not compared.
    """
    changes = materialize(
        deduplicate_changes(messages, ["op", "before", "after"]), "changes"
    )
    snapshot_reads = prefilter_by_keys(sessions, changes, SESSION_KEY).selectExpr(
        *SESSION_KEY, "'r' AS op"
    )
    all_changes = changes.unionByName(snapshot_reads, allowMissingColumns=True)
    return (
        OrderedGroups.of(all_changes, SESSION_KEY, ["lsn"])
        .looking_back(previous=nearest_non_null(struct("op", "after")))
        .rows.selectExpr(
            *SESSION_KEY, "lsn", "op", f"{_SEQUENCE_ERROR_EXPR} AS problem"
        )
        .filter("problem IS NOT NULL")
    )


def compute_daily_balances(messages: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute end-of-day session counts and amounts per product for each day with a commit.

    `sessions` is the table snapshot just before the log begins. Each balance is the opening
    balance plus the cumulative deltas up to that day, which avoids rebuilding the table per day.
    """
    daily_states = materialize(_get_end_of_day_states(messages), "closing-changes")
    commit_dates = daily_states.agg(sort_array(collect_set("day"))).scalar()
    opening_entries = sessions.selectExpr(
        "name_link",
        "CAST(NULL AS DATE) AS day",
        "1 AS sessions",
        "purchase_amount AS amount",
    )
    running_window = Window.partitionBy("name_link").orderBy("day")
    balances = (
        opening_entries.unionByName(_get_balance_deltas(daily_states, sessions))
        .groupBy("name_link", "day")
        .agg(F.sum("sessions").alias("sessions"), F.sum("amount").alias("amount"))
        .select(
            "name_link",
            "day",
            lead("day").over(running_window).alias("next_day"),
            F.sum("sessions").over(running_window).alias("sessions"),
            amount_or_zero(F.sum("amount").over(running_window)).alias("amount"),
        )
    )
    effective_dates = """filter(days, d -> (day IS NULL OR d >= day)
                                         AND (next_day IS NULL OR d < next_day))"""
    return (
        balances.filter("sessions > 0")
        .withColumn("days", commit_dates)
        .selectExpr(
            f"explode({effective_dates}) AS as_of", "name_link", "sessions", "amount"
        )
    )


def _get_end_of_day_states(messages: DataFrame) -> DataFrame:
    """Return the `state` after the latest change for each key and day."""
    columns = [
        utc_date(timestamp_from_millis(col("committed_ms"))).alias("day"),
        expr("op != 'd'").alias("live"),
        "after.name_link",
        parse_amount(col("after.purchase_amount")).alias("amount"),
    ]
    latest_state = max_by(struct("live", "name_link", "amount"), "lsn")
    return (
        deduplicate_changes(messages, columns)
        .filter("day IS NOT NULL")
        .groupBy(*SESSION_KEY, "day")
        .agg(F.max("lsn").alias("lsn"), latest_state.alias("state"))
    )


def _get_balance_deltas(daily_states: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return deltas that add the new state and subtract the previous one for each key and day."""
    initial_states = prefilter_by_keys(sessions, daily_states, SESSION_KEY).selectExpr(
        *SESSION_KEY,
        "struct(true AS live, name_link, purchase_amount AS amount) AS stored",
    )
    # Window partitions stay small: a key has one row per day, however many changes it had.
    running_window = Window.partitionBy(*SESSION_KEY).orderBy("day")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_state = max_by("state", "lsn")
    transitions = daily_states.join(initial_states, SESSION_KEY, "left").select(
        "day",
        latest_state.over(running_window).alias("new"),
        coalesce(latest_state.over(preceding_window), "stored").alias("old"),
    )
    delta_expr = """stack(2, new.live, new.name_link, 1, new.amount,
                             old.live, old.name_link, -1, -old.amount)
                    AS (live, name_link, sessions, amount)"""
    return transitions.selectExpr("day", delta_expr).filter("live").drop("live")
