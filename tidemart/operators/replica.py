"""Replicate the source table by applying its change log."""

from datetime import datetime

from pyspark.sql import DataFrame

from tidemart.functions.sessions import parse_typed_fields
from tidemart.operators.changes import get_latest_changes
from tidemart.operators.joins import SideTable
from tidemart.schemas import SESSION_FIELDS, SESSION_KEY


def apply_changes(sessions: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the latest change for each key to `sessions` as an upsert or delete.

    An upsert replaces the whole row; unparseable timestamps and amounts become null. `sessions`
    is not shuffled if the changes are small enough to broadcast.
    """
    changes = SideTable.of(latest_changes, "last-changes")
    unchanged = sessions.join(changes.hinted, SESSION_KEY, "anti")
    upserts = changes.rows.filter("NOT is_deleted").withColumns(parse_typed_fields())
    return unchanged.select(*SESSION_FIELDS).union(upserts.select(*SESSION_FIELDS))


def table_as_of(messages: DataFrame, sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct the source table just before `as_of`.

    `sessions` is a snapshot of the table from before the log begins.
    """
    if as_of.utcoffset() is None:
        raise ValueError(f"the time {as_of} has no zone")
    return apply_changes(sessions, get_latest_changes(messages, as_of))
