"""Identity resolution: cluster the user ids that belong to the same visitor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tidemart.operators.changes import SESSION_KEY_SCHEMA, parse_changes
from tidemart.operators.components import connected_components
from tidemart.operators.joins import SideTable
from tidemart.sources.workspace import materialize

_MOVE_KEY = ["lsn", "session_id"]


def find_identity_links(messages: DataFrame) -> DataFrame:
    """Return the (`user_id`, `other_user_id`) pairs between which a session was moved.

    A move is a delete and a create of the same session id in one commit. Each user in a move is
    linked to its lowest user id, which connects them without enumerating all pairs.
    """
    changes = parse_changes(messages, SESSION_KEY_SCHEMA).filter("op IN ('c', 'd')")
    candidates = materialize(
        changes.select(*_MOVE_KEY, "op", "user_id"), "creates-and-deletes"
    )
    moves = (
        candidates.groupBy(*_MOVE_KEY)
        .agg(
            F.min("user_id").alias("other_user_id"),
            expr("bool_or(op = 'c') AND bool_or(op = 'd')").alias("is_move"),
        )
        .filter("is_move")
    )
    return (
        SideTable.of(moves, "moves")
        .join_to(candidates, _MOVE_KEY)
        .select("user_id", "other_user_id")
    )


def build_identity_clusters(messages: DataFrame) -> DataFrame:
    """Return each linked user with their cluster's lowest user id (`cluster_id`) and size."""
    components = connected_components(
        find_identity_links(messages), "user_id", "other_user_id"
    )
    members = components.selectExpr("node AS user_id", "component AS cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    with_sizes = SideTable.of(cluster_sizes, "cluster-sizes").join_to(
        members, ["cluster_id"]
    )
    return with_sizes.select("user_id", "cluster_id", "cluster_size")
