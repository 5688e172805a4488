"""CLI commands. Each is a thin wrapper around a job, and its docstring is used as help text."""

import sys
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

from tidemart.cli.options import MARTS_BY_NAME, Arguments
from tidemart.jobs import (
    chains,
    lake_upkeep,
    landing,
    log_outputs,
    marts,
    publishing,
    staging,
)
from tidemart.models import (
    cart_propensity,
    next_product,
    quote_amount,
    return_propensity,
    segments,
)
from tidemart.models.forecast import forecast_traffic
from tidemart.operators.days import date_range, utc_today
from tidemart.operators.log_ranges import decode_messages
from tidemart.operators.replica import table_as_of
from tidemart.plans.catalog import get_all_plans
from tidemart.reports import estimates
from tidemart.reports.mart_audit import audit_consistency
from tidemart.reports.monthly import build_monthly_report
from tidemart.schemas import BATCH_SCHEMA, ERASURE_REQUEST_SCHEMA, SESSION_SCHEMA
from tidemart.sources.workspace import materialize
from tidemart.streaming import behaviour, changes, traffic
from tidemart.streaming.landing import land_messages, maintain_marts
from tidemart.streaming.monitor import BacklogMonitor

Job = Callable[[Arguments], None]

COMMANDS: dict[str, tuple[Job, list[str]]] = {}

_SESSION_MODELS = {
    "cart": cart_propensity,
    "price": quote_amount,
    "return": return_propensity,
}


def command(options: str) -> Callable[[Job], Job]:
    """Register the decorated function as a command with the given space-separated options."""

    def register(job: Job) -> Job:
        COMMANDS[job.__name__.replace("_", "-")] = (job, options.split())
        return job

    return register


@command("batches target output")
def check_batches(args: Arguments) -> None:
    """Report null and string length violations in the batches, and write the invalid rows."""
    batches_df = args.at(args.batches).read(BATCH_SCHEMA)
    args.deliver(staging.check_batches(batches_df, args.at(args.target)))


@command("batches source table connections quarantine state run")
def load_batches(args: Arguments) -> None:
    """Append valid batch rows to the source table and quarantine invalid rows."""
    batches_df = args.at(args.batches).read(BATCH_SCHEMA)
    source = args.open_source(args.source)
    staging.load_batches(batches_df, source, args.at(args.quarantine), args.open_run())


@command("source database table quarantine connections")
def load_database(args: Arguments) -> None:
    """Bulk-load the sessions into a database table."""
    table = args.open_source(args.database)
    quarantine = args.at(args.quarantine)
    staging.load_sessions(args.read_sessions(), table, quarantine)


@command("source log state run table key row-schema lsn")
def publish_snapshot(args: Arguments) -> None:
    """Publish every row of a source table as a snapshot message."""
    schema = args.schema_or(SESSION_SCHEMA)
    source_df = args.at(args.source).read(schema)
    log = args.open_log()
    run = args.open_run()
    publishing.publish_snapshot(
        source_df, log, run, args.table, schema, args.key, args.lsn
    )


@command("database table log state run connections lsn")
def publish_database(args: Arguments) -> None:
    """Publish the session table of a database as snapshot messages."""
    source_df = args.open_source(args.database).read()
    log = args.open_log()
    publishing.publish_snapshot(
        source_df, log, args.open_run(), args.table, lsn=args.lsn
    )


@command("log start end output")
def read_log(args: Arguments) -> None:
    """Show a range of change log messages decoded as text."""
    args.deliver(decode_messages(args.open_log().read(args.start, args.end)))


@command("log lake run-date start end row-schema added-fields")
def land(args: Arguments) -> None:
    """Append change log messages to the lake partition for the run date."""
    landing.land(
        args.open_log().read(args.start, args.end), args.open_lake(), args.day()
    )


@command("log lake state through row-schema added-fields")
def land_new(args: Arguments) -> None:
    """Incrementally ingest messages from the stored offsets, catching up on missed days."""
    lake = args.open_lake(keep_positions=True)
    landing.land_new(args.open_log(), lake, args.at(args.state), args.through)


@command("log lake run-date row-schema added-fields force")
def reland_day(args: Arguments) -> None:
    """Overwrite one lake partition with the messages for that date."""
    landing.reland_day(args.open_log().read(), args.open_lake(), args.day(), args.force)


@command("lake marts run-date replace")
def build_marts(args: Arguments) -> None:
    """Build the four marts from one daily lake partition."""
    lake = args.open_lake()
    store = args.open_marts()
    days = [args.day()]
    if args.replace:
        marts.rebuild_marts(lake, store, days)
    else:
        marts.append_marts(lake.read_days(days), store)


@command("lake marts mart definition")
def refresh_mart(args: Arguments) -> None:
    """Overwrite one mart for the dates in the lake, optionally using a custom SQL definition."""
    definition = args.definition and Path(args.definition).read_text("utf-8")
    mart = MARTS_BY_NAME[args.mart]
    marts.refresh_mart(args.open_lake().read(), args.open_marts(), mart, definition)


@command("lake marts since through")
def backfill_marts(args: Arguments) -> None:
    """Rebuild the marts from the lake's history, counting each session once."""
    marts.backfill_marts(
        args.open_lake().read(), args.open_marts(), args.since, args.through
    )


@command("lake marts output")
def audit_marts(args: Arguments) -> None:
    """List the dates with missing, partial, duplicated or incorrect mart data."""
    audit_df = audit_consistency(
        marts.stored_totals(args.open_marts()), args.open_lake().read()
    )
    args.deliver(audit_df.filter("status != 'ok'").orderBy("load_date"))


@command("marts output")
def report_months(args: Arguments) -> None:
    """Report monthly totals, shares and growth from the stored marts."""
    args.deliver(build_monthly_report(marts.stored_totals(args.open_marts())))


@command("lake summaries run-date")
def summarise_users(args: Arguments) -> None:
    """Append user sketches for one daily lake partition to the stored summaries."""
    lake_df = args.open_lake().read_days([args.day()])
    args.at(args.summaries).append(estimates.build_user_sketches(lake_df).write)


@command("summaries output")
def reach(args: Arguments) -> None:
    """Estimate weekly, monthly and overall distinct users per product from the stored sketches."""
    args.deliver(
        estimates.estimate_reach(
            args.at(args.summaries).read(estimates.USER_SKETCH_SCHEMA)
        )
    )


@command(
    "batches source table connections quarantine log lake marts state run first last lsn stop-after"
)
def run_chain(args: Arguments) -> None:
    """Run the full pipeline (source table, change log, lake, marts) for a range of batch dates."""
    chains.batches_to_marts(
        args.at(args.batches).read(BATCH_SCHEMA),
        args.first,
        args.last,
        source=args.open_source(args.source),
        quarantine=args.at(args.quarantine),
        log=args.open_log(),
        lake=args.open_lake(),
        marts=args.open_marts(),
        run=args.open_run(),
        lsn=args.lsn,
        stop_after=args.stop_after,
    )


@command("log lake marts state run stop-after")
def log_to_marts(args: Arguments) -> None:
    """Ingest messages partitioned by message date and build their marts; runs are resumable."""
    messages_df = args.open_log().read()
    lake = args.open_lake()
    chains.log_to_marts(
        messages_df, lake, args.open_marts(), args.open_run(), args.stop_after
    )


@command("log lake marts first last retention-days")
def replay(args: Arguments) -> None:
    """Run ingestion and build the marts for each date, reprocessing all retained messages."""
    messages_df = args.open_log().read()
    days = date_range(args.first, args.last)
    lake, store = args.open_lake(), args.open_marts()
    chains.replay_retained(messages_df, lake, store, days, args.retention_days)


@command("log target")
def triage_log(args: Arguments) -> None:
    """Split the change log into valid and quarantined messages."""
    log_outputs.triage_log(args.open_log().read(), args.at(args.target))


@command("triaged target")
def repair_quarantined(args: Arguments) -> None:
    """Recover quarantined change events that are only missing their envelope."""
    log_outputs.repair_quarantined(args.at(args.triaged), args.at(args.target))


@command("log target tombstone-hours")
def compact_log(args: Arguments) -> None:
    """Write the latest message for each key."""
    retention = timedelta(hours=args.tombstone_hours)
    log_outputs.compact_log(args.open_log().read(), args.at(args.target), retention)


@command("log source target start end")
def merge_replica(args: Arguments) -> None:
    """Merge a range of the change log into a replica initialized from the source table."""
    messages_df = args.open_log().read(args.start, args.end)
    log_outputs.merge_into_replica(
        messages_df, args.at(args.target), args.read_sessions()
    )


@command("log source instant output")
def restore(args: Arguments) -> None:
    """Rebuild the source table at a point in time from its initial snapshot and the change log."""
    args.deliver(
        table_as_of(args.open_log().read(), args.read_sessions(), args.instant)
    )


@command("log target")
def write_history(args: Arguments) -> None:
    """Write the full version history of each session."""
    log_outputs.write_history(args.open_log().read(), args.at(args.target))


@command("log target")
def write_corrections(args: Arguments) -> None:
    """Write each day's changes as signed deltas for the marts."""
    log_outputs.write_corrections(args.open_log().read(), args.at(args.target))


@command("lake target")
def deduplicate_lake(args: Arguments) -> None:
    """Write a copy of the lake with duplicate and empty rows removed."""
    lake_upkeep.deduplicate(args.open_lake().read(), args.at(args.target))


@command("lake target quarantine")
def current_sessions(args: Arguments) -> None:
    """Write the current version of each session with typed columns."""
    lake_df = args.open_lake().read()
    lake_upkeep.build_current_sessions(
        lake_df, args.at(args.target), args.at(args.quarantine)
    )


@command("lake log")
def purge_deleted(args: Arguments) -> None:
    """Remove lake rows for sessions that were deleted in the source."""
    lake_upkeep.purge_deleted(args.open_lake(), args.open_log().read())


@command("lake requests state run output")
def erase_users(args: Arguments) -> None:
    """Delete all lake rows for users with an erasure request, and report row counts per user."""
    requests_df = args.at(args.requests).read(ERASURE_REQUEST_SCHEMA)
    args.deliver(
        lake_upkeep.erase_users(args.open_lake(), requests_df, args.open_run())
    )


@command("lake target-bytes since through")
def compact_lake(args: Arguments) -> None:
    """Compact small files in the lake's daily partitions."""
    lake_upkeep.compact_files(
        args.open_lake(), args.target_bytes, args.since, args.through
    )


@command("source table connections lake run-date")
def repair_lake(args: Arguments) -> None:
    """Backfill missing sessions and updates into the lake directly from the source table."""
    sessions_df = args.open_source(args.source).read()
    lake_upkeep.backfill_from_source(sessions_df, args.open_lake(), args.day())


@command("log lake checkpoint interval row-schema added-fields")
def stream_landing(args: Arguments) -> None:
    """Stream messages into the lake with exactly-once semantics."""
    lake = args.open_lake(keep_positions=True)
    land_messages(args.open_log().read_stream(), lake, args.runner()).awaitTermination()


@command("log lake target max-backlog max-lag-minutes")
def monitor_landing(args: Arguments) -> None:
    """Record ingestion backlog, throughput and freshness; fail if backlog or lag is too high."""
    lake = args.open_lake(keep_positions=True)
    max_lag = timedelta(minutes=args.max_lag_minutes)
    monitor = BacklogMonitor(
        args.open_log(), lake, args.at(args.target), args.max_backlog, max_lag
    )
    if monitor.take_reading():
        sys.exit("the landing is behind")


@command("lake marts checkpoint interval")
def stream_marts(args: Arguments) -> None:
    """Update the marts as lake files are added or replaced."""
    maintain_marts(
        args.open_lake(), args.open_marts(), args.runner()
    ).awaitTermination()


@command("log target checkpoint interval")
def stream_replica(args: Arguments) -> None:
    """Upsert streaming changes into a keyed replica, using soft deletes."""
    messages_df = args.open_log().read_stream()
    changes.maintain_replica(
        messages_df, args.at(args.target), args.runner()
    ).awaitTermination()


@command("log target checkpoint interval")
def stream_clean_log(args: Arguments) -> None:
    """Stream deduplicated change events to a clean log."""
    messages_df = args.open_log().read_stream()
    changes.pass_once(
        messages_df, args.at(args.target), args.runner()
    ).awaitTermination()


@command("log target checkpoint interval factors")
def stream_alerts(args: Arguments) -> None:
    """Raise alerts on quotes with a missing, unparseable or out-of-range price."""
    messages_df = args.open_log().read_stream()
    target = args.at(args.target)
    changes.raise_price_alerts(
        messages_df, target, args.runner(), args.factors
    ).awaitTermination()


@command("log target checkpoint interval totals-partitions")
def stream_windows(args: Arguments) -> None:
    """Publish traffic per channel over a one-hour window that slides every 15 minutes."""
    messages_df = args.open_log().read_stream()
    traffic.publish_windows(
        messages_df, args.at(args.target), args.runner()
    ).awaitTermination()


@command("log target checkpoint interval")
def stream_day_close(args: Arguments) -> None:
    """Count sessions per day and device, writing late arrivals for finalized days separately."""
    finalizer = traffic.DailyCountFinalizer(args.at(args.target))
    finalizer.start(args.open_log().read_stream(), args.runner()).awaitTermination()


@command("source target checkpoint interval")
def stream_visits(args: Arguments) -> None:
    """Group incoming sessions into visits per user."""
    sessions_df = args.at(args.source).read_stream(SESSION_SCHEMA)
    behaviour.VisitSessionizer(args.at(args.target)).start(
        sessions_df, args.runner()
    ).awaitTermination()


@command("source target checkpoint interval")
def stream_quotes(args: Arguments) -> None:
    """Match each quote to the add-to-cart event that follows it within one hour."""
    tracker = behaviour.QuoteConversionTracker(args.at(args.target))
    tracker.start(
        args.at(args.source).read_stream(SESSION_SCHEMA), args.runner()
    ).awaitTermination()


@command("model source model-dir cutoff")
def train(args: Arguments) -> None:
    """Train a model on the sessions and save it."""
    sessions_df = args.read_sessions()
    model_dir = args.at(args.model_dir)
    if args.model == "segments":
        segments.train(
            materialize(segments.build_user_profiles(sessions_df), "user-profiles"),
            model_dir,
        )
    else:
        model = next_product if args.model == "product" else _SESSION_MODELS[args.model]
        model.train(sessions_df, args.cutoff or utc_today(), model_dir)


@command("model source model-dir cutoff output")
def score(args: Arguments) -> None:
    """Run batch inference with a saved model."""
    sessions_df = args.read_sessions()
    model_dir = args.at(args.model_dir)
    if args.model == "segments":
        args.deliver(
            segments.assign_segments(
                segments.build_user_profiles(sessions_df), model_dir
            )
        )
    elif args.model == "product":
        args.deliver(next_product.recommend(model_dir))
    else:
        cutoff = args.cutoff or utc_today()
        args.deliver(_SESSION_MODELS[args.model].score(sessions_df, cutoff, model_dir))


@command("source cutoff output")
def forecast(args: Arguments) -> None:
    """Forecast two weeks of daily sessions per channel and product."""
    args.deliver(forecast_traffic(args.read_sessions(), args.cutoff or utc_today()))


@command("name data-dir output")
def query(args: Arguments) -> None:
    """Execute a predefined report or trial run against a data directory."""
    args.deliver(get_all_plans()[args.name](args.spark, args.data_dir))
