"""Plans that build the four marts from the lake, standalone or in an end-to-end pipeline."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tidemart.functions.times import utc_date
from tidemart.jobs.chains import batches_to_marts, log_to_marts, replay_retained
from tidemart.jobs.marts import (
    append_marts,
    backfill_marts,
    refresh_mart,
    stored_totals,
)
from tidemart.jobs.runs import Run
from tidemart.operators.days import collect_distinct_dates, span
from tidemart.operators.marts import (
    PURCHASES_DEFINITION,
    to_totals,
    build_daily_mart,
    compute_mart_totals,
    build_sql_mart,
)
from tidemart.plans.scratch import (
    copy_source_to_folder,
    ensure_partitioned_lake,
    create_insert_only_marts,
    get_scratch_database,
    copy_source_to_database,
)
from tidemart.reports import mart_audit
from tidemart.reports.monthly import build_monthly_report
from tidemart.reports.users import exclude_bot_users
from tidemart.schemas import (
    ACTION_MART,
    DEVICE_MART,
    MARTS,
    PURCHASES_MART,
    TRAFFIC_MART,
)
from tidemart.sources.change_log import ParquetChangeLog
from tidemart.sources.lake import Lake
from tidemart.sources.marts import MartDatabase, MartFolder, MartStore
from tidemart.sources.source_table import SourceTable
from tidemart.sources.tables import (
    read_batches,
    read_lake,
    read_mart,
    read_messages,
    read_sessions,
)
from tidemart.sources.workspace import allocate_scratch_folder


def mart_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lake rows per day and device."""
    return build_daily_mart(read_lake(spark, data_dir), DEVICE_MART)


def mart_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lake rows per day and action."""
    return build_daily_mart(read_lake(spark, data_dir), ACTION_MART)


def mart_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lake rows per day and traffic channel."""
    return build_daily_mart(read_lake(spark, data_dir), TRAFFIC_MART)


def mart_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the quoted amounts per day and product."""
    return build_daily_mart(read_lake(spark, data_dir), PURCHASES_MART)


def marts_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four marts for all dates in a single scan of the lake."""
    return compute_mart_totals(read_lake(spark, data_dir))


def marts_without_robots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four marts for all dates, excluding bot traffic."""
    return compute_mart_totals(
        exclude_bot_users(read_lake(spark, data_dir), read_sessions(spark, data_dir))
    )


def mart_purchases_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the purchases mart from its SQL definition."""
    return build_sql_mart(read_lake(spark, data_dir), PURCHASES_DEFINITION)


def lake_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily mart job on the latest lake partition and return the mart totals."""
    scratch_dir = allocate_scratch_folder(spark, "daily-marts")
    lake = ensure_partitioned_lake(data_dir, scratch_dir / "lake")
    marts = MartFolder(scratch_dir / "marts")
    append_marts(lake.read_days(lake.days()[-1:]), marts)
    return stored_totals(marts)


def lake_to_marts_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append aggregates for all lake dates to the mart database tables and return their totals."""
    marts = MartDatabase(*get_scratch_database(spark))
    append_marts(read_lake(spark, data_dir), marts)
    return stored_totals(marts)


def marts_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed insert-only marts with their history, append all lake dates and return the totals."""
    marts = create_insert_only_marts(spark)
    for mart in MARTS:
        history_df = read_mart(spark, data_dir, mart)
        marts.database.append(
            history_df, marts.table(mart), marts.batch_size, marts.connections
        )
    append_marts(read_lake(spark, data_dir), marts)
    return stored_totals(marts)


def mart_device_database_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device mart's database table after appending all lake dates to its history."""
    marts = MartDatabase(*get_scratch_database(spark))
    marts.append(DEVICE_MART, read_mart(spark, data_dir, DEVICE_MART))
    marts.append(DEVICE_MART, mart_device(spark, data_dir))
    return marts.read(DEVICE_MART)


def mart_traffic_monthly_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the traffic mart's historical and new rows, partitioned by month."""
    marts = MartFolder(allocate_scratch_folder(spark, "marts"))
    history_df = read_mart(spark, data_dir, TRAFFIC_MART)
    marts.append(TRAFFIC_MART, history_df.unionByName(mart_traffic(spark, data_dir)))
    return marts.table(TRAFFIC_MART).read()


def mart_action_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action mart after overwriting stale dates with aggregates from the lake."""
    marts = MartFolder(allocate_scratch_folder(spark, "marts"))
    marts.append(ACTION_MART, read_mart(spark, data_dir, ACTION_MART))
    refresh_mart(read_lake(spark, data_dir), marts, ACTION_MART)
    return marts.read(ACTION_MART)


def marts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four marts from the entire lake, counting each session once."""
    marts = MartFolder(allocate_scratch_folder(spark, "marts"))
    backfill_marts(read_lake(spark, data_dir), marts)
    return stored_totals(marts)


def daily_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline for every batch date and return the mart totals."""
    source = copy_source_to_folder(data_dir, allocate_scratch_folder(spark, "source"))
    return _run_pipeline(
        read_batches(spark, data_dir),
        source,
        MartFolder(allocate_scratch_folder(spark, "marts")),
    )


def daily_chain_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from a source database into existing mart tables and return their totals."""
    source = copy_source_to_database(spark, data_dir)
    return _run_pipeline(
        read_batches(spark, data_dir), source, create_insert_only_marts(spark)
    )


def _run_pipeline(
    batches: DataFrame, source: SourceTable, marts: MartStore
) -> DataFrame:
    scratch_dir = allocate_scratch_folder(batches.sparkSession, "chain")
    start_date, end_date = span(batches, "batch_date").first()
    if start_date is not None:
        batches_to_marts(
            batches,
            start_date,
            end_date,
            source=source,
            quarantine=scratch_dir / "quarantine",
            log=ParquetChangeLog(scratch_dir / "log"),
            lake=Lake(scratch_dir / "lake"),
            marts=marts,
            run=Run(scratch_dir / "runs", f"chain-{start_date}-{end_date}"),
        )
    return stored_totals(marts)


def daily_full_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart totals when each daily run replays the last seven days of messages."""
    scratch_dir = allocate_scratch_folder(spark, "replay")
    marts = MartFolder(scratch_dir / "marts")
    messages_df = read_messages(spark, data_dir)
    replay_retained(
        messages_df,
        Lake(scratch_dir / "lake"),
        marts,
        collect_distinct_dates(messages_df, utc_date("msg_time")),
    )
    return stored_totals(marts)


def daily_chain_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run between two mart writes, resume it and return the mart totals."""
    scratch_dir = allocate_scratch_folder(spark, "restart")
    lake = Lake(scratch_dir / "lake")
    marts = MartFolder(scratch_dir / "marts")
    messages_df = read_messages(spark, data_dir)
    run = Run(scratch_dir / "runs", "log-to-marts")
    log_to_marts(messages_df, lake, marts, run, stop_after=ACTION_MART.name)
    log_to_marts(messages_df, lake, marts, run)
    return stored_totals(marts)


def mart_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored marts for consistency with each other and the lake on each date."""
    return mart_audit.audit_consistency(
        _read_mart_history(spark, data_dir), read_lake(spark, data_dir)
    )


def marts_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals, shares and growth from the stored marts."""
    return build_monthly_report(_read_mart_history(spark, data_dir))


def _read_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    totals_dfs = [to_totals(read_mart(spark, data_dir, mart), mart) for mart in MARTS]
    return reduce(DataFrame.union, totals_dfs)


def mart_overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exact purchase totals with the legacy DECIMAL(10, 2) totals to detect overflow."""
    return mart_audit.audit_overflows(read_lake(spark, data_dir))


def marts_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count marts with exact distinct session and user counts."""
    return mart_audit.compute_distinct_counts(read_lake(spark, data_dir))
