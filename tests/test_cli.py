"""CLI integration tests that run commands in sequence on shared directories, as a scheduler would."""

import json
import shlex

import pytest

from tests.comparing import assert_same_rows
from tests.rows import at, values
from tidemart.cli import build_parser, main
from tidemart.cli.commands import COMMANDS
from tidemart.cli.options import Arguments, bound
from tidemart.sources.change_log import KafkaChangeLog
from tidemart.sources.tables import read_messages, read_sessions


@pytest.fixture(scope="module")
def log_folder(spark, tiny_data, tmp_path_factory) -> str:
    log_path = str(tmp_path_factory.mktemp("cli") / "log")
    read_messages(spark, tiny_data).write.parquet(log_path)
    return log_path


@pytest.fixture
def run(tiny_data, log_folder, tmp_path):
    """Return a CLI runner that expands `DATA` (sample data), `LOG` (its log) and `TMP` (an empty directory)."""

    def run_command(line: str) -> None:
        for placeholder, path in {
            "DATA": tiny_data,
            "LOG": log_folder,
            "TMP": str(tmp_path),
        }.items():
            line = line.replace(placeholder, shlex.quote(path))
        main(shlex.split(line))

    return run_command


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda name: spark.read.parquet(
        str(tmp_path / name), recursiveFileLookup=True
    ).count()


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([name, "--help"])
    assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_parses_bounds_and_kafka_uris(spark):
    assert bound('{"0": 5}') == {0: 5} and bound("2025-03-09T00:00:00Z") == at()
    argv = ["read-log", "--log", "kafka://a.invalid:9092,b.invalid:9092/sessions"]
    args = build_parser().parse_args(argv, Arguments(spark=spark))
    assert args.open_log() == KafkaChangeLog(
        spark, "a.invalid:9092,b.invalid:9092", "sessions"
    )


def test_source_commands(run, rows_in):
    batches = "--batches DATA/session_batches.parquet"
    source = "--source TMP/source"
    run(f"check-batches {batches} --target TMP/offenders --output TMP/report")
    run(
        f"load-batches {batches} {source} --quarantine TMP/bad --state TMP/runs --run a"
    )
    run(f"publish-snapshot {source} --log TMP/log --state TMP/runs --run b")
    run("read-log --log TMP/log --output TMP/text")
    run(
        f"load-database {source} --database jdbc:derby:TMP/db;create=true --quarantine TMP/long"
    )
    run(
        "publish-database --database jdbc:derby:TMP/db --log TMP/db-log --state TMP/runs --run c"
    )
    assert rows_in("text") == rows_in("db-log") == rows_in("source") > 0
    for name in ("stream-visits", "stream-quotes"):
        run(f"{name} {source} --target TMP/{name} --checkpoint TMP/{name}-progress")
        assert rows_in(name) > 0


@pytest.mark.parametrize(
    "line",
    [
        "triage-log",
        "compact-log --tombstone-hours 1",
        "merge-replica --source DATA/action_users.parquet",
        "write-history",
        "write-corrections",
        "stream-replica --checkpoint TMP/progress",
        "stream-clean-log --checkpoint TMP/progress",
        """stream-alerts --checkpoint TMP/progress --factors '{"ДОМ": 1}'""",
        "stream-windows --checkpoint TMP/progress",
        "stream-day-close --checkpoint TMP/progress",
    ],
    ids=lambda line: line.split()[0],
)
def test_log_commands(run, rows_in, line):
    run(f"{line} --log LOG --target TMP/out")
    assert rows_in("out") > 0


def test_lake_maintenance_commands(spark, run, rows_in, tmp_path):
    for run_date in ("2025-05-01", "2025-05-02"):
        run(
            f"repair-lake --source DATA/action_users.parquet --lake TMP/lake --run-date {run_date}"
        )
        run("land --log LOG --lake TMP/lake --run-date 2025-05-01")
    ingested_count = rows_in("lake")
    run("compact-lake --lake TMP/lake")
    assert len(list(tmp_path.glob("lake/*/*.parquet"))) == 1
    run("""erase-users --lake TMP/lake --requests DATA/erasure_requests.parquet
           --state TMP/runs --run a --output TMP/erased""")
    erased_count = sum(values(spark.read.parquet(f"{tmp_path}/erased"), "rows_removed"))
    assert ingested_count - rows_in("lake") == erased_count > 0
    run("build-marts --lake TMP/lake --marts TMP/marts --run-date 2025-05-01")
    run("report-months --marts TMP/marts --output TMP/months")
    assert rows_in("months") == rows_in("marts")


def test_audit_and_reach_after_reprocessing_run_date(spark, run, tmp_path):
    run("land --log LOG --lake TMP/lake --run-date 2025-05-01")
    for _ in range(2):
        run("build-marts --lake TMP/lake --marts TMP/marts --run-date 2025-05-01")
        run(
            "summarise-users --lake TMP/lake --summaries TMP/sketches --run-date 2025-05-01"
        )
    run("audit-marts --lake TMP/lake --marts TMP/marts --output TMP/audit")
    run("reach --summaries TMP/sketches --output TMP/reach")
    assert values(spark.read.parquet(f"{tmp_path}/audit"), "status") == ["doubled"]
    assert set(values(spark.read.parquet(f"{tmp_path}/reach"), "active_days")) == {1}


def test_restore_before_log_start_returns_source_table(spark, run, tiny_data, tmp_path):
    restore_command = (
        "restore --log LOG --source DATA/action_users.parquet --output TMP/table"
    )
    with pytest.raises(SystemExit, match="has no zone"):
        run(f"{restore_command} --instant 2025-01-01T00:00:00")
    run(f"{restore_command} --instant 2025-01-01T00:00:00Z")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/table"), read_sessions(spark, tiny_data)
    )


def test_monitor_fails_until_stream_ingests_log(run):
    monitor_command = "monitor-landing --log LOG --lake TMP/lake --target TMP/readings"
    with pytest.raises(SystemExit, match="behind"):
        run(monitor_command)
    run("stream-landing --log LOG --lake TMP/lake --checkpoint TMP/progress")
    run(monitor_command)


def test_incremental_ingestion_query_and_model_commands(run, rows_in, capsys):
    run("land-new --log LOG --lake TMP/lake --state TMP/positions")
    run("query --name cdc_flatten --data-dir DATA --output TMP/flat")
    assert rows_in("lake") == rows_in("flat")
    model_args = (
        "--model product --source DATA/action_users.parquet --model-dir TMP/model"
    )
    run(f"train {model_args} --cutoff 2025-03-18")
    run(f"score {model_args}")
    assert "name_link" in capsys.readouterr().out
    run("forecast --source DATA/action_users.parquet --cutoff 2025-04-01")
    assert "2025-04-14" in capsys.readouterr().out
