"""Tests for the layout and crash consistency of file-based and database tables."""

import pyarrow.parquet as pq
import pytest
from tests.faults import stopping_at
from tests.rows import DAY, day, make_row_image, session, table, values
from tidemart.operators.marts import conform_to_schema
from tidemart.plans.scratch import get_scratch_database
from tidemart.schemas import DEVICE_MART, LAKE_SCHEMA
from tidemart.sources.files import Location
from tidemart.sources.lake import Lake
from tidemart.sources.versioned import VersionedTable
from tidemart.sources.workspace import materialize, get_shared_folder, temporary_folders


def make_device_df(spark, *rows):
    records = [dict(zip(DEVICE_MART.schema.fieldNames(), row)) for row in rows]
    return table(spark, records, DEVICE_MART.schema)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conform_to_schema_raises_on_int32_overflow(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    df = spark.range(2**31 - 1, 2**31 + 1).selectExpr("current_date()", "NULL", "id")
    conformed_df = conform_to_schema(
        df.toDF(*DEVICE_MART.schema.fieldNames()), DEVICE_MART.schema
    )
    with pytest.raises(Exception, match="users_amount does not fit int: 2147483648"):
        conformed_df.collect()


def test_children_sorts_by_name_and_preserves_special_characters(folder):
    assert folder.children() == (folder / "missing").children() == []
    names = ["a b", "a%20b", "a=я", "b"]
    for name in reversed(names):
        (folder / name).touch()
    assert [child.name for child in folder.children("a")] == names[:3]


def test_uncommitted_version_is_not_read(spark, folder):
    versioned_table = VersionedTable(folder, spark.range(1).schema)
    with pytest.raises(FileNotFoundError):
        versioned_table.read()
    versioned_table.commit(spark.range(2))
    with stopping_at(Location, "mark_complete"):
        versioned_table.commit(spark.range(9))
    assert values(versioned_table.read(), "id") == [0, 1]
    versioned_table.commit(versioned_table.read().selectExpr("id + 5 AS id"))
    assert values(versioned_table.read(), "id") == [5, 6]


def test_read_days_prunes_partitions_and_treats_missing_days_as_empty(spark, folder):
    lake = Lake(folder / "lake")
    with pytest.raises(FileNotFoundError):
        lake.read_days([DAY])
    lake.append(
        table(
            spark,
            [make_row_image(event_date=day(offset)) for offset in (0, 1)],
            LAKE_SCHEMA,
        )
    )
    assert all(
        f"event_date={DAY}" in file for file in lake.read_days([DAY]).inputFiles()
    )
    assert values(lake.read_days([DAY, day(5)]), "event_date") == [DAY]
    assert lake.read_days([day(5)]).isEmpty()


def test_temporary_folders_removes_only_tables_created_in_context(spark):
    existing_df = materialize(spark.range(3), "earlier")
    with temporary_folders():
        materialize(spark.range(3), "short-lived")
        assert get_shared_folder(spark).children("short-lived")
    assert not get_shared_folder(spark).children("short-lived")
    assert existing_df.count() == 3
    assert get_shared_folder(spark).uri == spark.conf.get("spark.checkpoint.dir")


def test_cluster_does_not_fall_back_to_local_storage(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(spark)
    with pytest.raises(RuntimeError, match="database.url"):
        get_scratch_database(spark)
