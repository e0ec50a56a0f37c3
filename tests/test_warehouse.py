from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from playmart import Warehouse
from playmart.schemas import (
    BIGINT,
    CORE_TABLES,
    DATE,
    TEXT,
    USERS,
    WHOLE_DECIMAL,
    TableSpec,
    columns,
)
from playmart.sources.catalog import NameTaken
from playmart.sources.scratch import get_checkpoint_root, materialize, temporary_folder
from playmart.sources.warehouse import MissingTable, scratch_warehouse
from tests.helpers import data_files, reopen_warehouse, collect_sorted, stop_at_rename

NUMBERS = TableSpec("dwh.numbers", columns(id=BIGINT), placed_by="id")
BY_DAY = TableSpec("dwh.by_day", columns(id=BIGINT, day=DATE), partitioned_by="day")


def ids(df):
    return sorted(row.id for row in df.select("id").collect())


def make_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id bigint, day string")


def assert_freshly_reset(warehouse):
    assert collect_sorted(warehouse.describe()) == sorted(
        (*spec.name.split("."), ",".join(spec.column_names), 0) for spec in CORE_TABLES
    )


def test_reset_idempotently_creates_empty_core_tables_with_expected_schemas(warehouse):
    for _ in range(2):
        warehouse.reset()
        assert_freshly_reset(warehouse)
    assert [warehouse.table(spec).schema for spec in CORE_TABLES] == [
        s.schema for s in CORE_TABLES
    ]


def test_reset_deletes_files_from_current_run(spark, warehouse):
    warehouse.insert(USERS, spark.range(3), ["user_id"])
    warehouse.partitioned(BY_DAY).write(make_dated_df(spark, (1, "2025-01-01")))
    warehouse.reset()
    assert data_files(warehouse.location) == {}


def test_reset_drops_previous_session_tables_and_lists_their_files_as_retired(
    spark, warehouse
):
    warehouse.insert(USERS, spark.range(3), ["user_id"])
    warehouse.replace(NUMBERS, spark.range(3))
    warehouse.partitioned(BY_DAY).write(make_dated_df(spark, (1, "2025-01-01")))
    reopen_warehouse(warehouse).reset()

    reopened = reopen_warehouse(warehouse)
    reopened.attach()
    assert_freshly_reset(reopened)
    assert ids(reopened.table(BY_DAY)) == []
    retired_files = {
        path for folder in reopened.retired_folders() for path in data_files(folder)
    }
    assert retired_files == set(data_files(reopened.location)) != set()


def test_reset_preserves_unrelated_files_and_other_warehouses(
    spark, warehouse, tmp_path
):
    unrelated_files = [
        tmp_path / "warehouse" / name
        for name in ("a", "dwh/b", "dwh/c/d", "dwh/users/e")
    ]
    for path in unrelated_files:
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("not ours")
    with scratch_warehouse(spark) as other_warehouse:
        other_warehouse.replace(NUMBERS, spark.range(2))
        warehouse.reset()
        warehouse.reset()
        assert ids(other_warehouse.catalog.table(NUMBERS.name)) == [0, 1]
    assert all(path.exists() for path in unrelated_files)
    assert_freshly_reset(warehouse)


def test_reset_rejects_schema_not_owned_by_warehouse(spark, tmp_path):
    spark.sql("CREATE SCHEMA theirs_dwh")
    spark.range(2).write.saveAsTable("theirs_dwh.users")
    with pytest.raises(NameTaken):
        Warehouse(spark, str(tmp_path), prefix="theirs_").reset()
    assert ids(spark.table("theirs_dwh.users")) == [0, 1]


def test_replace_rejects_table_not_owned_by_warehouse(spark, warehouse):
    warehouse.create_schemas()
    spark.range(2).write.saveAsTable(warehouse.catalog.name_of(NUMBERS.name))
    with pytest.raises(NameTaken):
        warehouse.replace(NUMBERS, spark.range(5))
    assert ids(warehouse.catalog.table(NUMBERS.name)) == [0, 1]


def test_mounted_files_are_read_only(spark, warehouse, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    files_before = data_files(tmp_path / "theirs")
    warehouse.mount(NUMBERS, str(tmp_path / "theirs"))
    assert ids(reopen_warehouse(warehouse).table(NUMBERS)) == [0, 1]
    with pytest.raises(ValueError, match="reading only"):
        warehouse.insert(NUMBERS, spark.range(1))
    warehouse.reset()
    assert data_files(tmp_path / "theirs") == files_before
    assert warehouse.retired_folders() == []


def test_create_and_drop_tables_are_idempotent(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(2))
    warehouse.create_tables([NUMBERS])
    assert ids(warehouse.table(NUMBERS)) == [0, 1]
    warehouse.drop_tables([NUMBERS])
    warehouse.drop_tables([NUMBERS])
    with pytest.raises(MissingTable):
        warehouse.table(NUMBERS)


def test_reopened_warehouse_resolves_table_names_in_sql(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(3))
    assert ids(
        reopen_warehouse(warehouse).sql("SELECT id FROM numbers WHERE id > 0")
    ) == [1, 2]
    assert spark.catalog.currentDatabase() == "default"


def test_location_can_contain_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "Ann's 100% data"), prefix="quoted_")
    warehouse.replace(NUMBERS, spark.range(2))
    warehouse.partitioned(BY_DAY).write(make_dated_df(spark, (5, "2025-01-01")))
    assert ids(warehouse.table(NUMBERS)) + ids(warehouse.table(BY_DAY)) == [0, 1, 5]
    warehouse.detach()


def test_replace_can_read_from_target_table(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(3))
    warehouse.replace(NUMBERS, warehouse.table(NUMBERS).selectExpr("id + 10 AS id"))
    assert ids(warehouse.table(NUMBERS)) == [10, 11, 12]


@pytest.mark.parametrize("change", [Warehouse.replace, Warehouse.insert])
def test_failed_or_interrupted_write_leaves_table_unchanged(spark, warehouse, change):
    warehouse.replace(NUMBERS, spark.range(3))
    fail_on_last_row = (
        F.when(F.col("id") < 99, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        change(
            warehouse,
            NUMBERS,
            spark.range(100, numPartitions=4).select(fail_on_last_row),
        )
    with stop_at_rename(1) as interrupted:
        change(warehouse, NUMBERS, spark.range(100))
    assert interrupted
    assert ids(reopen_warehouse(warehouse).table(NUMBERS)) == [0, 1, 2]


def test_insert_maps_columns_by_position_and_casts(spark, warehouse):
    spec = TableSpec("dwh.cast", columns(a=TEXT, b=WHOLE_DECIMAL, c=BIGINT))
    warehouse.insert(
        spec, spark.createDataFrame([(200.5, 7)], "a double, b int"), ["b", "a"]
    )
    assert collect_sorted(warehouse.table(spec)) == [("7", Decimal(201), None)]
    for invalid_columns in (["a"], ["a", "a"], ["a", "z"]):
        with pytest.raises(ValueError):
            warehouse.insert(spec, spark.createDataFrame([(1, 2)]), invalid_columns)


def test_insert_with_batch_id_is_idempotent(spark, warehouse):
    for batch_id in ("2025/01/01", "2025/01/01", "../other", None, None):
        warehouse.insert(NUMBERS, spark.range(1), batch=batch_id)
    assert ids(warehouse.table(NUMBERS)) == [0] * 4


def test_insert_preserves_bucketing(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(50), buckets=4)
    reopened = reopen_warehouse(warehouse)
    reopened.insert(NUMBERS, spark.range(50))
    assert collect_sorted(reopened.table(NUMBERS).groupBy("id").count()) == [
        (id_, 2) for id_ in range(50)
    ]


def test_partitions_support_independent_overwrite_append_and_truncate(spark, warehouse):
    table = warehouse.partitioned(BY_DAY)
    table.write(
        make_dated_df(
            spark, (1, "2025-01-01"), (2, "2025-01-02"), (3, None), (4, "2025-01-04")
        )
    )
    table.write(
        make_dated_df(spark, (5, None), (6, "2025-01-01")),
        replacing={None, "2025-01-04"},
    )
    assert table.partitions() == {"2025-01-01", "2025-01-02", None}
    table.prune()
    assert len(data_files(warehouse.location)) == 4
    assert ids(table.read()) == [1, 2, 5, 6]
    assert ids(table.read({None, "2025-01-02", "1999-01-01"})) == [2, 5]
    assert ids(table.read().filter(table.within({None, "2025-01-02"}))) == [2, 5]


def test_sql_reads_current_snapshot_of_partitioned_table(spark, warehouse):
    table = warehouse.partitioned(BY_DAY)
    table.write(make_dated_df(spark))
    assert ids(warehouse.sql("SELECT id FROM by_day")) == []
    table.write(make_dated_df(spark, (1, "2025-01-01"), (2, "2025-01-02"), (3, None)))
    assert ids(warehouse.sql("SELECT id FROM by_day")) == [1, 2, 3]
    table.write(
        make_dated_df(spark, (4, "2025-01-01"), (5, "2025-01-02")),
        replacing={"2025-01-02"},
    )
    assert ids(warehouse.sql("SELECT id FROM by_day WHERE day >= '2025-01-01'")) == [
        1,
        4,
        5,
    ]
    assert ids(
        reopen_warehouse(warehouse).sql("SELECT id FROM by_day WHERE day IS NULL")
    ) == [3]
    assert ids(table.read()) == [1, 3, 4, 5]


def test_extreme_dates_are_valid_partition_values(spark, warehouse):
    table = warehouse.partitioned(BY_DAY)
    df = spark.range(2).select(
        "id", F.expr("date_from_unix_date(int((id - 0.5) * 4e7)) AS day")
    )
    table.write(df)
    assert ids(table.read(table.partitions_in(df)).join(df, ["id", "day"])) == [0, 1]


def test_prune_retains_current_versions_and_versions_from_other_runs(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(1))
    previous_run_files = set(data_files(warehouse.location))
    reopened = reopen_warehouse(warehouse)
    reopened.replace(NUMBERS, spark.range(2))
    reopened.replace(NUMBERS, spark.range(3))
    reopened.prune()
    assert ids(reopened.table(NUMBERS)) == [0, 1, 2]
    assert [set(data_files(folder)) for folder in reopened.retired_folders()] == [
        previous_run_files
    ]


def test_temporary_files_use_session_checkpoint_dir(spark):
    with temporary_folder(spark, "test") as folder:
        assert spark.conf.get("spark.checkpoint.dir") in folder
        assert ids(materialize(spark.range(2), folder)) == [0, 1]
    assert not Path(folder.removeprefix("file:")).exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)
