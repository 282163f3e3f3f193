"""Test published tables and scratch storage for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rosterflow.sources.scratch import get_scratch_root
from rosterflow.sources.tables import Table
from tests.expected import row_multiset


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "key string, value int")


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(rows(spark, ("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            rows(spark, ("b", 1), ("c", 0)).selectExpr("key", "int(1 / value) AS value")
        )
    assert row_multiset(Table(spark, str(tmp_path)).read()) == {("a", 1): 1}


def test_old_snapshot_remains_readable_after_overwrite(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    old_df = table.replace(rows(spark, ("a", 1))).read()
    old_paths = table.paths()
    assert row_multiset(table.replace(rows(spark, ("b", 2))).read()) == {("b", 2): 1}
    assert row_multiset(old_df) == {("a", 1): 1}
    assert table.unused_folders() == old_paths


def test_partitions_with_arbitrary_values_are_read_and_overwritten_independently(
    spark, tmp_path
):
    keys = ["007", "7", "", None, "../a b", "x" * 300]
    table = Table(spark, str(tmp_path), "key").replace(
        rows(spark, *((key, 1) for key in keys))
    )
    original_paths = set(table.paths())
    assert len(original_paths) == len(keys)
    updates_df = rows(spark, (None, 2), ("007", 2))
    assert row_multiset(table.read(table.partitions_of(updates_df))) == {
        (None, 1): 1,
        ("007", 1): 1,
    }

    table.replace_keys(updates_df.filter("key IS NULL"), updates_df.select("key"))
    assert dict(table.read().collect()) == {
        "7": 1,
        "": 1,
        None: 2,
        "../a b": 1,
        "x" * 300: 1,
    }
    assert len(original_paths & set(table.paths())) == len(keys) - 2


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), "key").replace(rows(spark))
    assert (
        spark.read.parquet(*table.paths()).columns
        == table.read(partitions=()).columns
        == ["key", "value"]
    )


def test_conflicting_write_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.replace(rows(spark, ("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.replace(rows(spark, ("b", 2)))


def test_scratch_root_uses_configured_checkpoint_dir(spark):
    assert Path(get_scratch_root(spark)) == Path(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_numbered_columns_omit_parquet_statistics_and_remain_filterable(
    spark, tmp_path
):
    df = spark.range(9, numPartitions=1).selectExpr(
        "id", "nullif(int(id % 3), 2) AS hcc_col_1"
    )
    stored_df = Table(spark, str(tmp_path)).replace(df).read()
    row_group = pq.read_metadata(next(tmp_path.rglob("*.parquet"))).row_group(0)
    assert [row_group.column(i).is_stats_set for i in range(2)] == [True, False]
    assert [
        stored_df.filter(f"hcc_col_1 {predicate}").count()
        for predicate in ("= 1", "IS NULL", "IS NOT NULL")
    ] == [3, 3, 6]
