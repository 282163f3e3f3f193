"""Tests for flattening and writing wide monthly tables one column at a time. The rows are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from rosterflow.functions.packing import fold
from rosterflow.sources import flat_files
from rosterflow.sources.tables import Table
from tests.expected import row_multiset


def people(spark, count=40, name="IF(id % 5 = 0, NULL, 'é' || id)"):
    """Build rows with zero to three entries each, nulls of every type, and a pre-Gregorian date."""
    df = spark.range(count, numPartitions=2).selectExpr(
        "id",
        f"{name} AS name",
        "IF(id % 2 = 0, DATE '1000-03-01', NULL) AS born",
        "array(int(id), nullif(int(id % 2), 1)) AS hcc_cols",
        "IF(id = 7, NULL, array(CAST(id || '.00000000000001' AS decimal(38,14)))) AS bene_rsk_r_scres",
    )
    entries_expr = "transform(slice(array(1, 2, 3), 1, int(id % 4)), n -> struct(n AS month, nullif(n, 2) AS flag))"
    return fold(
        df,
        entries_expr,
        [
            "month",
            "id",
            "name",
            "hcc_col_2",
            "flag",
            "born",
            "bene_rsk_r_scre_01",
            "hcc_col_1",
        ],
    )


def read_parquet_footers(folder) -> list[pq.FileMetaData]:
    return [*map(pq.read_metadata, Path(folder).rglob("*.parquet"))]


def get_parquet_writers(folder) -> set[str]:
    return {footer.created_by.split()[0] for footer in read_parquet_footers(folder)}


@pytest.mark.parametrize("partition_by", [None, ["month"], ["month", "born"]])
def test_respects_row_group_and_file_limits_without_losing_rows(
    spark, tmp_path, monkeypatch, partition_by
):
    for limit in ("_GROUP_ROWS", "_FILE_GROUPS", "_OPEN_FILES"):
        monkeypatch.setattr(flat_files, limit, 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.parquet.datetimeRebaseModeInRead", "LEGACY")
    table = Table(session, str(tmp_path / "a b%20"), partition_by).replace(
        people(session), gathered=True
    )
    assert row_multiset(table.read()) == row_multiset(people(session).flat())
    assert max(footer.num_row_groups for footer in read_parquet_footers(tmp_path)) == 2
    assert max(footer.num_rows for footer in read_parquet_footers(tmp_path)) <= 4


def test_large_rows_are_flattened_in_size_limited_batches(spark, tmp_path):
    large_rows = people(spark, count=4000, name="repeat('x', 5000) || id")
    assert Table(spark, str(tmp_path)).replace(large_rows).read().count() == 6000
    row_groups = [
        footer.row_group(index)
        for footer in read_parquet_footers(tmp_path)
        for index in range(footer.num_row_groups)
    ]
    assert max(group.num_rows for group in row_groups) < 1000


def test_empty_table_preserves_schema(spark, tmp_path):
    empty_input = people(spark, count=1)
    stored_df = spark.read.parquet(
        *Table(spark, str(tmp_path)).replace(empty_input).paths()
    )
    assert (stored_df.dtypes, stored_df.count()) == (empty_input.flat().dtypes, 0)


def test_failed_write_commits_no_files(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(people(spark))
    committed_files = set(tmp_path.rglob("*.parquet"))
    with pytest.raises(PySparkException):
        table.replace(people(spark, name="string(1 / (id - 39))"))
    assert set(tmp_path.rglob("*.parquet")) == committed_files
    assert row_multiset(Table(spark, str(tmp_path)).read()) == row_multiset(
        people(spark).flat()
    )


@pytest.mark.parametrize(
    ("setting", "value"),
    [
        ("spark.sql.files.maxRecordsPerFile", "9"),
        ("spark.sql.parquet.compression.codec", "lz4"),
    ],
)
def test_falls_back_to_spark_writer_for_unsupported_settings(
    spark, tmp_path, setting, value
):
    session = spark.newSession()
    session.conf.set(setting, value)
    assert row_multiset(
        Table(session, str(tmp_path)).replace(people(session)).read()
    ) == row_multiset(people(session).flat())
    assert get_parquet_writers(tmp_path) == {"parquet-mr"}


def test_falls_back_to_spark_writer_for_non_local_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.flat.link./out", tmp_path.as_uri()
    )
    assert row_multiset(
        Table(spark, "viewfs://flat/out/people").replace(people(spark)).read()
    ) == row_multiset(people(spark).flat())
    assert get_parquet_writers(tmp_path) == {"parquet-mr"}
