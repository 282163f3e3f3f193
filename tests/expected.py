"""Compute expected results from the SQL definitions with DuckDB and compare Spark's output with them."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow import sql_definitions
from rosterflow.schemas import INPUT_TABLES


class Expected:
    """Evaluates the SQL definitions over a folder of input tables, with optional per-table overrides."""

    def __init__(self, folder: str, **overrides: pa.Table):
        self.db = duckdb.connect()
        self._built: set[str] = set()
        for table in INPUT_TABLES:
            if table in overrides:
                self.db.from_arrow(overrides[table]).create(table)
            else:
                self.db.read_parquet(
                    str(Path(folder) / f"{table}.parquet")
                ).create_view(table)

    def build(self, *names: str) -> "Expected":
        """Materialize the named definitions and their dependencies as tables."""
        for name in names:
            for table in [*sql_definitions.resolve_dependencies(name), name]:
                if table not in self._built:
                    self.db.execute(
                        f"CREATE TABLE {table} AS {sql_definitions.get_definition(table)}"
                    )
                    self._built.add(table)
        return self

    def rows(self, query: str) -> list[dict]:
        return self.db.sql(query).to_arrow_table().to_pylist()

    def assert_result(self, actual: pa.Table, job: str) -> None:
        """Assert that a job's output has the same columns and rows as its SQL definition."""
        name = sql_definitions.get_result_name(job)
        assert actual.column_names == self.build(name).db.table(name).columns
        self.assert_rows(actual, name)

    def assert_rows(self, actual: pa.Table, name: str) -> None:
        """Assert that column types and rows match, including duplicates and ignoring row and column order."""
        expected_table = self.build(name).db.table(name)
        self.db.register("actual", actual)
        actual_table = self.db.table("actual")
        expected_types = dict(
            zip(expected_table.columns, map(str, expected_table.types), strict=True)
        )
        assert (
            dict(zip(actual_table.columns, map(str, actual_table.types), strict=True))
            == expected_types
        )

        columns = ", ".join(f'"{column}"' for column in expected_types)
        missing = self.rows(
            f"SELECT {columns} FROM {name} EXCEPT ALL SELECT {columns} FROM actual LIMIT 3"
        )
        unexpected = self.rows(
            f"SELECT {columns} FROM actual EXCEPT ALL SELECT {columns} FROM {name} LIMIT 3"
        )
        assert (
            not missing and not unexpected
        ), f"missing: {missing}\nsurplus: {unexpected}"


def row_multiset(data: DataFrame | pa.Table | Iterable[dict]) -> Counter:
    """Count the occurrences of each row, keyed by its tuple of values."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    records = data.to_pylist() if isinstance(data, pa.Table) else data
    return Counter(tuple(row.values()) for row in records)
