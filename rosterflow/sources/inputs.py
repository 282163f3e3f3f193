"""Locate input tables and validate their schemas."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.file_names import FILE_NAME_FIELDS
from rosterflow.operators.relational import checksum
from rosterflow.schemas import INPUT_TABLES, OPTIONAL_COLUMNS
from rosterflow.session import once, shuffle_partitions
from rosterflow.sources.folders import Folder
from rosterflow.sources.scratch import checkpoint, checkpoint_lookup_table
from rosterflow.sources.tables import PARTITION_COLUMN, Table, partition_label_expr

# Partition expression for report tables that stores each delivery in its own folder.
PARTITION_BY_DELIVERY = FILE_NAME_FIELDS["delivery_id"]

_CATALOG_PREFIX = "catalog:"
_FILE_FORMATS = ("parquet", "orc", "json", "csv")


class SourceError(ValueError):
    """Raised when an input table or a required column is missing."""


def schema_select_exprs(df: DataFrame, table: str) -> list[str]:
    """Return select expressions that match the table's schema, regardless of source column order, case or type."""
    source_columns = dict.fromkeys(OPTIONAL_COLUMNS.get(table, ()), ("NULL", None))
    source_columns |= {
        name.lower(): (quote_identifier(name), dtype) for name, dtype in df.dtypes
    }
    target_schema = INPUT_TABLES[table]
    if missing := [name for name in target_schema if name not in source_columns]:
        raise SourceError(f"Table {table} lacks the columns {', '.join(missing)}")
    return [
        (
            name
            if source_columns[name] == (quote_identifier(name), dtype)
            else f"CAST({source_columns[name][0]} AS {dtype}) AS {name}"
        )
        for name, dtype in target_schema.items()
    ]


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform a DataFrame to an input table's schema. Drop extra columns and raise if a required one is missing."""
    select_exprs = schema_select_exprs(df, table)
    return df if select_exprs == df.columns else df.selectExpr(*select_exprs)


def quote_identifier(identifier: str) -> str:
    """Quote an identifier or path for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


@dataclass(frozen=True)
class StoredFiles:
    """A ``listing`` of a table's files (``path`` and ``stamp``), and a callable that reads its ``rows``.

    Each row includes its file ``path`` and a ``kind``, which is ``loaded`` unless the row was merged in by an update.
    """

    listing: DataFrame
    rows: Callable[[], DataFrame]

    @classmethod
    def under(
        cls, spark: SparkSession, paths: list[str], read_rows: Callable[[], DataFrame]
    ) -> "StoredFiles":
        """List the current files under ``paths`` without opening them, using size and modification time as the stamp."""
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
        )
        stamp_expr = "_metadata.file_size || '@' || unix_millis(_metadata.file_modification_time) AS stamp"
        return cls(
            files_df.selectExpr("_metadata.file_path AS path", stamp_expr).coalesce(
                shuffle_partitions(spark)
            ),
            read_rows,
        )

    @classmethod
    def by_content(cls, df: DataFrame) -> "StoredFiles":
        """Represent a view or other non-file-based table as a single file, using its checksum as the stamp."""
        listing = checkpoint(
            df.selectExpr("'' AS path", f"string({checksum(df.columns)}) AS stamp")
        )
        return cls(
            listing, lambda: df.selectExpr("*", "'loaded' AS kind", "'' AS path")
        )

    def __or__(self, other: "StoredFiles") -> "StoredFiles":
        return StoredFiles(
            self.listing.union(other.listing), lambda: self.rows().union(other.rows())
        )


class Source:
    """Reads input tables from a folder, or from a catalog namespace given as ``catalog:<namespace>``.

    In a folder, a table is ``<name>.parquet``, a Parquet folder ``<name>``, or a table published by
    this library. ``names`` maps standard table names to their stored names where the two differ.
    """

    def __init__(
        self, spark: SparkSession, location: str, names: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.location = str(location)
        self._names = dict(names or {})

    def table(self, table: str, files_df: DataFrame | None = None) -> DataFrame:
        """Read an input table and conform it to its standard schema.

        If the table is partitioned by delivery and ``files_df`` provides ``file_name`` values, only the matching
        deliveries are read. This uses dynamic partition pruning, so it scales to any number of deliveries.
        """
        if files_df is None or not self.is_stored_by_delivery(table):
            return conform_to_schema(self._opened(table), table)
        labels_df = checkpoint_lookup_table(
            files_df.selectExpr(
                f"{partition_label_expr(PARTITION_BY_DELIVERY)} AS {PARTITION_COLUMN}"
            ).distinct()
        )
        # Dynamic partition pruning requires a filter on the lookup side. Labels are never empty, so this one drops no rows.
        df = (
            self._located(table)
            .read_labelled()
            .join(
                labels_df.filter(f"{PARTITION_COLUMN} > ''"),
                PARTITION_COLUMN,
                "left_semi",
            )
        )
        return conform_to_schema(df, table)

    def is_stored_by_delivery(self, table: str) -> bool:
        """Return whether the table is partitioned by delivery."""
        return (
            isinstance(table_ref := self._located(table), Table)
            and table_ref.partition_by == PARTITION_BY_DELIVERY
        )

    def address(self) -> dict | None:
        """Return the constructor arguments that a later job needs to reopen this source."""
        location = (
            self.location
            if self._in_catalog
            else Folder(self.spark, self.location).location
        )
        return {"location": location, "names": self._names}

    def reopened(self) -> "Source":
        """Return a new instance of this source with no cached file listings."""
        return Source(self.spark, self.location, self._names)

    def query(self, table: str) -> str:
        """Return a SQL query for the conformed table, for use in catalog view definitions."""
        table_ref = self._located(table)
        relation = (
            table_ref
            if self._in_catalog
            else f"parquet.{quote_identifier(table_ref.glob() if isinstance(table_ref, Table) else table_ref)}"
        )
        return f"SELECT {', '.join(schema_select_exprs(self._opened(table), table))} FROM {relation}"

    def stored_files(self, table: str) -> StoredFiles:
        """Return the current data files of an input table."""

        def read_rows() -> DataFrame:
            select_exprs = schema_select_exprs(self._opened(table), table)
            return self._opened(table).selectExpr(
                *select_exprs, "'loaded' AS kind", "_metadata.file_path AS path"
            )

        table_ref = self._located(table)
        if not self._in_catalog:
            return StoredFiles.under(
                self.spark,
                table_ref.paths() if isinstance(table_ref, Table) else [table_ref],
                read_rows,
            )
        self.spark.catalog.refreshTable(table_ref)
        metadata = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE EXTENDED {table_ref}").collect()
        }
        if metadata.get("Provider", "").lower() not in _FILE_FORMATS:
            return StoredFiles.by_content(self.table(table))
        return StoredFiles.under(
            self.spark, [*map(unquote, self._opened(table).inputFiles())], read_rows
        )

    @property
    def _in_catalog(self) -> bool:
        return self.location.startswith(_CATALOG_PREFIX)

    @once
    def _located(self, table: str) -> str | Table:
        """Resolve a table to its catalog name, its path, or a ``Table`` published by this library."""
        name = self._names.get(table, table)
        if self._in_catalog:
            if self.spark.catalog.tableExists(
                qualified_name := f"{self.location.removeprefix(_CATALOG_PREFIX)}.{quote_identifier(name)}"
            ):
                return qualified_name
        elif entry_name := next(
            filter(
                (folder := Folder(self.spark, self.location)).holds,
                [f"{name}.parquet", name],
            ),
            "",
        ):
            path = f"{folder.location}/{entry_name}"
            return (
                Table(self.spark, path)
                if entry_name == name and folder.holds(f"{name}/versions")
                else path
            )
        raise SourceError(f"Table {name} is missing from {self.location}")

    @once
    def _opened(self, table: str) -> DataFrame:
        """Read a table with its stored schema. Memoized so that all steps of a job see the same files."""
        table_ref = self._located(table)
        if self._in_catalog:
            return self.spark.table(table_ref)
        return (
            table_ref.read()
            if isinstance(table_ref, Table)
            else self.spark.read.parquet(table_ref)
        )


# A job's source argument: a location, or a Source when table names need to be overridden.
type Input = str | Source


def resolve_source(spark: SparkSession, source: Input) -> Source:
    """Convert a job's source argument to a ``Source``."""
    return source if isinstance(source, Source) else Source(spark, source)
