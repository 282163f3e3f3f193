"""Versioned Parquet tables with atomic commits.

Overwriting a folder in place leaves a partial table behind when a job fails, and cannot empty a
partition. Instead, every write goes to a new folder under ``data/`` and becomes visible once a
numbered manifest under ``versions/`` references it. Files are never deleted, so concurrent readers
stay valid. Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.packing import NestedTable
from rosterflow.operators.relational import anti_join
from rosterflow.schemas import COLUMN_SERIES
from rosterflow.session import shuffle_partitions, tuned
from rosterflow.sources.flat_files import can_write_flat, write_flat_files
from rosterflow.sources.folders import Folder

PARTITION_COLUMN = "part"
_UNPARTITIONED_LABEL = ""
_HASHED_VALUE_PREFIX = "odd_value"
_SERIES_COLUMNS = {name for names in COLUMN_SERIES.values() for name in names}

# A SQL expression or a list of columns. Only a list can be registered as partition columns in a catalog.
type Partitioning = str | list[str] | None


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: the folders of each partition, the last micro-batch ID, and lineage metadata (``basis``)."""

    number: int
    schema: str
    partition_by: Partitioning
    folders: dict[str, list[str]]
    batch_id: int | None
    basis: dict | None = None


def hash_bucket_expr(spark: SparkSession, *columns: str) -> str:
    """Return a partition expression that hashes the columns into one bucket per shuffle partition."""
    return f"pmod(xxhash64({', '.join(columns)}), {shuffle_partitions(spark)})"


def _statistics_options(df: DataFrame) -> dict[str, str]:
    """Return writer options that disable Parquet statistics that add per-value overhead without enabling data skipping.

    Spark does not read size histograms, and the numbered flag and score columns span the same range in every page.
    """
    column_options = (
        f"parquet.column.statistics.enabled#{name}"
        for name in _SERIES_COLUMNS.intersection(df.columns)
    )
    return dict.fromkeys(["parquet.size.statistics.enabled", *column_options], "false")


def _new_data_path() -> str:
    return f"data/write={uuid.uuid4().hex}"


def _path_safe_expr(value: str) -> str:
    string_expr = f"string({value})"
    return rf"IF({string_expr} RLIKE r'^(?!{_HASHED_VALUE_PREFIX})[\w.-]{{1,100}}\z', {string_expr}, concat_ws('_', '{_HASHED_VALUE_PREFIX}', md5({string_expr})))"


def partition_label_expr(partition_by: Partitioning) -> str:
    """Return a SQL expression for a row's partition label. Values that are not path-safe are hashed."""
    exprs = [partition_by] if isinstance(partition_by, str) else partition_by
    return (
        f"concat_ws('@', {', '.join(map(_path_safe_expr, exprs))})"
        if exprs
        else repr(_UNPARTITIONED_LABEL)
    )


class Table:
    """A versioned Parquet table. Its partitioning is fixed until the whole table is replaced.

    Writes rebalance rows by partition unless ``gathered`` indicates that they are already clustered that way.
    ``on_commit`` is called after each new version is committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partition_by: Partitioning = None,
        max_records_per_file: int = 0,
        on_commit: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self._on_commit = on_commit
        self._options = (
            {"maxRecordsPerFile": max_records_per_file} if max_records_per_file else {}
        )
        self._versions = Folder(spark, f"{location}/versions")
        self.location = self._versions.location.removesuffix("/versions")
        self._partition_by = partition_by
        manifests = [name for name in self._versions.names() if name.endswith(".json")]
        self.version = (
            TableVersion(**json.loads(self._versions.read_text(manifests[-1])))
            if manifests
            else None
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version is not None

    @property
    def partition_by(self) -> Partitioning:
        """The current version's partitioning, or the configured one if the table does not exist yet."""
        return self.version.partition_by if self.exists else self._partition_by

    @property
    def basis(self) -> dict:
        """The lineage metadata recorded by the writer, or an empty dict."""
        return (self.version.basis if self.exists else None) or {}

    @property
    def writes_by_column(self) -> bool:
        """Whether nested rows can be written column by column, without Spark materializing each flattened row."""
        return (
            self._versions.mounted is not None
            and not self._options
            and can_write_flat(self.spark)
        )

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch is already committed, as happens when a restarted stream replays it."""
        return (
            self.exists
            and self.version.batch_id is not None
            and self.version.batch_id >= batch_id
        )

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the table's Parquet folders, optionally limited to the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"No table is published at {self.location}")
        return [
            f"{self.location}/{folder}"
            for label, folders in self.version.folders.items()
            if partitions is None or label in partitions
            for folder in folders
        ]

    def glob(self) -> str:
        """Return a glob pattern matching the current version's folders, for readers that do not use this library."""
        folders = ",".join(
            path.removeprefix(f"{self.location}/") for path in self.paths()
        )
        return (
            f"{self.location}/{{{folders}}}"
            if "," in folders
            else f"{self.location}/{folders}"
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        paths = self.paths(partitions)
        return self.spark.read.schema(self.version.schema).parquet(*paths)

    def read_labelled(self) -> DataFrame:
        """Read the table with the partition label as a partition column, which enables partition pruning."""
        reader = self.spark.read.schema(
            f"{self.version.schema}, write string, {PARTITION_COLUMN} string"
        )
        return (
            reader.option("basePath", f"{self.location}/data")
            .parquet(*self.paths())
            .drop("write")
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the given rows or keys."""
        if self.partition_by is None:
            return {_UNPARTITIONED_LABEL}
        return {
            row[0]
            for row in df.selectExpr(partition_label_expr(self.partition_by))
            .distinct()
            .collect()
        }

    def partition_values(self) -> dict[str, list[str]]:
        """Map each partition label to its column values as strings. Applies only to tables partitioned by columns."""
        values = {
            label: label.split("@")
            for label in self.version.folders
            if label != _UNPARTITIONED_LABEL
        }
        if hashed_labels := {
            label for label in values if _HASHED_VALUE_PREFIX in label
        }:
            string_exprs = (f"string({name})" for name in self.partition_by)
            values_df = (
                self.read(hashed_labels)
                .selectExpr(partition_label_expr(self.partition_by), *string_exprs)
                .distinct()
            )
            values |= {
                label: column_values for label, *column_values in values_df.collect()
            }
        return values

    def replace(
        self,
        data: DataFrame | NestedTable,
        batch_id: int | None = None,
        basis: dict | None = None,
        gathered: bool = False,
    ) -> "Table":
        """Overwrite the whole table, using the partitioning passed to the constructor."""
        return self._add(
            data, TableVersion(0, "", self._partition_by, {}, batch_id, basis), gathered
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        batch_id: int | None = None,
        basis: dict | None = None,
        gathered: bool = False,
    ) -> "Table":
        """Clear the given partitions and append ``df``. Existing files in other partitions are not rewritten."""
        current_folders = self.version.folders if self.exists else {}
        retained_folders = {
            label: folders
            for label, folders in current_folders.items()
            if label not in partitions
        }
        last_batch_id = (
            self.version.batch_id if self.exists and batch_id is None else batch_id
        )
        return self._add(
            df,
            TableVersion(
                0,
                "",
                self.partition_by,
                retained_folders,
                last_batch_id,
                basis or self.basis,
            ),
            gathered,
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> "Table":
        """Append rows. With partition columns, rewrite affected partitions, as a catalog allows one folder for each."""
        if self.exists and isinstance(self.partition_by, list):
            affected_partitions = self.partitions_of(df)
            return self.replace_partitions(
                self.read(affected_partitions).unionByName(df),
                affected_partitions,
                batch_id,
            )
        return self.replace_partitions(df, (), batch_id)

    def replace_keys(self, df: DataFrame, keys_df: DataFrame) -> "Table":
        """Upsert by deleting the rows that match ``keys_df`` and inserting ``df``. Only the keys' partitions are rewritten."""
        if not self.exists:
            return self.replace(df)
        affected_partitions = self.partitions_of(keys_df)
        if not affected_partitions:
            return self
        return self.replace_partitions(
            anti_join(self.read(affected_partitions), keys_df).unionByName(df),
            affected_partitions,
        )

    def record(self, basis: dict) -> "Table":
        """Commit a metadata-only version with a new ``basis``."""
        return self._commit(replace(self.version, basis=basis))

    def unused_folders(self) -> list[str]:
        """Return data folders the current version does not reference. They can be deleted once no job reads or writes them."""
        referenced = {
            path.removeprefix(f"{self.location}/data/").split("/")[0]
            for path in self.paths()
        }
        data_folder = Folder(self.spark, f"{self.location}/data")
        return [
            f"{data_folder.location}/{name}"
            for name in data_folder.names()
            if name not in referenced
        ]

    @tuned
    def _write(
        self, df: DataFrame, partition_by: Partitioning, gathered: bool
    ) -> dict[str, str]:
        folder = _new_data_path()
        path = f"{self.location}/{folder}"
        options = self._options | _statistics_options(df)
        if partition_by is None:
            df.write.options(**options).parquet(path)
            return {_UNPARTITIONED_LABEL: folder}
        labelled_df = df.selectExpr(
            "*", f"{partition_label_expr(partition_by)} AS {PARTITION_COLUMN}"
        )
        # Rebalancing writes each small partition as a single file and splits large ones across tasks.
        labelled_df = (
            labelled_df if gathered else labelled_df.hint("rebalance", PARTITION_COLUMN)
        )
        labelled_df.write.options(**options).partitionBy(PARTITION_COLUMN).parquet(path)
        return self._partition_folders(folder)

    @tuned
    def _write_folded(
        self, nested: NestedTable, partition_by: Partitioning, gathered: bool
    ) -> dict[str, str]:
        """Flatten nested rows column by column while writing, falling back to Spark's writer where unsupported."""
        folder = _new_data_path()
        target = Folder(self.spark, f"{self.location}/{folder}")
        can_skip_shuffle = partition_by is None or (
            gathered and isinstance(partition_by, list)
        )
        if not (can_skip_shuffle and self.writes_by_column):
            return self._write(nested.flat(), partition_by, gathered)
        if partition_by is None:
            write_flat_files(nested, target.mounted)
            return {_UNPARTITIONED_LABEL: folder} if target.names() else {}
        label_expr = partition_label_expr(
            [
                name if name in nested.rows.columns else f"entry.{name}"
                for name in partition_by
            ]
        )
        write_flat_files(
            nested, target.mounted, f"'{PARTITION_COLUMN}=' || {label_expr}"
        )
        return self._partition_folders(folder)

    def _partition_folders(self, folder: str) -> dict[str, str]:
        prefix = f"{PARTITION_COLUMN}="
        names = Folder(self.spark, f"{self.location}/{folder}").names()
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in names
            if name.startswith(prefix)
        }

    def _add(
        self, data: DataFrame | NestedTable, base_version: TableVersion, gathered: bool
    ) -> "Table":
        write, flat_df = (
            (self._write_folded, data.flat())
            if isinstance(data, NestedTable)
            else (self._write, data)
        )
        folders = {
            label: paths
            for label, paths in base_version.folders.items()
            if label or base_version.partition_by is None
        }
        for label, folder in write(data, base_version.partition_by, gathered).items():
            folders[label] = [*folders.get(label, []), folder]
        # Write one file even for an empty table, so that any Parquet reader can infer the schema.
        folders = folders or {
            _UNPARTITIONED_LABEL: [
                *self._write(flat_df.limit(0), None, gathered).values()
            ]
        }
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in flat_df.dtypes)
        return self._commit(replace(base_version, schema=schema, folders=folders))

    def _commit(self, version: TableVersion) -> "Table":
        version = replace(version, number=self.version.number + 1 if self.exists else 1)
        self._versions.add_text(
            f"{version.number:012}.json", json.dumps(asdict(version))
        )
        self.version = version
        if self._on_commit:
            self._on_commit(self)
        return self
