"""Rows merged into an output since its last full build, from file deliveries or a stream.

Updates never modify or copy their source. New rows are stored in the output and treated as additional stored files of
the source. A delivered file replaces all earlier rows with the same file name, while streamed rows are appended.

A stream's checkpoint is stored in the same folder as the rows it ingested. A new build abandons that whole folder, so a
checkpoint can never mark a row as processed when the tables no longer reflect it.
"""

import json
from collections.abc import Iterable
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame

from rosterflow.operators.pruning import split_by_files
from rosterflow.operators.relational import union_all
from rosterflow.operators.report_files import ReportFiles
from rosterflow.plans.output import Output
from rosterflow.schemas import INPUT_TABLES, REPORT_TABLES
from rosterflow.session import run_concurrently, once
from rosterflow.sources.folders import Folder
from rosterflow.sources.inbox import Inbox
from rosterflow.sources.inputs import Source, StoredFiles, quote_identifier
from rosterflow.sources.tables import Table, hash_bucket_expr


def _replay_marker_name(source: Source) -> str:
    return f"replayed-{sha256(json.dumps(source.address(), sort_keys=True).encode()).hexdigest()}"


class MergedSource(Source):
    """A point-in-time view of an optional base source combined with the rows merged into an output."""

    def __init__(self, output: Output, base: Source | None):
        super().__init__(output.spark, output.location)
        self.output, self._base = output, base
        self._builds = Folder(
            self.spark, output.path(f"{output.namespace('merged')}/builds")
        )
        self._build = sum(map(str.isdigit, self._builds.names()))
        self._folder = f"{output.namespace('merged')}/build-{self._build}"

    @classmethod
    def resume(cls, output: Output, base: Source | None) -> "MergedSource":
        """Open the merged source for an update, discarding the streamed rows if they were replayed from ``base``."""
        merged = cls(output, base)
        return (
            merged.without_stream()
            if base and merged.stream_folder.holds(_replay_marker_name(base))
            else merged
        )

    @property
    def stream_folder(self) -> Folder:
        """The folder that holds the checkpoint of the stream feeding this source."""
        stream_number = self._kept("raw_assigned").basis.get("stream", 0)
        return Folder(
            self.spark, self.output.path(f"{self._folder}/stream-{stream_number}")
        )

    def reopened(self) -> "MergedSource":
        return MergedSource(self.output, self._base and self._base.reopened())

    def address(self) -> dict | None:
        return self._base and self._base.address()

    def is_stored_by_delivery(self, table: str) -> bool:
        return self._base is not None and self._base.is_stored_by_delivery(table)

    def table(self, table: str, files: DataFrame | None = None) -> DataFrame:
        base_rows = (
            self._base.table(table, files) if self._base else self._no_rows(table)
        )
        if not self._kept(table).exists:
            return base_rows
        merged_rows = self._kept(table).read()
        _, retained_rows = (
            split_by_files(base_rows, merged_rows.filter("kind = 'marker'"))
            if self._base
            else (None, base_rows)
        )
        return retained_rows.union(merged_rows.filter("kind != 'marker'").drop("kind"))

    def query(self, table: str) -> str:
        if not self._kept(table).exists:
            return self._base.query(table)
        merged_relation = f"parquet.{quote_identifier(self._kept(table).glob())}"
        columns = ", ".join(INPUT_TABLES[table])
        return f"""
            SELECT {columns} FROM ({self._base.query(table)})
            LEFT ANTI JOIN (SELECT file_name FROM {merged_relation} WHERE kind = 'marker') USING (file_name)
            UNION ALL SELECT {columns} FROM {merged_relation} WHERE kind != 'marker'"""

    def stored_files(self, table: str) -> StoredFiles:
        merged_table = self._kept(table)
        if self._base and not merged_table.exists:
            return self._base.stored_files(table)
        paths = merged_table.paths() if merged_table.exists else []
        merged_files = StoredFiles.under(
            self.spark, paths, partial(self._kept_rows, table, "path")
        )
        return (
            self._base.stored_files(table) | merged_files
            if self._base
            else merged_files
        )

    def set_aside(self) -> None:
        """Atomically switch to a new build folder, abandoning all merged rows and their stream checkpoint."""
        if Folder(self.spark, self.output.path(self._folder)).names():
            self._builds.add_text(str(self._build + 1), "")

    def with_inbox(
        self, inbox: Inbox, tables: Iterable[str] = REPORT_TABLES
    ) -> "MergedSource":
        """Upsert an inbox's files, replacing all earlier rows with the same file name, and quarantine invalid data."""
        load_summary = self.output.table(f"{self._folder}/loaded_files")
        report_files = ReportFiles(
            inbox, load_summary.read() if load_summary.exists else None
        )
        (delivered_tables,) = (
            report_files.files.filter("status = 'loaded'")
            .selectExpr("collect_set(table_name)")
            .first()
        )

        def upsert_table(table: str) -> None:
            # A marker row is a tombstone for the file's rows in the base source, so it is committed with the new rows.
            file_names = report_files.loaded(table).select("file_name")
            rows_by_kind = {"delivered": report_files.rows(table), "marker": file_names}
            tagged_rows = union_all(
                rows.selectExpr("*", f"'{kind}' AS kind")
                for kind, rows in rows_by_kind.items()
            )
            self._open(table).replace_keys(tagged_rows, file_names)

        paths = report_files.files.select("file_path")
        quarantine = self.output.table(f"{self.output.namespace('merged')}/quarantine")
        upsert_tasks = [
            partial(upsert_table, table)
            for table in tables
            if table in delivered_tables
        ]
        run_concurrently(
            self.spark,
            [
                *upsert_tasks,
                partial(quarantine.replace_keys, report_files.quarantine(), paths),
            ],
        )
        load_summary.replace_keys(report_files.account(), paths)
        return self.reopened()

    def with_roster_rows(self, batch_df: DataFrame, batch_id: int) -> "MergedSource":
        """Append a micro-batch of roster rows idempotently, skipping a batch that was already committed."""
        if not self._kept("raw_assigned").holds_batch(batch_id):
            self._open("raw_assigned").append(
                batch_df.selectExpr("*", "'streamed' AS kind"), batch_id
            )
        return self.reopened()

    def note_replay(self, source: Source) -> None:
        """Record that the streamed rows are replayed from a stored source."""
        if not self.stream_folder.holds(_replay_marker_name(source)):
            self.stream_folder.add_text(_replay_marker_name(source), "")

    def without_stream(self) -> "MergedSource":
        """Remove all streamed rows and, in the same commit, switch the stream to a new checkpoint folder."""
        merged_table = self._open("raw_assigned")
        non_streamed_rows = self._kept_rows("raw_assigned").filter("kind != 'streamed'")
        merged_table.replace(
            non_streamed_rows, basis={"stream": merged_table.basis.get("stream", 0) + 1}
        )
        return self.reopened()

    def _open(self, table: str) -> Table:
        return self.output.table(
            f"{self._folder}/{table}", hash_bucket_expr(self.spark, "file_name")
        )

    @once
    def _kept(self, table: str) -> Table:
        return self._open(table)

    def _no_rows(self, table: str, *extra_columns: str) -> DataFrame:
        column_types = INPUT_TABLES[table] | dict.fromkeys(extra_columns, "string")
        return self.spark.sql(
            f"SELECT {', '.join(f'{data_type}(NULL) AS {name}' for name, data_type in column_types.items())} LIMIT 0"
        )

    def _kept_rows(self, table: str, *path_columns: str) -> DataFrame:
        """Return the merged rows with their ``kind``, adding the stored file path under any given column names."""
        if not self._kept(table).exists:
            return self._no_rows(table, "kind", *path_columns)
        return (
            self._kept(table)
            .read()
            .selectExpr(
                "*", *(f"_metadata.file_path AS {name}" for name in path_columns)
            )
        )
