"""Change data capture: automatically detect what has changed in the inputs since a table was built from them.

An input's *state* is a hash of the path, size and modification time of its stored files, so a file listing is enough to
detect a change. For each state the output persists an *inventory*: the report files in each stored file, with their row
counts and checksums. It is backed by an *index* of every row's id and hash, which identifies the people in a file even
after it is overwritten or deleted. A new state reuses the entries of unchanged stored files, so only new or modified
files are read.

Diffing two inventories yields the report files whose rows changed, even if rows have moved between stored files, and
diffing those files' index entries yields exactly the affected people. Everything is keyed by state and committed
atomically, so any two states can be compared and an interrupted run needs no recovery.

Size and modification time can miss a change, e.g. after a copy that preserves them. File stamps are therefore valid
only within one *epoch* of the output.
"""

import uuid
from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from rosterflow.operators import deliveries
from rosterflow.operators.pruning import filter_files_by_delivery, filter_by_files
from rosterflow.operators.relational import (
    checksum,
    digest,
    aggregate_by_keys,
    union_all,
)
from rosterflow.operators.report_calendar import CALENDAR_KEY
from rosterflow.plans.output import Output
from rosterflow.plans.reports import Reports
from rosterflow.schemas import INPUT_TABLES
from rosterflow.session import run_concurrently, once
from rosterflow.sources.folders import Folder
from rosterflow.sources.inputs import Source, StoredFiles
from rosterflow.sources.scratch import broadcast_if_small, checkpoint_lookup_table
from rosterflow.sources.tables import Table

# SQL expressions used as the file name and person id for the two non-report inputs.
_SUBJECT_EXPRS = {
    "report_calendar": (f"concat_ws(' ', {', '.join(CALENDAR_KEY)})", "string(NULL)"),
    "raw_crosswalk": ("file_name", "prvs_num"),
}
# The small derived tables persisted alongside the inventories, mapped to the inputs they depend on.
_DERIVED_TABLE_INPUTS = {
    "files": ("raw_assigned", "report_calendar"),
    "settlements": ("raw_assigned", "report_calendar"),
    "turnover_files": ("raw_assigned", "report_calendar", "raw_turnover"),
    "crosswalk": ("raw_crosswalk",),
}
# Up to this many stored files, reading every footer costs no more than pruning files with the inventory.
SMALL_FILE_COUNT_THRESHOLD = 100
_ENTRY_COLUMNS = ["entry", "path", "file_name", "kind"]
_INDEX_SCHEMA = "entry string, path string, file_name string, kind string, bene_mbi_id string, digest long"


def _get_epochs(output: Output) -> tuple[Folder, int]:
    folder = Folder(output.spark, output.path(f"{output.namespace('captured')}/epochs"))
    return folder, sum(map(str.isdigit, folder.names()))


def invalidate_file_stamps(output: Output) -> None:
    """Start a new epoch, so that every stored file is treated as new until it has been read again."""
    folder, epoch = _get_epochs(output)
    folder.add_text(str(epoch + 1), "")


class Snapshot:
    """The metadata an output has persisted for its inputs at the given ``states``.

    Reading a table that was never persisted raises ``FileNotFoundError``.
    """

    def __init__(self, output: Output, states: Mapping[str, str]):
        self.states = dict(states)
        self._output = output
        self._folder = output.namespace("captured")

    def table(self, name: str) -> Table:
        """Return an input's inventory table or one of the derived tables."""
        state_key = "-".join(
            self.states[table] for table in _DERIVED_TABLE_INPUTS.get(name, [name])
        )
        return self._output.table(f"{self._folder}/{name}/{state_key}")

    def keep(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read a snapshot table, computing and persisting it first if it does not exist.

        Losing a race to a concurrent writer is safe because both produce the same rows.
        """
        if not (table := self.table(name)).exists:
            with suppress(FileExistsError):
                table.replace(compute())
        return (table if table.exists else self.table(name)).read()

    def inventory(self, table: str) -> DataFrame:
        """Return one ``entry`` per stored file and report file, excluding those replaced by a later delivery."""
        return self.table(table).read().filter("counts")

    def index(self, table: str, folders: Collection[str]) -> DataFrame:
        """Read the row-level ids and hashes from the given index folders of an input."""
        return self._output.spark.read.schema(_INDEX_SCHEMA).parquet(
            *(self._index_path(table, name) for name in folders)
        )

    def _index_path(self, table: str, folder: str) -> str:
        return self._output.path(f"{self._folder}/{table}/index/{folder}")

    def knows(self, table: str) -> bool:
        """Return whether an input's inventory has been persisted."""
        return table in self.states and self.table(table).exists

    def unknown_rows(self, table: str, stored_files: StoredFiles) -> DataFrame:
        """Return the rows of stored files added or modified since this snapshot, without opening any other files."""
        if not self.knows(table):
            return stored_files.rows()
        changed_files = stored_files.listing.join(
            self.table(table).read(), ["path", "stamp"], "left_anti"
        )
        return filter_by_files(stored_files.rows(), changed_files, "path")

    def take(self, table: str, stored_files: StoredFiles, previous: "Snapshot") -> None:
        """Persist an input's inventory unless it already exists."""
        self.keep(table, partial(self._entries, table, stored_files, previous))

    def _entries(
        self, table: str, stored_files: StoredFiles, previous: "Snapshot"
    ) -> DataFrame:
        folder, (file_name_expr, person_id_expr) = uuid.uuid4().hex, _SUBJECT_EXPRS.get(
            table, ("file_name", "bene_mbi_id")
        )
        previous.unknown_rows(table, stored_files).selectExpr(
            f"'{folder}/' || {digest(['path', file_name_expr, 'kind'])} AS entry",
            "path",
            f"{file_name_expr} AS file_name",
            "kind",
            f"{person_id_expr} AS bene_mbi_id",
            f"{digest(INPUT_TABLES[table])} AS digest",
        ).write.parquet(self._index_path(table, folder))
        new_entries = aggregate_by_keys(
            self.index(table, [folder]),
            _ENTRY_COLUMNS,
            row_count="count(*)",
            total=checksum(["digest"]),
        )
        entries = new_entries.join(stored_files.listing, "path")
        if previous.knows(table):
            unchanged_entries = (
                previous.table(table)
                .read()
                .join(stored_files.listing, ["path", "stamp"], "left_semi")
            )
            entries = entries.unionByName(unchanged_entries.drop("counts"))
        is_replaced_expr = (
            "kind = 'loaded' AND bool_or(kind = 'marker') OVER (PARTITION BY file_name)"
        )
        return entries.selectExpr(
            "*", f"NOT (kind = 'marker' OR {is_replaced_expr}) AS counts"
        )


def detect_file_changes(
    before: Snapshot, after: Snapshot, tables: Collection[str]
) -> DataFrame:
    """Return the report files that differ between two snapshots, with their change type, row counts and entries."""
    signed_entries = union_all(
        snapshot.inventory(table).selectExpr(
            "*", f"'{table}' AS table_name", f"{sign} AS sign"
        )
        for table in tables
        for sign, snapshot in {-1: before, 1: after}.items()
    )
    file_diffs = aggregate_by_keys(
        signed_entries,
        ["table_name", "file_name"],
        rows_before="sum(IF(sign < 0, row_count, 0))",
        rows_after="sum(IF(sign > 0, row_count, 0))",
        drift="sum(IF(sign > 0, total, -total))",
        entries_before="collect_list(IF(sign < 0, entry, NULL))",
        entries_after="collect_list(IF(sign > 0, entry, NULL))",
    )
    return file_diffs.filter("drift != 0 OR rows_before != rows_after").selectExpr(
        "table_name",
        "file_name",
        "CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS change",
        "rows_before",
        "rows_after",
        "array_except(entries_before, entries_after) AS lost",
        "array_except(entries_after, entries_before) AS gained",
    )


def changed_people(
    before: Snapshot, after: Snapshot, table: str, changes: DataFrame
) -> DataFrame:
    """Return the ``(file_name, bene_mbi_id)`` keys whose rows changed in one input.

    ``changes`` is the materialized result of :func:`detect_file_changes`.
    """

    def read_signed_index(
        snapshot: Snapshot, entries_column: str, sign: int
    ) -> DataFrame:
        changed_entries = changes.filter(f"table_name = '{table}'").selectExpr(
            f"explode({entries_column}) AS entry"
        )
        folders = [
            name
            for (name,) in changed_entries.selectExpr("substring_index(entry, '/', 1)")
            .distinct()
            .collect()
        ]
        return filter_by_files(
            snapshot.index(table, folders), changed_entries, "entry"
        ).selectExpr("*", f"{sign} AS sign")

    signed_indexes = run_concurrently(
        changes.sparkSession,
        [
            partial(read_signed_index, before, "lost", -1),
            partial(read_signed_index, after, "gained", 1),
        ],
    )
    key_columns = ["file_name", "bene_mbi_id"]
    net_changes = aggregate_by_keys(
        union_all(signed_indexes),
        key_columns,
        added="sum(sign)",
        drift="sum(sign * CAST(digest AS decimal(20)))",
    )
    return net_changes.filter("added != 0 OR drift != 0").select(key_columns)


class TrackedReports(Reports):
    """Reports that track the states of their ``inputs`` and persist snapshots for later runs to compare against.

    Files are listed before any are opened. A file that arrives in between is therefore read now and detected again
    on the next run, rather than marked as processed without being read.
    """

    def __init__(
        self,
        output: Output,
        source: Source,
        inputs: Collection[str],
        **overrides: DataFrame,
    ):
        super().__init__(output.spark, source.reopened(), **overrides)
        self.output = output
        self.inputs = [table for table in INPUT_TABLES if table in inputs]
        _, epoch = _get_epochs(output)

        def list_stored_files(table: str) -> StoredFiles:
            stored_files = (
                StoredFiles.by_content(self.raw(table))
                if table in overrides
                else self.source.stored_files(table)
            )
            return replace(
                stored_files,
                listing=stored_files.listing.selectExpr(
                    "path", f"stamp || '#{epoch}' AS stamp"
                ),
            )

        files_per_input = run_concurrently(
            self.spark, (partial(list_stored_files, table) for table in self.inputs)
        )
        self._stored = dict(zip(self.inputs, files_per_input, strict=True))

    @property
    @once
    def _listed(self) -> dict[str, tuple[int, int]]:
        """The stored file count and listing checksum of each input."""
        listings = union_all(
            stored_files.listing.selectExpr("*", f"'{name}' AS name")
            for name, stored_files in self._stored.items()
        )
        stats = aggregate_by_keys(
            listings, ["name"], files="count(*)", total=checksum(["path", "stamp"])
        ).collect()
        return dict.fromkeys(self.inputs, (0, 0)) | {
            name: (file_count, int(listing_checksum))
            for name, file_count, listing_checksum in stats
        }

    @property
    @once
    def snapshot(self) -> Snapshot:
        """The snapshot for the current state of the inputs."""
        return Snapshot(
            self.output,
            {
                table: f"{listing_checksum % 2**64:016x}"
                for table, (_, listing_checksum) in self._listed.items()
            },
        )

    def basis(self, inputs: Collection[str]) -> dict:
        """Return the lineage metadata (source address and input states) to record for a table built from ``inputs``."""
        return {
            "source": self.source.address(),
            "states": {table: self.snapshot.states[table] for table in inputs},
        }

    def capture(
        self, tables: Collection[str], previous_states: Mapping[str, str]
    ) -> None:
        """Persist the inventories of the given inputs, reusing unchanged entries from ``previous_states``."""
        previous = Snapshot(self.output, previous_states)
        run_concurrently(
            self.spark,
            (
                partial(self.snapshot.take, table, self._stored[table], previous)
                for table in tables
            ),
        )

    def rows_since(self, previous: Snapshot, table: str) -> DataFrame:
        """Return an input's rows from the stored files added or modified since a snapshot."""
        return previous.unknown_rows(table, self._stored[table]).drop("path", "kind")

    def near(self, table: str, files: DataFrame | None) -> DataFrame:
        """Read an input, using the inventory to prune a large flat table to the files with the requested deliveries."""
        file_count, _ = self._listed.get(table, (0, 0))
        is_large_and_flat = (
            file_count > SMALL_FILE_COUNT_THRESHOLD and not self._by_delivery(table)
        )
        if files is None or not (is_large_and_flat and self.snapshot.knows(table)):
            return super().near(table, files)
        entries = checkpoint_lookup_table(
            filter_files_by_delivery(
                self.snapshot.inventory(table).select("path", "file_name", "kind"),
                files,
            )
        )
        rows = filter_by_files(
            self._stored[table].rows(), entries.select("path").distinct(), "path"
        )
        return rows.join(entries, ["file_name", "kind"], "left_semi").selectExpr(
            *INPUT_TABLES[table]
        )

    def file_names(self, table: str) -> DataFrame:
        if not self.snapshot.knows(table):
            return super().file_names(table)
        return aggregate_by_keys(
            self.snapshot.inventory(table), ["file_name"], row_count="sum(row_count)"
        )

    @property
    @once
    def files(self) -> DataFrame:
        return broadcast_if_small(
            self.snapshot.keep("files", lambda: deliveries.rank_files(self.placed))
        )

    @property
    @once
    def settlements(self) -> DataFrame:
        return broadcast_if_small(
            self.snapshot.keep(
                "settlements", lambda: deliveries.get_settlement_files(self.placed)
            )
        )

    @property
    @once
    def turnover_files(self) -> DataFrame:
        """The turnover files that have matching file parameters, with their priorities."""
        file_metadata = deliveries.add_file_metadata(self.file_names("raw_turnover"))
        return self.snapshot.keep(
            "turnover_files",
            lambda: deliveries.join_file_parameters(file_metadata, self.parameters),
        )

    @property
    @once
    def crosswalk(self) -> DataFrame:
        return self.snapshot.keep(
            "crosswalk", lambda: super(TrackedReports, self).crosswalk
        )
