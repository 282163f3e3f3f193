"""Publish the build's tables and refresh them incrementally.

Each table records the states of the inputs it was built from. A refresh recomputes only the people whose rows have
changed since then, or whose files have gained or lost precedence, and only for the months those files cover. It
compares the result with their stored rows and overwrites the partitions that differ. Changes that affect another
organisation through a shared person are detected in the same way.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from rosterflow.functions.file_names import name_field
from rosterflow.functions.literals import is_in
from rosterflow.operators import changes
from rosterflow.operators.changes import Months
from rosterflow.operators.crosswalk import with_aliases
from rosterflow.operators.pruning import filter_by_files
from rosterflow.operators.relational import (
    digest,
    aggregate_by_keys,
    union_all,
    semi_join,
    anti_join,
)
from rosterflow.plans.capture import (
    Snapshot,
    TrackedReports,
    changed_people,
    detect_file_changes,
)
from rosterflow.plans.merged import MergedSource
from rosterflow.plans.output import Output
from rosterflow.plans.relations import TABLES
from rosterflow.plans.reports import Reports, SharedReports
from rosterflow.plans.testing import write_and_test
from rosterflow.schemas import REPORT_TABLES
from rosterflow.session import run_concurrently, once
from rosterflow.sources.inputs import Source, SourceError
from rosterflow.sources.scratch import (
    checkpoint,
    checkpoint_lookup_table,
    write_scratch_table,
)
from rosterflow.sources.tables import Table, partition_label_expr

log = logging.getLogger(__name__)


def publish_table(reports: TrackedReports, name: str) -> Table:
    """Fully overwrite a build table with partitioned data, run its data tests and record its lineage."""
    relation, output = TABLES[name], reports.output
    reports.prepare(*relation.inputs, "snapshot")
    steps = [
        relation.compact,
        relation.partitioning,
        lambda tracked: tracked.prepare(*relation.standings),
    ]
    compact_df, partition_by, _ = run_concurrently(
        reports.spark, (partial(step, reports) for step in steps)
    )
    table = output.table(name, partition_by)
    write = partial(table.replace, basis=reports.basis(relation.inputs), gathered=True)
    return write_and_test(
        output,
        name,
        relation.rows_for(table, compact_df, partition_by),
        partition_by,
        write,
    )


def get_table_source(output: Output, name: str) -> Source | None:
    """Return a published table's source, or None if the table does not exist or was built entirely by a stream."""
    table = output.table(name)
    if table.exists and "source" not in table.basis:
        raise SourceError(
            f"The table at {table.location} does not tell what it was built from; publish it again"
        )
    return (
        Source(output.spark, **source_config)
        if (source_config := table.basis.get("source"))
        else None
    )


class _ScopedReports(Reports):
    """Reports filtered to the given ``ids`` and ``months`` (None for all months). File precedence is unchanged.

    ``changed_files`` holds the files that have changed, and ``file_tables`` names the relevant tables of files.
    """

    def __init__(
        self,
        full_reports: Reports,
        ids: DataFrame,
        months: Months | None,
        changed_files: DataFrame,
        file_tables: list[str],
    ):
        super().__init__(full_reports.spark, full_reports.source)
        self.ids = ids
        self.months = months
        self.reached = changed_files
        self._whole = full_reports
        self._kinds = file_tables

    @property
    def parameters(self) -> DataFrame:
        return self._whole.parameters

    @property
    def settlements(self) -> DataFrame:
        return self._whole.settlements

    @property
    def crosswalk(self) -> DataFrame:
        return self._whole.crosswalk

    @property
    def files(self) -> DataFrame:
        return (
            self._whole.files
            if self.months is None
            else changes.files_within(self._whole.files, self.months)
        )

    @property
    @once
    def listing_files(self) -> DataFrame:
        """Roster files containing any of the ids, in the scoped months or a settlement. Only these are read in full."""
        rosters = (
            getattr(self, file_table)
            for file_table in self._kinds
            if changes.STANDING_TABLES[file_table] == "raw_assigned"
        )
        roster_ids_df = self._whole.listed_in(
            "raw_assigned",
            union_all(files_df.select("file_name") for files_df in rosters),
        )
        return checkpoint(
            semi_join(roster_ids_df, self.ids).select("file_name").distinct()
        )

    @once
    def raw(self, table: str) -> DataFrame:
        if table not in REPORT_TABLES:
            return self._whole.raw(table)
        if table == "raw_assigned":
            return semi_join(
                filter_by_files(
                    self._whole.near(table, self.listing_files), self.listing_files
                ),
                self.ids,
            )
        # Only turnover reasons apply to the whole year, regardless of which delivery they came from.
        df = (
            self._whole.raw(table)
            if table == "raw_turnover"
            else self._whole.delivered(table, self.listing_files)
        )
        return semi_join(df, self.ids)

    def near(self, table: str, files: DataFrame | None) -> DataFrame:
        return self.raw(table)

    delivered = near


class _SharedScopedReports(_ScopedReports, SharedReports):
    """Scoped reports shared by several tables. For a single table, reading only its columns and files is faster."""


@dataclass(frozen=True)
class PendingUpdate:
    """Recomputed, uncommitted rows of a table, limited to ``scope`` if one is set."""

    reports: TrackedReports
    name: str
    table: Table
    scope: _ScopedReports | None

    @cached_property
    def _compact(self) -> DataFrame:
        return write_scratch_table(
            TABLES[self.name].compact(self.scope or self.reports)
        )

    @cached_property
    def _periods(self) -> set[str] | None:
        if (
            self.scope is None
            or self.scope.months is None
            or not TABLES[self.name].monthly
        ):
            return None
        return {
            period
            for period_strings in self.scope.months.values()
            for period in period_strings
        }

    def _partitions(self) -> set[str]:
        """Return the partitions that may contain rows in scope."""
        partitions, report_column = (
            self.table.partition_values(),
            TABLES[self.name].report,
        )
        if report_column in self.table.partition_by:
            files_df = self.scope.listing_files.union(self.scope.reached).selectExpr(
                "*", name_field("delivery_id")
            )
            report_names = {
                name for (name,) in files_df.select(report_column).collect()
            }
            partitions = {
                label: values
                for label, values in partitions.items()
                if values[-1] in report_names
            }
        return {
            label
            for label, values in partitions.items()
            if self._periods is None or values[0] in self._periods
        }

    @property
    def people(self) -> DataFrame:
        """The ids whose rows were recomputed."""
        return self.scope.ids.toDF(TABLES[self.name].person)

    @property
    def before(self) -> DataFrame:
        """The stored rows that this update replaces."""
        return (
            semi_join(self.table.read(self._partitions()), self.people)
            if self.scope
            else self.table.read()
        )

    @property
    def after(self) -> DataFrame:
        """The recomputed rows that replace the stored ones."""
        relation = TABLES[self.name]
        df = TABLES[self.name].expand(self._compact)
        return (
            df
            if self._periods is None
            else df.filter(is_in(f"string({relation.period[0]})", self._periods))
        )

    def apply(self) -> Table:
        """Commit the new rows atomically. Unchanged partitions are not rewritten."""
        relation, table = TABLES[self.name], self.table
        label_expr = partition_label_expr(table.partition_by)
        lineage = self.reports.basis(relation.inputs)

        def compute_checksums(df: DataFrame) -> set[tuple]:
            digests_df = df.selectExpr(
                f"{label_expr} AS part",
                f"CAST({digest(df.columns)} AS decimal(20)) AS digest",
            )
            return set(
                aggregate_by_keys(digests_df, ["part"], total="sum(digest)").collect()
            )

        before, after = run_concurrently(
            table.spark,
            [
                lambda: compute_checksums(self.before),
                lambda: compute_checksums(self.after),
            ],
        )
        changed_partitions = {partition for partition, _ in before ^ after}
        if not changed_partitions:
            return table.record(lineage)
        output_df = relation.gathered(self._compact, table.partition_by).filter(
            is_in(label_expr, changed_partitions)
        )
        if self.scope:
            output_df = output_df.union(
                anti_join(table.read(changed_partitions), self.people)
            )
        write = partial(
            table.replace_partitions,
            partitions=changed_partitions,
            basis=lineage,
            gathered=True,
        )
        return write_and_test(
            self.reports.output, self.name, output_df, table.partition_by, write
        )


class IncrementalRefresh:
    """Incrementally refreshes output tables from a merged source, sharing one recomputation between them."""

    def __init__(
        self, source: MergedSource, names: Collection[str], **overrides: DataFrame
    ):
        self._output = source.output
        self._tables = {name: source.output.table(name) for name in names}
        self._since = {
            name: table.basis.get("states", {}) for name, table in self._tables.items()
        }
        inputs = {table for name in names for table in TABLES[name].inputs}
        self.reports = TrackedReports(source.output, source, inputs, **overrides)

    def _earlier(self, names: Collection[str]) -> dict[str, str]:
        return {
            table: state for name in names for table, state in self._since[name].items()
        }

    def capture_baseline(self, tables: Collection[str]) -> None:
        """Save inventories of the inputs that are unchanged since the last build, before new rows are merged in."""
        previous_states = self._earlier(self._tables)
        current_states = self.reports.snapshot.states
        self.reports.capture(
            [
                table
                for table in tables
                if previous_states.get(table) == current_states[table]
            ],
            {},
        )

    @once
    def _capture(self) -> None:
        """Capture inventories of the changed report tables while preparing the inputs concurrently."""
        previous_states = self._earlier(self._tables)
        current_states = self.reports.snapshot.states
        recorded = {name: states.items() for name, states in self._since.items()}
        changed_inputs = {
            table
            for name in recorded
            for table in TABLES[name].inputs
            if (table, current_states[table]) not in recorded[name]
        }
        capture = partial(
            self.reports.capture, changed_inputs & REPORT_TABLES.keys(), previous_states
        )
        run_concurrently(
            self.reports.spark,
            [capture, partial(self.reports.prepare, *self.reports.inputs)],
        )

    def is_current(self, name: str) -> bool:
        """Return whether a table was built from the current inputs. This only requires listing their files."""
        return self._since[name] == self.reports.basis(TABLES[name].inputs)["states"]

    def update(self, name: str) -> Table:
        """Refresh a table so that it matches a full rebuild, and update its catalog entry."""
        table = self._tables[name]
        if self.is_current(name):
            # A run interrupted right after its commit has not updated the catalog entry yet.
            self._output.follow(name, table)
            return table
        if not table.exists:
            return run_concurrently(
                self.reports.spark,
                [partial(publish_table, self.reports, name), self._capture],
            )[0]
        self._capture()
        steps = [
            partial(TABLES[name].partitioning, self.reports),
            partial(self.revise, name),
        ]
        partition_by, pending_update = run_concurrently(self.reports.spark, steps)
        if partition_by != table.partition_by:
            return publish_table(self.reports, name)
        if pending_update.scope and pending_update.people.isEmpty():
            return table.record(self.reports.basis(TABLES[name].inputs))
        return pending_update.apply()

    def revise(self, name: str) -> PendingUpdate:
        """Plan an update of the rows that may have changed, or of the whole table if its previous inputs are unknown."""
        self._capture()
        scope, compatible_tables = None, [name]
        if TABLES[name].person and self._since[name]:
            for other, states in self._since.items():
                known_states = self._earlier(compatible_tables)
                if (
                    TABLES[other].person
                    and states
                    and not self.is_current(other)
                    and known_states | states == states | known_states
                ):
                    compatible_tables.append(other)
            try:
                scope = self._narrowed(*sorted(set(compatible_tables)))
            except FileNotFoundError:
                log.warning(
                    "Recomputing all of %s, since no inventory of its earlier inputs was kept",
                    name,
                )
        return PendingUpdate(self.reports, name, self._tables[name], scope)

    @once
    def _narrowed(self, *names: str) -> _ScopedReports:
        """Return the reports scoped to the changes that affect tables built from the same input states."""
        reports = self.reports
        previous = Snapshot(self._output, self._earlier(names))
        current = self.reports.snapshot
        changed_inputs = [
            table
            for table, state in previous.states.items()
            if state != current.states[table]
        ]
        changed_reports = [table for table in changed_inputs if table in REPORT_TABLES]
        file_tables = sorted(
            {file_table for name in names for file_table in TABLES[name].standings}
        )
        previous_precedence = {
            file_table: previous.table(file_table).read() for file_table in file_tables
        }

        def compare_precedence() -> DataFrame:
            reports.prepare(*file_tables)
            return checkpoint(
                changes.standing_changes(
                    previous_precedence,
                    {
                        file_table: getattr(reports, file_table)
                        for file_table in file_tables
                    },
                )
            )

        steps = [
            compare_precedence,
            lambda: (
                [checkpoint(detect_file_changes(previous, current, changed_reports))]
                if changed_reports
                else []
            ),
        ]
        precedence_df, file_changes = run_concurrently(reports.spark, steps)
        reranked_df = precedence_df.filter("moved")

        def find_affected_ids() -> DataFrame:
            raw_tables = {
                changes.STANDING_TABLES[file_table] for file_table in file_tables
            }
            steps = [
                partial(
                    reports.listed_in,
                    table,
                    reranked_df.filter(f"table_name = '{table}'"),
                )
                for table in raw_tables
            ]
            steps += [
                partial(changed_people, previous, current, table, *file_changes)
                for table in changed_reports
            ]
            id_dfs = [
                df.select("bene_mbi_id")
                for df in run_concurrently(reports.spark, steps)
            ]
            if "raw_crosswalk" in changed_inputs:
                remapped_df = changes.moved_persons(
                    previous.table("crosswalk").read(), reports.crosswalk
                )
                id_dfs.append(remapped_df.toDF("bene_mbi_id"))
            ids = union_all(id_dfs).distinct()
            return checkpoint_lookup_table(
                with_aliases(ids, reports.crosswalk)
                if "raw_crosswalk" in previous.states
                else ids
            )

        def find_affected_months() -> Months | None:
            return (
                None
                if "raw_crosswalk" in changed_inputs
                else changes.months_concerned(precedence_df, *file_changes)
            )

        ids, affected_months = run_concurrently(
            reports.spark, [find_affected_ids, find_affected_months]
        )
        reports_cls = _SharedScopedReports if len(names) > 1 else _ScopedReports
        return reports_cls(
            reports,
            ids,
            affected_months,
            union_all([reranked_df, *file_changes]).select("file_name"),
            file_tables,
        )
