"""Output table definitions: how each table is built from the reports and how it is partitioned."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterflow.functions.packing import NestedTable
from rosterflow.operators.attribution import attribution_table
from rosterflow.operators.deliveries import governing_files
from rosterflow.operators.enrichment import one_per_delivery
from rosterflow.operators.enrollment import enrollment_table
from rosterflow.operators.history import (
    folded_governed,
    folded_history,
    governed_table,
    history_table,
    rank_roster_versions,
)
from rosterflow.operators.listings import enrolled, explode_in_month_order
from rosterflow.operators.pruning import filter_by_files
from rosterflow.operators.settlement import settlement_table
from rosterflow.plans.reports import CARE_TABLES, DETAIL_TABLES, Reports
from rosterflow.session import run_concurrently, shuffle_partitions
from rosterflow.sources.tables import Table

_ROSTER_INPUTS = ("raw_assigned", "report_calendar")
_ENRICHED_INPUTS = (*_ROSTER_INPUTS, *DETAIL_TABLES)
# Partitioning by period and roster file lets an update rewrite only one organisation's rows. To avoid many small
# files, partition by period alone when more than FEW_ROSTERS rosters average fewer than LARGE_ROSTER_ROWS rows.
FEW_ROSTERS, LARGE_ROSTER_ROWS = 12, 100_000
# Low-cardinality keys are skewed across a few hash buckets. With many, adaptive execution can balance task sizes.
_MIN_BUCKETS = 64
# High enough that roster windows rarely share a task, and the most partitions Spark can shuffle to without sorting.
_WINDOW_BUCKETS = 200
_FILE_ORDER = ("file_name", "bene_mbi_id")


class Relation(NamedTuple):
    """An output table definition: ``compact`` builds rows from ``inputs``; ``expand`` flattens them without a shuffle.

    ``period`` lists the columns that identify a row's month or year. Person-level tables also set ``person``, the
    person id column, and ``standings``, the file-level tables that determine their rows. Updates recompute these tables
    by person and month; the others are small and are fully recomputed. ``fold`` returns the same rows as ``expand``,
    in a nested form that is faster to write.
    """

    compact: Callable[[Reports], DataFrame]
    inputs: tuple[str, ...] = _ROSTER_INPUTS
    expand: Callable[[DataFrame], DataFrame] = lambda df: df
    period: tuple[str, ...] = ()
    person: str | None = None
    standings: tuple[str, ...] = ()
    fold: Callable[[DataFrame], NestedTable] | None = None

    def __call__(self, reports: Reports) -> DataFrame:
        """Build the table and return its flattened rows."""
        return self.expand(self.compact(reports))

    @property
    def monthly(self) -> bool:
        """Whether the compact rows are listings that explode into one row per month."""
        return "files" in self.standings

    @property
    def report(self) -> str:
        """The column that identifies a row's report. No key checked by the data tests spans two reports."""
        return "file_name" if self.monthly else "delivery_id"

    def partitioning(self, reports: Reports) -> list[str] | None:
        """Return the partition columns: the period, plus the report for person-level tables unless files get too small."""
        if self.person is None:
            return list(self.period) or None
        file_count, row_count = reports.roster_size
        return (
            [*self.period, self.report]
            if file_count <= max(FEW_ROSTERS, row_count / LARGE_ROSTER_ROWS)
            else [*self.period]
        )

    def gathered(
        self, compact_df: DataFrame, partition_by: list[str] | None
    ) -> DataFrame:
        """Repartition the compact rows for writing, then flatten them. Large partitions are split across tasks.

        Each listing is shuffled and sorted once, before it is exploded. The output is still ordered by partition,
        because alternating between even three wide files slows the writer by half.
        """
        if not partition_by:
            return self.expand(compact_df)
        rebalanced_df = self._dealt(compact_df, partition_by[-1])
        if not self.monthly:
            return self.expand(rebalanced_df).sortWithinPartitions(*partition_by)
        return self.expand(explode_in_month_order(rebalanced_df, *_FILE_ORDER))

    def rows_for(
        self, table: Table, compact_df: DataFrame, partition_by: list[str] | None
    ) -> DataFrame | NestedTable:
        """Return the same rows as :meth:`gathered`, in nested form if the target table supports it."""
        if self.fold is None or not table.writes_by_column:
            return self.gathered(compact_df, partition_by)
        if partition_by:
            compact_df = self._dealt(compact_df, partition_by[-1]).sortWithinPartitions(
                "first_month", *_FILE_ORDER
            )
        return self.fold(compact_df)

    def _dealt(self, compact_df: DataFrame, partition_column: str) -> DataFrame:
        if self.monthly and partition_column != self.report:
            return compact_df.hint("rebalance", _WINDOW_BUCKETS, "first_month")
        return compact_df.hint(
            "rebalance",
            max(shuffle_partitions(compact_df.sparkSession), _MIN_BUCKETS),
            partition_column,
        )


def _build_history(reports: Reports) -> DataFrame:
    reports.prepare("files", "hot_keys", "turnover_reasons", *CARE_TABLES)
    files_df = reports.files
    detail_dfs = (reports.supplements(), reports.care(), reports.turnover_reasons)
    return rank_roster_versions(
        filter_by_files(reports.whole_roster(), files_df),
        files_df,
        *detail_dfs,
        reports.hot_keys,
    )


def _build_governed(reports: Reports) -> DataFrame:
    """Build the governed listings. Unlike in history, supplements are deduplicated so the join does not fan out."""
    reports.prepare("files", *_ENRICHED_INPUTS)
    governing_df = reports.governing_deliveries()
    tasks = [
        lambda: reports.care(governing_df),
        lambda: reports.supplements(governing_df),
    ]
    care_df, supplement_dfs = run_concurrently(reports.spark, tasks)
    return reports.wholly_governed(care_df, *map(one_per_delivery, supplement_dfs))


def _build_enrollment(reports: Reports) -> DataFrame:
    return enrolled(reports.wholly_governed())


_MONTH_COLUMNS = ("enroll_month",)
_ENROLLMENT_MONTH_COLUMNS = (
    "enrollment_start_date",
    "enrollment_end_date",
    "bene_member_month",
)

TABLES = {
    "report_calendar": Relation(
        lambda reports: reports.raw("report_calendar"), ("report_calendar",)
    ),
    "file_parameters": Relation(lambda reports: reports.parameters),
    "governing_file": Relation(
        lambda reports: governing_files(reports.placed), period=_MONTH_COLUMNS
    ),
    "assignment_history": Relation(
        _build_history,
        (*_ENRICHED_INPUTS, "raw_turnover"),
        history_table,
        _MONTH_COLUMNS,
        "bene_mbi_id",
        ("files", "turnover_files"),
        folded_history,
    ),
    "governed_history": Relation(
        _build_governed,
        _ENRICHED_INPUTS,
        governed_table,
        _MONTH_COLUMNS,
        "bene_mbi_id",
        ("files",),
        folded_governed,
    ),
    "settlement_population": Relation(
        lambda reports: reports.settled(),
        _ENRICHED_INPUTS,
        settlement_table,
        ("performance_year",),
        "bene_mbi_id",
        ("settlements",),
    ),
    "enrollment": Relation(
        _build_enrollment,
        _ROSTER_INPUTS,
        enrollment_table,
        _ENROLLMENT_MONTH_COLUMNS,
        "current_bene_mbi_id",
        ("files",),
    ),
    "provider_attribution": Relation(
        lambda reports: reports.attributed(),
        (*_ROSTER_INPUTS, *CARE_TABLES, "raw_crosswalk"),
        attribution_table,
        ("year_month",),
        "person_id",
        ("files",),
    ),
}
