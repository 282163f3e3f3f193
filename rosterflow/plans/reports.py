"""Transformations shared by most jobs, bound to one set of input tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.file_names import name_field
from rosterflow.operators import (
    attribution,
    crosswalk,
    deliveries,
    enrichment,
    listings,
)
from rosterflow.operators.enrichment import DELIVERY_KEY
from rosterflow.operators.hot_keys import HotKey
from rosterflow.operators.listings import LISTED_KEY
from rosterflow.operators.pruning import filter_rows_by_delivery, filter_by_files
from rosterflow.operators.relational import repartition_small_scan
from rosterflow.operators.staging import stage, staging_items
from rosterflow.schemas import INPUT_TABLES, REPORT_TABLES, UNDERSERVED_MEASURES
from rosterflow.session import run_concurrently, once
from rosterflow.sources.inputs import Input, resolve_source, conform_to_schema
from rosterflow.sources.scratch import (
    write_bucketed_table,
    checkpoint,
    checkpoint_lookup_table,
    write_scratch_table,
)

CARE_TABLES = ("raw_practices", "raw_providers")
DETAIL_TABLES = (*CARE_TABLES, "raw_assignable", "raw_underserved")


class Reports:
    """The input report tables and the DataFrames derived from them.

    File-level tables and the crosswalk are computed once and cached; person-level DataFrames stay
    lazy. Methods take the roster ``value_columns`` the caller needs, so other columns are never
    scanned or shuffled. Unparseable numbers become null here; the build can check for them first.
    DataFrames passed as keyword arguments override the stored tables of the same name.
    """

    def __init__(self, spark: SparkSession, source: Input, **overrides: DataFrame):
        self.spark = spark
        self._replaced = overrides
        self.source = resolve_source(spark, source)

    @once
    def raw(self, table: str) -> DataFrame:
        """Return a raw input table, or its override if one was given."""
        return (
            conform_to_schema(self._replaced[table], table)
            if table in self._replaced
            else self.source.table(table)
        )

    def file_names(self, table: str) -> DataFrame:
        """Return one row per ``file_name`` in a report table, with its ``row_count``."""
        return deliveries.count_rows_per_file(self.raw(table))

    def _by_delivery(self, table: str) -> bool:
        return table not in self._replaced and self.source.is_stored_by_delivery(table)

    def near(self, table: str, files_df: DataFrame | None) -> DataFrame:
        """Read a report table, pruned to the deliveries in ``files_df`` if it is partitioned by delivery."""
        return (
            self.source.table(table, files_df)
            if files_df is not None and self._by_delivery(table)
            else self.raw(table)
        )

    def delivered(self, table: str, files_df: DataFrame | None) -> DataFrame:
        """Like :meth:`near`, but filter by file name if the table is not partitioned by delivery."""
        if files_df is None or self._by_delivery(table):
            return self.near(table, files_df)
        return filter_rows_by_delivery(
            self.near(table, files_df), self.file_names(table), files_df
        )

    def listed_in(self, table: str, files_df: DataFrame) -> DataFrame:
        """Return ``bene_mbi_id`` and ``file_name`` for the rows of a report table that come from the given files."""
        return filter_by_files(
            self.near(table, files_df).select("bene_mbi_id", "file_name"), files_df
        )

    def report_tables(self) -> dict[str, DataFrame]:
        """Return the six raw report tables, keyed by name."""
        self.prepare(*REPORT_TABLES)
        return {table: self.raw(table) for table in REPORT_TABLES}

    def staged(
        self, table: str, *columns: str, near: DataFrame | None = None
    ) -> DataFrame:
        """Return typed columns of a report table (all by default), covering at least the files in ``near``."""
        return stage(self.near(table, near), table, columns, strict=False)

    def roster(self, *value_columns: str, near: DataFrame | None = None) -> DataFrame:
        """Return the typed roster with the requested columns and those needed to rank its rows."""
        return self.staged(
            "raw_assigned", *listings.roster_columns(value_columns), near=near
        )

    def _contest(self, *value_columns: str) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the roster rows of the governing files, the ranked files, and the beneficiary ids in all files."""
        roster_ids_df = self.staged("raw_assigned", "bene_mbi_id", "file_name")
        return (
            self.roster(*value_columns, near=self.governing_deliveries()),
            self.files,
            roster_ids_df,
        )

    def whole_roster(self) -> DataFrame:
        """Return the full typed roster, with all rows and value columns."""
        columns = listings.roster_columns(listings.ROSTER_VALUE_COLUMNS)
        repartitioned_df = repartition_small_scan(
            self.raw("raw_assigned"), "bene_mbi_id", "file_name"
        )
        return stage(repartitioned_df, "raw_assigned", columns, strict=False)

    def roster_of(self, files_df: DataFrame, *value_columns: str) -> DataFrame:
        """Return the typed rows of the given roster files, with their file metadata columns."""
        roster_df = self.staged(
            "raw_assigned", "bene_mbi_id", "file_name", *value_columns, near=files_df
        )
        return listings.with_file_columns(
            filter_by_files(roster_df, files_df), files_df
        )

    @property
    @once
    def catalog(self) -> DataFrame:
        """File metadata, with one row per roster file."""
        return deliveries.add_file_metadata(self.file_names("raw_assigned"))

    @property
    @once
    def roster_size(self) -> tuple[int, int]:
        """The roster's file count and total row count."""
        return (
            self.file_names("raw_assigned")
            .selectExpr("count(*)", "coalesce(sum(row_count), 0)")
            .first()
        )

    @property
    @once
    def placed(self) -> DataFrame:
        """The roster files with their windows and priorities."""
        self.prepare("catalog", "report_calendar")
        return deliveries.assign_roster_windows(
            self.catalog, self.raw("report_calendar")
        )

    @property
    @once
    def parameters(self) -> DataFrame:
        """The report calendar, plus derived rows for delivered benchmarks that are missing from it."""
        return deliveries.build_file_parameters(
            self.placed, self.raw("report_calendar")
        )

    @property
    @once
    def files(self) -> DataFrame:
        """The ranked roster files."""
        return checkpoint_lookup_table(deliveries.rank_files(self.placed))

    @property
    @once
    def settlements(self) -> DataFrame:
        """The settlement roster files."""
        return checkpoint_lookup_table(deliveries.get_settlement_files(self.placed))

    @property
    @once
    def newest_id_changes(self) -> DataFrame:
        """The latest crosswalk row for each retired id."""
        return checkpoint(crosswalk.get_latest_mappings(self.raw("raw_crosswalk")))

    @property
    @once
    def crosswalk(self) -> DataFrame:
        """The mapping from retired ids to current ids."""
        return crosswalk.resolve_current_ids(self.newest_id_changes)

    @property
    @once
    def hot_keys(self) -> list[HotKey]:
        """The heavily skewed join keys in the roster or its supplements."""
        roster_keys_df = stage(self.raw("raw_assigned"), "raw_assigned", DELIVERY_KEY)
        return enrichment.find_hot_delivery_keys(roster_keys_df, self.supplements())

    def prepare(self, *dependencies: str) -> None:
        """Load the named input tables and properties concurrently, since none saturates the cluster on its own."""
        tasks = (
            (
                partial(self.raw, name)
                if name in INPUT_TABLES
                else partial(getattr, self, name)
            )
            for name in dependencies
        )
        run_concurrently(self.spark, tasks)

    def governing_deliveries(self) -> DataFrame:
        """Return the files that govern at least one month."""
        return self.files.filter("governed_months != 0")

    def detail(
        self, table: str, columns: Iterable[str], files_df: DataFrame | None = None
    ) -> DataFrame:
        """Return typed columns keyed by beneficiary and delivery, reading only the deliveries in ``files_df`` if given."""
        detail_df = stage(
            self.delivered(table, files_df),
            table,
            [*DELIVERY_KEY, *columns],
            strict=False,
        )
        return (
            detail_df
            if files_df is None
            else detail_df.join(files_df, "delivery_id", "left_semi")
        )

    def _details(
        self, files_df: DataFrame | None, **columns_by_table: Iterable[str]
    ) -> list[DataFrame]:
        return run_concurrently(
            self.spark,
            (
                partial(self.detail, *table_spec, files_df)
                for table_spec in columns_by_table.items()
            ),
        )

    def care(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return the top practice and provider for each beneficiary and delivery."""
        practice_columns = ["master_id", "b_em_line_cnt_t"]
        provider_columns = ["master_id", "npi_used", "pcs_count"]
        return enrichment.top_care(
            *self._details(
                files_df, raw_practices=practice_columns, raw_providers=provider_columns
            )
        )

    def supplements(self, files_df: DataFrame | None = None) -> list[DataFrame]:
        """Return voluntary alignment and the underserved measures, the two detail tables that can fan out a join."""
        return self._details(
            files_df,
            raw_assignable=["va_selection_only"],
            raw_underserved=UNDERSERVED_MEASURES,
        )

    def enrich(
        self, roster_df: DataFrame, files_df: DataFrame | None = None
    ) -> DataFrame:
        """Join practice, provider and supplement columns to roster rows that come from ``files_df``."""
        self.prepare("hot_keys", *CARE_TABLES)
        return enrichment.enrich(
            roster_df, [*self.supplements(files_df), self.care(files_df)], self.hot_keys
        )

    def settled(self) -> DataFrame:
        """Return the enriched settlement roster rows. For other deliveries, at most the file names are read."""
        self.prepare("settlements", *DETAIL_TABLES)
        files_df = self.settlements
        tables = ("raw_assigned", *DETAIL_TABLES)
        pruned_dfs = run_concurrently(
            self.spark, (partial(self.delivered, table, files_df) for table in tables)
        )
        pruned_reports = Reports(
            self.spark, self.source, **dict(zip(tables, pruned_dfs, strict=True))
        )
        return pruned_reports.enrich(
            pruned_reports.roster(*listings.ROSTER_VALUE_COLUMNS).join(
                files_df, "file_name"
            )
        )

    @property
    @once
    def turnover_reasons(self) -> DataFrame:
        """The latest turnover reasons for each beneficiary and performance year."""
        return enrichment.get_latest_turnover_reasons(
            self.staged("raw_turnover"), checkpoint_lookup_table(self.parameters)
        )

    def versions(self, *value_columns: str) -> DataFrame:
        """Return the roster rows included in history, with their file metadata columns."""
        return self.roster_of(self.files, *value_columns)

    def governed(self, *value_columns: str) -> DataFrame:
        """Return the authoritative listings for governed months, regardless of enrollment status."""
        return listings.governed_listings(*self._contest(*value_columns))

    def wholly_governed(self, *detail_dfs: DataFrame) -> DataFrame:
        """Return governed listings with all value columns, joined to details that are unique per beneficiary and delivery."""
        return listings.wide_governed_listings(
            *self._contest(*listings.ROSTER_VALUE_COLUMNS), *detail_dfs
        )

    def enrolled(self, *value_columns: str) -> DataFrame:
        """Return the listings for enrolled months."""
        return listings.enrolled(self.governed(*value_columns))

    def enrolled_by_aco(self) -> DataFrame:
        """Return the listings for enrolled months, computed independently for each organisation."""
        roster_df = self.roster(near=self.governing_deliveries())
        return listings.enrolled(
            listings.governed_listings_by_aco(roster_df, self.files)
        )

    def resolved(self, *value_columns: str) -> DataFrame:
        """Return the enrolled listings with their ``person_id``. Several listings may cover the same person-month."""
        self.prepare("files", "crosswalk")
        return crosswalk.resolve_person_ids(
            self.enrolled(*value_columns), self.crosswalk
        )

    def people(self, *value_columns: str) -> DataFrame:
        """Return the enrolled listings with non-null ids, deduplicated so that each person-month appears once."""
        return attribution.dedupe_person_months(
            self.resolved(*value_columns).filter("bene_mbi_id IS NOT NULL")
        )

    def attributed(self, *value_columns: str) -> DataFrame:
        """Like :meth:`people`, but add practice and provider, and keep null ids as a single person."""

        def load_governing_care() -> DataFrame:
            self.prepare("files", *CARE_TABLES)
            return self.care(self.governing_deliveries())

        return attribution.attribute_providers(
            *run_concurrently(
                self.spark,
                [partial(self.resolved, *value_columns), load_governing_care],
            )
        )


class SharedReports(Reports):
    """Reports that materialize shared intermediate results, so the wide roster is scanned and cast only once."""

    @property
    @once
    def typed_roster(self) -> DataFrame:
        """The full roster, materialized as Parquet so that readers can still prune columns and files."""
        return write_scratch_table(super().whole_roster())

    @property
    @once
    def all_care(self) -> DataFrame:
        """The top practice and provider for each beneficiary, materialized for all deliveries."""
        return write_scratch_table(super().care())

    def whole_roster(self) -> DataFrame:
        return self.typed_roster

    def staged(
        self, table: str, *columns: str, near: DataFrame | None = None
    ) -> DataFrame:
        if table == "raw_assigned":
            return self.typed_roster.selectExpr(*columns)
        return super().staged(table, *columns, near=near)

    def care(self, files_df: DataFrame | None = None) -> DataFrame:
        return (
            self.all_care
            if files_df is None
            else self.all_care.join(files_df, "delivery_id", "left_semi")
        )

    def settled(self) -> DataFrame:
        return self.enrich(
            self.roster_of(self.settlements, *listings.ROSTER_VALUE_COLUMNS),
            self.settlements,
        )


class BucketedReports(SharedReports):
    """Shared reports that bucket the roster once by id and delivery, so joins do not shuffle it again.

    A hot key would skew one bucket, so sources with hot keys fall back to the skew-aware joins of :class:`SharedReports`.
    """

    def scratch_namespace(self) -> str:
        """Return the catalog namespace in which to register the bucketed table."""
        return "default"

    @property
    @once
    def typed_roster(self) -> DataFrame:
        if self.hot_keys:
            return super().typed_roster
        keyed_df = listings.with_listed_id(self.raw("raw_assigned")).selectExpr(
            "*", name_field("delivery_id")
        )
        select_exprs = staging_items(
            "raw_assigned",
            listings.roster_columns(listings.ROSTER_VALUE_COLUMNS),
            strict=False,
        )
        typed_df = repartition_small_scan(keyed_df, *LISTED_KEY).selectExpr(
            *LISTED_KEY, *select_exprs
        )
        return write_bucketed_table(
            typed_df, self.scratch_namespace(), LISTED_KEY, "file_name"
        )

    def staged(
        self, table: str, *columns: str, near: DataFrame | None = None
    ) -> DataFrame:
        is_wide = table == "raw_assigned" and set(columns).issuperset(
            listings.ROSTER_VALUE_COLUMNS
        )
        return (
            self.typed_roster if is_wide else super().staged(table, *columns, near=near)
        )

    def wholly_governed(self, *detail_dfs: DataFrame) -> DataFrame:
        if self.hot_keys:
            return super().wholly_governed(*detail_dfs)
        return listings.bucketed_governed_listings(
            *self._contest(*listings.ROSTER_VALUE_COLUMNS), *detail_dfs
        )
