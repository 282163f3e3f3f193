"""The output location where jobs publish their tables, and its catalog registration."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterflow.plans.descriptions import COLUMN_DESCRIPTIONS, RELATION_DESCRIPTIONS
from rosterflow.sources import catalog
from rosterflow.sources.inputs import quote_identifier
from rosterflow.sources.scratch import new_scratch_path
from rosterflow.sources.tables import Partitioning, Table

STAGED_VIEWS = {
    "stage_assigned": "raw_assigned",
    "stage_practices": "raw_practices",
    "stage_providers": "raw_providers",
    "stage_turnover": "raw_turnover",
    "stage_assignable": "raw_assignable",
    "stage_underserved": "raw_underserved",
}

# The catalog namespace of each relation that the build publishes.
NAMESPACES = {
    **dict.fromkeys(STAGED_VIEWS, "input_layer"),
    "report_calendar": "raw",
    "file_parameters": "input_layer",
    "governing_file": "input_layer",
    "assignment_history": "input_layer",
    "governed_history": "input_layer",
    "settlement_population": "input_layer",
    "enrollment": "raw_data",
    "provider_attribution": "input_layer",
}


class Output:
    """A folder of published tables. The location defaults to a new folder under the shared checkpoint directory."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        prefix: str | None = None,
    ):
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "output")).rstrip("/")
        self._prefix = prefix

    def namespace(self, base_name: str) -> str:
        """Return the namespace name with this output's prefix applied."""
        if self._prefix is None:
            return base_name
        return (
            f"_{self._prefix}_raw_data"
            if base_name == "raw"
            else f"{self._prefix}_{base_name}"
        )

    def path(self, name: str) -> str:
        """Return a table's path. Build relations are stored under their namespace, other tables under the root."""
        namespace_dir = (
            f"{self.namespace(NAMESPACES[name])}/" if name in NAMESPACES else ""
        )
        return f"{self.location}/{namespace_dir}{name}"

    def new_folder(self, purpose: str) -> str:
        """Return a unique folder path that no earlier run has used."""
        return f"{self.location}/{purpose}/{uuid.uuid4().hex}"

    def table(self, name: str, partition_by: Partitioning = None) -> Table:
        """Return a handle to a table, which may not exist yet. Each commit updates its catalog entry."""
        return Table(
            self.spark,
            self.path(name),
            partition_by,
            on_commit=partial(self.follow, name),
        )

    def require(self, *names: str) -> None:
        """Raise ``FileNotFoundError`` if any of these tables has not been published."""
        for name in names:
            if not self.table(name).exists:
                raise FileNotFoundError(f"There is no {name} at {self.path(name)}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Partitioning = None
    ) -> DataFrame:
        """Overwrite a table and return its rows read back from storage."""
        return self.table(name, partition_by).replace(df).read()

    def catalog_name(self, relation: str) -> str:
        """Return the qualified catalog name of a build relation."""
        return f"{quote_identifier(self.namespace(NAMESPACES[relation]))}.{relation}"

    def create_namespace(self, relation: str) -> str:
        """Create a relation's namespace if it does not exist, and return its quoted name."""
        namespace = self.namespace(NAMESPACES[relation])
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(namespace)} LOCATION {f'{self.location}/{namespace}'!r}"
        )
        return quote_identifier(namespace)

    def expose(self, relation: str, query: str, columns: Sequence[str]) -> None:
        """Create or replace a relation as a view over a query, with view and column comments."""
        self.create_namespace(relation)
        column_definitions = ", ".join(
            f"{name} COMMENT {COLUMN_DESCRIPTIONS[name]!r}" for name in columns
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(relation)} ({column_definitions})"
            f" COMMENT {RELATION_DESCRIPTIONS[relation]!r} AS {query}"
        )

    def expose_table(self, relation: str, table: Table) -> None:
        """Register a relation as a catalog table backed by the table's current files."""
        self.create_namespace(relation)
        catalog.register(
            self.catalog_name(relation),
            table,
            RELATION_DESCRIPTIONS[relation],
            COLUMN_DESCRIPTIONS,
        )

    def follow(self, name: str, table: Table) -> None:
        """Point a catalog name at the table's current version, unless it is unregistered or owned by another build."""
        if name in NAMESPACES and catalog.points_to_table(
            self.catalog_name(name), table
        ):
            self.expose_table(name, table)
