"""Register published tables as external tables in the session catalog, with partitions, statistics and comments.

Each catalog partition points to its current folder. A new version is fully registered under a staging name and then
renamed to replace the old table, so readers see either the old rows or the new ones, never a mix.
"""

from collections.abc import Mapping
from hashlib import sha256
from itertools import batched

from pyspark.sql import SparkSession

from rosterflow.functions.literals import literal
from rosterflow.sources.inputs import SourceError
from rosterflow.sources.tables import Table

_PARTITIONS_PER_STATEMENT = 1000


def _marks(table: Table) -> dict[str, str]:
    """Return the properties that identify a table's folder and files, hashed because Spark redacts some paths."""
    paths = {"folder": table.location, "files": table.glob()}
    return {key: sha256(path.encode()).hexdigest() for key, path in paths.items()}


def points_to_table(name: str, table: Table, property_key: str = "folder") -> bool:
    """Return whether a catalog entry points to any version of this table or, with ``"files"``, to its current files."""
    if not table.spark.catalog.tableExists(name):
        return False
    return (
        dict(table.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(property_key)
        == _marks(table)[property_key]
    )


def _drop_catalog_entry(spark: SparkSession, name: str) -> None:
    if spark.catalog.tableExists(name):
        table_type = spark.catalog.getTable(name).tableType
        if table_type == "MANAGED":
            raise SourceError(
                f"{name} is a managed table, whose files would go with it; publish under another prefix"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _add_partitions(name: str, table: Table) -> None:
    def build_partition_clause(label: str, values: list[str]) -> str:
        pairs = (
            f"{column} = {literal(value)}"
            for column, value in zip(table.partition_by, values, strict=True)
        )
        (folder,) = table.version.folders[label]
        return f"PARTITION ({', '.join(pairs)}) LOCATION {literal(f'{table.location}/{folder}')}"

    for batch in batched(table.partition_values().items(), _PARTITIONS_PER_STATEMENT):
        table.spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(build_partition_clause(*partition) for partition in batch)}"
        )


def register(
    name: str, table: Table, description: str, column_descriptions: Mapping[str, str]
) -> None:
    """Register a table's current files under a catalog name. As in any Spark table, partition columns come last."""
    if points_to_table(name, table, "files"):
        return
    spark = table.spark
    staging_name = f"{name}__draft"
    is_partitioned = isinstance(table.partition_by, list)
    dtypes = table.read(partitions=()).dtypes
    columns_ddl = ", ".join(
        f"{column} {data_type} COMMENT {literal(column_descriptions[column])}"
        for column, data_type in dtypes
    )
    _drop_catalog_entry(spark, staging_name)
    spark.sql(
        f"""
        CREATE TABLE {staging_name} ({columns_ddl}) USING parquet
        {f"PARTITIONED BY ({', '.join(table.partition_by)})" if is_partitioned else ""}
        LOCATION {literal(f"{table.location}/data" if is_partitioned else table.glob())}
        COMMENT {literal(description)}
        TBLPROPERTIES ({", ".join(f"{key} = '{value}'" for key, value in _marks(table).items())})"""
    )
    if is_partitioned:
        _add_partitions(staging_name, table)
    spark.sql(f"ANALYZE TABLE {staging_name} COMPUTE STATISTICS NOSCAN")
    _drop_catalog_entry(spark, name)
    spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")
