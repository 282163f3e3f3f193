"""Copy-on-write sharded tables in which an update rewrites only the affected partitions."""

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.relational import union_all
from rosterflow.sources.folders import Folder
from rosterflow.sources.scratch import get_scratch_root


@dataclass(frozen=True)
class ShardedTable:
    """A table partitioned by its integer ``key`` modulo ``parts``, with one folder per partition.

    ``writes`` tracks the live partitions at each written location. Files are immutable, so an update returns a new
    table and the old one stays valid. Updates are staged in the shared checkpoint folder until they are saved.
    """

    spark: SparkSession
    schema: str
    key: str
    parts: int
    writes: tuple[tuple[str, frozenset[int]], ...] = ()

    def folders(self, partitions: Collection[int] | None = None) -> list[str]:
        """Return the table's Parquet folders, optionally limited to the given partitions."""
        selected_writes = (
            (
                location,
                (
                    live_parts
                    if partitions is None
                    else live_parts.intersection(partitions)
                ),
            )
            for location, live_parts in self.writes
        )
        return [
            f"{location}/part={part}"
            for location, live_parts in selected_writes
            for part in sorted(live_parts)
        ]

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        return self.spark.read.schema(self.schema).parquet(*self.folders(partitions))

    @property
    def filled(self) -> frozenset[int]:
        """The ids of the non-empty partitions."""
        return frozenset().union(*(live_parts for _, live_parts in self.writes))

    def at(self, location: str) -> "ShardedTable":
        """Load the table saved at ``location``, using this table's layout."""
        partition_dirs = (
            name
            for name in Folder(self.spark, location).names()
            if name.startswith("part=")
        )
        live_parts = frozenset(
            int(name.removeprefix("part=")) for name in partition_dirs
        )
        return replace(self, writes=((location, live_parts),) if live_parts else ())

    def of(self, df: DataFrame, location: str | None = None) -> "ShardedTable":
        """Write ``df`` to a new folder as a table with this layout. Large partitions are split across tasks."""
        location = (
            location
            or f"{Folder(self.spark, get_scratch_root(self.spark)).add_temporary_folder()}/rows"
        )
        with_partition = df.withColumn("part", F.pmod(self.key, F.lit(self.parts)))
        with_partition.hint("rebalance", "part").write.partitionBy("part").parquet(
            location
        )
        return self.at(location)

    def without(self, partitions: frozenset[int]) -> "ShardedTable":
        """Return a copy of the table that excludes the given partitions."""
        return replace(
            self,
            writes=tuple(
                (location, live_parts - partitions)
                for location, live_parts in self.writes
                if live_parts - partitions
            ),
        )

    def __or__(self, other: "ShardedTable") -> "ShardedTable":
        return replace(self, writes=self.writes + other.writes)
