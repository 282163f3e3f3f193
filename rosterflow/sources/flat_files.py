"""Write nested rows as flat Parquet files using vectorized Arrow operations.

Spark's writer materializes every flat row and encodes its values one by one, which dominates the cost of a wide monthly
table. Here each task passes a nested row to Arrow once, and Arrow explodes and encodes whole columns.
"""

import uuid
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import SparkSession

from rosterflow.functions.packing import ENTRIES, ARRAY_POSITIONS, NestedTable
from rosterflow.schemas import INT

# Maximum rows per row group, about 35 MB for a 200-column table. Each task flattens one row group at a time.
_GROUP_ROWS = 32_768
# When entries are routed to a dozen subfolders, it takes several batches to fill a row group in each.
_ROUTED_BATCHES = 4
# Writers keep the footer of every open file in memory, and each read task parses a file's entire footer.
_FILE_GROUPS, _OPEN_FILES = 32, 25
_CODEC_CONFIG_KEY = "spark.sql.parquet.compression.codec"
_ARROW_CODECS = ("snappy", "zstd", "gzip", "none")
_SPARK_WRITER_SETTINGS = (
    "parquet.crypto.factory.class",
    "spark.sql.files.maxRecordsPerFile",
)


def can_write_flat(spark: SparkSession) -> bool:
    """Return True unless the session enables a feature that requires Spark's writer, such as encryption."""
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    spark_only_settings = (
        spark.conf.get(key, None) or hadoop_conf.get(key)
        for key in _SPARK_WRITER_SETTINGS
    )
    return spark.conf.get(_CODEC_CONFIG_KEY).lower() in _ARROW_CODECS and not any(
        spark_only_settings
    )


def _writer_options(nested_table: NestedTable, entries_together: bool) -> dict:
    """Return the Parquet writer options.

    With zstd, runs of equal integers compress well without dictionary encoding and are faster to write and read.
    """
    codec = (
        nested_table.rows.sparkSession.conf.get(_CODEC_CONFIG_KEY, None) or "zstd"
    ).lower()
    plain_encoded = {
        name
        for name, data_type in nested_table.flat().dtypes
        if data_type == INT and entries_together and codec == "zstd"
    }
    return {
        "compression": codec,
        "use_dictionary": [
            name for name in nested_table.columns if name not in plain_encoded
        ],
        "write_statistics": [
            name for name in nested_table.columns if name not in ARRAY_POSITIONS
        ],
        "store_schema": False,
    }


def write_flat_files(
    nested_table: NestedTable, folder: Path, subfolder: str | None = None
) -> None:
    """Write the flattened rows to a new folder, which must be mounted on every node.

    ``subfolder`` is a SQL expression for the destination of each ``entry``; rows should be clustered by subfolder.
    Each task attempt writes its own hidden files. Only files from attempts that Spark accepts are renamed into place.
    """
    columns = list(nested_table.columns)
    options = _writer_options(nested_table, entries_together=subfolder is None)
    # Tells Spark that ancient dates do not need calendar rebasing.
    file_metadata = {"org.apache.spark.version": nested_table.rows.sparkSession.version}

    # These functions are nested so that they are serialized with the job and executors do not need this package.
    def combine_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_group in batched(batches, _ROUTED_BATCHES if subfolder else 1):
            yield from pa.Table.from_batches(batch_group).combine_chunks().to_batches()

    def group_by_destination(
        batch: pa.RecordBatch, num_entries: int
    ) -> Iterator[tuple[str, pa.Array]]:
        destinations = (
            batch["_subfolders"].flatten() if subfolder else pa.repeat("", num_entries)
        )
        for destination in destinations.unique():
            yield destination.as_py(), pc.indices_nonzero(
                pc.equal(destinations, destination)
            )

    def build_row_groups(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.Table]]:
        entries = pa.RecordBatch.from_struct_array(batch[ENTRIES].flatten())
        parent_indices = pc.list_parent_indices(batch[ENTRIES])
        parent_columns = {
            name: (
                pc.list_element(
                    batch[ARRAY_POSITIONS[name][0]], ARRAY_POSITIONS[name][1]
                )
                if name in ARRAY_POSITIONS
                else batch[name]
            )
            for name in set(columns).difference(entries.schema.names)
        }
        # Arrow's default pool releases each row group's memory to the OS, causing page faults for the next one.
        take = partial(pc.take, memory_pool=pa.system_memory_pool())
        for destination, indices in group_by_destination(batch, len(entries)):
            for start in range(0, len(indices), _GROUP_ROWS):
                group_indices = indices.slice(start, _GROUP_ROWS)
                group_entries, group_parents = entries.take(
                    group_indices
                ), parent_indices.take(group_indices)
                arrays = (
                    (
                        take(parent_columns[name], group_parents)
                        if name in parent_columns
                        else group_entries[name]
                    )
                    for name in columns
                )
                yield destination, pa.table([*arrays], columns)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writers, row_group_counts = {}, Counter()
        try:
            for destination, row_group in chain.from_iterable(
                map(build_row_groups, combine_batches(batches))
            ):
                if (writer := writers.pop(destination, None)) is None:
                    file_name = (
                        f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}"
                    )
                    writer = pq.ParquetWriter(
                        folder / f".{file_name}", row_group.schema, **options
                    )
                    writer.add_key_value_metadata(file_metadata)
                    yield pa.record_batch(
                        {"destination": [destination], "name": [file_name]}
                    )
                writers[destination] = writer
                writer.write_table(row_group)
                del row_group
                row_group_counts[destination] += 1
                if row_group_counts[destination] % _FILE_GROUPS == 0:
                    writers.pop(destination).close()
                if len(writers) > _OPEN_FILES:
                    writers.pop(next(iter(writers))).close()
        finally:
            for writer in writers.values():
                writer.close()

    routing_exprs = (
        [f"transform({ENTRIES}, entry -> {subfolder}) AS _subfolders"]
        if subfolder
        else []
    )
    folder.mkdir(parents=True)
    written_files_df = nested_table.rows.selectExpr("*", *routing_exprs).mapInArrow(
        write_partition, "destination string, name string"
    )
    for destination, file_name in written_files_df.collect():
        (folder / destination).mkdir(exist_ok=True)
        (folder / f".{file_name}").rename(folder / destination / f"{file_name}.parquet")
