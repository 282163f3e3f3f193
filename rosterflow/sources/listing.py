"""Distributed recursive file listing that includes the hidden and empty files Spark's readers skip."""

from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from rosterflow.sources.folders import Folder
from rosterflow.sources.scratch import checkpoint

# Folders are repartitioned across tasks down to this depth. Below it, each task lists entire subtrees.
_DISTRIBUTED_LISTING_LEVELS = 2
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List all files under a folder with their relative ``path``, ``size`` and ``modified`` time in epoch milliseconds."""
    folder = Folder(spark, location)
    if not folder.holds("."):
        raise FileNotFoundError(f"There is no folder {folder.location}")
    uri = folder.arrow_uri

    # Nested so that it is pickled by value and executors do not need this package installed.
    def expand_folders(recursive: bool, batches):
        fs, root = FileSystem.from_uri(uri)
        root = f"{root.rstrip('/')}/"

        def list_entries(path: str):
            for info in fs.get_file_info(
                FileSelector(root + path, recursive=recursive)
            ):
                yield info.path[len(root) :], info.size or 0, (
                    info.mtime_ns or 0
                ) // 10**6, info.is_file

        for batch in batches:
            yield batch.filter(batch["is_file"])
            folders = (
                entry["path"] for entry in batch.to_pylist() if not entry["is_file"]
            )
            for chunk in batched(
                chain.from_iterable(map(list_entries, folders)), _ENTRIES_PER_BATCH
            ):
                yield pa.record_batch(
                    [*map(list, zip(*chunk, strict=True))], schema=batch.schema
                )

    entries_df = spark.sql(
        "SELECT '' AS path, 0L AS size, 0L AS modified, false AS is_file"
    )
    for level in range(_DISTRIBUTED_LISTING_LEVELS + 1):
        repartitioned_df = (
            entries_df.repartition(spark.sparkContext.defaultParallelism, "path")
            if level
            else entries_df
        )
        entries_df = repartitioned_df.mapInArrow(
            partial(expand_folders, level == _DISTRIBUTED_LISTING_LEVELS),
            entries_df.schema,
        )
    return checkpoint(entries_df.filter("is_file").drop("is_file"))
