"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.session import is_local, shuffle_partitions
from rosterflow.sources.folders import Folder

# Compared against the JSON-serialized size, which overestimates what Spark actually broadcasts.
BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rosterflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to a temporary Parquet folder and read it back. The folder is deleted on application exit.

    Prefer this to :func:`checkpoint` in loops. A checkpoint inherits its plan's size estimate, which
    every join multiplies until query planning stalls; a Parquet table reports its actual size.
    """
    spark = df.sparkSession
    temp_dir = Folder(spark, get_scratch_root(spark)).add_temporary_folder()
    df.write.parquet(f"{temp_dir}/rows", compression=compression)
    return spark.read.schema(df.schema).parquet(f"{temp_dir}/rows")


def write_bucketed_table(
    df: DataFrame, namespace: str, keys: Sequence[str], sort_column: str
) -> DataFrame:
    """Like :func:`write_scratch_table`, but bucketed so that joins on ``keys`` shuffle only the other side.

    There is one bucket per shuffle partition. Spark reads bucketing metadata only from the catalog, so the
    table is registered in ``namespace`` and dropped as soon as it has been opened.
    """
    spark = df.sparkSession
    table_name = f"{namespace}.scratch_{uuid.uuid4().hex}"
    num_buckets = min(
        shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    temp_dir = Folder(spark, get_scratch_root(spark)).add_temporary_folder()
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(sort_column)
    )
    writer.saveAsTable(table_name, "parquet", path=f"{temp_dir}/rows")
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit.

    Larger DataFrames get a sort-merge join hint, and adaptive query execution handles their skewed keys.
    """
    size_bytes = stored.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return (
        F.broadcast(stored)
        if size_bytes <= BROADCAST_LIMIT_BYTES
        else stored.hint("merge")
    )


def checkpoint_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint a lookup table and add a broadcast hint if it is within the size limit."""
    return broadcast_if_small(checkpoint(df))
