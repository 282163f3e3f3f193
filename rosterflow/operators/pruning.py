"""Prune scans to selected source files, for tables whose rows are clustered by source file."""

from pyspark.sql import DataFrame

from rosterflow.functions.file_names import parse_file_name_fields
from rosterflow.functions.literals import is_in
from rosterflow.sources.scratch import checkpoint_lookup_table

# Maximum number of file names to push down as a predicate: about 2 MB, sent to every scan task.
PUSHED_NAMES = 30_000


def split_by_files(
    df: DataFrame, files: DataFrame, name: str = "file_name"
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose ``name`` column matches a row of ``files``, and all other rows.

    Up to ``PUSHED_NAMES`` names are pushed down to the scan as a predicate. Rows are clustered by file, so
    Parquet can skip whole row groups and only matching rows are cast. Longer lists fall back to a join.
    """
    names = files.select(name).take(PUSHED_NAMES + 1)
    if len(names) > PUSHED_NAMES:
        files = checkpoint_lookup_table(files.select(name))
        return df.join(files, name, "left_semi"), df.join(files, name, "left_anti")
    predicate = is_in(
        name, (file_name for (file_name,) in names if file_name is not None)
    )
    return df.filter(predicate), df.filter(f"{name} IS NULL OR NOT {predicate}")


def filter_by_files(
    df: DataFrame, files: DataFrame, name: str = "file_name"
) -> DataFrame:
    """Return the rows whose ``name`` column matches a row of ``files``."""
    return split_by_files(df, files, name)[0]


def filter_files_by_delivery(candidate_files: DataFrame, files: DataFrame) -> DataFrame:
    """Return the ``candidate_files`` whose ``file_name`` belongs to the same delivery as one of ``files``."""
    delivery_id_expr = parse_file_name_fields(["delivery_id"])
    return candidate_files.selectExpr("*", delivery_id_expr).join(
        files.selectExpr(delivery_id_expr), "delivery_id", "left_semi"
    )


def filter_rows_by_delivery(
    df: DataFrame, names: DataFrame, files: DataFrame
) -> DataFrame:
    """Return the rows from the same deliveries as ``files``.

    Parquet prunes by file name, so ``names`` must list the file names in ``df``.
    """
    return filter_by_files(
        df, filter_files_by_delivery(names.select("file_name"), files)
    )
