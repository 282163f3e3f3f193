"""Read delivered files as lines of text, from a folder tree or from a table of lines."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rosterflow.operators.pruning import filter_by_files
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.sources.folders import Folder
from rosterflow.sources.listing import list_files

_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_LINE_COLUMNS = (
    "_metadata.file_path AS file_id",
    "_metadata.file_block_start AS split_start",
    "value AS line_text",
)
_SCHEME_AND_HOST_PATTERN = "^[^:/]+:(//[^/]*)?"
_GLOB_METACHARACTERS = re.compile(r"[{}\[\]*?\\]")


def _relative_path_expr(spark: SparkSession, folder: str) -> str:
    """Return a SQL expression for the path of ``file_id`` relative to ``folder``."""
    root = re.sub(_SCHEME_AND_HOST_PATTERN, "", Folder(spark, folder).location).rstrip(
        "/"
    )
    absolute_path = f"url_decode(replace(regexp_replace(file_id, '{_SCHEME_AND_HOST_PATTERN}', ''), '+', '%2B'))"
    return f"substr({absolute_path}, {len(root) + 2})"


@dataclass(frozen=True)
class Inbox:
    """Files pending ingestion.

    ``lines`` has ``file_id`` and ``line_text``, in any order. ``headers`` has one row per file, with
    ``file_id``, the relative ``file_path`` and the first line as ``header``, which is null if no line can be read.
    """

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def from_table(cls, inbox_lines: DataFrame) -> "Inbox":
        """Create an inbox from a table of ``file_path``, ``line_no`` and ``line_text``."""
        headers = aggregate_by_keys(
            inbox_lines, ["file_path"], header="min_by(line_text, line_no)"
        )
        file_id_expr = "file_path AS file_id"
        return cls(
            inbox_lines.selectExpr(file_id_expr, "line_text"),
            headers.selectExpr(file_id_expr, "*"),
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, files: DataFrame | None = None
    ) -> "Inbox":
        """Create an inbox from every file in a folder tree, or from the subset of its listing given in ``files``.

        Spark's scan skips empty files and names that start with ``.`` or ``_``, so the tree is listed separately and
        hidden folders are passed to the reader explicitly. Spark still skips files whose own names are hidden; these
        get a null header and are treated as empty. Only folder names are collected to the driver.
        """
        listing_df = list_files(spark, folder) if files is None else files
        root = Folder(spark, folder).location
        parent_pattern = r"^(.*/)?[._][^/]*/" if files is None else "^.*/"
        folders = (
            listing_df.selectExpr(f"regexp_extract(path, r'(?s){parent_pattern}', 0)")
            .distinct()
            .collect()
        )
        escaped_paths = [
            _GLOB_METACHARACTERS.sub(r"\\\g<0>", f"{root}/{path}")
            for (path,) in folders
        ]
        lines = (
            spark.read.options(**_TEXT_READ_OPTIONS)
            .text(escaped_paths)
            .selectExpr(*_LINE_COLUMNS)
        )
        if files is not None:
            lines_with_path = lines.selectExpr(
                "*", f"{_relative_path_expr(spark, folder)} AS path"
            )
            lines = filter_by_files(lines_with_path, files, "path").drop("path")
        scanned_inbox = cls.from_scan(lines, folder)
        headers = listing_df.selectExpr("path AS file_path").join(
            scanned_inbox.headers, "file_path", "left"
        )
        return cls(
            scanned_inbox.lines,
            headers.selectExpr(
                "coalesce(file_id, file_path) AS file_id", "file_path", "header"
            ),
        )

    @classmethod
    def from_scan(cls, scan_df: DataFrame, folder: str) -> "Inbox":
        """Create an inbox from a scan of ``folder``, such as a micro-batch from :func:`read_folder_stream`.

        Large files remain split across partitions.
        """
        first_splits = scan_df.filter("split_start = 0").selectExpr(
            "*", "monotonically_increasing_id() AS line_no"
        )
        headers = aggregate_by_keys(
            first_splits, ["file_id"], header="min_by(line_text, line_no)"
        ).selectExpr(
            "file_id",
            f"{_relative_path_expr(scan_df.sparkSession, folder)} AS file_path",
            "header",
        )
        return cls(scan_df.drop("split_start"), headers)


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of new files in a folder tree. Files must appear atomically and must not be hidden or empty.

    A restored archive meets these requirements. For folders written by other systems, call
    ``plans.loading.load_new_files`` periodically instead.
    """
    reader = spark.readStream.options(**_TEXT_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).selectExpr(*_LINE_COLUMNS)
