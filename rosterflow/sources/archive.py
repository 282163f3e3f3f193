"""Restore the original folder tree from a table of file lines.

Paths come from the data, so they are escaped on disk to prevent path traversal, names that Spark treats as hidden
or compressed, overlong names, and collisions between files and folders. Ordinary paths are unchanged.
"""

import itertools
import posixpath
import uuid
from dataclasses import replace

from pyarrow import record_batch
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.sources.folders import Folder
from rosterflow.sources.inbox import Inbox

_CHUNK_LINES = 1024

# Applied in order to the URL-encoded path, which cannot otherwise contain the escape markers ",", "~" and "@".
_PATH_ESCAPE_RULES = (
    (r"([^/]{200})(?=[^/]{16})", "$1,/"),
    (r"(?<![^/])(?=[._/]|\z)", "~"),
    (r"(?<=\.csv|_)/", "~/"),
    (r"(?<!\.csv)\z", "@"),
)


def _escape_path(path_expr: str) -> str:
    escaped = f"replace(replace(url_encode({path_expr}), '%2F', '/'), '*', '%2A')"
    for pattern, replacement in _PATH_ESCAPE_RULES:
        escaped = f"regexp_replace({escaped}, r'{pattern}', '{replacement}')"
    return escaped


def with_original_paths(inbox: Inbox) -> Inbox:
    """Unescape the file paths of an inbox read from a restored tree, so that they match the source table."""
    original_path = F.expr("url_decode(regexp_replace(file_path, ',/|[~@]', ''))")
    return replace(inbox, headers=inbox.headers.withColumn("file_path", original_path))


def restore_files(inbox_lines: DataFrame, location: str) -> int:
    """Write each ``file_path``'s lines as a file under ``location``, and return the number of files.

    Lines are sorted and concatenated into chunks across the cluster. A single writer per file appends those chunks
    to a temporary file and renames it once complete, so task retries are safe.
    """
    uri = Folder(inbox_lines.sparkSession, location).arrow_uri

    # Nested so that it is serialized with the job and executors do not need this package installed.
    def write_files(batches):
        fs, root = FileSystem.from_uri(uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["chunk"])
        )
        for path, chunks in itertools.groupby(rows, key=lambda row: row[0]):
            parent = posixpath.dirname(f"{root}/{path}")
            temp_path = f"{parent}/.{uuid.uuid4().hex}"
            fs.create_dir(parent)
            with fs.open_output_stream(temp_path, compression=None) as out:
                out.writelines(chunk.as_buffer() for _, chunk in chunks)
            fs.move(temp_path, f"{root}/{path}")
            yield record_batch({"path": [path]})

    chunk_expr = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') || '\n'"
    chunked_df = inbox_lines.selectExpr("*", f"line_no div {_CHUNK_LINES} AS stretch")
    return (
        aggregate_by_keys(chunked_df, ["file_path", "stretch"], chunk=chunk_expr)
        .repartition("file_path")
        .sortWithinPartitions("file_path", "stretch")
        .selectExpr(f"{_escape_path('file_path')} AS path", "chunk")
        .mapInArrow(write_files, "path string")
        .count()
    )
