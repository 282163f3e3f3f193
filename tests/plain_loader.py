"""Reference inbox loader that computes expected results line by line with Python's ``csv`` module."""

import csv
from collections import defaultdict
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rosterflow.schemas import FILE_SUFFIXES, required_file_columns
from tests.made_up import make_arrow_table


@dataclass
class InboxFile:
    path: str
    name: str
    table: str | None
    status: str
    rows: list[dict] = field(default_factory=list)
    bad_lines: list[str] = field(default_factory=list)


def read_stored_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(Path(source) / f"{table}.parquet").to_pylist()


def _parse_csv_line(line: str) -> list[str] | None:
    """Parse a CSV line, or return None if an unclosed quote consumes the appended sentinel field."""
    *fields, sentinel = next(csv.reader([line.rstrip("\r") + ",end"]))
    return fields if sentinel == "end" else None


def _read_file(path: str, lines: list[str], loaded_names: set[str]) -> InboxFile:
    folder, _, name = path.rpartition("/")
    table = next(
        (table for table, suffix in FILE_SUFFIXES.items() if name.endswith(suffix)),
        None,
    )
    if table is None:
        return InboxFile(path, name, table, "skipped")
    header = [
        column.lower() for column in _parse_csv_line(lines[0].removeprefix("﻿")) or []
    ]
    if set(required_file_columns(table)) - set(header):
        return InboxFile(path, name, table, "rejected")
    if name in loaded_names:
        return InboxFile(path, name, table, "superseded")
    file = InboxFile(path, name, table, "loaded")
    for line in (line for line in lines[1:] if line.rstrip("\r")):
        fields = _parse_csv_line(line)
        if fields is None or len(fields) != len(header):
            file.bad_lines.append(line)
        else:
            values = {
                column: fields[header.index(column)] or None
                for column in required_file_columns(table)
            }
            file.rows.append(values | {"directory_name": folder, "file_name": name})
    return file


def load_inbox(source: str) -> list[InboxFile]:
    lines_by_path = defaultdict(list)
    for row in sorted(
        read_stored_rows(source, "inbox_lines"), key=lambda row: row["line_no"]
    ):
        lines_by_path[row["file_path"]].append(row["line_text"])
    files: list[InboxFile] = []
    for path in sorted(lines_by_path, reverse=True):
        files.append(
            _read_file(
                path,
                lines_by_path[path],
                {file.name for file in files if file.status == "loaded"},
            )
        )
    return files


def get_loaded_rows(files: list[InboxFile], table: str) -> list[dict]:
    return [row for file in files if file.table == table for row in file.rows]


def build_merged_table(source: str, table: str) -> pa.Table:
    files = load_inbox(source)
    replaced_names = {
        file.name for file in files if file.status == "loaded" and file.table == table
    }
    retained_rows = [
        row
        for row in read_stored_rows(source, table)
        if row["file_name"] not in replaced_names
    ]
    return make_arrow_table(table, retained_rows + get_loaded_rows(files, table))
