"""Turning delivered CSV files into rows of the raw tables, by header name and as text."""

from pyspark.sql import DataFrame

from rosterflow.functions.csv_fields import (
    unquote_field,
    split_raw_fields,
    strip_line_ending,
)
from rosterflow.operators.pruning import split_by_files
from rosterflow.operators.relational import aggregate_by_keys, union_all
from rosterflow.schemas import FILE_COLUMNS, FILE_SUFFIXES, required_file_columns
from rosterflow.sources.inbox import Inbox
from rosterflow.sources.scratch import (
    checkpoint,
    checkpoint_lookup_table,
    write_scratch_table,
)

_FILE_STATUS_COLUMNS = ["file_path", "file_name", "table_name", "status"]
_LINE_EXPR = strip_line_ending("line_text")


def _parse_headers(headers: DataFrame) -> DataFrame:
    """Each file's table, and the ``positions`` of that table's columns among its fields; 0 where one is missing."""
    table = " ".join(
        f"WHEN endswith(file_path, '{suffix}') THEN '{name}'"
        for name, suffix in FILE_SUFFIXES.items()
    )
    required = " ".join(
        f"WHEN '{name}' THEN '{','.join(required_file_columns(name))}'"
        for name in FILE_SUFFIXES
    )
    return (
        headers.selectExpr(
            "*",
            "substring_index(file_path, '/', -1) AS file_name",
            f"CASE {table} END AS table_name",
            rf"regexp_replace({strip_line_ending('header')}, r'^\uFEFF', '') AS names",
        )
        .selectExpr(
            "* EXCEPT (names)",
            "left(file_path, length(file_path) - length(file_name) - 1) AS directory_name",
            f"transform({split_raw_fields('names')}, field -> coalesce(lower({unquote_field('field')}), '')) AS names",
            f"split(CASE table_name {required} END, ',') AS required",
        )
        .selectExpr(
            "* EXCEPT (names, required)",
            "array_size(names) AS width",
            "transform(required, name -> int(array_position(names, name))) AS positions",
            "array_join(array_except(required, coalesce(names, array())), ', ') AS missing",
        )
    )


def _assign_file_status(headers: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Give each file its status. Of sound files with one name, the greatest path wins, whenever it came."""
    sound = "CASE WHEN table_name IS NULL THEN 'skipped' WHEN missing != '' THEN 'rejected' ELSE 'loaded' END"
    files = _parse_headers(headers).selectExpr("*", f"{sound} AS status")
    if earlier is not None:
        files = checkpoint(files)
        namesakes = earlier.filter("status = 'loaded'").join(
            files, "file_name", "left_semi"
        )
        files = union_all(
            [
                files,
                namesakes.join(files, "file_path", "left_anti").select(
                    _FILE_STATUS_COLUMNS
                ),
            ]
        )
    winner = "max(IF(status = 'loaded', file_path, NULL)) OVER (PARTITION BY file_name)"
    return files.selectExpr(
        "* EXCEPT (status)",
        f"IF(status = 'loaded' AND file_path < {winner}, 'superseded', status) AS status",
    ).filter("file_id IS NOT NULL OR status = 'superseded'")


class ReportFiles:
    """An inbox after its headers and lines have been checked.

    ``earlier`` is the account of files loaded before; those that a new file supersedes are accounted
    for again. The lines are never shuffled or stored: each pass joins them to the small table of files.
    """

    def __init__(self, inbox: Inbox, earlier: DataFrame | None = None):
        self._lines = inbox.lines
        self.files = checkpoint_lookup_table(
            _assign_file_status(inbox.headers, earlier)
        )
        self._tally = checkpoint(self._tally_lines())

    def loaded(self, table: str) -> DataFrame:
        """The files that go into a raw table."""
        return self.files.filter(f"status = 'loaded' AND table_name = '{table}'")

    def _tally_lines(self) -> DataFrame:
        """Count the loaded files' lines by ``kind``, keeping the text of all but ordinary records."""
        kind = """
            CASE WHEN line_text = header THEN 'header'
                 WHEN fields IS NULL THEN 'unclosed quote'
                 WHEN fields != width THEN format_string('%d fields instead of %d', fields, width)
                 ELSE 'record' END AS kind"""
        lines = (
            self._lines.filter(f"{_LINE_EXPR} != ''")
            .join(self.files.filter("status = 'loaded'"), "file_id")
            .selectExpr("*", f"array_size({split_raw_fields(_LINE_EXPR)}) AS fields")
            .selectExpr("file_id", "line_text", kind)
            .selectExpr(
                "file_id", "kind", "IF(kind = 'record', NULL, line_text) AS line_text"
            )
        )
        # A line that repeats the header is a record like any other.
        return aggregate_by_keys(
            lines, lines.columns, copies="count(*) - int(kind = 'header')"
        ).filter("copies > 0")

    def rows(self, table: str) -> DataFrame:
        """The sound records of a table's loaded files, in the raw table's layout."""
        files = self.loaded(table)
        own_lines = self._lines.filter(f"endswith(file_id, '{FILE_SUFFIXES[table]}')")
        repeated_headers = self._tally.filter("kind = 'header'").selectExpr(
            "file_id", "explode(array_repeat(line_text, int(copies))) AS line_text"
        )
        lines = own_lines.join(files, "file_id").filter("line_text != header")
        # The generator makes sure that a line is split once, not once for each column.
        split = lines.unionByName(repeated_headers.join(files, "file_id")).selectExpr(
            *FILE_COLUMNS,
            "width",
            "positions",
            f"explode(array({split_raw_fields(_LINE_EXPR)})) AS fields",
        )
        ordered = "transform(positions, position -> fields[position - 1])"
        records = split.filter("array_size(fields) = width").selectExpr(
            *FILE_COLUMNS,
            f"transform({ordered}, field -> {unquote_field('field')}) AS record",
        )
        return records.selectExpr(
            *(
                f"record[{index}] AS {name}"
                for index, name in enumerate(required_file_columns(table))
            ),
            *FILE_COLUMNS,
        )

    def merged_into(self, raw: DataFrame, table: str) -> DataFrame:
        """A raw table in which each loaded file has replaced all earlier rows of its name."""
        _, kept = split_by_files(raw, self.loaded(table))
        return write_scratch_table(self.rows(table)).unionByName(kept)

    def quarantine(self) -> DataFrame:
        """The bad lines of loaded files and the headers of rejected ones, each with its ``reason``."""
        place = ["file_path", "file_name", "table_name"]
        lines = self._tally.filter("kind NOT IN ('record', 'header')").join(
            self.files, "file_id"
        )
        reason = "IF(header IS NULL, 'empty, or hidden by its name', 'header lacks ' || missing) AS reason"
        rejected = self.files.filter("status = 'rejected'").selectExpr(
            *place, reason, "header AS line_text", "1L AS copies"
        )
        return lines.selectExpr(
            *place, "kind AS reason", "line_text", "copies"
        ).unionByName(rejected)

    def account(self) -> DataFrame:
        """One row per file, with its status and its numbers of loaded and quarantined lines."""
        counts = aggregate_by_keys(
            self._tally,
            ["file_id"],
            sound="sum(copies) FILTER (WHERE kind IN ('record', 'header'))",
            bad="sum(copies) FILTER (WHERE kind NOT IN ('record', 'header'))",
        )
        return self.files.join(counts, "file_id", "left").selectExpr(
            *_FILE_STATUS_COLUMNS,
            "coalesce(sound, 0) AS rows_loaded",
            "coalesce(bad, 0) AS rows_quarantined",
        )
