"""Builders for small input tables. All people, IDs and files in the tests are synthetic."""

import calendar
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rosterflow.schemas import (
    ENROLL_FLAGS,
    FILE_SUFFIXES,
    INPUT_TABLES,
    required_file_columns,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
}

# File name segments that follow the ACO identifier, for reports in and around 2025.
INITIAL = "AALR.D259999.T0000000"
BENCHMARK = "AALR.Y2024.D259999.T1111111"
Q1 = "QALR.2025Q1.D259999.T0100000"
Q2 = "QALR.2025Q2.D259999.T0200000"
Q3 = "QALR.2025Q3.D259999.T0300000"
Q3_REDELIVERY = "QALR.2025Q3.D259999.T0310000"
Q4 = "QALR.2025Q4.D259999.T0400000"
NEXT_Q1 = "QALR.2026Q1.D269999.T0100000"
SETTLEMENT = "AALR.Y2025.D259999.T0000000"
SETTLEMENT_REDELIVERY = "AALR.Y2025.D259999.T1111111"
OLD_BENCHMARK = "AALR.Y2021.D259999.T1111111"
LATE_BENCHMARK = "AALR.Y2024.D289999.T1111111"
UNCLASSIFIED = "AALR.Y2026.D259999.T2222222"


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the given input table's schema. Missing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_TABLES[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def file_name(report: str, table: str = "raw_assigned", aco: str = "A1") -> str:
    return f"P.{aco}.ACO.{report}{FILE_SUFFIXES[table]}"


def make_enrollment_flags(pattern: str) -> dict[str, str | None]:
    """Build twelve enrollment flags from one character per month, or one for all months. A dash means null."""
    monthly_flags = pattern * 12 if len(pattern) == 1 else pattern
    return {
        name: None if flag == "-" else flag
        for name, flag in zip(ENROLL_FLAGS, monthly_flags, strict=True)
    }


def months(first: int, last: int) -> list[int]:
    """Return the YYYYMM months from ``first`` to ``last``, inclusive."""
    return [month for month in range(first, last + 1) if 1 <= month % 100 <= 12]


def make_calendar_row(
    year: int,
    period: str,
    report_type: str,
    start: date,
    priority: int | None,
    **overrides,
) -> dict:
    end_year, end_month = (
        (start.year, 12) if start.month == 1 else (start.year + 1, start.month - 1)
    )
    return {
        "performance_year": year,
        "report_year": start.year if report_type == "benchmark" else year,
        "file_period": period,
        "period_start_date": start,
        "period_end_date": date(
            end_year, end_month, calendar.monthrange(end_year, end_month)[1]
        ),
        "priority": priority,
        "file_type": report_type,
    } | overrides


def make_calendar_year(year: int) -> list[dict]:
    return [
        *(
            make_calendar_row(
                year, f"Y{benchmark_year}", "benchmark", date(benchmark_year, 1, 1), 1
            )
            for benchmark_year in range(year - 3, year)
        ),
        make_calendar_row(year, f"Y{year}", "initial", date(year - 2, 10, 1), 6),
        make_calendar_row(year, f"{year}Q1", "quarterly", date(year - 1, 4, 1), 5),
        make_calendar_row(year, f"{year}Q2", "quarterly", date(year - 1, 7, 1), 4),
        make_calendar_row(year, f"{year}Q3", "quarterly", date(year - 1, 10, 1), 3),
        make_calendar_row(year, f"{year}Q4", "quarterly", date(year, 1, 1), 2),
        make_calendar_row(year, f"Y{year}", "settlement", date(year, 1, 1), None),
    ]


def format_csv_line(values: Sequence[str | None], quote_all: bool = False) -> str:
    def format_field(value: str) -> str:
        return (
            '"' + value.replace('"', '""') + '"'
            if quote_all or "," in value or '"' in value
            else value
        )

    return ",".join(format_field(value or "") for value in values)


def format_csv_lines(
    table: str, rows: Sequence[dict], columns: Sequence[str] | None = None
) -> list[str]:
    columns = columns or required_file_columns(table)
    header = format_csv_line([name.upper() for name in columns], quote_all=True)
    return [
        header,
        *(format_csv_line([row.get(name) for name in columns]) for row in rows),
    ]


class InputsBuilder:
    """Builder for a set of input tables, prepopulated with the 2025 and 2026 report calendars."""

    def __init__(self):
        self.rows: dict[str, list[dict]] = defaultdict(
            list, report_calendar=make_calendar_year(2025) + make_calendar_year(2026)
        )

    def add(
        self, table: str, report: str, mbi: str | None, aco: str = "A1", **values
    ) -> None:
        self.rows[table].append(
            {"bene_mbi_id": mbi, "file_name": file_name(report, table, aco)} | values
        )

    def enroll(
        self,
        mbi: str | None,
        *reports: str,
        flagged: str = "4",
        aco: str = "A1",
        **values,
    ) -> None:
        for report in reports:
            self.add(
                "raw_assigned",
                report,
                mbi,
                aco,
                **make_enrollment_flags(flagged),
                **values,
            )

    def treat(
        self,
        mbi: str,
        report: str,
        practice: str | None,
        service_count: int | None,
        **visits_by_provider: int,
    ) -> None:
        count = None if service_count is None else str(service_count)
        self.add(
            "raw_practices", report, mbi, master_id=practice, b_em_line_cnt_t=count
        )
        for provider, visits in visits_by_provider.items():
            self.add(
                "raw_providers",
                report,
                mbi,
                master_id=practice,
                npi_used=provider,
                pcs_count=str(visits),
            )

    def change_id(
        self,
        old_mbi: str | None,
        new_mbi: str | None,
        file_date: str | None = "2025-01-01",
    ) -> None:
        self.rows["raw_crosswalk"].append(
            {
                "prvs_num": old_mbi,
                "crnt_num": new_mbi,
                "file_name": "feed",
                "file_date": file_date,
            }
        )

    def deliver(self, path: str, lines: Sequence[str]) -> None:
        numbered_lines = enumerate(lines, start=1)
        self.rows["inbox_lines"] += [
            {"file_path": path, "line_no": n, "line_text": text}
            for n, text in numbered_lines
        ]

    def write(self, folder: Path, tables: Iterable[str] = INPUT_TABLES) -> str:
        folder.mkdir(parents=True, exist_ok=True)
        for table in tables:
            pq.write_table(
                make_arrow_table(table, self.rows[table]), folder / f"{table}.parquet"
            )
        return str(folder)
