"""Cast the raw report tables to their declared types and add delivery metadata to each row."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rosterflow.functions.casts import REPORT_DATE_FORMAT, try_cast_as, strict_cast_as
from rosterflow.functions.file_names import DELIVERY_COLUMNS, FILE_NAME_FIELDS
from rosterflow.schemas import DATE, REPORT_TABLES, COLUMN_SERIES, STRING


def staged_columns(table: str) -> list[str]:
    """Return the flat column names of a staged report table."""
    return [*REPORT_TABLES[table], *DELIVERY_COLUMNS]


def staging_items(
    table: str,
    columns: Iterable[str] | None = None,
    strict: bool = True,
    date_format: str = REPORT_DATE_FORMAT,
) -> list[str]:
    """Return the SQL select expressions that stage a raw table; see :func:`stage`."""
    column_types = REPORT_TABLES[table]

    def cast_expr(expr: str, data_type: str, column: str) -> str:
        is_numeric = data_type not in (STRING, DATE)
        return (
            strict_cast_as(expr, data_type, column)
            if strict and is_numeric
            else try_cast_as(expr, data_type, date_format)
        )

    def column_expr(name: str) -> str:
        if name in FILE_NAME_FIELDS:
            return FILE_NAME_FIELDS[name]
        if name not in COLUMN_SERIES:
            return cast_expr(name, column_types[name], name)
        if name == "enrollflags":
            return f"array({', '.join(map(column_expr, COLUMN_SERIES[name]))})"
        # Cast the whole series in one lambda. A cast per column would generate too much code to compile efficiently.
        return f"transform(array({', '.join(COLUMN_SERIES[name])}), text -> {cast_expr('text', column_types[COLUMN_SERIES[name][0]], name)})"

    exprs = {name: column_expr(name) for name in columns or staged_columns(table)}
    return [name if sql == name else f"{sql} AS {name}" for name, sql in exprs.items()]


def stage(
    raw_df: DataFrame,
    table: str,
    columns: Iterable[str] | None = None,
    strict: bool = True,
    date_format: str = REPORT_DATE_FORMAT,
) -> DataFrame:
    """Cast a raw report table to its declared types. No rows are added or dropped, and strings are left unchanged.

    ``columns`` may include report columns, column series such as ``hcc_cols``, and fields parsed from
    the file name; it defaults to the flat staged columns. If ``strict``, an unparseable number fails the
    job that reads it; otherwise it becomes null. Unparseable dates always become null. Extra raw columns
    are ignored, and a missing column raises an error.
    """
    return raw_df.selectExpr(*staging_items(table, columns, strict, date_format))
