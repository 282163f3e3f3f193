"""Convert between flat tables and tables that pack their numbered columns into arrays."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rosterflow.schemas import DATE, INT, SCORE, COLUMN_SERIES, STRING

_ARRAY_COLUMN_BY_TYPE = {
    STRING: "other_strings",
    INT: "other_ints",
    SCORE: "other_decimals",
    DATE: "other_dates",
}
# Maps each numbered column to its array column and element index.
ARRAY_POSITIONS = {
    name: (series, i)
    for series, names in COLUMN_SERIES.items()
    for i, name in enumerate(names)
}
_ELEMENT_EXPRS = {
    name: f"{series}[{i}] AS {name}" for name, (series, i) in ARRAY_POSITIONS.items()
}

ENTRIES = "_entries"


class NestedTable(NamedTuple):
    """Nested form of a table with flat ``columns``: each struct in the ``ENTRIES`` array of ``rows`` is one flat row."""

    rows: DataFrame
    columns: Sequence[str]

    def flat(self) -> DataFrame:
        """Explode the entries into flat rows."""
        return flatten(self.rows.selectExpr("*", f"inline({ENTRIES})"), self.columns)


def fold(df: DataFrame, entries_expr: str, columns: Sequence[str]) -> NestedTable:
    """Build a nested table from ``entries_expr``, an array of structs, and the parent columns that ``columns`` need."""
    required_cols = {
        ARRAY_POSITIONS[name][0] if name in ARRAY_POSITIONS else name
        for name in columns
    }
    parent_cols = [name for name in df.columns if name in required_cols]
    return NestedTable(
        df.selectExpr(*parent_cols, f"{entries_expr} AS {ENTRIES}"), columns
    )


def flatten(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select flat columns, extracting the numbered ones from their arrays."""
    return df.selectExpr(*(_ELEMENT_EXPRS.get(column, column) for column in columns))


def pack(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Losslessly pack a wide table into a few array columns.

    The ``passthrough_cols`` are left unchanged. Each numbered series becomes an array, unless it is one
    already, and the remaining columns become one array per data type, ordered by column name.
    """
    dtypes = {
        name: data_type for name, data_type in df.dtypes if name not in passthrough_cols
    }
    cols_by_array = {
        series: names
        for series, names in COLUMN_SERIES.items()
        if series in dtypes or names[0] in dtypes
    }
    for data_type, array_col in _ARRAY_COLUMN_BY_TYPE.items():
        if names := sorted(
            name
            for name in dtypes
            if dtypes[name] == data_type and name not in _ELEMENT_EXPRS
        ):
            cols_by_array[array_col] = names
    array_exprs = [
        (
            array_col
            if array_col in dtypes
            else f"array({', '.join(names)}) AS {array_col}"
        )
        for array_col, names in cols_by_array.items()
    ]
    return df.selectExpr(*passthrough_cols, *array_exprs)
