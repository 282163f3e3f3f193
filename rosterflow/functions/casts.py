"""Cast report strings to numbers and dates.

Spark's built-in casts are more lenient than the report format: they accept tabs, non-ASCII digits and
three-digit months. Each cast is therefore guarded by a regex. Only spaces count as padding.
"""

from rosterflow.schemas import DATE, INT, STRING

REPORT_DATE_FORMAT = "MM/DD/YYYY"

# Maps each supported date format to its validation regex and Spark datetime pattern.
DATE_FORMATS = {
    "MM/DD/YYYY": (r"\d\d?/\d\d?/(?!0000)\d{4}", "M/d/yyyy"),
    "YYYY-MM-DD": (r"(?!0000)\d{4}-\d\d?-\d\d?", "yyyy-M-d"),
    "YYYYMMDD": (r"(?!0000)\d{8}", "yyyyMMdd"),
    "YYYY-MM-DD HH:MI:SS": (
        r"(?!0000)\d{4}-\d\d?-\d\d? \d\d:\d\d:\d\d",
        "yyyy-M-d HH:mm:ss",
    ),
}

_INTEGER = r"[+-]?\d++"
_FIXED_POINT = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_SCIENTIFIC = _FIXED_POINT + r"[eE][+-]?0*\d{1,4}"
# Zero with any exponent, or a negative exponent so large that evaluating it would stall the task.
_ZERO_OR_UNDERFLOW = (
    rf"(?:[+-]?(?:0++\.?0*+|\.0++)[eE][+-]?\d++|{_FIXED_POINT}[eE]-0*+\d{{5,}})"
)


def _matches_pattern(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'^ *{pattern} *\z'"


def try_cast_as(
    expr: str, data_type: str, date_format: str = REPORT_DATE_FORMAT
) -> str:
    """Cast the string expression ``expr`` to ``data_type``, yielding null for a blank or malformed number or date."""
    if data_type == STRING:
        return expr
    if data_type == DATE:
        regex, spark_pattern = DATE_FORMATS[date_format]
        return f"CASE WHEN {_matches_pattern(expr, regex)} THEN try_to_date(trim({expr}), '{spark_pattern}') END"
    cast_expr = f"try_cast({expr} AS {data_type})"
    if data_type == INT:
        # Fast path: nearly every int is a one-digit flag, usually 0, which needs no regex match.
        is_castable = f"octet_length({expr}) = 1 OR {_matches_pattern(expr, _INTEGER)}"
        return f"CASE WHEN {expr} = '0' THEN 0 WHEN {is_castable} THEN {cast_expr} END"
    return (
        f"CASE WHEN {_matches_pattern(expr, _FIXED_POINT)} THEN {cast_expr}"
        f" WHEN {_matches_pattern(expr, _ZERO_OR_UNDERFLOW)} THEN CAST(0 AS {data_type})"
        f" WHEN {_matches_pattern(expr, _SCIENTIFIC)} THEN {cast_expr} END"
    )


def is_cast_failure(
    expr: str, data_type: str, date_format: str = REPORT_DATE_FORMAT
) -> str:
    """Return a predicate that is true when ``expr`` is not blank but casts to null."""
    return f"(({try_cast_as(expr, data_type, date_format)}) IS NULL AND trim({expr}) != '')"


def strict_cast_as(expr: str, data_type: str, column: str) -> str:
    """Cast a number like :func:`try_cast_as`, but raise an error naming ``column`` if the value is malformed."""
    error_expr = f"raise_error(concat('Column {column} holds an unreadable {data_type}: ', {expr}))"
    return f"coalesce({try_cast_as(expr, data_type)}, CASE WHEN trim({expr}) != '' THEN CAST({error_expr} AS {data_type}) END)"
