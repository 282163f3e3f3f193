"""Parse metadata from report file names.

The format is ``P.<organisation>.ACO.<QALR|AALR>.[<period>.]D<YY>9999.<stamp>_1-<table>.csv``. Only
the initial report of a year has no period. Nothing is trimmed or case-folded: a malformed name yields
fields that match no calendar row, and the audits then report it.
"""

from collections.abc import Iterable

# Pad with dots so that missing tokens become empty strings.
_TOKENS = r"split(file_name || '......', r'\.')"
_ORGANISATION, _REPORT, _PERIOD = (f"{_TOKENS}[{index}]" for index in (1, 3, 4))
_IS_PERIOD_MISSING = f"startswith({_PERIOD}, 'D')"
_YEAR = f"('20' || substr({_TOKENS}[IF({_IS_PERIOD_MISSING}, 4, 5)], 2, 2))"
_ITERATION = f"{_TOKENS}[IF({_IS_PERIOD_MISSING}, 5, 6)]"
_IS_ANNUAL = f"{_REPORT} = 'AALR'"
_COVERED_YEAR = f"IF(startswith({_PERIOD}, 'Y'), substr({_PERIOD}, 2, 4), NULL)"

FILE_NAME_FIELDS = {
    "aco_id": _ORGANISATION,
    "file_type": _REPORT,
    "file_period": f"IF({_IS_PERIOD_MISSING}, 'Y' || {_YEAR}, {_PERIOD})",
    "performance_year": _YEAR,
    "iteration": _ITERATION,
    "alr_file_type": f"""
        CASE WHEN {_REPORT} = 'QALR' THEN 'quarterly'
             WHEN {_IS_ANNUAL} AND {_IS_PERIOD_MISSING} THEN 'initial'
             WHEN {_IS_ANNUAL} AND {_COVERED_YEAR} = {_YEAR} THEN 'settlement'
             WHEN {_IS_ANNUAL} AND {_COVERED_YEAR} < {_YEAR} THEN 'benchmark' END""",
    "delivery_id": "substring_index(file_name, '_', 1)",
    "t_stamp": f"substring_index({_ITERATION}, '_', 1)",
}

# File name fields included in every staged row.
DELIVERY_COLUMNS = (
    "file_type",
    "file_period",
    "performance_year",
    "iteration",
    "alr_file_type",
    "delivery_id",
)


def name_field(field: str) -> str:
    """Return a select expression that extracts one field from the ``file_name`` column."""
    return f"{FILE_NAME_FIELDS[field]} AS {field}"


def parse_file_name_fields(fields: Iterable[str] = FILE_NAME_FIELDS) -> str:
    """Return a select expression that extracts several ``file_name`` fields, for use after aggregating by file.

    A single-row generator is used to block predicate pushdown. With plain columns, Spark could push a
    downstream filter below the aggregation and parse the name once per row instead of once per file.
    """
    return f"inline(array(struct({', '.join(map(name_field, fields))})))"
