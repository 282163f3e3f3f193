"""Built-in data test definitions and evaluation of their results."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rosterflow.audits.constraints import (
    filter_duplicate_candidates,
    find_duplicate_keys,
)
from rosterflow.functions.literals import is_in
from rosterflow.operators.relational import aggregate_by_keys, union_all
from rosterflow.operators.report_calendar import CALENDAR_KEY
from rosterflow.schemas import ENROLLMENT_TYPES

LOG_LEVELS = {"error": logging.ERROR, "warn": logging.WARNING}
SEVERITIES = tuple(LOG_LEVELS)

# Maps each relation to its unique key columns and the month column among them, if any.
UNIQUE_KEYS = {
    "assignment_history": (
        ["bene_mbi_id", "enroll_month", "file_name"],
        "enroll_month",
    ),
    "file_parameters": (CALENDAR_KEY, None),
    "governing_file": (["aco_id", "enroll_month"], None),
    "settlement_population": (["delivery_id", "bene_mbi_id"], None),
    "enrollment": (
        ["current_bene_mbi_id", "enrollment_start_date"],
        "enrollment_start_date",
    ),
}
ACCEPTED_VALUES = {
    "enrollment": ("enroll_flag", ENROLLMENT_TYPES),
    "file_parameters": ("parameter_source", ("seed", "derived")),
}


class DataTestFailure(RuntimeError):
    """Raised when a data test with severity ``error`` fails."""


@dataclass(frozen=True)
class DataTest:
    """A check of ``column`` against the failure condition ``offends``, or a key uniqueness check if there is none.

    Each distinct failing value counts as one failure, or each failing row if ``per_row`` is set. For a relation with
    neither a condition nor a unique key, every row is a violation.
    """

    relation: str
    column: str | None = None
    offends: str | None = None
    per_row: bool = False

    def offenders(self, df: DataFrame, partition_cols: Sequence[str] = ()) -> DataFrame:
        """Return each failing value as JSON in ``offender``, with its ``row_count``, grouped by ``partition_cols``."""
        keys, month_col = (
            ([self.column], None)
            if self.offends
            else UNIQUE_KEYS.get(self.relation, (df.columns, None))
        )
        group_keys = list(dict.fromkeys([*keys, *partition_cols]))
        if self.offends or self.relation not in UNIQUE_KEYS:
            violations = aggregate_by_keys(
                df.filter(self.offends or "true"), group_keys, row_count="count(*)"
            )
        else:
            candidates = (
                filter_duplicate_candidates(
                    df.select(group_keys), group_keys, month_col
                )
                if month_col in partition_cols
                else df
            )
            violations = find_duplicate_keys(candidates, group_keys, month_col)
        return violations.selectExpr(
            *partition_cols,
            f"to_json(struct({', '.join(keys)})) AS offender",
            "row_count",
        )


def _not_null_test(relation: str, column: str) -> DataTest:
    return DataTest(relation, column, f"{column} IS NULL", per_row=True)


def _accepted_values_test(relation: str) -> DataTest:
    column, accepted_values = ACCEPTED_VALUES[relation]
    return DataTest(
        relation, column, f"{column} NOT IN ({', '.join(map(repr, accepted_values))})"
    )


DATA_TESTS = {
    "history_unique": DataTest("assignment_history"),
    "parameters_unique": DataTest("file_parameters"),
    "governing_unique": DataTest("governing_file"),
    "settlement_unique": DataTest("settlement_population"),
    "enroll_flag_not_null": _not_null_test("enrollment", "enroll_flag"),
    "delivery_id_not_null": _not_null_test("settlement_population", "delivery_id"),
    "is_latest_delivery_not_null": _not_null_test(
        "settlement_population", "is_latest_delivery"
    ),
    "enroll_flag_accepted": _accepted_values_test("enrollment"),
    "parameter_source_accepted": _accepted_values_test("file_parameters"),
    "unplaced_deliveries": DataTest("unplaced_deliveries"),
}


def get_tests_for_relations(relations: Collection[str]) -> dict[str, DataTest]:
    """Return the data tests that apply to the given relations."""
    return {
        name: test for name, test in DATA_TESTS.items() if test.relation in relations
    }


def resolve_severities(
    default: str = "error", overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the validated severity of every data test, applying ``overrides`` on top of ``default``."""
    severities = dict.fromkeys(DATA_TESTS, default) | dict(overrides or {})
    for name, severity in severities.items():
        if name not in DATA_TESTS:
            raise ValueError(f"There is no data test {name}")
        if severity not in SEVERITIES:
            raise ValueError(
                f"Severity must be one of {', '.join(SEVERITIES)}, not {severity}"
            )
    return severities


def find_failures(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the violations from all tests on the given relations, labeled with ``test_name``."""
    return union_all(
        test.offenders(relations[test.relation]).selectExpr(
            f"'{name}' AS test_name", "*"
        )
        for name, test in get_tests_for_relations(relations).items()
    )


def count_failures(failures: DataFrame) -> DataFrame:
    """Count the failures of each failing test. Except in per-row tests, a value in several partitions counts once."""
    is_per_row = is_in(
        "test_name", (name for name, test in DATA_TESTS.items() if test.per_row)
    )
    return aggregate_by_keys(
        failures,
        ["test_name"],
        failures=f"IF({is_per_row}, sum(row_count), count(DISTINCT offender))",
    )


def build_test_results(failures: DataFrame, severities: Mapping[str, str]) -> DataFrame:
    """Return one result row per test in ``severities``, including tests that passed."""
    count_aggs = {
        name: f"coalesce(sum(IF(test_name = '{name}', failures, 0)), 0)"
        for name in severities
    }
    counts = aggregate_by_keys(count_failures(failures), [], **count_aggs)
    result_structs = ", ".join(
        f"struct('{name}' AS test_name, '{severity}' AS severity, {name} AS failures)"
        for name, severity in severities.items()
    )
    return counts.selectExpr(f"inline(array({result_structs}))").selectExpr(
        "*", "IF(failures = 0, 'pass', severity) AS status"
    )


def raise_on_error(results: DataFrame) -> None:
    """Raise :class:`DataTestFailure` listing every test with status ``error``, if there are any."""
    if failed_tests := results.filter("status = 'error'").collect():
        raise DataTestFailure(
            "Failed data tests: "
            + ", ".join(f"{row.test_name} ({row.failures})" for row in failed_tests)
        )
