"""Incrementally update data test results as tables are written.

No tested key spans partitions, so violations are stored per partition, along with the folders that were tested. Null
and value tests run as observed metrics during the write. Uniqueness tests read only the key columns of new folders.
"""

import json
import logging
from collections.abc import Callable, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rosterflow.audits.data_tests import (
    DATA_TESTS,
    DataTest,
    get_tests_for_relations,
    count_failures,
    find_failures,
    build_test_results,
)
from rosterflow.audits.jobs import unplaced_deliveries_of
from rosterflow.functions.literals import is_in
from rosterflow.functions.packing import NestedTable
from rosterflow.operators.relational import union_all
from rosterflow.plans.capture import TrackedReports
from rosterflow.plans.output import Output
from rosterflow.session import run_concurrently
from rosterflow.sources.tables import Partitioning, Table, partition_label_expr

log = logging.getLogger(__name__)

UNPLACED_INPUTS = ("raw_assigned", "raw_turnover", "report_calendar")
# The top-k sketch tracks 10x the items it returns, so if it overflows, the returned counts cannot sum to the total.
_TALLIED, _TRACKED = 10_000, 100_000
_VIOLATION_SCHEMA = pa.schema(
    {
        "test_name": pa.string(),
        "part": pa.string(),
        "offender": pa.string(),
        "row_count": pa.int64(),
    }
)


def get_violations_table(output: Output, relation: str) -> Table:
    """Return the table that stores a relation's data test violations."""
    return output.table(f"{output.namespace('data_tests')}/{relation}")


def _tally(test: DataTest, label_expr: str) -> str:
    item_expr = f"IF({test.offends}, to_json(array({label_expr}, to_json(struct({test.column})))), '')"
    top_k_expr = f"filter(approx_top_k({item_expr}, {_TALLIED}, {_TRACKED}), found -> found.item != '')"
    return f"to_json(struct(count_if({test.offends}) AS total, {top_k_expr} AS top))"


def _violations_from_counts(metrics: Mapping[str, str]) -> pa.Table | None:
    """Parse violations from a write's observed metrics, or return None if there were too many distinct values to count exactly."""
    violations = []
    for test_name, metric in (
        (test_name, json.loads(metric_json))
        for test_name, metric_json in metrics.items()
    ):
        if sum(entry["count"] for entry in metric["top"]) != metric["total"]:
            return None
        violations += [
            (test_name, *json.loads(entry["item"]), entry["count"])
            for entry in metric["top"]
        ]
    return pa.Table.from_pylist(
        [dict(zip(_VIOLATION_SCHEMA.names, row, strict=True)) for row in violations],
        _VIOLATION_SCHEMA,
    )


def retest_partitions(
    output: Output,
    relation: str,
    observed_violations: pa.Table | None = None,
    afresh: bool = False,
) -> Table:
    """Test the partitions of a stored table that changed since they were last tested, or all of them if ``afresh`` is set.

    ``observed_violations`` holds the null and value test violations for these partitions, if already known.
    """
    table = output.table(relation)
    violations_table = get_violations_table(output, relation)
    current_folders = table.version.folders
    tested_folders = {} if afresh else violations_table.basis
    if tested_folders == current_folders:
        return violations_table
    stale_partitions = {
        label
        for label in current_folders.keys() | tested_folders.keys()
        if current_folders.get(label) != tested_folders.get(label)
    }
    partition_expr = f"{partition_label_expr(table.partition_by)} AS part"
    violation_dfs = [
        test.offenders(
            table.read(stale_partitions), table.partition_by or []
        ).selectExpr(f"'{name}' AS test_name", partition_expr, "offender", "row_count")
        for name, test in get_tests_for_relations([relation]).items()
        if observed_violations is None or not test.offends
    ]
    if observed_violations is not None:
        violation_dfs.append(
            output.spark.createDataFrame(observed_violations).coalesce(1)
        )
    if tested_folders.keys() - stale_partitions:
        violation_dfs.append(
            violations_table.read().filter(f"NOT {is_in('part', stale_partitions)}")
        )
    for test, count in count_failures(
        violations_table.replace(union_all(violation_dfs), basis=current_folders).read()
    ).collect():
        log.warning(
            "Data test %s has %d failures, kept at %s",
            test,
            count,
            violations_table.location,
        )
    return violations_table


def write_and_test[Rows: (DataFrame, NestedTable)](
    output: Output,
    relation: str,
    rows: Rows,
    partition_by: Partitioning,
    write: Callable[[Rows], Table],
) -> Table:
    """Write complete partitions of a relation and update its stored violations."""
    tests = get_tests_for_relations([relation])
    observation = Observation()
    target_table = output.table(relation)
    label_expr = partition_label_expr(partition_by)
    observed_tests = {} if isinstance(rows, NestedTable) else tests
    metrics = [
        F.expr(_tally(test, label_expr)).alias(name)
        for name, test in observed_tests.items()
        if test.offends
    ]
    # A run interrupted before its tests leaves untested partitions that this write's metrics would not cover.
    if metrics and (
        not target_table.exists
        or get_violations_table(output, relation).basis == target_table.version.folders
    ):
        table = write(rows.observe(observation, *metrics))
        retest_partitions(output, relation, _violations_from_counts(observation.get))
    else:
        table = write(rows)
        if tests:
            retest_partitions(output, relation)
    return table


def record_test_results(
    reports: TrackedReports, severities: Mapping[str, str], afresh: bool = False
) -> DataFrame:
    """Record the results of the ten data tests on an output's tables, reusing stored results unless ``afresh`` is set."""
    output = reports.output

    def refresh_if_stale(
        name: str, basis: dict, compute: Callable[[], DataFrame]
    ) -> Table:
        table = get_violations_table(output, name)
        return (
            table
            if table.basis == basis and not afresh
            else table.replace(compute(), basis=basis)
        )

    def refresh_violations(relation: str) -> Table:
        if relation != "unplaced_deliveries":
            return retest_partitions(output, relation, afresh=afresh)
        basis = reports.basis(UNPLACED_INPUTS)
        return refresh_if_stale(
            relation,
            basis,
            lambda: find_failures({relation: unplaced_deliveries_of(reports)}),
        )

    tested_relations = sorted({test.relation for test in DATA_TESTS.values()})
    violation_tables = run_concurrently(
        output.spark,
        (partial(refresh_violations, relation) for relation in tested_relations),
    )
    basis = {
        "versions": [table.version.number for table in violation_tables],
        "severities": dict(severities),
    }
    return refresh_if_stale(
        "results",
        basis,
        lambda: build_test_results(
            union_all(map(Table.read, violation_tables)), severities
        ),
    ).read()
