"""Invariance tests: input changes that must not affect who is enrolled or their enrollment values."""

import pytest

from rosterflow.functions.file_names import FILE_NAME_FIELDS
from rosterflow.operators.deliveries import governing_files
from rosterflow.operators.enrollment import build_aco_enrollment_table
from rosterflow.operators.listings import ROSTER_VALUE_COLUMNS
from rosterflow.plans.reports import Reports
from tests.expected import row_multiset

RESULT_PRESERVING_TRANSFORMS = {
    "another row order": lambda roster_df: roster_df.repartition(
        5, "bene_last_name"
    ).sortWithinPartitions("partd_months"),
    "every row twice": lambda roster_df: roster_df.union(roster_df),
    "no settlements": lambda roster_df: roster_df.filter(
        f"{FILE_NAME_FIELDS['alr_file_type']} IS DISTINCT FROM 'settlement'"
    ),
}


@pytest.fixture(scope="module")
def reports(spark, sources) -> Reports:
    return Reports(spark, sources["unruly"])


def with_roster(reports: Reports, roster_df) -> Reports:
    return Reports(reports.spark, reports.source, raw_assigned=roster_df)


def test_later_year_does_not_override_months_covered_by_earlier_year(reports):
    earlier_reports = with_roster(
        reports,
        reports.raw("raw_assigned").filter(
            f"{FILE_NAME_FIELDS['performance_year']} = '2025'"
        ),
    )
    assert row_multiset(governing_files(earlier_reports.placed)) < row_multiset(
        governing_files(reports.placed)
    )


def test_multi_aco_build_matches_single_aco_build(spark, sources):
    all_reports = Reports(spark, sources["realistic"])
    aco_id = all_reports.files.first().aco_id
    aco_reports = with_roster(
        all_reports,
        all_reports.raw("raw_assigned").filter(
            f"{FILE_NAME_FIELDS['aco_id']} = '{aco_id}'"
        ),
    )
    aco_enrollment_df = build_aco_enrollment_table(
        all_reports.enrolled_by_aco()
    ).filter(f"aco_id = '{aco_id}'")
    assert row_multiset(aco_enrollment_df) == row_multiset(
        build_aco_enrollment_table(aco_reports.enrolled())
    )
