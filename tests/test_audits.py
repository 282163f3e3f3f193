"""Tests that the audits detect injected faults, which a correct build never produces."""

import pytest

from rosterflow.audits import data_tests, enrollment, identities
from rosterflow.operators.listings import explode_window_months, explode_masked_months
from rosterflow.plans.reports import Reports
from tests.expected import row_multiset
from tests.made_up import Q3, Q4, SETTLEMENT, InputsBuilder, file_name


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory) -> Reports:
    inputs = InputsBuilder()
    inputs.enroll("A", Q4, SETTLEMENT)
    inputs.enroll("B", Q4)
    return Reports(spark, inputs.write(tmp_path_factory.mktemp("sound")))


def test_detects_history_with_missing_month_or_settlement_file(reports):
    history_df = explode_window_months(reports.versions())
    disallowed_files = enrollment.find_disallowed_files(
        reports.catalog, reports.parameters
    )
    assert enrollment.find_incomplete_history(history_df, disallowed_files).isEmpty()

    settlement_df = history_df.filter("bene_mbi_id = 'A'").replace(
        file_name(Q4), file_name(SETTLEMENT)
    )
    corrupted_df = history_df.filter("bene_mbi_id = 'A' OR month_number != 5").union(
        settlement_df
    )
    failures_df = enrollment.find_incomplete_history(
        corrupted_df, disallowed_files
    ).select("bene_mbi_id", "failure", "distinct_months")
    assert row_multiset(failures_df) == {
        ("A", "wrong_file", 12): 1,
        ("B", "missing_months", 11): 1,
    }


def test_counts_rows_from_non_governing_file(reports):
    months_df = explode_masked_months(reports.enrolled())
    wrong_file_df = months_df.filter("bene_mbi_id = 'B'").replace(
        file_name(Q4), file_name(Q3)
    )
    corrupted_df = months_df.filter("bene_mbi_id = 'A'").union(wrong_file_df)
    provenance_df = enrollment.check_provenance(
        corrupted_df, reports.roster(), reports.files
    )
    assert row_multiset(
        provenance_df.select(
            "eligible_ids", "enrolled_rows", "foreign_rows", "lost_ids"
        )
    ) == {(2, 1, 1, 1): 12}


def test_detects_duplicate_and_missing_attribution(reports):
    person_a_df = explode_masked_months(reports.attributed()).filter("person_id = 'A'")
    gaps_df = identities.find_attribution_gaps(
        reports.enrolled(), person_a_df.union(person_a_df), reports.raw("raw_crosswalk")
    )
    assert row_multiset(gaps_df.select("person_id", "failure")) == {
        ("A", "repeated"): 12,
        ("B", "no_attribution"): 12,
    }


def test_every_data_test_can_fail(spark):
    invalid_df = spark.range(2).selectExpr(
        *(
            f"'x' AS {name}"
            for name in ("bene_mbi_id", "current_bene_mbi_id", "file_name", "aco_id")
        ),
        "'guessed' AS parameter_source",
        *(
            f"string(NULL) AS {name}"
            for name in ("performance_year", "file_period", "file_type", "delivery_id")
        ),
        *(
            f"DATE '2025-01-01' AS {name}"
            for name in ("enroll_month", "enrollment_start_date")
        ),
        "boolean(NULL) AS is_latest_delivery",
        "IF(id = 0, 5, NULL) AS enroll_flag",
    )
    failures = data_tests.find_failures(
        {test.relation: invalid_df for test in data_tests.DATA_TESTS.values()}
    )
    assert row_multiset(
        data_tests.build_test_results(failures, data_tests.resolve_severities()).select(
            "status"
        )
    ) == {("error",): 10}
