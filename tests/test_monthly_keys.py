"""Test unique key checks on tables partitioned by month. All IDs are synthetic."""

from datetime import date

from rosterflow.audits.constraints import filter_duplicate_candidates
from rosterflow.audits.data_tests import DATA_TESTS
from tests.expected import row_multiset


def test_only_duplicate_candidates_are_counted_exactly(spark):
    may = date(2025, 5, 1)
    june = date(2025, 6, 1)
    may_bit_collision = date(2030, 9, 1)
    unique_rows = [
        ("a", may, "one"),
        ("a", june, "one"),
        ("a", may, "two"),
        (None, may, "one"),
        ("one", may, None),
    ]
    duplicate_rows = [("b", may, "one"), (None, june, None), ("c", None, "one")] * 2
    colliding_rows = [("d", may, "one"), ("d", may_bit_collision, "one")]
    df = spark.createDataFrame(
        unique_rows + duplicate_rows + colliding_rows,
        "bene_mbi_id string, enroll_month date, file_name string",
    )
    candidates_df = filter_duplicate_candidates(df, df.columns, "enroll_month")
    assert row_multiset(candidates_df) == dict.fromkeys(
        duplicate_rows, 2
    ) | dict.fromkeys(colliding_rows, 1)

    uniqueness_test = DATA_TESTS["history_unique"]
    violations = row_multiset(
        uniqueness_test.offenders(df, ["enroll_month"]).drop("enroll_month")
    )
    assert (
        violations == row_multiset(uniqueness_test.offenders(df))
        and len(violations) == 3
    )
