"""Test job logging, exit codes and worked examples of longitudinal jobs. All inputs are synthetic."""

import logging

import pytest

from rosterflow.cli import main
from rosterflow.registry import JOBS
from tests.expected import row_multiset
from tests.made_up import NEXT_Q1, Q3, Q4, SETTLEMENT, UNCLASSIFIED, InputsBuilder

pytestmark = pytest.mark.usefixtures("interpreted")


@pytest.fixture(scope="module")
def faulty(tmp_path_factory) -> str:
    inputs = InputsBuilder()
    inputs.enroll(
        "TWICE", Q4, Q4, SETTLEMENT, SETTLEMENT, UNCLASSIFIED, flagged="444444444449"
    )
    for old_id, new_id in ["AB", "BA", "CA", "DE"]:
        inputs.change_id(old_id, new_id)
    return inputs.write(tmp_path_factory.mktemp("faulty"))


@pytest.mark.parametrize(
    ("severity", "level"), [("error", logging.ERROR), ("warn", logging.WARNING)]
)
def test_unplaced_deliveries_are_logged_at_configured_severity(
    spark, faulty, caplog, severity, level
):
    assert JOBS["audit_unplaced_deliveries"](spark, faulty, severity).count() == 1
    assert [
        record.levelno
        for record in caplog.records
        if "cannot be placed" in record.message
    ] == [level]


@pytest.mark.parametrize(
    ("job", "status"),
    [("audit_unplaced_deliveries", 1), ("run_data_tests", 1), ("audit_calendar", 0)],
)
def test_job_exits_nonzero_on_error_severity_findings(spark, faulty, job, status):
    assert main(["run", job, "--input", faulty]) == status


def test_scorecard_tracks_patient_retention_from_december_to_january(spark, tmp_path):
    inputs = InputsBuilder()
    for mbi, score, practice, next_practice in [
        ("STAYS", "1", "P", "P"),
        ("MOVES", "2", "P", "Q"),
        ("GOES", "6", "Q", None),
    ]:
        inputs.enroll(mbi, Q4, agnd_score=score)
        inputs.treat(mbi, Q4, practice, 1)
        if next_practice:
            inputs.enroll(mbi, NEXT_Q1)
            inputs.treat(mbi, NEXT_Q1, next_practice, 1)
    assert row_multiset(JOBS["practice_scorecard"](spark, inputs.write(tmp_path))) == {
        ("A1", 2025, "P", 2, 24, 24, 1.5, 0.5, 1, 1, 0): 1,
        ("A1", 2025, "Q", 1, 12, 12, 6.0, 2.0, 0, 0, 1): 1,
        ("A1", 2026, "P", 1, 3, 0, None, None, None, None, None): 1,
        ("A1", 2026, "Q", 1, 3, 0, None, None, None, None, None): 1,
    }
