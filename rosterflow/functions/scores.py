"""Expressions that select which of a roster row's twenty risk scores apply to a given month."""

from collections.abc import Sequence

from rosterflow.schemas import DEMOGRAPHIC_SCORES, ENROLLMENT_TYPES, TYPE_SCORES


def _select_by_enrollment_type(score_cols: Sequence[str]) -> str:
    when_clauses = " ".join(
        f"WHEN {flag} THEN {score}"
        for flag, score in zip(ENROLLMENT_TYPES, score_cols, strict=True)
    )
    return f"(CASE enroll_flag {when_clauses} END)"


MONTHLY_SCORE = "bene_rsk_r_scres[month_number - 1]"
TYPE_SCORE = _select_by_enrollment_type(TYPE_SCORES)
DEMOGRAPHIC_SCORE = _select_by_enrollment_type(DEMOGRAPHIC_SCORES)
