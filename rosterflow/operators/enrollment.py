"""Build the enrollment tables, with one row per listed ID and enrolled month."""

from pyspark.sql import DataFrame

from rosterflow.functions.months import format_year_month
from rosterflow.functions.packing import flatten
from rosterflow.operators.listings import explode_listings
from rosterflow.schemas import (
    CONDITION_FLAGS,
    DEMOGRAPHIC_SCORES,
    MONTHLY_SCORES,
    TYPE_SCORES,
)

# Maps listing columns to their enrollment output names. The ID is published as listed, not crosswalked.
PUBLISHED_NAMES = {
    "bene_mbi_id": "current_bene_mbi_id",
    "bene_1st_name": "bene_first_name",
    "bene_brth_dt": "bene_birth_date",
    "bene_death_dt": "bene_death_date",
    "period_end_date": "file_date",
}

# Output columns that are constant across all months of a listing.
LISTED_COLUMNS = [
    "bene_first_name",
    "bene_last_name",
    "bene_sex_cd",
    "bene_birth_date",
    "bene_death_date",
    "geo_ssa_cnty_cd_name",
    "geo_ssa_state_name",
    "state_county_cd",
    "assignment_type",
    "assigned_before",
    "asg_status",
    "partd_months",
    "hcc_version",
    *CONDITION_FLAGS,
    *MONTHLY_SCORES,
    *TYPE_SCORES,
    *DEMOGRAPHIC_SCORES,
    "new_enrollee",
    "lti_status",
    "bene_race_cd",
    "bene_psnyrs_dual",
    "file_name",
    "file_date",
]


def enrollment_table(enrolled: DataFrame) -> DataFrame:
    """Build the flat enrollment table from enrolled listings that include every roster value column."""
    return flatten(
        explode_listings(enrolled.withColumnsRenamed(PUBLISHED_NAMES)),
        [
            "current_bene_mbi_id",
            "enroll_month AS enrollment_start_date",
            "last_day(enroll_month) AS enrollment_end_date",
            f"{format_year_month('enroll_month')} AS bene_member_month",
            "enroll_flag",
            *LISTED_COLUMNS,
        ],
    )


def build_aco_enrollment_table(enrolled: DataFrame) -> DataFrame:
    """Build the narrow per-ACO enrollment table, in which each organisation retains its own members."""
    return explode_listings(enrolled).selectExpr(
        "aco_id",
        "bene_mbi_id",
        "enroll_month",
        "enroll_flag",
        "file_name",
        "period_end_date AS file_date",
    )
