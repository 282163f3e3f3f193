"""Deduplicate listings by person and attribute each person to a practice and provider."""

from pyspark.sql import DataFrame

from rosterflow.functions.months import format_year_month
from rosterflow.operators.enrichment import attach_details
from rosterflow.operators.listings import explode_listings, resolve_month_overlaps
from rosterflow.operators.relational import first_per_key

PAYER = "medicare"

# When two ids of one person are enrolled in a month, prefer the best-ranked report, then the current id, then lowest id.
_ID_ORDER = "version_rank, retired, bene_mbi_id"

# Columns of the attribution schema that have no source in the reports.
_NULL_COLUMNS = (
    "payer_attributed_provider_organization",
    "payer_attributed_provider_lob",
    "custom_attributed_provider",
    "custom_attributed_provider_practice",
    "custom_attributed_provider_organization",
    "custom_attributed_provider_lob",
)


def dedupe_person_months(resolved_df: DataFrame, per_aco: bool = False) -> DataFrame:
    """Keep exactly one enrolled listing per ``person_id`` and month, separately for each ACO if ``per_aco`` is set.

    Listings with identical months are first deduplicated to the best-ranked one. This leaves at most one listing
    per window and month mask, regardless of how many ids resolve to the same person.
    """
    person_key = ["aco_id", "person_id"] if per_aco else ["person_id"]
    deduped_df = first_per_key(
        resolved_df, [*person_key, "first_month", "months"], _ID_ORDER
    )
    return resolve_month_overlaps(deduped_df, person_key, _ID_ORDER, "months")


def attribute_providers(
    resolved_df: DataFrame, care_df: DataFrame, per_aco: bool = False
) -> DataFrame:
    """Return each person's deduplicated listings with the top practice and provider from the same delivery."""
    return dedupe_person_months(attach_details(resolved_df, care_df), per_aco)


def attribution_table(attributed: DataFrame, per_aco: bool = False) -> DataFrame:
    """Return one row per person and enrolled month, in the schema that claims analytics expects."""
    return explode_listings(attributed).selectExpr(
        *(["aco_id"] if per_aco else []),
        "person_id",
        "person_id AS member_id",
        "person_id AS patient_id",
        f"{format_year_month('enroll_month')} AS year_month",
        *(f"'{PAYER}' AS {name}" for name in ("payer", "plan", "data_source")),
        "top_npi AS payer_attributed_provider",
        "top_tin AS payer_attributed_provider_practice",
        *(f"string(NULL) AS {name}" for name in _NULL_COLUMNS),
        "file_name",
        "CAST(period_end_date AS timestamp_ntz) AS ingest_datetime",
        "string(NULL) AS last_run",
    )
