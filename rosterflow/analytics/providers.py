"""Provider analytics: panels, attribution spells, practice scorecards, shared patients and voluntary alignment."""

from pyspark.sql import DataFrame

from rosterflow.analytics.membership import find_consecutive_spans
from rosterflow.functions.months import month_start, format_year_month
from rosterflow.functions.scores import MONTHLY_SCORE, TYPE_SCORE
from rosterflow.operators.listings import explode_masked_months
from rosterflow.operators.pairs import candidate_pairs
from rosterflow.operators.relational import first_per_key, aggregate_by_keys
from rosterflow.sources.scratch import checkpoint


def compute_panel_sizes(attributed_months: DataFrame) -> DataFrame:
    """Compute each provider's monthly panel size, with its share and rank within the practice."""
    panel_sizes = aggregate_by_keys(
        attributed_months, ["enroll_month", "top_tin", "top_npi"], panel_size="count(*)"
    )
    practice_partition = "PARTITION BY enroll_month, top_tin"
    return panel_sizes.selectExpr(
        "*", f"sum(panel_size) OVER ({practice_partition}) AS practice_size"
    ).selectExpr(
        f"{format_year_month('enroll_month')} AS year_month",
        "top_tin AS practice",
        "top_npi AS provider",
        "panel_size",
        "practice_size",
        "panel_size / practice_size AS share",
        f"rank() OVER ({practice_partition} ORDER BY panel_size DESC) AS panel_rank",
    )


def build_attribution_spells(attributed_months: DataFrame) -> DataFrame:
    """Build each person's continuous spells with one practice and provider, including each spell's start reason."""
    person_window = "OVER (PARTITION BY person_id ORDER BY from_month)"
    spells = find_consecutive_spans(attributed_months, "top_tin", "top_npi").selectExpr(
        "*",
        f"lag(top_tin) {person_window} AS previous_practice",
        f"lead(from_month) {person_window} IS NULL AS is_last",
    )
    return spells.selectExpr(
        "person_id",
        f"{month_start('from_month')} AS valid_from",
        f"last_day({month_start('to_month')}) AS valid_to",
        "top_tin AS practice",
        "top_npi AS provider",
        """CASE WHEN gap_months IS NULL THEN 'first'
                WHEN gap_months > 0 THEN 'return'
                WHEN NOT top_tin <=> previous_practice THEN 'practice_change'
                ELSE 'provider_change' END AS start_reason""",
        "previous_practice",
        "is_last",
    )


def build_practice_scorecard(
    attributed_months: DataFrame, governed_months: DataFrame
) -> DataFrame:
    """Summarize size, risk and December-to-January patient retention by ACO, year and practice."""
    aco_year_keys = ["aco_id", "calendar_year"]
    practice_keys = ["aco_id", "calendar_year", "practice"]
    person_months = attributed_months.selectExpr(
        "*",
        "lead(struct(enroll_month, aco_id, top_tin)) OVER (PARTITION BY person_id ORDER BY enroll_month) AS next",
    ).selectExpr(
        "aco_id",
        "year(enroll_month) AS calendar_year",
        "top_tin AS practice",
        "person_id",
        f"coalesce({MONTHLY_SCORE}, {TYPE_SCORE}) AS score",
        """CASE WHEN month(enroll_month) != 12 THEN NULL
                WHEN next.enroll_month = add_months(enroll_month, 1) AND next.aco_id = aco_id
                THEN IF(next.top_tin <=> top_tin, 'stayed', 'moved') ELSE 'departed' END AS fate""",
    )
    outcome_exprs = {
        outcome: f"count_if(fate = '{outcome}')"
        for outcome in ("stayed", "moved", "departed")
    }
    agg_exprs = {
        "member_months": "count(*)",
        "scored_months": "count(score)",
        "score_sum": "sum(score)",
        **outcome_exprs,
    }
    # The rows are already partitioned by person, so this first aggregation needs no shuffle.
    person_totals = aggregate_by_keys(
        person_months, [*practice_keys, "person_id"], **agg_exprs
    )
    practice_totals = aggregate_by_keys(
        person_totals,
        practice_keys,
        persons="count(*)",
        **{name: f"sum({name})" for name in agg_exprs},
    )

    governed_januaries = governed_months.filter("month(enroll_month) = 1")
    years_with_followup = governed_januaries.selectExpr(
        "aco_id", "year(enroll_month) - 1 AS calendar_year", "true AS followed"
    )
    aco_year_window = f"OVER (PARTITION BY {', '.join(aco_year_keys)})"
    with_aco_mean = practice_totals.selectExpr(
        "*",
        f"try_divide(double(sum(score_sum) {aco_year_window}), sum(scored_months) {aco_year_window}) AS overall_mean",
    )
    return with_aco_mean.join(years_with_followup, aco_year_keys, "left").selectExpr(
        *practice_keys,
        "persons",
        "member_months",
        "scored_months",
        "try_divide(double(score_sum), scored_months) AS mean_score",
        "try_divide(mean_score, overall_mean) AS relative_risk",
        *(f"IF(followed, {outcome}, NULL) AS {outcome}" for outcome in outcome_exprs),
    )


def shared_patients(services: DataFrame, min_shared: int) -> DataFrame:
    """Find provider pairs sharing at least ``min_shared`` patients in a performance year. The result is exact.

    A patient with many providers would generate a quadratic number of pairs, so this uses prefix filtering:
    each provider's ``min_shared - 1`` patients with the most providers (the suffix) are excluded from candidate
    generation. A qualifying pair still matches on its shared patient with the fewest providers, who cannot be
    in either suffix. Suffix patients are then looked up for the candidate pairs to complete the counts.
    """
    if min_shared < 1:
        raise ValueError("Providers must share at least one patient")
    year_col = "performance_year"
    patient_keys = [year_col, "bene_mbi_id"]
    provider_keys = [year_col, "npi_used"]
    visit_keys = [year_col, "npi_used", "bene_mbi_id"]
    visits = checkpoint(
        services.filter("pcs_count > 0").select(visit_keys).dropna().distinct()
    )
    multi_provider_patients = checkpoint(
        aggregate_by_keys(visits, patient_keys, providers="count(*)").filter(
            "providers > 1"
        )
    )
    shared_visits = checkpoint(visits.join(multi_provider_patients, patient_keys))
    suffix_visits = checkpoint(
        first_per_key(
            shared_visits, provider_keys, "providers DESC, bene_mbi_id", min_shared - 1
        ).select(visit_keys)
    )

    prefix_matches = candidate_pairs(
        shared_visits.join(suffix_visits, visit_keys, "left_anti"),
        patient_keys,
        "npi_used",
        "providers",
    )
    provider_profiles = aggregate_by_keys(
        visits, provider_keys, patients="count(*)"
    ).join(
        aggregate_by_keys(
            suffix_visits, provider_keys, aside="collect_list(bene_mbi_id)"
        ),
        provider_keys,
        "left",
    )
    pairs = aggregate_by_keys(prefix_matches, [year_col, "a", "b"], met="count(*)")
    for side in "ab":
        side_profiles = provider_profiles.selectExpr(
            year_col,
            f"npi_used AS {side}",
            f"patients AS patients_{side}",
            f"coalesce(aside, array()) AS aside_{side}",
        )
        pairs = pairs.join(side_profiles, [year_col, side])

    pair_cols = [year_col, "a", "b", "patients_a", "patients_b", "met"]
    suffix_lookups = pairs.selectExpr(
        "*", "explode_outer(array_union(aside_a, aside_b)) AS bene_mbi_id"
    ).selectExpr(
        *pair_cols,
        "bene_mbi_id",
        "IF(array_contains(aside_a, bene_mbi_id), b, a) AS npi_used",
    )
    return (
        aggregate_by_keys(
            suffix_lookups.join(shared_visits, visit_keys, "left"),
            pair_cols,
            shared_patients="met + count(providers)",
        )
        .filter(f"shared_patients >= {min_shared}")
        .selectExpr(
            year_col,
            "a AS npi_a",
            "b AS npi_b",
            "shared_patients",
            "patients_a",
            "patients_b",
            "shared_patients / (patients_a + patients_b - shared_patients) AS overlap",
        )
    )


def compare_alignment_to_attribution(attributed_listings: DataFrame) -> DataFrame:
    """Compare the chosen and attributed practice and provider for each voluntarily aligned person and month."""
    with_status = attributed_listings.filter(
        "in_va_max = 1 OR va_selection_only = '1'"
    ).selectExpr(
        "person_id",
        "aco_id",
        "va_selection_only <=> '1' AS selection_only",
        "va_tin AS chosen_practice",
        "va_npi AS chosen_provider",
        "top_tin AS attributed_practice",
        "top_npi AS attributed_provider",
        """CASE WHEN top_tin IS NULL THEN 'unattributed' WHEN va_tin IS NULL THEN 'choice_missing'
                WHEN va_tin != top_tin THEN 'other_practice' WHEN va_npi = top_npi THEN 'same_provider'
                ELSE 'same_practice' END AS status""",
        "first_month",
        "months",
    )
    person_col, *other_cols = with_status.drop("first_month", "months").columns
    return explode_masked_months(with_status).select(
        person_col, "enroll_month", *other_cols
    )
