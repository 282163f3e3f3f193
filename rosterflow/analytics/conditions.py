"""HCC condition analytics: prevalence, co-occurrence and recapture gaps."""

from pyspark.sql import DataFrame

from rosterflow.functions.months import last_offset
from rosterflow.operators.relational import first_per_key, aggregate_by_keys
from rosterflow.schemas import NUM_CONDITIONS

CONDITION_COLUMNS = ["hcc_version", "hcc_cols"]

# Condition numbers (1-based, ascending) whose flag is exactly 1.
PRESENT_CONDITIONS = (
    f"filter(sequence(1, {NUM_CONDITIONS}), number -> hcc_cols[number - 1] = 1)"
)


def get_year_end_records(person_listings: DataFrame) -> DataFrame:
    """Return the listing that covers each person's last enrolled month in each ``calendar_year``."""
    first_year_mask = "(shiftleft(1, 12 - first_month % 12) - 1)"
    yearly_listings = person_listings.selectExpr(
        "*",
        f"""stack(2, int(first_month div 12), months & {first_year_mask},
                     int(first_month div 12) + 1, months & ~{first_year_mask}) AS (calendar_year, in_year)""",
    ).filter("in_year != 0")
    return first_per_key(
        yearly_listings,
        ["person_id", "calendar_year"],
        f"first_month + {last_offset('in_year')} DESC",
    )


def compute_prevalence(records: DataFrame) -> DataFrame:
    """Compute each condition's prevalence by ACO, year and HCC version. Null flags are excluded as unknown."""
    group_keys = ["aco_id", "calendar_year", "hcc_version"]
    # Most people share a flag pattern with others, so pre-aggregate by pattern before exploding.
    pattern_counts = aggregate_by_keys(
        records, [*group_keys, "hcc_cols"], persons="count(*)"
    )
    flags = pattern_counts.selectExpr(
        *group_keys, "persons", "posexplode(hcc_cols) AS (position, flag)"
    ).filter("flag IS NOT NULL")
    return aggregate_by_keys(
        flags.selectExpr("*", "position + 1 AS condition_number"),
        [*group_keys, "condition_number"],
        persons_known="sum(persons)",
        persons_with="sum(IF(flag = 1, persons, 0))",
    ).selectExpr("*", "persons_with / persons_known AS prevalence")


def find_recapture_gaps(records: DataFrame) -> DataFrame:
    """Find each person's conditions flagged in the previous year but not the current one, under the same HCC version."""
    previous_record_expr = """
        lag(struct(calendar_year, hcc_version, hcc_cols)) OVER (PARTITION BY person_id ORDER BY calendar_year) AS was"""
    return (
        records.selectExpr("*", previous_record_expr)
        .filter(
            "was.calendar_year = calendar_year - 1 AND was.hcc_version = hcc_version"
        )
        .selectExpr("*", "posexplode(was.hcc_cols) AS (position, flag)")
        .filter("flag = 1 AND hcc_cols[position] = 0")
        .selectExpr(
            "person_id",
            "calendar_year",
            "position + 1 AS condition_number",
            "hcc_version",
            "aco_id",
            "top_tin AS practice",
        )
    )


def compute_co_occurrence(records: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and lift for each pair of conditions.

    Builds the upper triangle of a 121 x 121 co-occurrence matrix per year and HCC version. A sentinel condition 0
    is added to every record, so the diagonal holds the per-condition counts and cell (0, 0) the total record count.
    """
    group_keys = ["calendar_year", "hcc_version"]
    records_with_flags = records.filter("array_max(hcc_cols) IS NOT NULL")
    matrix_entries = (
        aggregate_by_keys(
            records_with_flags, [*group_keys, "hcc_cols"], persons="count(*)"
        )
        .selectExpr(
            *group_keys, "persons", f"array_prepend({PRESENT_CONDITIONS}, 0) AS present"
        )
        .selectExpr("*", "posexplode(present) AS (position, condition_a)")
        .selectExpr(
            "*",
            f"explode(slice(present, position + 1, IF(position = 0, 1, {NUM_CONDITIONS}))) AS condition_b",
        )
    )
    pair_keys = [*group_keys, "condition_a", "condition_b"]

    def diagonal_count_expr(*partition_cols: str) -> str:
        return f"max(IF(condition_a = condition_b, persons_both, 0)) OVER (PARTITION BY {', '.join([*group_keys, *partition_cols])})"

    return (
        aggregate_by_keys(matrix_entries, pair_keys, persons_both="sum(persons)")
        .repartition(*group_keys)
        .selectExpr(
            "*",
            f"{diagonal_count_expr('condition_a')} AS persons_a",
            f"{diagonal_count_expr('condition_b')} AS persons_b",
            f"{diagonal_count_expr()} AS persons",
        )
        .filter("condition_a < condition_b")
        .selectExpr(
            "*",
            "double(persons_both) * persons / (double(persons_a) * persons_b) AS lift",
        )
    )
