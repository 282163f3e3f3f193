"""Reconcile enrollment against external sources: the organisations' enrollment spans and the claims feed."""

from pyspark.sql import DataFrame, Row

from rosterflow.functions.months import (
    first_offset,
    last_offset,
    month_index,
    month_start,
    parse_year_month,
    format_year_month,
)
from rosterflow.operators.crosswalk import resolve_person_ids
from rosterflow.operators.listings import explode_masked_months
from rosterflow.operators.relational import aggregate_by_keys, count_by_month
from rosterflow.sources.scratch import checkpoint


def _get_month_range(listings_df: DataFrame) -> Row:
    """Return the ``earliest`` and ``latest`` month index in the listings, or an empty range if there are none."""
    return listings_df.selectExpr(
        f"coalesce(min(first_month + {first_offset('months')}), 1) AS earliest",
        f"coalesce(max(first_month + {last_offset('months')}), 0) AS latest",
    ).first()


def _diff_months(
    expected_df: DataFrame, enrolled_df: DataFrame, key_col: str
) -> DataFrame:
    return (
        count_by_month({"expected": expected_df, "enrolled": enrolled_df}, [key_col])
        .filter("expected = 0 OR enrolled = 0")
        .selectExpr(
            key_col,
            "enroll_month",
            "IF(enrolled = 0, 'missing', 'unexpected') AS failure",
        )
    )


def reconcile_spans(enrolled_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Return the months found only in the spans or only in enrollment, within enrollment's month range."""
    enrolled_df = checkpoint(enrolled_df.select("bene_mbi_id", "first_month", "months"))
    earliest, latest = _get_month_range(enrolled_df)
    expected_df = (
        spans_df.filter(
            "bene_mbi_id IS NOT NULL AND coalesce(span_end, span_start) >= span_start"
        )
        .selectExpr(
            "bene_mbi_id",
            f"greatest({month_index('span_start')}, {earliest}) AS from_month",
            f"least({month_index('span_end')}, {latest}) AS to_month",
        )
        .filter("from_month <= to_month")
        .selectExpr("bene_mbi_id", "explode(sequence(from_month, to_month)) AS month")
        .selectExpr("bene_mbi_id", f"{month_start('month')} AS enroll_month")
    )
    return _diff_months(
        expected_df,
        explode_masked_months(enrolled_df.filter("bene_mbi_id IS NOT NULL")),
        "bene_mbi_id",
    )


def reconcile_claims_feed(
    resolved_df: DataFrame, feed_df: DataFrame, crosswalk_df: DataFrame
) -> DataFrame:
    """Return the person-months found only in the claims feed or only in enrollment, within the feed's month range.

    ``resolved_df`` contains enrolled listings with their ``person_id``.
    """
    valid_df = feed_df.selectExpr(
        "bene_mbi_id", f"{parse_year_month('bene_member_month')} AS month"
    ).dropna()
    yearly_masks_df = checkpoint(
        aggregate_by_keys(
            valid_df.selectExpr("*", "year(month) * 12 AS first_month"),
            ["bene_mbi_id", "first_month"],
            months="bit_or(shiftleft(1, month(month) - 1))",
        )
    )
    earliest, latest = _get_month_range(yearly_masks_df)
    in_range = f"{month_index('enroll_month')} BETWEEN {earliest} AND {latest}"
    enrolled_df = explode_masked_months(
        resolved_df.filter("bene_mbi_id IS NOT NULL")
    ).filter(in_range)
    return _diff_months(
        explode_masked_months(resolve_person_ids(yearly_masks_df, crosswalk_df)),
        enrolled_df,
        "person_id",
    ).selectExpr(
        "person_id", f"{format_year_month('enroll_month')} AS year_month", "failure"
    )
