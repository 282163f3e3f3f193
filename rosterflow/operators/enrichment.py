"""Enrich roster rows with beneficiary data from a delivery's other tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rosterflow.operators.deliveries import join_file_parameters
from rosterflow.operators.hot_keys import HotKey, skew_aware_left_joins, find_hot_keys
from rosterflow.operators.listings import LISTED_KEY, with_listed_id
from rosterflow.operators.relational import first_per_key, left_joins
from rosterflow.schemas import TURNOVER_REASONS, UNDERSERVED_MEASURES

DELIVERY_KEY = ["bene_mbi_id", "delivery_id"]
TURNOVER_KEY = ["bene_mbi_id", "performance_year"]
CARE_COLUMNS = ["top_tin", "tin_em_count", "top_npi", "npi_em_count"]
SUPPLEMENT_COLUMNS = ["va_selection_only", *UNDERSERVED_MEASURES]
DETAIL_COLUMNS = [*CARE_COLUMNS, *SUPPLEMENT_COLUMNS]

_KEY_NOT_NULL = "bene_mbi_id IS NOT NULL AND delivery_id IS NOT NULL"


def top_practices(practices_df: DataFrame) -> DataFrame:
    """Return the practice with the most services per beneficiary and delivery, breaking ties by lowest id."""
    valid_df = practices_df.filter(_KEY_NOT_NULL).selectExpr(
        *DELIVERY_KEY, "master_id AS top_tin", "b_em_line_cnt_t AS tin_em_count"
    )
    return first_per_key(
        valid_df, DELIVERY_KEY, "tin_em_count DESC NULLS LAST, top_tin NULLS LAST"
    )


def top_providers(providers_df: DataFrame) -> DataFrame:
    """Return the provider with the most services per beneficiary, delivery and practice."""
    key_columns = [*DELIVERY_KEY, "master_id"]
    valid_df = providers_df.filter(
        f"{_KEY_NOT_NULL} AND master_id IS NOT NULL"
    ).selectExpr(*key_columns, "npi_used AS top_npi", "pcs_count AS npi_em_count")
    return first_per_key(
        valid_df, key_columns, "npi_em_count DESC NULLS LAST, top_npi NULLS LAST"
    )


def top_care(practices_df: DataFrame, providers_df: DataFrame) -> DataFrame:
    """Return the top practice per beneficiary and delivery with its top provider, ignoring other practices' providers."""
    top_providers_df = top_providers(providers_df).withColumnRenamed(
        "master_id", "top_tin"
    )
    return top_practices(practices_df).join(
        top_providers_df, [*DELIVERY_KEY, "top_tin"], "left"
    )


def one_per_delivery(detail: DataFrame) -> DataFrame:
    """Deduplicate a detail table by beneficiary and delivery, keeping the whole row that history ranks first."""
    value_columns = ", ".join(
        name for name in detail.columns if name not in DELIVERY_KEY
    )
    return first_per_key(detail, DELIVERY_KEY, f"struct({value_columns}) DESC")


def attach_details(listings_df: DataFrame, *detail_dfs: DataFrame) -> DataFrame:
    """Left join detail tables to listings. Each side must have at most one row per beneficiary and delivery."""
    return left_joins(listings_df, detail_dfs, DELIVERY_KEY)


def by_listed_key(detail: DataFrame) -> DataFrame:
    """Drop detail rows with a null join key and rekey the rest by ``LISTED_KEY``."""
    return with_listed_id(detail.filter(_KEY_NOT_NULL)).drop("bene_mbi_id")


def find_hot_delivery_keys(
    roster_df: DataFrame, supplement_dfs: Sequence[DataFrame]
) -> list[HotKey]:
    """Find the (beneficiary, delivery) keys that are heavily skewed in the roster or in a supplement."""
    return find_hot_keys(
        dict(
            enumerate([with_listed_id(roster_df), *map(by_listed_key, supplement_dfs)])
        ),
        LISTED_KEY,
    )


def enrich(
    roster_df: DataFrame, detail_dfs: Sequence[DataFrame], hot_keys: Sequence[HotKey]
) -> DataFrame:
    """Left join detail tables to roster rows, matching only within the same delivery.

    Duplicate keys are allowed. A roster row fans out to one row per combination of its matches, so that the data
    tests can detect the duplicates. The supplements used to find ``hot_keys`` must come first in ``detail_dfs``.
    """
    return skew_aware_left_joins(
        [with_listed_id(roster_df), *map(by_listed_key, detail_dfs)],
        LISTED_KEY,
        hot_keys,
    ).drop("listed_id")


def get_latest_turnover_reasons(
    turnover_df: DataFrame, parameters_df: DataFrame
) -> DataFrame:
    """Return the latest reported turnover reasons per beneficiary and performance year."""
    reported_df = join_file_parameters(
        turnover_df.filter("bene_mbi_id IS NOT NULL AND alr_file_type != 'settlement'"),
        parameters_df,
    )
    reason_columns = ", ".join(TURNOVER_REASONS)
    order_by = f"priority NULLS LAST, iteration DESC, file_name DESC, array({reason_columns}) DESC"
    return first_per_key(reported_df, TURNOVER_KEY, order_by).selectExpr(
        *TURNOVER_KEY, "file_name", "file_period", *TURNOVER_REASONS
    )


def attach_turnover(df: DataFrame, reasons_df: DataFrame) -> DataFrame:
    """Left join the latest turnover reasons to every row for the same beneficiary and performance year."""
    return df.join(
        reasons_df.selectExpr(*TURNOVER_KEY, *TURNOVER_REASONS), TURNOVER_KEY, "left"
    )
