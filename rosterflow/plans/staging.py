"""Jobs that cast a report table to its schema and register it as a temporary view.

Casting is lenient by default so that dirty data can be inspected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rosterflow.functions.file_names import DELIVERY_COLUMNS
from rosterflow.functions.packing import pack
from rosterflow.operators.listings import ROSTER_VALUE_COLUMNS, roster_columns
from rosterflow.operators.staging import stage
from rosterflow.plans.output import STAGED_VIEWS
from rosterflow.plans.reports import Reports
from rosterflow.schemas import PERSON_SCHEMA
from rosterflow.sources.inputs import Input


def _create_staged_view(
    spark: SparkSession,
    source: Input,
    view: str,
    strict: bool,
    returned: Sequence[str] = (),
) -> DataFrame:
    table = STAGED_VIEWS[view]
    raw_df = Reports(spark, source).raw(table)
    staged_df = stage(raw_df, table, strict=strict)
    staged_df.createOrReplaceTempView(view)
    return stage(raw_df, table, returned, strict) if returned else staged_df


def stage_assigned(
    spark: SparkSession, source: Input, strict: bool = False
) -> DataFrame:
    """Stage the roster, preserving all 14 decimal places of its scores. The view is flat; the returned rows are packed."""
    staged_df = _create_staged_view(
        spark,
        source,
        "stage_assigned",
        strict,
        [*roster_columns(ROSTER_VALUE_COLUMNS), *DELIVERY_COLUMNS],
    )
    return pack(
        staged_df, [*PERSON_SCHEMA, "hcc_version", "file_name", *DELIVERY_COLUMNS]
    )


def stage_practices(
    spark: SparkSession, source: Input, strict: bool = False
) -> DataFrame:
    """Stage the table of services per beneficiary and practice."""
    return _create_staged_view(spark, source, "stage_practices", strict)


def stage_providers(
    spark: SparkSession, source: Input, strict: bool = False
) -> DataFrame:
    """Stage the table of services per beneficiary, practice and provider."""
    return _create_staged_view(spark, source, "stage_providers", strict)


def stage_turnover(
    spark: SparkSession, source: Input, strict: bool = False
) -> DataFrame:
    """Stage the table of dropped beneficiaries and their turnover reasons."""
    return _create_staged_view(spark, source, "stage_turnover", strict)


def stage_assignable(
    spark: SparkSession, source: Input, strict: bool = False
) -> DataFrame:
    """Stage the table of assignable and voluntarily aligned beneficiaries."""
    return _create_staged_view(spark, source, "stage_assignable", strict)


def stage_underserved(
    spark: SparkSession, source: Input, strict: bool = False
) -> DataFrame:
    """Stage the table of deprivation, subsidy and person-year measures."""
    return _create_staged_view(spark, source, "stage_underserved", strict)
