"""Test parsing of numbers, dates and file names. The edge-case values are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from rosterflow.functions.casts import try_cast_as
from rosterflow.operators.deliveries import catalog_files
from rosterflow.operators.report_calendar import standard_calendar
from rosterflow.operators.staging import stage
from rosterflow.plans.staging import stage_assigned
from rosterflow.schemas import AMOUNT, DATE, INT, SCORE
from tests.expected import row_multiset
from tests.made_up import make_arrow_table, make_calendar_year

PARSING_CASES = {
    INT: {
        **{
            "0": 0,
            " 12 ": 12,
            "+7": 7,
            "-3": -3,
            "0" * 40 + "1": 1,
            "2147483647": 2147483647,
        },
        **dict.fromkeys(
            ["", " ", "Y", "+", "1.0", "1e2", "1,204", "\t1", "1\n", "１", "2147483648"]
        ),
    },
    SCORE: {
        "0.12345678901234": Decimal("0.12345678901234"),
        "123456789012345678901234.00000000000001": Decimal(
            "123456789012345678901234.00000000000001"
        ),
        "-0.000000000000005": Decimal("-0.00000000000001"),
        **dict.fromkeys([" .5 ", "5e-1", "+0.05E+1"], Decimal("0.5")),
        **dict.fromkeys(
            ["0.", "0e99", "1e-400", "1e-999999999", "0.000000000000004"], Decimal(0)
        ),
        **dict.fromkeys(["", ".", "NaN", "1d", "1e24", "1e999999999", "１", "1\t"]),
    },
    AMOUNT: {"10.005": Decimal("10.01"), "*": None},
    DATE: {
        **dict.fromkeys(["07/04/1950", "7/4/1950", " 07/4/1950 "], date(1950, 7, 4)),
        **dict.fromkeys(
            [
                "1950-07-04",
                "07/04/50",
                "007/4/1950",
                "02/30/1950",
                "1/1/0000",
                "7/4/1950\n",
                "",
            ]
        ),
    },
}


@pytest.mark.parametrize("kind", PARSING_CASES)
def test_try_cast_parses_valid_values_and_nulls_invalid_ones(spark, kind):
    raw_df = spark.createDataFrame(
        [(text,) for text in PARSING_CASES[kind]], "text string"
    )
    assert (
        dict(raw_df.selectExpr("text", try_cast_as("text", kind)).collect())
        == PARSING_CASES[kind]
    )


@pytest.mark.parametrize(
    ("date_format", "text"),
    [
        ("YYYY-MM-DD", "1950-07-04"),
        ("YYYYMMDD", "19500704"),
        ("YYYY-MM-DD HH:MI:SS", "1950-07-04 23:59:00"),
    ],
)
def test_date_format_is_configurable(spark, date_format, text):
    raw_df = spark.createDataFrame(
        make_arrow_table(
            "raw_assignable", [{"bene_brth_dt": text, "bene_death_dt": "07/04/1950"}]
        )
    )
    row = stage(raw_df, "raw_assignable", date_format=date_format).first()
    assert (row.bene_brth_dt, row.bene_death_dt) == (date(1950, 7, 4), None)


def test_staging_fails_only_on_unparseable_numbers_by_default(spark):
    def stage_row(raw_count: str):
        raw_table = make_arrow_table(
            "raw_practices", [{"b_em_line_cnt_t": raw_count, "bene_brth_dt": "never"}]
        )
        return stage(spark.createDataFrame(raw_table), "raw_practices").first()

    assert stage_row("  ").b_em_line_cnt_t is None
    with pytest.raises(
        SparkRuntimeException, match="b_em_line_cnt_t holds an unreadable int: N/A"
    ):
        stage_row("N/A")


def test_parses_period_year_type_and_stamp_from_file_name(spark):
    expected_fields = {
        "P.A1.ACO.QALR.2025Q3.D259999.T031_1-1.csv": (
            "2025Q3",
            "2025",
            "quarterly",
            "T031",
        ),
        "P.A1.ACO.AALR.D259999.T000_1-1.csv": ("Y2025", "2025", "initial", "T000"),
        "P.A1.ACO.AALR.Y2025.D259999.T000_1-1.csv": (
            "Y2025",
            "2025",
            "settlement",
            "T000",
        ),
        "P.A1.ACO.AALR.Y2021.D259999.T111_1-1.csv": (
            "Y2021",
            "2025",
            "benchmark",
            "T111",
        ),
        "P.A1.ACO.AALR.Y2026.D259999.T222_1-1.csv": ("Y2026", "2025", None, "T222"),
        "P.A1.ACO.AALR.2025Q3.D259999.T030_1-1.csv": ("2025Q3", "2025", None, "T030"),
        "roster (copy)": ("", "20", None, ""),
        None: (None, None, None, None),
    }
    catalog = catalog_files(
        spark.createDataFrame([(name,) for name in expected_fields], "file_name string")
    ).collect()
    parsed_fields = {
        row.file_name: (
            row.file_period,
            row.performance_year,
            row.alr_file_type,
            row.t_stamp,
        )
        for row in catalog
    }
    assert parsed_fields == expected_fields


def test_standard_calendar_has_nine_reports_per_year(spark):
    assert row_multiset(standard_calendar(spark)) == row_multiset(
        row for year in range(2016, 2027) for row in make_calendar_year(year)
    )


def test_roster_view_has_flat_schema(spark, sources):
    packed_df = stage_assigned(spark, sources["unruly"])
    view_df = spark.table("stage_assigned")
    assert (len(view_df.columns), view_df.count()) == (183, packed_df.count())
