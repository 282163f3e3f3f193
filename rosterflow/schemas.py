"""Input table schemas. Raw columns are all strings; the types here apply after staging."""

from collections.abc import Iterable

STRING = "string"
INT = "int"
DATE = "date"
SCORE = "decimal(38,14)"
AMOUNT = "decimal(38,2)"

WINDOW_MONTHS = 12
NUM_CONDITIONS = 120

ENROLL_FLAGS = tuple(f"enrollflag{n}" for n in range(1, WINDOW_MONTHS + 1))
CONDITION_FLAGS = tuple(f"hcc_col_{n}" for n in range(1, NUM_CONDITIONS + 1))
MONTHLY_SCORES = tuple(f"bene_rsk_r_scre_{n:02}" for n in range(1, WINDOW_MONTHS + 1))

# Each series of numbered columns is packed into one array column for shuffles, under these names.
COLUMN_SERIES = {
    "enrollflags": ENROLL_FLAGS,
    "hcc_cols": CONDITION_FLAGS,
    "bene_rsk_r_scres": MONTHLY_SCORES,
}

# Enrollment types 1 to 4 are end-stage renal disease, disabled, aged dual and aged non-dual.
ENROLLMENT_TYPES = (1, 2, 3, 4)
TYPE_SCORES = ("esrd_score", "dis_score", "agdu_score", "agnd_score")
DEMOGRAPHIC_SCORES = tuple(f"dem_{name}" for name in TYPE_SCORES)

# In order: plurality of care elsewhere, coverage lapse, private plan, non-US residence, other program, no visit found.
TURNOVER_REASONS = (
    "plur_r05",
    "ab_r01",
    "hmo_r03",
    "no_us_r02",
    "mdm_r04",
    "nofnd_r06",
)

# Metadata columns added by the loader; they are not in the delivered files.
FILE_COLUMNS = ("directory_name", "file_name")


def _columns_of_type(data_type: str, names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


_FILE_SCHEMA = _columns_of_type(STRING, FILE_COLUMNS)
PERSON_SCHEMA = {
    **_columns_of_type(
        STRING,
        [
            "bene_mbi_id",
            "bene_hic_num",
            "bene_1st_name",
            "bene_last_name",
            "bene_sex_cd",
        ],
    ),
    **_columns_of_type(DATE, ["bene_brth_dt", "bene_death_dt"]),
}
UNDERSERVED_MEASURES = {
    **_columns_of_type(INT, ["adi_natrank", "bene_lis_status", "bene_dual_status"]),
    **_columns_of_type(SCORE, ["bene_psnyrs_lis_dual", "bene_psnyrs"]),
}

# Schemas of the six tables in an assignment list report, with columns in source file order.
REPORT_TABLES: dict[str, dict[str, str]] = {
    "raw_assigned": {
        **PERSON_SCHEMA,
        **_columns_of_type(
            STRING, ["geo_ssa_cnty_cd_name", "geo_ssa_state_name", "state_county_cd"]
        ),
        "in_va_max": INT,
        **_columns_of_type(STRING, ["va_tin", "va_npi"]),
        **_columns_of_type(INT, ["cba_flag", "assignment_type", "assigned_before"]),
        "asg_status": STRING,
        "partd_months": INT,
        **_columns_of_type(INT, ENROLL_FLAGS),
        "hcc_version": STRING,
        **_columns_of_type(INT, CONDITION_FLAGS),
        **_columns_of_type(SCORE, MONTHLY_SCORES + TYPE_SCORES + DEMOGRAPHIC_SCORES),
        **_columns_of_type(INT, ["new_enrollee", "lti_status", "bene_race_cd"]),
        "bene_psnyrs_dual": SCORE,
        **_FILE_SCHEMA,
    },
    "raw_practices": {
        **PERSON_SCHEMA,
        "master_id": STRING,
        "b_em_line_cnt_t": INT,
        **_FILE_SCHEMA,
    },
    "raw_providers": {
        **PERSON_SCHEMA,
        "master_id": STRING,
        "npi_used": STRING,
        "pcs_count": INT,
        **_FILE_SCHEMA,
    },
    "raw_turnover": {
        **PERSON_SCHEMA,
        **_columns_of_type(INT, TURNOVER_REASONS),
        **_FILE_SCHEMA,
    },
    "raw_assignable": {**PERSON_SCHEMA, "va_selection_only": STRING, **_FILE_SCHEMA},
    "raw_underserved": {"bene_mbi_id": STRING, **UNDERSERVED_MEASURES, **_FILE_SCHEMA},
}

# File name suffix for each report table.
FILE_SUFFIXES = {
    "raw_assigned": "_1-1.csv",
    "raw_practices": "_1-2.csv",
    "raw_providers": "_1-4.csv",
    "raw_turnover": "_1-5.csv",
    "raw_assignable": "_1-6.csv",
    "raw_underserved": "_1-9.csv",
}

CALENDAR_SCHEMA = {
    "performance_year": INT,
    "report_year": INT,
    "file_period": STRING,
    "period_start_date": DATE,
    "period_end_date": DATE,
    "priority": INT,
    "file_type": STRING,
}

# Expected columns of each input table, and the types they are read as.
INPUT_TABLES: dict[str, dict[str, str]] = {
    **{
        table: _columns_of_type(STRING, columns)
        for table, columns in REPORT_TABLES.items()
    },
    "report_calendar": CALENDAR_SCHEMA,
    "raw_crosswalk": _columns_of_type(
        STRING, ["prvs_num", "crnt_num", "file_name", "file_date"]
    ),
    "inbox_lines": {"file_path": STRING, "line_no": "bigint", "line_text": STRING},
    "feed_member_months": _columns_of_type(
        STRING, ["bene_mbi_id", "bene_member_month"]
    ),
    "coverage_spans": {"bene_mbi_id": STRING, "span_start": DATE, "span_end": DATE},
}

# Columns that default to null when missing. A prebuilt id mapping has no source files.
OPTIONAL_COLUMNS = {"raw_crosswalk": ("file_name", "file_date")}

BUILD_INPUTS = (*REPORT_TABLES, "report_calendar", "raw_crosswalk")


def required_file_columns(table: str) -> list[str]:
    """Return the columns required in a delivered file for this report table."""
    return [name for name in REPORT_TABLES[table] if name not in FILE_COLUMNS]
