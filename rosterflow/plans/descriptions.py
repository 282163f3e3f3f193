"""Descriptions of the published relations and their columns, which the build registers as catalog comments."""

from rosterflow.schemas import (
    CONDITION_FLAGS,
    DEMOGRAPHIC_SCORES,
    ENROLL_FLAGS,
    MONTHLY_SCORES,
    TYPE_SCORES,
)

RELATION_DESCRIPTIONS = {
    "stage_assigned": "Every delivered roster row, typed and tagged with its delivery.",
    "stage_practices": "Services per beneficiary and practice in every delivery, typed.",
    "stage_providers": "Services per beneficiary, practice and provider in every delivery, typed.",
    "stage_turnover": "The beneficiaries that each quarterly delivery reports as dropped, and why, typed.",
    "stage_assignable": "The beneficiaries who could be assigned in every delivery, typed.",
    "stage_underserved": "Deprivation, subsidy and person-years per beneficiary in every delivery, typed.",
    "report_calendar": "The window and priority of each scheduled report, as supplied.",
    "file_parameters": "The window and priority of every report that can be placed, with derived benchmarks.",
    "governing_file": "The one roster file that says who was enrolled with each organisation in each month.",
    "assignment_history": "Every reported version of every beneficiary month, enriched and ranked by precedence.",
    "governed_history": "One row per listed id and month, from the governing file alone, enrolled or not.",
    "settlement_population": "Every row of every year-end settlement roster, with the details of its delivery.",
    "enrollment": "One row per listed id and enrolled month, with the values of the governing file.",
    "provider_attribution": "The practice and provider of each person and enrolled month, under the current id.",
}

_ENROLLMENT_TYPE_LABELS = (
    "end-stage renal disease",
    "disabled",
    "aged dual",
    "aged non-dual",
)
_FLAG_DESCRIPTION = "0 not eligible, " + ", ".join(
    f"{code} {label}" for code, label in enumerate(_ENROLLMENT_TYPE_LABELS, 1)
)
_NULL_COLUMN_DESCRIPTION = (
    "Always null: the layout has this column, but the reports have nothing for it."
)

# A column has the same description in every relation. Columns that share a description share a space-separated key.
_GROUPED_DESCRIPTIONS = {
    "bene_mbi_id current_bene_mbi_id": "The beneficiary id exactly as the file lists it. It is not crosswalked.",
    "person_id member_id patient_id": "The current id of the person, at the end of any chain of id changes.",
    "bene_hic_num": "The legacy claim number.",
    "bene_1st_name bene_first_name": "First name.",
    "bene_last_name": "Last name.",
    "bene_sex_cd": "Sex code: 1 or 2, or 0 if unknown.",
    "bene_brth_dt bene_birth_date": "Date of birth; null if unreadable.",
    "bene_death_dt bene_death_date": "Date of death, if known. It does not end enrollment; only the flags do.",
    "bene_race_cd": "Race code.",
    "geo_ssa_cnty_cd_name": "County of residence.",
    "geo_ssa_state_name": "State of residence.",
    "state_county_cd": "The code of state and county.",
    "in_va_max": "1 if the beneficiary aligned voluntarily.",
    "va_tin": "The practice chosen by voluntary alignment.",
    "va_npi": "The provider chosen by voluntary alignment.",
    "va_selection_only": "1 if assigned by voluntary alignment alone, as text.",
    "cba_flag": "1 if assigned on the basis of claims.",
    "assignment_type": "The step of the assignment method that assigned the beneficiary.",
    "assigned_before": "1 if assigned in an earlier report.",
    "asg_status": "Whether newly assigned.",
    "partd_months": "Months of drug cover in the window.",
    "enroll_flag": f"Enrollment type in the month: {_FLAG_DESCRIPTION}.",
    "hcc_version": "The version of the condition list that the condition flags follow.",
    "new_enrollee": "1 if new to the programme, and so scored without conditions.",
    "lti_status": "1 if in long-term institutional care.",
    "bene_psnyrs_dual": "The fraction of the year with dual eligibility.",
    "master_id": "The practice, by its tax id.",
    "npi_used": "The provider, by their national id.",
    "b_em_line_cnt_t": "Primary care services at the practice.",
    "pcs_count": "Primary care services by the provider at the practice.",
    "top_tin payer_attributed_provider_practice": "The practice with the most services in the same delivery.",
    "top_npi payer_attributed_provider": "The provider with the most services at that practice.",
    "tin_em_count": "Services at the top practice.",
    "npi_em_count": "Services by the top provider.",
    "plur_r05": "1 if dropped because most care was elsewhere.",
    "ab_r01": "1 if dropped because cover lapsed.",
    "hmo_r03": "1 if dropped for joining a private plan.",
    "no_us_r02": "1 if dropped for living abroad.",
    "mdm_r04": "1 if dropped for being in another scheme.",
    "nofnd_r06": "1 if dropped because no visit was found.",
    "adi_natrank": "National rank of area deprivation, from 1 to 100.",
    "bene_lis_status": "1 if the beneficiary has the low-income subsidy.",
    "bene_dual_status": "1 if the beneficiary has dual eligibility.",
    "bene_psnyrs_lis_dual": "The fraction of the year with the subsidy or dual eligibility.",
    "bene_psnyrs": "Person-years: the fraction of the year for which the beneficiary was eligible.",
    "directory_name": "The folder that the file was delivered in.",
    "file_name": "The delivered file that the row stands for or comes from.",
    "aco_id": "The organisation that the file was sent to.",
    "file_type": "QALR or AALR on the rows of a file; the kind of report in the calendar and the parameters.",
    "alr_file_type": "The kind of report: initial, quarterly, benchmark or settlement.",
    "file_period": "The quarter or year that the report is for.",
    "performance_year": "The performance year that the report belongs to.",
    "t_stamp": "The version stamp of the delivery; greater is later.",
    "iteration": "The version stamp followed by the number of the report table.",
    "delivery_id": "The part of the file name that all tables of one delivery share.",
    "is_latest_delivery": "Whether no settlement of this organisation and year has a greater stamp.",
    "report_year": "The year that the report describes.",
    "period_start_date": "The first day of the window of the report; null if it cannot be placed.",
    "period_end_date file_date ingest_datetime": "The last day of the window of the report.",
    "priority": "Precedence within the performance year; lower wins. Settlements have none.",
    "parameter_source": "seed for a calendar row, derived for a delivered benchmark that the calendar lacks.",
    "enroll_month enrollment_start_date": "The first day of the month.",
    "enrollment_end_date": "The last day of the month.",
    "bene_member_month year_month": "The month as YYYYMM.",
    "month_number": "The place of the month in the window of the report, from 1 to 12.",
    "row_number": "Precedence among all rows of this id and month; 1 counts.",
    "payer plan data_source": "Always medicare.",
    "payer_attributed_provider_organization payer_attributed_provider_lob last_run": _NULL_COLUMN_DESCRIPTION,
    **{
        f"custom_attributed_provider{suffix}": _NULL_COLUMN_DESCRIPTION
        for suffix in ("", "_practice", "_organization", "_lob")
    },
    **{
        name: f"Enrollment type in month {n} of the window: {_FLAG_DESCRIPTION}."
        for n, name in enumerate(ENROLL_FLAGS, 1)
    },
    **{
        name: f"1 if the beneficiary has condition {n} of the list."
        for n, name in enumerate(CONDITION_FLAGS, 1)
    },
    **{
        name: f"Risk score in month {n} of the window."
        for n, name in enumerate(MONTHLY_SCORES, 1)
    },
    **{
        name: f"Risk score as {label}."
        for name, label in zip(TYPE_SCORES, _ENROLLMENT_TYPE_LABELS, strict=True)
    },
    **{
        name: f"Demographic risk score as {label}."
        for name, label in zip(DEMOGRAPHIC_SCORES, _ENROLLMENT_TYPE_LABELS, strict=True)
    },
}
COLUMN_DESCRIPTIONS = {
    name: description
    for names, description in _GROUPED_DESCRIPTIONS.items()
    for name in names.split()
}
