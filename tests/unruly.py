"""Generate fuzzed synthetic input tables, deliberately corrupted so that edge cases occur frequently."""

import random
from datetime import date, timedelta

from rosterflow.schemas import (
    CONDITION_FLAGS,
    DATE,
    INT,
    REPORT_TABLES,
    SCORE,
    STRING,
    required_file_columns,
)
from tests import made_up
from tests.made_up import (
    InputsBuilder,
    format_csv_lines,
    file_name,
    make_enrollment_flags,
)

BENEFICIARY_IDS = [f"{n}Z00TEST0{n:02}"[-11:] for n in range(30)] + [
    None,
    "",
    " 1Z00TEST001",
    "1z00test001",
    "Ü",
]
ACO_IDS = ["A1", "A2", "A 3/é"]
REPORTS = [
    made_up.INITIAL,
    made_up.BENCHMARK,
    made_up.Q1,
    made_up.Q2,
    made_up.Q3,
    made_up.Q3_REDELIVERY,
    made_up.Q4,
    made_up.NEXT_Q1,
    made_up.SETTLEMENT,
    made_up.SETTLEMENT_REDELIVERY,
    made_up.OLD_BENCHMARK,
    made_up.LATE_BENCHMARK,
    made_up.UNCLASSIFIED,
    "QALR.2026Q2.D269999.T0200000",
    "QALR.2026Q3.D269999.T0300000",
    "QALR.2025Q4.D250214.T0400000",
    "QALR.2026Q1.D269999.T01",
    "QALR.2025Q2.DYY9999.T0200000",
    "AALR.Y19XX.D259999.T1111111",
    "AALR.Y2027.D279999.T0000000",
    "AALR.Y20YY.DYY9999.T0000000",
    "qalr.2025q2.d259999.t0200000",
    "AALR",
]
_VALUES_BY_TYPE = {
    STRING: ["ANNA", "anna ", 'O"NEIL, JR', "ÅSA", "1", "1", "0", "", None],
    INT: [
        "0",
        "0",
        "0",
        "1",
        "1",
        " 2 ",
        "+7",
        "-1",
        "55",
        "999",
        "1.0",
        "N/A",
        "Y",
        "\t1",
        "3000000000",
        "",
        None,
    ],
    SCORE: [
        "0.12345678901234",
        "1.5",
        " 2 ",
        ".25",
        "1e-1",
        "0",
        "0.000000000000005",
        "1,204",
        "",
        None,
        None,
    ],
    DATE: [
        "05/14/2025",
        "7/4/1950",
        " 01/31/1940 ",
        "1950-07-04",
        "02/30/1950",
        "07/04/50",
        "",
        None,
        None,
    ],
    "master_id": ["000000001", "000000002", "000000003", "3", None],
    "npi_used": [
        "1900000001",
        "1900000002",
        "1900000003",
        "1900000004",
        "1900000001.0",
        None,
    ],
    "hcc_version": ["V28", "V28", "V28", "V30", None],
}


def _random_row(rng: random.Random, table: str) -> dict:
    row = {
        column: rng.choice(_VALUES_BY_TYPE.get(column, _VALUES_BY_TYPE[data_type]))
        for column, data_type in REPORT_TABLES[table].items()
    }
    if table == "raw_assigned":
        row |= make_enrollment_flags(
            "".join(rng.choice("4444321009-") * 3 for _ in range(4))
        )
        has_condition_data = rng.random() < 0.9
        row |= {
            column: "0" if has_condition_data else None for column in CONDITION_FLAGS
        }
        row |= {
            column: rng.choice(["0", "0", "1", "2", None])
            for column in CONDITION_FLAGS[::17]
            if has_condition_data
        }
    return row | {"bene_mbi_id": rng.choice(BENEFICIARY_IDS)}


def _add_reports(inputs: InputsBuilder, rng: random.Random) -> None:
    for table in REPORT_TABLES:
        file_names = [
            file_name(report, table, aco_id)
            for aco_id in ACO_IDS
            for report in REPORTS
            if rng.random() < 0.75
        ]
        for name in [*file_names, None, "renamed by hand.csv"]:
            rows = [
                _random_row(rng, table) | {"file_name": name}
                for _ in range(rng.choice([1, 8, 14, 20]))
            ]
            inputs.rows[table] += rows * 2 if rng.random() < 0.1 else rows
        rng.shuffle(inputs.rows[table])


def _corrupt_calendar(inputs: InputsBuilder) -> None:
    overrides_by_period = {
        "2025Q2": {"priority": None},
        "2026Q2": {"period_start_date": date(2025, 7, 31)},
        "2026Q3": {"period_end_date": date(2026, 4, 15)},
        "Y2023": {"priority": 2, "report_year": 2020},
    }
    for row in inputs.rows["report_calendar"]:
        row.update(overrides_by_period.get(row["file_period"], {}))


def _add_external_feeds(inputs: InputsBuilder, rng: random.Random) -> None:
    def random_date() -> date | None:
        return rng.choice(
            [
                None,
                *(date(2020, 6, 1) + timedelta(rng.randrange(2400)) for _ in range(5)),
            ]
        )

    for _ in range(24):
        inputs.change_id(
            rng.choice(BENEFICIARY_IDS[3:]),
            rng.choice(BENEFICIARY_IDS),
            rng.choice(["2029-05-01", "2030-02-01", None]),
        )
    for old_index, new_index in [(0, 1), (1, 0), (2, 4)]:
        inputs.change_id(
            BENEFICIARY_IDS[old_index], BENEFICIARY_IDS[new_index], "2029-01-01"
        )
    inputs.change_id(BENEFICIARY_IDS[2], BENEFICIARY_IDS[2], "2031-01-01")
    for _ in range(60):
        month = rng.choice(
            [
                "202412",
                "202503",
                "202507",
                "202601",
                "202513",
                "2025-03",
                "202503\n",
                None,
            ]
        )
        inputs.rows["feed_member_months"].append(
            {"bene_mbi_id": rng.choice(BENEFICIARY_IDS), "bene_member_month": month}
        )
        span = {
            "span_end": rng.choice([random_date(), date(9999, 12, 31)]),
            "span_start": random_date(),
        }
        inputs.rows["coverage_spans"].append(
            {"bene_mbi_id": rng.choice(BENEFICIARY_IDS)} | span
        )


def _add_inbox(inputs: InputsBuilder, rng: random.Random) -> None:
    for table in REPORT_TABLES:
        for i, report in enumerate(
            [made_up.Q4, made_up.Q4, made_up.Q3_REDELIVERY, made_up.NEXT_Q1, made_up.Q1]
            * 2
        ):
            columns = [*required_file_columns(table), "sender_note"]
            rng.shuffle(columns)
            rows = [_random_row(rng, table) for _ in range(rng.choice([0, 6, 12]))]
            lines = format_csv_lines(
                table, rows, columns[1:] if rng.random() < 0.15 else columns
            )
            lines += rng.sample(
                [
                    "",
                    " ",
                    "too,few",
                    lines[-1] + ",more",
                    '"never closed',
                    lines[0],
                    lines[-1],
                ],
                3,
            )
            lines[0] = rng.choice(["", "\ufeff"]) + lines[0]
            line_ending = rng.choice(["", "\r"])
            directory = rng.choice(
                [
                    "inbox",
                    "in box (new)",
                    "_held/.deep",
                    "a+b%20[1]",
                    "../up",
                    "é:" * 90,
                ]
            )
            path = f"{directory}/{i}/{file_name(report, table, ACO_IDS[i // 5])}"
            inputs.deliver(path, [line + line_ending for line in lines])
    inputs.deliver("notes.txt.gz", ["not a report"])
    inputs.deliver("inbox", [""])
    rng.shuffle(inputs.rows["inbox_lines"])


def generate_fuzzed_inputs(seed: int) -> InputsBuilder:
    inputs, rng = InputsBuilder(), random.Random(seed)
    _add_reports(inputs, rng)
    _corrupt_calendar(inputs)
    _add_external_feeds(inputs, rng)
    _add_inbox(inputs, rng)
    return inputs
