"""Test CSV ingestion against a line-by-line reference loader. All files are synthetic."""

from collections import Counter

import pytest

from rosterflow import cli
from rosterflow.plans.output import Output
from rosterflow.schemas import REPORT_TABLES
from rosterflow.sources.inbox import Inbox
from rosterflow.sources.inputs import Source
from tests.expected import row_multiset
from tests.made_up import Q1, Q2, Q3, Q4, format_csv_lines, file_name
from tests.plain_loader import load_inbox, get_loaded_rows


def assert_inbox_loaded(output: Output, source: str):
    files = load_inbox(source)
    for table in REPORT_TABLES:
        assert row_multiset(output.table(table).read()) == row_multiset(
            get_loaded_rows(files, table)
        )
    assert row_multiset(output.table("loaded_files").read()) == Counter(
        (
            file.path,
            file.name,
            file.table,
            file.status,
            len(file.rows),
            len(file.bad_lines),
        )
        for file in files
    )
    quarantined_rows = output.table("quarantine").read().collect()
    rejected_paths = {
        row.file_path
        for row in quarantined_rows
        if row.reason.startswith("header lacks")
    }
    assert rejected_paths == {file.path for file in files if file.status == "rejected"}
    bad_line_counts = {
        (row.file_path, row.line_text): row.copies
        for row in quarantined_rows
        if row.file_path not in rejected_paths
    }
    assert bad_line_counts == Counter(
        (file.path, line) for file in files for line in file.bad_lines
    )


def deliver(directory, report: str, *mbis: str):
    directory.mkdir(parents=True, exist_ok=True)
    lines = format_csv_lines(
        "raw_underserved", [{"bene_mbi_id": mbi, "adi_natrank": "007"} for mbi in mbis]
    )
    (directory / file_name(report, "raw_underserved")).write_text("\r\n".join(lines))


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def write_edge_case_files(inbox_dir):
    deliver(inbox_dir, Q1, "PLAIN")
    deliver(inbox_dir / "_late" / ".deep [1]", Q2, "LATE")
    (inbox_dir / file_name(Q3, "raw_underserved")).touch()
    (inbox_dir / f"._{file_name(Q4)}").write_text("left by a file browser")
    (inbox_dir / "_SUCCESS").touch()


def get_load_summary(spark, output_dir: str) -> tuple[Counter, Counter]:
    status_df = Output(spark, output_dir).table("loaded_files").read().select("status")
    return row_multiset(status_df), row_multiset(
        Source(spark, output_dir).table("raw_underserved").select("bene_mbi_id")
    )


def test_load_reads_hidden_directories_and_records_empty_or_hidden_files(
    spark, tmp_path
):
    write_edge_case_files(tmp_path / "inbox")
    assert (
        cli.main(
            ["load", "--inbox", f"{tmp_path}/inbox", "--output", f"{tmp_path}/raw"]
        )
        == 0
    )
    expected_statuses = {("loaded",): 2, ("rejected",): 2, ("skipped",): 1}
    assert get_load_summary(spark, f"{tmp_path}/raw") == (
        expected_statuses,
        {("PLAIN",): 1, ("LATE",): 1},
    )
    quarantine_df = Output(spark, f"{tmp_path}/raw").table("quarantine").read()
    assert row_multiset(quarantine_df.select("reason")) == {
        ("empty, or hidden by its name",): 2
    }


def test_watch_mode_records_every_file_and_loads_empty_file_once_populated(
    spark, tmp_path, monkeypatch
):
    inbox_dir = tmp_path / "inbox"
    output_dir = f"{tmp_path}/raw"
    inbox_dir.mkdir()

    def simulate_events_between_polls():
        yield write_edge_case_files(inbox_dir)
        assert get_load_summary(spark, output_dir)[0] == {
            ("loaded",): 2,
            ("rejected",): 2,
            ("skipped",): 1,
        }
        yield deliver(inbox_dir, Q3, "FILLED")
        yield
        raise KeyboardInterrupt

    events = simulate_events_between_polls()
    monkeypatch.setattr(cli, "sleep", lambda _: next(events))
    with pytest.raises(KeyboardInterrupt):
        cli.main(["load", "--watch", "--inbox", str(inbox_dir), "--output", output_dir])
    assert get_load_summary(spark, output_dir)[1] == {
        ("PLAIN",): 1,
        ("LATE",): 1,
        ("FILLED",): 1,
    }
    assert Output(spark, output_dir).table("loaded_files").version.number == 2


def test_jvm_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    command_types = []
    original_send = client.send_command
    monkeypatch.setattr(
        client,
        "send_command",
        lambda command, **kwargs: command_types.append(command[0])
        or original_send(command, **kwargs),
    )

    def count_jvm_calls(num_files: int) -> int:
        for i in range(num_files):
            (directory := tmp_path / f"{num_files}/a{i % 3}/_b{i % 2}/c/d").mkdir(
                parents=True, exist_ok=True
            )
            (directory / f"note {i}.txt").write_text("no report" * (i % 50 == 0))
        command_types.clear()
        assert (
            Inbox.from_folder(spark, f"{tmp_path}/{num_files}").headers.count()
            == num_files
        )
        return command_types.count("c")

    assert count_jvm_calls(6) + 20 > count_jvm_calls(3000)
