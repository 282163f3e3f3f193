"""Tests for the full build and its CLI. The inputs are synthetic."""

import pyarrow.parquet as pq
import pytest

from rosterflow.audits.data_tests import resolve_severities
from rosterflow.cli import main
from rosterflow.sources.inputs import Source
from tests.expected import row_multiset
from tests.made_up import Q1, Q4, UNCLASSIFIED, InputsBuilder, file_name


def test_reads_catalog_inputs_with_different_table_names_and_schemas(spark):
    spark.sql("CREATE SCHEMA landing")
    spark.sql(
        "SELECT 202501 AS BENE_MEMBER_MONTH, 'x' AS note, 'A' AS Bene_Mbi_Id"
    ).write.saveAsTable("landing.feed")
    source = Source(spark, "catalog:landing", {"feed_member_months": "feed"})
    assert row_multiset(source.table("feed_member_months")) == {("A", "202501"): 1}
    assert row_multiset(spark.sql(source.query("feed_member_months"))) == {
        ("A", "202501"): 1
    }


def test_rejects_invalid_severity_settings():
    with pytest.raises(ValueError, match="no data test"):
        resolve_severities(overrides={"misspelt": "warn"})
    with pytest.raises(ValueError, match="Severity must be"):
        resolve_severities("fatal")


def test_cli_test_command_reports_all_results_before_failing(spark, tmp_path, capsys):
    inputs = InputsBuilder()
    inputs.enroll("A", Q1, UNCLASSIFIED)
    command = ["test", "--input", inputs.write(tmp_path)]
    assert main(command) == 1
    assert capsys.readouterr().out.count("pass") == 9
    assert main([*command, "--test-severity", "unplaced_deliveries=warn"]) == 0
