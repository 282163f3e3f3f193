"""Test that sketch estimates stay within their stated error bounds of the exact values."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations

from rosterflow.analytics import sketches
from rosterflow.analytics.jobs import approx_distinct_beneficiaries
from rosterflow.schemas import REPORT_TABLES
from tests.made_up import Q1, InputsBuilder
from tests.outcomes import parametrize_jobs
from tests.plain_loader import read_stored_rows


def assert_within_error_bounds(
    pairs: list[tuple[int, int]], usual: float, worst: float
):
    """Assert that 95% of (estimate, exact) pairs are within relative error `usual` and all are within `worst`."""
    assert sum(
        abs(estimate - exact) > max(usual * exact, 2) for estimate, exact in pairs
    ) <= 0.05 * len(pairs)
    assert all(
        abs(estimate - exact) <= max(worst * exact, 3) for estimate, exact in pairs
    )


@parametrize_jobs("approx_distinct_beneficiaries")
def test_distinct_beneficiaries(outcome, expected):
    exact_rows = expected.build("stage_providers").rows("""
        SELECT ['practice_year', 'practice', 'year', 'all'][1 + grouping(master_id, performance_year)] AS level,
            master_id, performance_year, count(*) AS row_count, count(DISTINCT bene_mbi_id) AS ids
        FROM stage_providers WHERE bene_mbi_id IS NOT NULL AND master_id IS NOT NULL AND file_name IS NOT NULL
        GROUP BY CUBE (master_id, performance_year) HAVING count(*) > 0""")
    exact_counts = {tuple(row.values())[:4]: row["ids"] for row in exact_rows}
    estimates = {row[:4]: row.beneficiaries for row in outcome.rows}
    assert estimates.keys() == exact_counts.keys()
    assert_within_error_bounds(
        [(estimates[group], exact_counts[group]) for group in exact_counts],
        usual=0.05,
        worst=0.15,
    )


def test_sketches_merge_incrementally_across_deliveries(spark, tmp_path):
    def run_batch(start: int, stop: int, incremental: bool):
        inputs = InputsBuilder()
        for mbi in range(start, stop):
            inputs.add("raw_providers", Q1, str(mbi), master_id="1")
        source = inputs.write(tmp_path / str(start))
        return approx_distinct_beneficiaries(
            spark, source, str(tmp_path / "out"), add_to_published=incremental
        )

    run_batch(0, 200_000, incremental=False)
    total = (
        run_batch(100_000, 300_000, incremental=True).filter("level = 'all'").first()
    )
    assert total.row_count == 400_000
    assert_within_error_bounds([(total.beneficiaries, 300_000)], usual=0.05, worst=0.05)


def assert_percentiles(actual_rows: list, scores_by_group: dict[tuple, list[Decimal]]):
    assert {row[:2] for row in actual_rows} == scores_by_group.keys()
    for row in actual_rows:
        scores = sorted(scores_by_group[row[:2]])
        assert (row.scored_months, row.lowest, row.highest) == (
            len(scores),
            scores[0],
            scores[-1],
        )
        assert list(row[3:]) == sorted(row[3:])
        rank_tolerance = 0.002 * len(scores) + 1
        for name, quantile in sketches.PERCENTILES.items():
            min_rank = bisect_left(scores, row[name]) + 1
            max_rank = bisect_right(scores, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(scores)
                <= max_rank + rank_tolerance
            )


@parametrize_jobs("approx_risk_percentiles")
def test_risk_percentiles(outcome, expected):
    scores_by_group = defaultdict(list)
    for row in expected.build("member_month_risk").rows(
        "FROM member_month_risk WHERE risk_score IS NOT NULL"
    ):
        scores_by_group[row["enroll_month"].year, row["enroll_flag"]].append(
            row["risk_score"]
        )
    assert_percentiles(outcome.rows, scores_by_group)


def test_percentiles_preserve_decimal_precision(spark):
    scores = [Decimal(f"{1000 + i}.12345678901237") for i in range(500)]
    rows = [(date(2025, 1, 1), 4, score) for score in scores]
    monthly_risk_df = spark.createDataFrame(
        rows, "enroll_month date, enroll_flag int, risk_score decimal(38,14)"
    )
    assert_percentiles(
        sketches.estimate_risk_percentiles(monthly_risk_df).collect(),
        {(2025, 4): scores},
    )


@parametrize_jobs("approx_column_profile")
def test_column_profile(source, outcome, expected):
    catalog = expected.build("delivery_catalog").rows("FROM delivery_catalog")
    file_types = {row["file_name"]: row["alr_file_type"] for row in catalog}
    column_values = defaultdict(list)
    for row in read_stored_rows(source, "raw_assigned"):
        for column in REPORT_TABLES["raw_assigned"]:
            column_values[file_types[row["file_name"]], column].append(row[column])
    profiles = outcome.rows
    assert len(profiles) == len(column_values)
    for row in profiles:
        values = column_values[row[:2]]
        lengths = [len(value) for value in values if value is not None]
        assert row[2:6] == (
            len(values),
            values.count(None),
            min(lengths, default=None),
            max(lengths, default=None),
        )
    assert_within_error_bounds(
        [
            (row.distinct_values, len(set(column_values[row[:2]]) - {None}))
            for row in profiles
        ],
        usual=0.1,
        worst=0.25,
    )


def assert_similarity_estimates(actual_rows: list, rosters: dict[str, set]):
    rows_by_pair = {(row.file_a, row.file_b): row for row in actual_rows}
    assert len(rows_by_pair) == len(actual_rows)
    pairs = combinations(sorted(rosters), 2)
    exact_jaccard = {
        (a, b): len(rosters[a] & rosters[b]) / len(rosters[a] | rosters[b])
        for a, b in pairs
    }
    assert {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.9
    } <= rows_by_pair.keys()
    for (a, b), row in rows_by_pair.items():
        assert exact_jaccard[a, b] >= 0.7
        assert abs(row.similarity - exact_jaccard[a, b]) <= 0.1
        assert (row.size_a, row.size_b) == (len(rosters[a]), len(rosters[b]))


@parametrize_jobs("approx_similar_rosters")
def test_similar_rosters(source, outcome):
    rosters = defaultdict(set)
    for row in read_stored_rows(source, "raw_assigned"):
        if None not in (row["file_name"], row["bene_mbi_id"]):
            rosters[row["file_name"]].add(row["bene_mbi_id"])
    assert_similarity_estimates(outcome.rows, rosters)


def test_similarity_of_rosters_exceeding_sketch_size(spark):
    rng = random.Random(3)
    sample_fractions = [1, 1, 0.98, 0.93, 0.85, 0.75, 0.68, 0.4]
    rosters = {
        f"F{i}": {str(mbi) for mbi in range(10_000) if rng.random() < fraction}
        for i, fraction in enumerate(sample_fractions)
    }
    rows = [(name, mbi) for name in rosters for mbi in rosters[name]]
    rosters_df = spark.createDataFrame(rows, "file_name string, bene_mbi_id string")
    assert_similarity_estimates(
        sketches.find_similar_rosters(rosters_df).collect(), rosters
    )
