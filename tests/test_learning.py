"""Evaluate the ML models against held-out labels or an exact solution."""

import os
import shutil

import numpy as np
import pandas as pd
import pytest

from rosterflow.learning import dropout, jobs, segments
from rosterflow.schemas import NUM_CONDITIONS
from rosterflow.session import run_concurrently
from tests.made_up import Q1, Q2, Q3, Q4, InputsBuilder
from tests.outcomes import parametrize_jobs

_FLAG_VECTOR_SQL = "[(flag IS NOT DISTINCT FROM 1)::INTEGER FOR flag IN flags]"


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    num_positives = sum(labels)
    return (
        (
            pd.Series(scores).rank()[labels].sum()
            - num_positives * (num_positives + 1) / 2
        )
        / num_positives
        / (len(labels) - num_positives)
    )


def test_scored_year_is_excluded_from_training(spark, sources, monkeypatch):
    original_train = dropout.train
    training_years = set()

    def train_spy(training_df):
        training_years.update(
            year
            for (year,) in training_df.select("performance_year").distinct().collect()
        )
        return original_train(training_df)

    monkeypatch.setattr(dropout, "train", train_spy)
    (scored_year,) = {
        row.file_period[:4]
        for row in jobs.predict_dropout(spark, sources["realistic"]).collect()
    }
    assert training_years and all(str(year) < scored_year for year in training_years)


def assert_nearest_cluster_assignment(
    vectors: np.ndarray, labels: np.ndarray, distances: list[float]
):
    distinct_vectors = {tuple(vector) for vector in vectors}
    assert len(
        {(tuple(vector), label) for vector, label in zip(vectors, labels, strict=True)}
    ) == len(distinct_vectors)
    assert set(labels) <= set(range(8))
    assert len(set(labels)) == min(len(distinct_vectors), 8)
    squared_distances = {
        label: ((vectors - vectors[labels == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(labels)
    }
    assigned_distances = np.array(
        [squared_distances[label][i] for i, label in enumerate(labels)]
    )
    assert distances == pytest.approx(assigned_distances, abs=1e-6)
    assert (
        np.mean(
            assigned_distances - np.min(list(squared_distances.values()), axis=0)
            <= 0.01
        )
        >= 0.98
    )


@parametrize_jobs("condition_segments")
def test_segment_clustering_converges(outcome, expected):
    people = expected.build("person_records").rows(f"""
        SELECT person_id, hcc_version, {_FLAG_VECTOR_SQL} AS vector
        FROM (SELECT *, [*COLUMNS('^hcc_col_')] AS flags FROM person_records WHERE person_id IS NOT NULL)
        QUALIFY enroll_month = max(enroll_month) OVER (PARTITION BY person_id)""")
    rows_by_key = {row[:3]: row for row in outcome.rows}
    assert len(rows_by_key) == len(people)
    for version in {person["hcc_version"] for person in people}:
        members = [person for person in people if person["hcc_version"] == version]
        rows = [
            rows_by_key[person["person_id"], version, sum(person["vector"])]
            for person in members
        ]
        vectors = np.array([person["vector"] for person in members])
        assert_nearest_cluster_assignment(
            vectors,
            np.array([row.segment for row in rows]),
            [row.distance for row in rows],
        )
    centroids = outcome.output.table("segment_centres").read().collect()
    assert sum(row.size for row in centroids) == len(people)


def test_fit_segments_leaves_no_empty_clusters(spark):
    conditions = [
        [*range(1, 8), rare_condition]
        for rare_condition in range(8, NUM_CONDITIONS + 1)
    ]
    persons_df = spark.createDataFrame(
        [(present,) for present in conditions], "present array<int>"
    )
    rows = segments.fit_segments(
        persons_df.selectExpr("*", "struct('V' AS hcc_version) AS version")
    )[0].collect()
    vectors = np.array(
        [
            [condition in row.present for condition in range(1, NUM_CONDITIONS + 1)]
            for row in rows
        ],
        dtype=float,
    )
    assert_nearest_cluster_assignment(
        vectors, np.array([row.segment for row in rows]), [row.distance for row in rows]
    )


def enroll(
    inputs: InputsBuilder,
    mbi: str,
    report: str,
    first: str,
    last: str,
    birth_year: int,
    county: str = "1",
) -> None:
    name_fields = {"bene_1st_name": first, "bene_last_name": last}
    inputs.enroll(
        mbi,
        report,
        bene_sex_cd="1",
        bene_brth_dt=f"1/1/{birth_year}",
        state_county_cd=county,
        **name_fields,
    )


@pytest.fixture
def town() -> InputsBuilder:
    """Build a synthetic population in which 30 beneficiaries have a known ID change."""
    inputs = InputsBuilder()
    for i in range(200):
        name = chr(65 + i % 26) + chr(65 + i // 26)
        enroll(inputs, f"OLD{i}", Q1, name, name[::-1], 1700 + i, str(i % 9))
        enroll(inputs, f"BLANK{i}", Q1, "UNKNOWN", "UNKNOWN", 1900)
        if i < 30:
            enroll(inputs, f"NEW{i}", Q2, name, name[::-1], 1700 + i, str(i % 9))
            inputs.change_id(f"OLD{i}", f"NEW{i}")
    return inputs


def get_proposed_matches(spark, source: str) -> list[tuple]:
    return sorted(
        row[:3] for row in jobs.match_unlinked_identities(spark, source).collect()
    )


def test_matching_excludes_name_collisions_and_known_id_changes(spark, town, tmp_path):
    town.change_id("OLD0", "OLD0", "2026-01-01")
    enroll(town, "BEFORE", Q1, "Zoë", "O'Quill", 1950)
    enroll(town, "AFTER", Q3, " ZOË", "OQUILL", 1950)
    enroll(town, "NAMESAKE", Q1, "ZOË", "OQUILL", 1931, "2")
    assert get_proposed_matches(spark, town.write(tmp_path)) == [
        ("BEFORE", "AFTER", "changed_id")
    ]


def test_matching_finds_true_pair_despite_later_name_collision_and_excludes_twins(
    spark, town, tmp_path
):
    enroll(town, "BEFORE", Q1, "ZOE", "QUILL", 1950)
    for report in (Q2, Q3):
        enroll(town, "AFTER", report, "ZOE", "QUILLE", 1950)
    for report in (Q3, Q4):
        enroll(town, "STRANGER", report, "ZOE", "OTHER", 1950)
    for report in (Q1, Q2, Q3):
        enroll(town, "TWIN1", report, "CASTOR", "DIOSCURI", 1940)
        enroll(town, "TWIN2", report, "POLLUX", "DIOSCURI", 1940)
    assert get_proposed_matches(spark, town.write(tmp_path)) == [
        ("BEFORE", "AFTER", "changed_id")
    ]


@parametrize_jobs("match_unlinked_identities")
def test_each_id_has_at_most_one_match(outcome):
    matches = outcome.rows
    assert len({row.prvs_num for row in matches}) == len(matches)
    assert all(
        row.prvs_num != row.crnt_num and 0.5 <= row.probability <= 1 for row in matches
    )


def test_matches_and_weights_are_independent_of_shuffle_partition_count(spark, sources):
    def run_matching(num_partitions: int) -> list:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return sorted(
            jobs.match_unlinked_identities(session, sources["realistic"]).collect()
        )

    few_partitions_result, many_partitions_result = run_concurrently(
        spark, [lambda: run_matching(4), lambda: run_matching(200)]
    )
    assert few_partitions_result == many_partitions_result != []
