"""Approximate statistics from small, mergeable sketches, where exact results would shuffle every value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.file_names import FILE_NAME_FIELDS, name_field
from rosterflow.operators.pairs import candidate_pairs
from rosterflow.operators.relational import (
    colocate,
    first_per_key,
    aggregate_by_keys,
    union_all,
)
from rosterflow.schemas import SCORE
from rosterflow.sources.scratch import checkpoint, checkpoint_lookup_table

_PRACTICE_YEAR_KEYS = ["master_id", "performance_year"]
# 2**13 registers give a standard error of about 1.2%.
_REGISTER_BITS = 13

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# Below this magnitude, a score with 14 decimal places round-trips through a double without precision loss.
_MAX_EXACT_DOUBLE_DIGITS = 10

_REPORT_TYPES = "array('quarterly', 'initial', 'benchmark', 'settlement')"
# 1,024 bins give a standard error of about 3%.
_NUM_BINS = 1024

# Rosters with similarity 0.9 match in at least one LSH band with probability 0.9999; at 0.3, the probability is 0.01.
_BANDS, _BAND_ROWS = 12, 6
# A bottom-k sketch of 1,000 hashes is exact up to that many IDs, and has an error of about 0.013 beyond that.
_SKETCH_IDS = 1000


def build_practice_sketches(raw_providers: DataFrame) -> DataFrame:
    """Return a row count and a HyperLogLog sketch of beneficiaries per practice and performance year."""
    hashed_df = raw_providers.dropna(
        subset=["bene_mbi_id", "master_id", "file_name"]
    ).selectExpr(
        "master_id", name_field("performance_year"), "xxhash64(bene_mbi_id) AS id"
    )
    return aggregate_by_keys(
        hashed_df,
        _PRACTICE_YEAR_KEYS,
        row_count="count(*)",
        sketch=f"hll_sketch_agg(id, {_REGISTER_BITS})",
    )


def merge_sketches(*sketch_dfs: DataFrame) -> DataFrame:
    """Merge the row counts and sketches of several deliveries by practice and performance year."""
    return aggregate_by_keys(
        union_all(sketch_dfs),
        _PRACTICE_YEAR_KEYS,
        row_count="sum(row_count)",
        sketch="hll_union_agg(sketch)",
    )


def estimate_distinct_beneficiaries(sketches: DataFrame) -> DataFrame:
    """Estimate distinct beneficiaries by practice and year, by practice, by year and overall."""
    return (
        sketches.cube(*_PRACTICE_YEAR_KEYS)
        .agg(
            F.expr(
                "array('practice_year', 'practice', 'year', 'all')[int(grouping_id())] AS level"
            ),
            F.expr("sum(row_count) AS row_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS beneficiaries"),
        )
        .select("level", *_PRACTICE_YEAR_KEYS, "row_count", "beneficiaries")
    )


def estimate_risk_percentiles(monthly_scores: DataFrame) -> DataFrame:
    """Estimate risk score percentiles by year and enrollment type. Each estimate is an observed score."""
    group_keys = ["calendar_year", "enroll_flag"]
    scores = monthly_scores.filter("risk_score IS NOT NULL").selectExpr(
        "year(enroll_month) AS calendar_year", "*"
    )
    exact_aggs = {
        "scored_months": "count(*)",
        "lowest": "min(risk_score)",
        "highest": "max(risk_score)",
    }
    fractions = ", ".join(map(str, PERCENTILES.values()))
    sketch_expr = f"percentile_approx(double(risk_score), array({fractions}))"
    summary = checkpoint_lookup_table(
        aggregate_by_keys(scores, group_keys, **exact_aggs, cuts=sketch_expr)
    )
    percentile_exprs = {
        name: f"cuts[{index}]" for index, name in enumerate(PERCENTILES)
    }
    if summary.filter(
        f"greatest(-lowest, highest) >= {_MAX_EXACT_DOUBLE_DIGITS}"
    ).isEmpty():
        estimates = summary.selectExpr(
            "*",
            *(
                f"CAST({expr} AS {SCORE}) AS {name}"
                for name, expr in percentile_exprs.items()
            ),
        )
    else:
        # Scores this large lose precision as doubles, so a second pass recovers the original decimal values.
        recovery_aggs = {
            name: f"min(IF(double(risk_score) >= {expr}, risk_score, NULL))"
            for name, expr in percentile_exprs.items()
        }
        estimates = aggregate_by_keys(
            scores.join(summary, group_keys), group_keys, **exact_aggs, **recovery_aggs
        )
    return estimates.select(
        *group_keys, "scored_months", "lowest", *PERCENTILES, "highest"
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return the null count, length range and approximate distinct count of every column, per report type.

    Values are hashed into a fixed number of bins, and each bin keeps its minimum hash: the higher the
    cardinality, the lower the minimums. Unlike Spark's built-in sketches, a plain ``min`` stays in
    whole-stage codegen for all 177 columns. Shuffle output per task is bounded by the number of bins.
    """
    report_type_expr = f"int(array_position({_REPORT_TYPES}, {FILE_NAME_FIELDS['alr_file_type']})) AS kind"
    cells = (
        raw_df.selectExpr(
            report_type_expr, f"array({', '.join(raw_df.columns)}) AS record"
        )
        .selectExpr("kind", "posexplode_outer(record) AS (position, value)")
        .selectExpr(
            "kind", "position", "length(value) AS length", "xxhash64(value) AS hash"
        )
    )
    bins = aggregate_by_keys(
        cells.selectExpr("*", f"hash & {_NUM_BINS - 1} AS bin"),
        ["kind", "position", "bin"],
        total="count(*)",
        filled="count(length)",
        shortest="min(length)",
        longest="max(length)",
        lowest="min(IF(length IS NULL, NULL, hash)) / power(2, 64) + 0.5",
    )
    profile = aggregate_by_keys(
        bins,
        ["kind", "position"],
        row_count="sum(total)",
        null_rows="sum(total - filled)",
        shortest="min(shortest)",
        longest="max(longest)",
        # Maximum likelihood estimate, treating an empty bin as having a normalized minimum hash of 1.
        distinct_values=f"bigint(round({_NUM_BINS} * count(lowest) / ({_NUM_BINS} - coalesce(sum(1 - lowest), 0))))",
    )
    return profile.selectExpr(
        f"get({_REPORT_TYPES}, kind - 1) AS alr_file_type",
        f"split('{','.join(raw_df.columns)}', ',')[position] AS column_name",
        "* EXCEPT (kind, position)",
    )


def find_similar_rosters(raw_roster: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return pairs of files whose ID sets have an estimated Jaccard similarity of at least ``threshold``.

    MinHash LSH, tuned for similarities of 0.9 and above, generates the candidate pairs. Similarity is then
    estimated from the two files' bottom-k sketches, so the cost per pair does not grow with roster size.
    """
    members = checkpoint(
        raw_roster.dropna(subset=["file_name", "bene_mbi_id"])
        .select("file_name", "bene_mbi_id")
        .distinct()
    ).selectExpr("file_name", "xxhash64(bene_mbi_id) AS id")
    band_exprs = ", ".join(
        "xxhash64("
        + ", ".join(
            f"min(xxhash64({band * _BAND_ROWS + row}, id))" for row in range(_BAND_ROWS)
        )
        + ")"
        for band in range(_BANDS)
    )
    bottom_k = aggregate_by_keys(
        first_per_key(members, ["file_name"], "id", _SKETCH_IDS),
        ["file_name"],
        ids="collect_list(id)",
    )
    signatures = aggregate_by_keys(
        members, ["file_name"], size="count(*)", bands=f"array({band_exprs})"
    )
    file_sketches = checkpoint(signatures.join(bottom_k, "file_name"))

    buckets = file_sketches.selectExpr("file_name", "explode(bands) AS band")
    buckets_with_size = buckets.join(
        aggregate_by_keys(buckets, ["band"], files="count(*)"), "band"
    )
    candidates = candidate_pairs(
        buckets_with_size, ["band"], "file_name", "files"
    ).selectExpr("a AS file_a", "b AS file_b")
    pairs = colocate(candidates, "file_a", "file_b").distinct()
    for side in "ab":
        side_sketches = file_sketches.selectExpr(
            f"file_name AS file_{side}", f"size AS size_{side}", f"ids AS ids_{side}"
        )
        pairs = pairs.join(side_sketches, f"file_{side}")
    union_sketch_expr = (
        f"slice(sort_array(array_union(ids_a, ids_b)), 1, {_SKETCH_IDS})"
    )
    return (
        pairs.selectExpr("*", f"explode(array({union_sketch_expr})) AS either")
        .selectExpr(
            "file_a",
            "file_b",
            "size_a",
            "size_b",
            "size(array_intersect(array_intersect(either, ids_a), ids_b)) / size(either) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )
