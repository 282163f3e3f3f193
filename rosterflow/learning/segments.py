"""K-means clustering of people into segments with similar conditions.

Each HCC version is clustered independently, but all versions share the same iterations. The algorithm runs
on *profiles* (distinct condition sets weighted by person count) rather than on individual people.
"""

from pyspark.sql import DataFrame

from rosterflow.analytics.conditions import PRESENT_CONDITIONS
from rosterflow.functions.months import last_offset
from rosterflow.operators.relational import first_per_key, aggregate_by_keys
from rosterflow.schemas import NUM_CONDITIONS
from rosterflow.sources.scratch import (
    checkpoint,
    checkpoint_lookup_table,
    write_scratch_table,
)

NUM_SEGMENTS = 8
PROFILE_COLUMNS = ["version", "present"]

# Converged when at most this share of people is closer to another centroid than to their own by more than the margin.
_MISFIT_SHARE, _MISFIT_MARGIN = 0.015, 0.009


def get_latest_conditions(people_df: DataFrame) -> DataFrame:
    """Return the conditions ``present`` in each person's latest month. ``version`` is a struct for null-safe joins."""
    latest_df = first_per_key(
        people_df, ["person_id"], f"first_month + {last_offset('months')} DESC"
    )
    return latest_df.selectExpr(
        "person_id",
        "struct(hcc_version) AS version",
        f"{PRESENT_CONDITIONS} AS present",
    )


def _initialize_segments(profiles_df: DataFrame) -> DataFrame:
    """Seed one segment for each of the most common conditions, and segment 0 for profiles with none of them."""
    exploded_df = profiles_df.selectExpr("*", "explode(present) AS number")
    counts_df = aggregate_by_keys(
        exploded_df, ["version", "number"], total="sum(persons)"
    )
    top_conditions_df = aggregate_by_keys(
        counts_df,
        ["version"],
        common=f"slice(sort_array(collect_list(struct(total, number)), false).number, 1, {NUM_SEGMENTS - 1})",
    )
    rarest_condition_rank = "coalesce(int(array_max(transform(present, number -> array_position(common, number)))), 0)"
    joined_df = profiles_df.join(
        checkpoint_lookup_table(top_conditions_df), "version", "left"
    )
    return joined_df.selectExpr(
        *PROFILE_COLUMNS, "persons", f"{rarest_condition_rank} AS segment"
    )


def _compute_centroids(assignments_df: DataFrame) -> DataFrame:
    """Return one row per version with the size and centroid of each of its segments."""
    # Prepend a sentinel condition 0 to every profile so that its total gives the segment size.
    exploded_df = assignments_df.selectExpr(
        "*", "explode(array_prepend(present, 0)) AS number"
    )
    totals_df = aggregate_by_keys(
        exploded_df, ["version", "segment", "number"], total="sum(persons)"
    ).repartition("version")
    segments_df = aggregate_by_keys(
        totals_df,
        ["version", "segment"],
        totals="map_from_entries(collect_list(struct(number, total)))",
    )
    centroids_df = segments_df.selectExpr(
        "*",
        f"transform(sequence(1, {NUM_CONDITIONS}), number -> coalesce(totals[number], 0) / totals[0]) AS centre",
    )
    squared_norm = "aggregate(centre, 0D, (sum, mean) -> sum + mean * mean)"
    segment_struct = (
        f"struct(segment, totals[0] AS size, centre, {squared_norm} AS norm)"
    )
    return aggregate_by_keys(
        centroids_df, ["version"], segments=f"collect_list({segment_struct})"
    )


def _add_centroid_distances(
    assignments_df: DataFrame, centroids_df: DataFrame
) -> DataFrame:
    """Add each profile's squared ``distance`` to its centroid, the ``nearest`` centroid, and empty segments (``vacant``)."""
    distance_expr = "greatest(aggregate(present, other.norm, (sum, number) -> sum + 1 - 2 * other.centre[number - 1]), 0D)"
    return (
        assignments_df.join(centroids_df, "version")
        .selectExpr(
            "*",
            f"transform(segments, other -> struct({distance_expr} AS distance, other.segment)) AS options",
        )
        .selectExpr(
            *assignments_df.columns,
            "filter(options, option -> option.segment = segment)[0].distance AS distance",
            "array_min(options) AS nearest",
            f"array_except(sequence(0, {NUM_SEGMENTS - 1}), options.segment) AS vacant",
        )
    )


def _reassign_profiles(distances_df: DataFrame, reseed_empty: bool) -> DataFrame:
    """Assign profiles to their nearest centroid, optionally reseeding empty segments with the farthest profiles."""
    segment_expr = "IF(nearest.distance < distance, nearest.segment, segment)"
    if reseed_empty:
        order_by = "distance DESC, present"
        farthest_df = first_per_key(
            distances_df.filter("distance > 0"), ["version"], order_by, NUM_SEGMENTS
        ).selectExpr(
            *PROFILE_COLUMNS,
            f"get(vacant, row_number() OVER (PARTITION BY version ORDER BY {order_by}) - 1) AS refilled",
        )
        distances_df = distances_df.join(farthest_df, PROFILE_COLUMNS, "left")
        segment_expr = f"coalesce(refilled, {segment_expr})"
    return distances_df.selectExpr(
        *PROFILE_COLUMNS, "persons", f"{segment_expr} AS segment"
    )


def fit_segments(persons_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the profiles with their ``segment`` and ``distance``, and the segments with their size and centroid.

    Every reassignment lowers the total distance, so the loop is guaranteed to terminate.
    """
    assignments_df = _initialize_segments(
        checkpoint(aggregate_by_keys(persons_df, PROFILE_COLUMNS, persons="count(*)"))
    )
    while True:
        centroids_df = checkpoint_lookup_table(_compute_centroids(assignments_df))
        distances_df = write_scratch_table(
            _add_centroid_distances(assignments_df, centroids_df)
        )
        version_stats_df = aggregate_by_keys(
            distances_df,
            ["version"],
            misfits=f"sum(IF(nearest.distance < distance - {_MISFIT_MARGIN}, persons, 0)) / sum(persons)",
            refill="bool_or(size(vacant) > 0 AND distance > 0)",
        )
        status = aggregate_by_keys(
            version_stats_df,
            [],
            restless=f"max(misfits) > {_MISFIT_SHARE}",
            refill="bool_or(refill)",
        ).first()
        if not (status.restless or status.refill):
            segments_df = centroids_df.selectExpr(
                "version.hcc_version", "inline(segments)"
            ).drop("norm")
            return (
                distances_df.select(*PROFILE_COLUMNS, "persons", "segment", "distance"),
                segments_df,
            )
        assignments_df = _reassign_profiles(distances_df, status.refill)
