"""Resolve retired beneficiary ids to their current ids."""

from pyspark.sql import DataFrame

from rosterflow.operators.graphs import follow_links
from rosterflow.operators.relational import first_per_key, union_all, anti_join
from rosterflow.sources.scratch import checkpoint, checkpoint_lookup_table


def filter_complete_pairs(raw_df: DataFrame) -> DataFrame:
    """Return the crosswalk rows where both the old and the new id are non-null."""
    return raw_df.filter("prvs_num IS NOT NULL AND crnt_num IS NOT NULL")


def get_latest_mappings(raw_df: DataFrame) -> DataFrame:
    """Return the latest mapping for each old id. A mapping omitted from later files still applies."""
    pairs_df = filter_complete_pairs(raw_df).select(
        "prvs_num", "crnt_num", "file_name", "file_date"
    )
    return first_per_key(
        pairs_df, ["prvs_num"], "file_date DESC, file_name DESC, crnt_num DESC"
    )


def get_active_links(latest_df: DataFrame) -> DataFrame:
    """Return the active id changes. Mapping an id to itself withdraws an earlier change."""
    return latest_df.filter("prvs_num != crnt_num").select("prvs_num", "crnt_num")


def resolve_current_ids(latest_df: DataFrame) -> DataFrame:
    """Resolve each retired id transitively to its current id, with the path length in ``hops``."""
    paths_df = follow_links(get_active_links(latest_df).toDF("node", "target"))
    return paths_df.selectExpr(
        "node AS prvs_num", "target AS crnt_num", "int(hops) AS hops"
    )


def find_cyclic_ids(latest_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Return the links of ids that are in or lead into a cycle. These ids are left unresolved."""
    return get_active_links(latest_df).join(crosswalk_df, "prvs_num", "left_anti")


def resolve_person_ids(df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Add ``person_id``, the current id for ``bene_mbi_id``, and a ``retired`` flag for the listed id.

    This is a single-hop lookup, so any pre-resolved ``(prvs_num, crnt_num)`` mapping with unique old ids works.
    """
    lookup_df = crosswalk_df.selectExpr(
        "prvs_num AS bene_mbi_id", "crnt_num AS _current"
    )
    return (
        df.join(lookup_df, "bene_mbi_id", "left")
        .selectExpr(
            "*",
            "coalesce(_current, bene_mbi_id) AS person_id",
            "_current IS NOT NULL AS retired",
        )
        .drop("_current")
    )


def with_aliases(ids_df: DataFrame, crosswalk_df: DataFrame) -> DataFrame:
    """Expand the given ``bene_mbi_id`` values to include all other ids of the same persons."""
    current_ids_df = (
        resolve_person_ids(ids_df, crosswalk_df)
        .selectExpr("person_id AS crnt_num")
        .distinct()
    )
    retired_ids_df = crosswalk_df.join(current_ids_df, "crnt_num", "left_semi").select(
        "prvs_num"
    )
    return current_ids_df.union(retired_ids_df).toDF("bene_mbi_id")


def with_resolved_paths(latest_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Add ``current_id`` and ``hops`` to the latest mappings. Both are null for withdrawn or cyclic mappings."""
    return latest_df.join(
        paths_df.withColumnRenamed("crnt_num", "current_id"), "prvs_num", "left"
    )


def resolve_paths_incrementally(
    existing_df: DataFrame, incoming_df: DataFrame
) -> DataFrame:
    """Return the :func:`with_resolved_paths` rows that incoming crosswalk rows insert or update.

    A new link affects only the ids upstream of it. Those either resolved to the same id as its old id or were cyclic,
    so only their paths are recomputed, up to the first unaffected id. ``existing_df`` is scanned but never shuffled.
    """

    def lookup_existing(keys_df: DataFrame) -> DataFrame:
        return existing_df.join(
            checkpoint_lookup_table(keys_df.distinct()), keys_df.columns, "left_semi"
        ).select(existing_df.columns)

    incoming_df = checkpoint(get_latest_mappings(incoming_df))
    matched_df = checkpoint(lookup_existing(incoming_df.select("prvs_num")))
    merged_df = checkpoint(get_latest_mappings(union_all([incoming_df, matched_df])))
    changed_ids_df = merged_df.join(
        matched_df, ["prvs_num", "crnt_num"], "left_anti"
    ).select("prvs_num")
    old_targets_df = changed_ids_df.join(matched_df, "prvs_num", "left").selectExpr(
        "coalesce(current_id, prvs_num) AS current_id"
    )
    cyclic_df = existing_df.filter("current_id IS NULL AND prvs_num != crnt_num")
    affected_df = checkpoint(
        union_all([matched_df, lookup_existing(old_targets_df), cyclic_df]).distinct()
    )

    latest_df = checkpoint(get_latest_mappings(union_all([merged_df, affected_df])))
    partial_paths_df = resolve_current_ids(latest_df)
    downstream_df = lookup_existing(
        partial_paths_df.selectExpr("crnt_num AS prvs_num")
    ).join(latest_df, "prvs_num", "left_anti")
    path_suffixes_df = downstream_df.selectExpr(
        "prvs_num AS crnt_num", "current_id", "hops AS more"
    )
    full_paths_df = partial_paths_df.join(
        path_suffixes_df, "crnt_num", "left"
    ).selectExpr(
        "prvs_num",
        "coalesce(current_id, crnt_num) AS crnt_num",
        "hops + coalesce(more, 0) AS hops",
    )
    return anti_join(with_resolved_paths(latest_df, full_paths_df), affected_df)
