"""Connected components of beneficiary ids and of practices."""

from pyspark.sql import DataFrame

from rosterflow.operators.crosswalk import filter_complete_pairs, resolve_person_ids
from rosterflow.operators.graphs import connected_components
from rosterflow.operators.hot_keys import skew_join_by_count
from rosterflow.operators.relational import aggregate_by_keys
from rosterflow.sources.scratch import checkpoint


def find_id_components(raw_crosswalk: DataFrame) -> DataFrame:
    """Label each crosswalk id with a ``cluster_id``, the smallest id in its connected component."""
    edges = filter_complete_pairs(raw_crosswalk).selectExpr(
        "prvs_num AS a", "crnt_num AS b"
    )
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    return connected_components(nodes, edges).selectExpr(
        "node AS bene_mbi_id", "component AS cluster_id"
    )


def add_cluster_stats(components: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Add ``person_id`` and per-cluster id and person counts. Multiple persons suggest a data quality issue."""
    resolved_ids = checkpoint(resolve_person_ids(components, crosswalk))
    # Each person has exactly one non-retired id, in the same cluster, so counting those ids counts persons.
    cluster_stats = checkpoint(
        aggregate_by_keys(
            resolved_ids,
            ["cluster_id"],
            cluster_size="count(*)",
            persons="count_if(NOT retired)",
        )
    )
    with_stats = skew_join_by_count(
        resolved_ids, cluster_stats, ["cluster_id"], "cluster_size"
    )
    return with_stats.select(
        "bene_mbi_id", "cluster_id", "cluster_size", "person_id", "persons"
    )


def build_care_networks(raw_providers: DataFrame) -> DataFrame:
    """Assign each practice to a care network: a connected component of practices linked by shared providers."""
    affiliations = checkpoint(
        raw_providers.filter("master_id IS NOT NULL")
        .select("master_id", "npi_used")
        .distinct()
    )
    # Linking each provider's practices to the one with the smallest id gives the same components as linking all pairs.
    anchor_practices = checkpoint(
        aggregate_by_keys(
            affiliations.filter("npi_used IS NOT NULL"),
            ["npi_used"],
            home="min(master_id)",
        )
    )
    edges = affiliations.join(anchor_practices, "npi_used").selectExpr(
        "master_id AS a", "home AS b"
    )
    node_weights = affiliations.selectExpr("master_id AS node", "0 AS provider").union(
        anchor_practices.selectExpr("home", "1")
    )
    components = checkpoint(
        connected_components(
            aggregate_by_keys(node_weights, ["node"], at_home="sum(provider)"), edges
        )
    )
    network_stats = checkpoint(
        aggregate_by_keys(
            components, ["component"], practices="count(*)", providers="sum(at_home)"
        )
    )
    return skew_join_by_count(
        components, network_stats, ["component"], "practices"
    ).selectExpr(
        "node AS master_id", "component AS network_id", "practices", "providers"
    )
