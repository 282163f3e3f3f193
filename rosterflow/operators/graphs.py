"""Link resolution and connected components, using a number of joins logarithmic in chain or component size.

The data can be heavily skewed: half of all nodes may lead to one root. Before each join, a frequent-items sketch
detects these hot targets and their rows are broadcast. This keeps tasks balanced without adaptive query execution.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rosterflow.operators.hot_keys import hot_key_sketch_sql, look_up
from rosterflow.operators.relational import aggregate_by_keys, union_all
from rosterflow.sources.scratch import write_scratch_table


def _double_paths(paths: DataFrame, hot_targets: list[int]) -> DataFrame:
    """Run one pointer-jumping step: double each unfinished path, stopping early if it reaches its root."""
    next_paths = paths.selectExpr(
        "node AS target", "target AS _target", "hops AS _hops", "ended AS _ended"
    )
    extended = look_up(
        paths.filter("NOT ended"), next_paths, "target", hot_targets
    ).selectExpr(
        "node",
        "coalesce(_target, target) AS target",
        "hops + coalesce(_hops, 0) AS hops",
        "coalesce(_ended, true) AS ended",
    )
    return extended.unionByName(paths.filter("ended"))


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` links, at most one per node, to their roots; return ``(node, target, hops)``.

    Chains may have any length. Nodes that are on a cycle or lead into one are omitted. ``links`` is
    read several times, so checkpoint it first.
    """
    paths = links.selectExpr("node", "target", "1L AS hops", "false AS ended")
    max_hops = 1
    metric_exprs = {
        "open": "count_if(NOT ended)",
        "longest": "max(IF(ended, hops, 0))",
        "hot": hot_key_sketch_sql("IF(ended, NULL, target)"),
    }
    stats = paths.selectExpr(f"{metric_exprs['hot']} AS hot").first()
    while True:
        observation = Observation()
        metrics = (F.expr(sql).alias(name) for name, sql in metric_exprs.items())
        paths = write_scratch_table(
            _double_paths(paths, stats["hot"]).observe(observation, *metrics)
        )
        stats, max_hops = observation.get, 2 * max_hops
        # Every path shorter than max_hops is resolved. A longer acyclic path has a suffix of every shorter
        # length, so if no resolved path has max_hops - 1 hops, all remaining paths lead into cycles.
        if not stats["open"] or stats["longest"] < max_hops - 1:
            return paths.filter("ended").drop("ended")


def _relabel(df: DataFrame, column: str, roots: DataFrame, hot: list[int]) -> DataFrame:
    root_lookup = roots.selectExpr(f"node AS {column}", "target AS _root")
    select_exprs = [
        f"coalesce(_root, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return look_up(df, root_lookup, column, hot).selectExpr(*select_exprs)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return write_scratch_table(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the smallest node reachable over undirected ``(a, b)`` edges, to rows with a ``node``.

    Each iteration links every node to its smallest neighbour, if smaller than itself, and contracts the resulting
    trees, so the graph halves at least every two iterations. No step collects a node's full adjacency list.
    """
    edges, root_mappings = _distinct_edges(edges), []
    while (
        stats := edges.selectExpr(
            "count(*) AS size",
            *(f"{hot_key_sketch_sql(endpoint)} AS {endpoint}" for endpoint in "ab"),
        ).first()
    ).size:
        parent_links = aggregate_by_keys(
            edges.selectExpr("b AS node", "a"), ["node"], target="min(a)"
        )
        root_mappings.append(
            roots := follow_links(write_scratch_table(parent_links)).drop("hops")
        )
        edges = _distinct_edges(
            _relabel(_relabel(edges, "a", roots, stats.a), "b", roots, stats.b)
        )
    labelled = nodes.selectExpr("*", "node AS component")
    if not root_mappings:
        return labelled
    # Compose the mappings first, so the join key is each node's own ID rather than a shared, possibly skewed root.
    return _relabel(
        labelled,
        "component",
        (
            follow_links(union_all(root_mappings))
            if root_mappings[1:]
            else root_mappings[0]
        ),
        [],
    )
