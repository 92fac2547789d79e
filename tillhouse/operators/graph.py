"""Graph traversal over paths of any length in a logarithmic number of iterations. Node ids are strings.

Each iteration is checkpointed to the shared scratch directory, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import semi_join, lookup, find_orphans
from tillhouse.operators.merge import union_all, upsert
from tillhouse.sources.folders import Scratch

_JUMPS_PER_PASS = 3


def find_tree_roots(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each node's ``root`` and its distance in ``hops``, given one (``node``, ``parent``) row per node.

    Edges have length 1 unless the input has a ``hops`` column. A root is a parent with no row of its own; nodes
    that lead into a cycle are excluded. Uses pointer jumping: each iteration replaces a node's pointer with those of
    its ancestors, which multiplies the distance covered.
    """
    length = F.col("hops") if "hops" in parents.columns else F.lit(1)
    pointers = parents.select("node", "parent", length.cast("long"), F.lit(False)).toDF(
        "node", "root", "hops", "done"
    )
    jump_columns = [
        "node",
        F.coalesce("next_root", "root").alias("root"),
        (F.col("hops") + F.zeroifnull("more_hops")).alias("hops"),
        F.coalesce("next_done", F.lit(True)).alias("done"),
    ]
    previous_pending_count = None
    while True:
        pending = pointers.filter("NOT done")
        ancestors = pointers.toDF("root", "next_root", "more_hops", "next_done")
        for _ in range(_JUMPS_PER_PASS):
            pending = lookup(pending, ancestors, "root").select(*jump_columns)
        pointers, pending_count = scratch.keep_and_count(
            pointers.filter("done").unionByName(pending), ~F.col("done")
        )
        # Each iteration resolves at least one node that has a root, so no progress means only cycles remain.
        if pending_count in (0, previous_pending_count):
            return pointers.filter("done").drop("done")
        previous_pending_count = pending_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the smallest node in its ``component``.

    The smallest node itself is omitted from the result. Each node is attached to its smallest neighbour and the
    resulting trees are contracted to their roots, until no edges remain. Every two iterations at least halve a
    component's node count, and finished components are not processed further.
    """
    scratch = Scratch(edges.sparkSession, "components")

    def checkpoint_distinct_edges(pairs: DataFrame) -> tuple[DataFrame, int]:
        ordered = pairs.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        )
        return scratch.keep_and_count(ordered.distinct())

    links, edge_count = checkpoint_distinct_edges(edges)
    merges = [links.limit(0)]
    while edge_count:
        min_parents = links.groupBy("node").agg(F.min("parent").alias("parent"))
        roots = find_tree_roots(min_parents, scratch).select("node", "root")
        merges.append(roots.withColumnRenamed("root", "parent"))
        relabelled = lookup(links, roots, "node").selectExpr(
            "root AS a", "parent AS node"
        )
        links, edge_count = checkpoint_distinct_edges(
            lookup(relabelled, roots, "node").selectExpr(
                "a", "coalesce(root, node) AS b"
            )
        )
    return find_tree_roots(union_all(merges), scratch).selectExpr(
        "node", "root AS component"
    )


def shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``hops`` from any start node, and that start's ``origin``.

    ``edges`` are directed from ``parent`` to ``node`` and may contain branches and cycles; ``starts`` has columns
    (``node``, ``origin``). Ties resolve to the smallest origin.

    Single-parent nodes form trees, whose distances are computed in bulk. That leaves only the junctions (nodes with
    several parents) and shortcut edges between them. Simple cycles and dead ends are pruned, and only the shortest of
    any parallel shortcuts is kept. This leaves some junctions with a single parent, so contraction is repeated as
    long as it halves the junction count.
    """
    reached = starts.groupBy("node").agg(
        F.min("origin").alias("origin"), F.lit(0).cast("long").alias("hops")
    )
    links = _deduplicate_edges(
        find_orphans(edges, reached, "node").withColumn("hops", F.lit(1).cast("long"))
    )
    return _shortest_paths_by_contraction(
        links, reached, Scratch(edges.sparkSession, "paths")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    min_aggregates = (F.min(name).alias(name) for name in ("hops", "preference"))
    return edges.filter("node != parent").groupBy("node", "parent").agg(*min_aggregates)


def _find_multi_parent_nodes(links: DataFrame) -> DataFrame:
    return links.groupBy("node").count().filter("count > 1").select("node")


def _shortest_paths_by_contraction(
    links: DataFrame, reached: DataFrame, scratch: Scratch
) -> DataFrame:
    junctions, junction_count = scratch.keep_and_count(_find_multi_parent_nodes(links))
    trees = find_tree_roots(find_orphans(links, junctions, "node"), scratch)
    if junction_count:
        parent_roots = trees.withColumnsRenamed({"node": "parent", "hops": "more_hops"})
        contracted = lookup(
            semi_join(links, junctions, "node"), parent_roots, "parent"
        ).withColumns(
            {
                "parent": F.coalesce("root", "parent"),
                "hops": F.col("hops") + F.zeroifnull("more_hops"),
            }
        )
        candidate_parents = junctions.union(reached.select("node")).toDF("parent")
        shortcuts = scratch.keep(
            semi_join(_deduplicate_edges(contracted), candidate_parents, "parent")
        )
        search = (
            _shortest_paths_by_contraction
            if 2 * _find_multi_parent_nodes(shortcuts).count() <= junction_count
            else _weighted_shortest_paths
        )
        reached = search(shortcuts, reached, scratch)
    return _with_descendants(reached, trees)


def _weighted_shortest_paths(
    edges: DataFrame, starts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Compute shortest paths over edges weighted by ``hops``.

    To avoid one iteration per edge, each node selects one parent, initially by lowest ``preference``, and distances in
    the resulting trees are computed in bulk. Nodes then switch to parents that give a better path, until convergence.
    """
    preferred_edge = F.min_by(F.struct("parent", "hops"), "preference")
    tree_edges = (
        edges.groupBy("node").agg(preferred_edge.alias("edge")).select("node", "edge.*")
    )
    candidate_path = F.struct(
        (F.col("path.hops") + F.col("hops")).alias("hops"), "path.origin"
    )
    while True:
        reached = _with_descendants(starts, find_tree_roots(tree_edges, scratch))
        paths = reached.select("node", F.struct("hops", "origin").alias("path"))
        improved_edges, improved_count = scratch.keep_and_count(
            lookup(edges, paths.toDF("parent", "path"), "parent", "inner")
            .groupBy("node")
            .agg(
                F.min(F.struct(candidate_path.alias("path"), "parent", "hops")).alias(
                    "best"
                )
            )
            .join(paths, "node", "left")
            .filter("path IS NULL OR best.path < path")
            .select("node", "best.parent", "best.hops")
        )
        if not improved_count:
            return reached
        tree_edges = scratch.keep(upsert(tree_edges, improved_edges, ["node"]))


def _with_descendants(reached: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the reached nodes plus every node whose root in ``trees`` has been reached."""
    roots = reached.withColumnsRenamed({"node": "root", "hops": "root_hops"})
    descendants = lookup(trees, roots, "root", "inner").withColumn(
        "hops", F.col("hops") + F.col("root_hops")
    )
    return reached.unionByName(descendants.select(*reached.columns))
