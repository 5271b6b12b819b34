"""Connected components for graphs of any size and topology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.operators.joins import broadcast_if_few_rows
from pageloom.session import checkpoint, checkpoint_and_measure


def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``id, root`` for each node in ``edges`` (``src, dst``). Each component uses one of its nodes as root.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration, so
    even a single long chain takes a logarithmic number of iterations.
    """
    mappings: list[tuple[DataFrame, int]] = []
    edges, n_edges = checkpoint_and_measure(edges.select("src", "dst"), "count(*)")
    while n_edges:
        # Use each seed twice: a hub takes the lowest hash in its neighbourhood, so the second pass contracts its star.
        seed = len(mappings) // 2
        min_hash_node = f"if(xxhash64(src, {seed}) < xxhash64(dst, {seed}), src, dst)"
        candidates = edges.selectExpr(
            "explode(array(src, dst)) AS id", f"{min_hash_node} AS choice"
        )
        representatives = candidates.groupBy("id").agg(
            F.expr(f"min_by(choice, xxhash64(choice, {seed})) AS root")
        )
        mapping, n_nodes = checkpoint_and_measure(representatives, "count(*)")
        mappings.append((mapping, n_nodes))
        contracted = (
            edges.join(broadcast_if_few_rows(mapping, n_nodes).toDF("src", "a"), "src")
            .join(broadcast_if_few_rows(mapping, n_nodes).toDF("dst", "b"), "dst")
            .filter("a != b")
            .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
        )
        edges, n_edges = checkpoint_and_measure(contracted.distinct(), "count(*)")

    # Compose the mappings in reverse, smallest first, so the total cost is a small multiple of one join.
    roots = edges.toDF("id", "root").filter("false")
    n_roots = 0
    for mapping, n_nodes in reversed(mappings):
        composed = mapping.join(
            broadcast_if_few_rows(roots, n_roots).toDF("root", "later_root"),
            "root",
            "left",
        )
        roots = composed.selectExpr("id", "coalesce(later_root, root) AS root")
        n_roots = n_nodes
    return checkpoint(roots) if mappings else roots


def with_component(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of the node in ``node_col``. An isolated node is its own root."""
    return df.join(roots.toDF(node_col, "root"), node_col, "left").withColumn(
        "root", F.coalesce("root", node_col)
    )
