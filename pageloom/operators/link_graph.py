"""Link graph of extracted pages, built from related-content links and calls to action.

Each iteration is a join and an aggregation over numeric ids, followed by a checkpoint that also counts
its rows. A join side with a small row count is broadcast. Otherwise both sides are shuffled directly from
their checkpoints, a plan shape that lets Spark split the skewed partition of a heavily linked page.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.operators.components import component_roots, with_component
from pageloom.operators.joins import (
    broadcast_if_few_rows,
    is_within_broadcast_row_limit,
)
from pageloom.schemas import EBOOK
from pageloom.session import (
    checkpoint,
    checkpoint_and_measure,
    scratch_path,
    get_shuffle_partitions,
)
from pageloom.sources.buckets import write_bucketed

RELATED_LINKS = "related_content.url"
ALL_LINKS = f"concat(coalesce({RELATED_LINKS}, array()), coalesce(calls_to_action.cta_url, array()))"

PLAIN_PASSES = 12


@dataclass(frozen=True)
class LinkGraph:
    """A graph of ``nodes`` (``id, url, is_ebook``) and distinct ``links`` (``src, dst``). Ids follow URL order."""

    nodes: DataFrame
    links: DataFrame
    n_nodes: int
    n_ebooks: int
    n_links: int


def build_graph(docs: DataFrame, targets_expr: str = ALL_LINKS) -> LinkGraph:
    """Build a graph with one node per page URL and links from ``targets_expr``, dropping self-links and unknown URLs."""
    pages = docs.selectExpr(
        "page_metadata.source_url AS url",
        f"page_metadata.content_type <=> '{EBOOK}' AS is_ebook",
        f"{targets_expr} AS targets",
    ).filter("url IS NOT NULL")
    sorted_urls = (
        pages.groupBy("url").agg(F.expr("bool_or(is_ebook) AS is_ebook")).orderBy("url")
    )
    indexed_urls = sorted_urls.selectExpr("monotonically_increasing_id() AS id", "*")
    nodes, n_nodes, n_ebooks = checkpoint_and_measure(
        indexed_urls, "count(*)", "count_if(is_ebook)"
    )
    resolved_links = (
        pages.selectExpr("url", "explode(targets) AS target")
        .filter("url != target")
        .join(nodes.selectExpr("url AS target", "id AS dst"), "target")
        .join(nodes.selectExpr("url", "id AS src"), "url")
    )
    links, n_links = checkpoint_and_measure(
        resolved_links.select("src", "dst").distinct(), "count(*)"
    )
    return LinkGraph(nodes, links, n_nodes, n_ebooks, n_links)


def page_rank(
    graph: LinkGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each page's in-degree, out-degree and PageRank.

    The scores of dangling nodes are redistributed evenly, so scores sum to 1. Each score is a uniform
    base score plus the damped inflow from incoming links. Only inflows are stored, and only for pages
    that have one. The base score accounts for the rank mass not propagated over links.
    """
    link_ends = graph.links.selectExpr(
        "stack(2, dst, 1, 0, src, 0, 1) AS (id, n_in, n_out)"
    )
    degrees = checkpoint(
        link_ends.groupBy("id").agg(
            F.expr("sum(n_in) AS n_in"), F.expr("sum(n_out) AS n_out")
        )
    )
    links = _prepare_outgoing_links(graph, degrees)

    def score_expr(base_score: float) -> str:
        return f"({base_score!r}D + {damping!r}D * coalesce(inflow, 0D))"

    n_nodes = max(graph.n_nodes, 1)
    base_score, inflows = 1 / n_nodes, degrees.selectExpr("id", "0D AS inflow").filter(
        "false"
    )
    for _ in range(iterations):
        contributions = links.join(inflows, "id", "left").selectExpr(
            "dst AS id", f"{score_expr(base_score)} / n_out AS share"
        )
        inflow_totals = contributions.groupBy("id").agg(F.expr("sum(share) AS inflow"))
        next_inflows, n_inflows, total_inflow = checkpoint_and_measure(
            inflow_totals, "count(*)", "coalesce(sum(inflow), 0D)"
        )
        base_score, inflows = (
            1 - damping * total_inflow
        ) / n_nodes, broadcast_if_few_rows(next_inflows, n_inflows)

    node_stats = (
        graph.nodes.join(degrees, "id", "left")
        .join(inflows, "id", "left")
        .fillna(0, ["n_in", "n_out"])
    )
    return node_stats.selectExpr(
        "url", "n_in", "n_out", f"{score_expr(base_score)} AS score"
    )


def _prepare_outgoing_links(graph: LinkGraph, degrees: DataFrame) -> DataFrame:
    """Return links as ``id, dst, n_out``. If scores cannot be broadcast, bucket by source so only scores are shuffled."""
    links = graph.links.withColumnRenamed("src", "id").join(
        broadcast_if_few_rows(degrees.drop("n_in"), graph.n_nodes), "id"
    )
    if is_within_broadcast_row_limit(graph.n_nodes):
        return checkpoint(links)
    path = scratch_path(links.sparkSession, "links")
    n_buckets = get_shuffle_partitions(links.sparkSession)
    return write_bucketed(links.repartition(n_buckets, "id"), path, "id", n_buckets)


def clusters(graph: LinkGraph) -> DataFrame:
    """Return each page with the smallest URL and the size of its weakly connected component."""
    members = checkpoint(
        with_component(graph.nodes, "id", component_roots(graph.links)).select(
            "url", "root"
        )
    )
    cluster_stats = members.groupBy("root").agg(
        F.expr("min(url) AS cluster_url"), F.expr("count(*) AS cluster_size")
    )
    return members.join(checkpoint(cluster_stats), "root").drop("root")


def nearest_ebooks(graph: LinkGraph) -> DataFrame:
    """Return each page's nearest ebook and hop count, or nulls if none is reachable. Ties go to the smallest URL.

    Runs a multi-source breadth-first search backwards from all ebooks, one hop per iteration, until no
    distance improves. A search that has not converged after ``PLAIN_PASSES`` iterations is likely following
    a chain of pages, so each further iteration also applies path doubling to the links along such chains.
    """
    links = graph.links.selectExpr("src", "dst", "1L AS length")
    frontier = visited = graph.nodes.filter("is_ebook").selectExpr(
        "id", "0L AS hops", "id AS ebook"
    )
    n_passes, n_updated = 0, graph.n_ebooks
    while n_updated and (n_passes := n_passes + 1) <= PLAIN_PASSES:
        candidates = links.join(
            broadcast_if_few_rows(frontier, n_updated), F.expr("dst = id")
        )
        nearest = (
            candidates.groupBy("src")
            .agg(F.expr("min(hops) + 1"), F.min("ebook"))
            .toDF("id", "hops", "ebook")
        )
        frontier, n_updated = checkpoint_and_measure(
            nearest.join(visited, "id", "left_anti"), "count(*)"
        )
        visited = visited.union(frontier)
    while n_updated:
        # Join against all visited nodes, since an extended link may end at one from a much earlier iteration.
        links = _skip_corridors(links, graph)
        candidates = links.join(visited, F.expr("dst = id")).selectExpr(
            "src", "hops + length", "ebook", "true"
        )
        known_paths = visited.withColumn("is_new", F.lit(False))
        shortest_paths = (
            known_paths.union(candidates)
            .groupBy("id")
            .agg(F.expr("min(struct(hops, ebook, is_new)) AS best"))
        )
        visited, n_updated = checkpoint_and_measure(
            shortest_paths.select("id", "best.*"), "count_if(is_new)"
        )
    with_ebook_urls = visited.join(
        graph.nodes.selectExpr("id AS ebook", "url AS ebook_url"), "ebook"
    )
    return graph.nodes.join(with_ebook_urls, "id", "left").selectExpr(
        "url", "int(hops) AS hops", "ebook_url"
    )


def _skip_corridors(links: DataFrame, graph: LinkGraph) -> DataFrame:
    """Extend each link past a non-ebook target that has exactly one outgoing link, ignoring a link back to the source.

    Preserves all distances to ebooks and never increases the number of links.
    """
    outgoing_links = links.groupBy(F.expr("src AS via")).agg(
        F.expr("count(*) AS n_exits"),
        F.expr(
            "array_distinct(array(min(struct(dst, length)), max(struct(dst, length)))) AS exits"
        ),
    )
    ebooks = graph.nodes.filter("is_ebook").selectExpr("id AS via")
    chain_nodes = checkpoint(
        outgoing_links.filter("n_exits <= 2").join(ebooks, "via", "left_anti")
    )
    with_next_hops = links.join(chain_nodes, F.expr("dst = via"), "left").selectExpr(
        "*", "filter(exits, way -> way.dst != src) AS onward"
    )
    extended_links = with_next_hops.selectExpr(
        "src",
        "if(array_size(onward) = 1, get(onward, 0).dst, dst) AS dst",
        "if(array_size(onward) = 1, length + get(onward, 0).length, length) AS length",
    )
    # Drop links longer than any simple path, since they must contain a cycle.
    return checkpoint(extended_links.filter(f"length < {graph.n_nodes}"))
