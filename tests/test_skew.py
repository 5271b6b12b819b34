"""Tests that skew-handling operators match brute-force results and distribute hot keys across partitions."""

import random
from itertools import groupby

import pytest

from pageloom.operators import content_reports, joins, link_graph
from pageloom.operators.fetches import build_version_history
from pageloom.plans import plain_sql
from pageloom.sources.tables import read_table
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    get_executed_plan,
    run_sql,
    table,
)


@pytest.fixture
def many_partitions(settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def largest_partition_fraction(df):
    sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS p")
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_version_history_of_hot_key_is_merged_across_partitions(spark, many_partitions):
    rng = random.Random(0)
    bodies = [
        body
        for _ in range(60)
        for body in [rng.choice("abc")] * rng.choice([1, 2, 150])
    ]
    fetches = [
        {
            "fetch_id": i,
            "source_key": key,
            "fetched_at": timestamp_at(i // 1000),
            "status_code": 200,
            "html": html,
        }
        for key, history in (("cold", "aab"), ("hot", bodies), ("icy", bodies[-1]))
        for i, html in enumerate(history)
    ]
    runs = [
        list(run)
        for _, run in groupby(fetches, lambda row: (row["source_key"], row["html"]))
    ]
    rng.shuffle(fetches)
    versions = sorted(
        build_version_history(table(spark, "page_fetches", fetches)).collect()
    )
    assert [(v.source_key, v.first_fetch_id, v.n_fetches) for v in versions] == [
        (run[0]["source_key"], run[0]["fetch_id"], len(run)) for run in runs
    ]
    hot_versions = [version for version in versions if version.source_key == "hot"]
    assert [version.version_no for version in hot_versions] == list(
        range(1, len(hot_versions) + 1)
    )
    assert [version.valid_to for version in hot_versions] == [
        version.valid_from for version in hot_versions[1:]
    ] + [None]


def test_group_aggregate_distributes_hot_key(spark, many_partitions):
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    totals_df = joins.with_group_aggregate(skewed_df, "key", "id", "sum", "1", "n")
    assert {(row.id % 3, row.n) for row in totals_df.collect()} == {
        (0, 3000),
        (1, 1),
        (2, None),
    }
    assert largest_partition_fraction(totals_df.filter("coalesce(n, 1) > 0")) < 0.12


def test_salted_join_matches_unsalted_join_and_distributes_hot_key(
    spark, many_partitions
):
    left_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(2000).selectExpr("if(id < 3, 0, id) AS key", "id AS value")
    for how in ("inner", "left"):
        salted_df = joins.salted_join(left_df, right_df, "key", "id", how)
        assert sorted(salted_df.collect(), key=str) == sorted(
            left_df.join(right_df, "key", how).collect(), key=str
        )
        assert largest_partition_fraction(salted_df) < 0.12


def test_broadcasts_only_tables_within_row_and_size_limits(spark, many_partitions):
    def is_broadcast(df):
        return "Broadcast" in get_executed_plan(
            spark.range(10).join(joins.broadcast_if_small(df), "id")
        )

    assert is_broadcast(spark.range(10))
    assert not is_broadcast(spark.range(joins.BROADCAST_ROWS + 1))
    assert not is_broadcast(
        spark.range(20).selectExpr("id", "repeat('x', 1000000) AS wide")
    )


def make_page(name, *targets, kind="article"):
    metadata = {"source_url": name, "content_type": kind}
    return {
        "source_key": name,
        "page_metadata": metadata,
        "related_content": [{"url": url} for url in targets],
    }


def test_graph_algorithms_match_reference_sql_on_hub_and_chains_without_broadcast(
    spark, tmp_path, monkeypatch, settings
):
    pages = [make_page(f"chain {i:04}", f"chain {i + 1:04}") for i in range(500)]
    pages += [make_page(f"fan {i}", "step 0", f"fan {i}") for i in range(300)]
    pages += [make_page(f"step {i}", f"step {i + 1}", "step 0") for i in range(6)]
    pages += [make_page("step 6", "book b", "book a")]
    pages += [
        make_page("book a", kind="ebook_toc"),
        make_page("book b", "fan 1", kind="ebook_toc"),
    ]
    append_rows(tmp_path, "page_docs", pages)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    graph = link_graph.build_graph(read_table(spark, str(tmp_path), "page_docs"))
    algorithms = {
        "link_page_rank": link_graph.page_rank,
        "related_content_clusters": link_graph.clusters,
        "hops_to_ebook": link_graph.nearest_ebooks,
    }
    for name, algorithm in algorithms.items():
        assert_same_rows(
            algorithm(graph), run_sql(plain_sql.load_statements()[name], tmp_path)
        )


def test_nearest_ebooks_converges_in_few_iterations_on_long_chains(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    pages = [make_page(f"next {i}", f"next {i + 1}") for i in range(400)] + [
        make_page("next 400", "both 150")
    ]
    pages += [
        make_page(f"both {i}", f"both {i - 1}", f"both {i + 1}") for i in range(1, 300)
    ]
    pages += [
        make_page("both 0", "both 1", kind="ebook_toc"),
        make_page("both 300", kind="ebook_toc"),
    ]
    pages += [make_page(f"ring {i}", f"ring {(i + 1) % 7}") for i in range(7)]
    for i in range(400):
        targets = [f"maze {i + rng.randint(-4, 4)}" for _ in range(rng.randint(1, 3))]
        pages.append(
            make_page(
                f"maze {i}", *targets, kind="ebook_toc" if i % 25 == 0 else "article"
            )
        )
    append_rows(tmp_path, "page_docs", pages)

    iterations = []
    original_fn = link_graph._skip_corridors
    monkeypatch.setattr(link_graph, "PLAIN_PASSES", 1)
    monkeypatch.setattr(
        link_graph,
        "_skip_corridors",
        lambda *args: iterations.append(1) or original_fn(*args),
    )
    nearest_df = link_graph.nearest_ebooks(
        link_graph.build_graph(read_table(spark, str(tmp_path), "page_docs"))
    )
    assert_same_rows(
        nearest_df, run_sql(plain_sql.load_statements()["hops_to_ebook"], tmp_path)
    )
    assert len(iterations) < 25


def test_identical_child_rows_of_hot_url_are_distributed_across_partitions(
    spark, many_partitions, settings
):
    size_config_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    settings({f"spark.sql.adaptive.{name}": "100" for name in size_config_keys})
    child_df = spark.range(0, 80_000, 1, 8).selectExpr(
        "if(id < 10, string(id), 'hot') AS page_url", "'same' AS text"
    )
    joined_df = content_reports.join_to_pages(
        child_df, spark.createDataFrame([("hot",), ("1",)], "url string")
    )
    assert get_executed_plan(joined_df).count("Exchange") == 2
    assert largest_partition_fraction(joined_df) < 0.5


def test_page_rank_does_not_reshuffle_links(
    spark, data_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    graph = link_graph.build_graph(read_table(spark, data_dir, "page_docs"))
    links_df = link_graph._prepare_outgoing_links(
        graph, graph.nodes.selectExpr("id", "1 AS n_in", "1 AS n_out")
    )
    assert (
        get_executed_plan(links_df.join(spark.range(9), "id", "left")).count("Exchange")
        == 1
    )
