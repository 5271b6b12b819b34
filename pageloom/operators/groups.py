"""Per-group operators that stay parallel under heavy key skew.

A window partitioned by the group key would sort all rows of a hot key in a single task. These operators
instead aggregate before the shuffle, or split groups into segments and merge the per-segment results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageloom.session import checkpoint


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, which must have no ties.

    Partial aggregation means each task shuffles only one row per key. Using a separate aggregate for
    each column lets Spark prune unused columns.
    """
    sort_key = f"struct({', '.join(order_by)})"
    agg_exprs = (
        F.expr(f"max_by({name}, {sort_key}) AS {name}")
        for name in df.columns
        if name not in keys
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def most_frequent(value: str, count: str) -> str:
    """Build a SQL aggregate for the non-null mode of pre-counted values. Ties resolve to the smallest value."""
    return (
        f"min_by({value}, struct(-{count}, {value})) FILTER (WHERE {value} IS NOT NULL)"
    )


def compute_run_segments(
    df: DataFrame, key: str, order_by: Sequence[str], value: str, *split_by: str
) -> DataFrame:
    """Find each key's runs of consecutive rows with equal ``value`` (gaps and islands), as segment summaries.

    Each segment has its ``run_no`` (starting at 1 per key), its ``n_rows``, and the ``order_by`` values of its
    ``first_row`` and ``last_row``. Group by the key and ``run_no`` to get complete runs. Rows that differ in
    ``split_by`` never share a segment. The key must be non-null, and ``order_by`` must have no ties.

    Range partitioning produces balanced partitions regardless of how keys and timestamps are distributed. Runs
    are numbered within each partition, then offset by the key's number of runs in earlier partitions.
    """
    partition_window = f"PARTITION BY {key}, slice ORDER BY {', '.join(order_by)}"
    sort_key = f"struct({', '.join(order_by)})"
    partitioned_df = df.repartitionByRange(key, *order_by).selectExpr(
        "*", "spark_partition_id() AS slice"
    )
    flagged_df = partitioned_df.selectExpr(
        "*",
        f"NOT struct({value}) <=> lag(struct({value})) OVER ({partition_window}) AS starts_run",
    )
    numbered_df = flagged_df.selectExpr(
        "*",
        f"count_if(starts_run) OVER ({partition_window} ROWS UNBOUNDED PRECEDING) AS slice_run",
    )
    aggregated_df = numbered_df.groupBy(
        key, "slice", "slice_run", value, *split_by
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"min({sort_key}) AS first_row"),
        F.expr(f"max({sort_key}) AS last_row"),
    )
    # Range boundaries are sampled, so checkpoint to ensure both reads below see the same partitioning.
    segments_df = checkpoint(aggregated_df)

    partition_stats_df = segments_df.groupBy(key, "slice").agg(
        F.expr("max(slice_run) AS n_runs"),
        F.expr(f"min_by(struct({value}), slice_run) AS opening"),
        F.expr(f"max_by(struct({value}), slice_run) AS closing"),
    )
    key_window = f"PARTITION BY {key} ORDER BY slice"
    run_counts_df = partition_stats_df.selectExpr(
        "*", f"n_runs - int(opening <=> lag(closing) OVER ({key_window})) AS new_runs"
    )
    offsets_df = run_counts_df.selectExpr(
        key, "slice", f"sum(new_runs) OVER ({key_window}) - n_runs AS shift"
    )
    return segments_df.join(offsets_df, [key, "slice"]).selectExpr(
        "* EXCEPT (slice, slice_run, shift)", "shift + slice_run AS run_no"
    )


def with_next_run_value(
    runs_df: DataFrame, key: str, column: str, output_column: str
) -> DataFrame:
    """Add the next run's ``column`` as ``output_column``, or null for the last run.

    Expects one row per key and ``run_no``. Instead of using a ``lead`` window, each run is replicated into
    the previous run's group, so no group has more than two rows.
    """
    value_columns = ", ".join(
        name for name in runs_df.columns if name not in (key, "run_no")
    )
    replicated_df = runs_df.selectExpr(
        key,
        f"struct({value_columns}) AS run",
        "posexplode(array(run_no, run_no - 1)) AS (ahead, run_no)",
    )
    paired_df = replicated_df.groupBy(key, "run_no").agg(
        F.expr("any_value(run) FILTER (WHERE ahead = 0) AS run"),
        F.expr(f"any_value(run.{column}) FILTER (WHERE ahead = 1) AS {output_column}"),
    )
    return paired_df.filter("run_no > 0").selectExpr(
        key, "run_no", "run.*", output_column
    )
