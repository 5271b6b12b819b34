"""Size-checked broadcast joins and salted joins that avoid assumptions about data size or key distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024
N_SALT_BUCKETS = 1024


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a config table is small enough to broadcast. The check stops at the row limit to stay cheap."""
    row_sizes = df.selectExpr("octet_length(to_json(struct(*)))").take(
        BROADCAST_ROWS + 1
    )
    return (
        len(row_sizes) <= BROADCAST_ROWS
        and sum(size for (size,) in row_sizes) <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a config table if it is small enough; otherwise fall back to a shuffle join."""
    return F.broadcast(df) if is_broadcastable(df) else df


def is_within_broadcast_row_limit(n_rows: int) -> bool:
    return n_rows <= BROADCAST_ROWS


def broadcast_if_few_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is within the limit. Intended for DataFrames with a few numeric columns."""
    return F.broadcast(df) if is_within_broadcast_row_limit(n_rows) else df


def with_group_aggregate(
    df: DataFrame, key: str, row_id: str, agg_func: str, value: str, name: str
) -> DataFrame:
    """Add ``agg_func(value)`` over all rows with the same key as column ``name``. Null keys produce null.

    ``agg_func`` must be sum, min or max. The aggregate is joined back on a salted key, so a hot key is
    spread across many tasks and the final aggregation only processes one subtotal per salt bucket.
    """
    salted_df = _with_salt(df, row_id)
    subtotals_df = salted_df.groupBy(key, "salt").agg(
        F.expr(f"{agg_func}({value}) AS subtotal")
    )
    totals_df = subtotals_df.selectExpr(
        key, "salt", f"{agg_func}(subtotal) OVER (PARTITION BY {key}) AS {name}"
    )
    return salted_df.join(totals_df, [key, "salt"], "left").drop("salt")


def salted_join(
    left_df: DataFrame, right_df: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join, salting the join key to spread skew in ``left_df`` across tasks.

    Each row of ``right_df`` is replicated only to the salt buckets where its key occurs, so rare keys need
    no extra copies and no key has more replicated rows than output rows.
    """
    salted_df = _with_salt(left_df, row_id)
    replicated_df = salted_df.select(key, "salt").distinct().join(right_df, key)
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")


def _with_salt(df: DataFrame, row_id: str) -> DataFrame:
    return df.selectExpr("*", f"pmod(xxhash64({row_id}), {N_SALT_BUCKETS}) AS salt")
