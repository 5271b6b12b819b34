"""Read and write Parquet data bucketed and sorted by a key, so that joins on that key avoid a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pageloom.functions.sql_text import literal
from pageloom.session import unique_name
from pageloom.sources.files import qualify_path


def write_bucketed(df: DataFrame, path: str, key: str, n_buckets: int) -> DataFrame:
    """Write one sorted file per bucket to a new directory and return the bucketed DataFrame.

    ``df`` should be hash-partitioned by ``key`` into ``n_buckets`` partitions, or each task writes a file per bucket.
    """
    spark = df.sparkSession
    with _temporary_table(spark) as name:
        writer = df.write.bucketBy(n_buckets, key).sortBy(key)
        writer.saveAsTable(
            name, format="parquet", path=qualify_path(spark, path), compression="zstd"
        )
        return spark.table(name)


def read_bucketed(
    spark: SparkSession, path: str, schema_ddl: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed``. The key and bucket count must match those of the write."""
    with _temporary_table(spark) as name:
        spark.sql(f"""
            CREATE TABLE {name} ({schema_ddl}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {n_buckets} BUCKETS
            LOCATION {literal(qualify_path(spark, path))}""")
        return spark.table(name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. A resolved DataFrame and its files survive the drop.
    """
    name = unique_name("pageloom_buckets")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
