"""Temporary tables that survive executor loss and are deleted once the job is done with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.session import scratch_path, unique_name
from pageloom.sources import files
from pageloom.sources.buckets import write_bucketed


class ScratchFolder:
    """A temporary folder in shared scratch storage, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._folder = scratch_path(spark, "scratch")

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *error: object) -> None:
        files.remove_folder(self.spark, self._folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, so it is computed once and readers benefit from column pruning."""
        folder = self._new_folder()
        df.write.parquet(folder, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(folder)

    def bucketed(self, df: DataFrame, key: str, n_buckets: int) -> DataFrame:
        """Materialize ``df`` as a table bucketed by ``key``, using ``write_bucketed``."""
        return write_bucketed(df, self._new_folder(), key, n_buckets)

    def _new_folder(self) -> str:
        return f"{self._folder}/{unique_name('rows')}"
