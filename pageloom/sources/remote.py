"""Per-row network calls from executors, with bounded concurrency and batching to limit work lost on failure."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pageloom.session import scratch_path

ROWS_PER_OUTPUT_BATCH = 512
ROWS_PER_BATCH_FILE = 10_000


@dataclass(frozen=True)
class Concurrency:
    """Limits in-flight calls to ``tasks * calls_per_task``. ``tasks`` defaults to Spark's default parallelism."""

    tasks: int | None = None
    calls_per_task: int = 4


def call_per_row(
    df: DataFrame,
    func: Callable[..., dict[str, Any]],
    input_cols: Sequence[str],
    result_schema: StructType,
    concurrency: Concurrency,
    partition_by: str,
) -> DataFrame:
    """Call ``func`` with each row's ``input_cols`` values and append the ``result_schema`` columns.

    Rows with the same ``partition_by`` value run in the same task. Every action on the returned
    DataFrame repeats the calls, so write it before anything else reads it.
    """
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency.calls_per_task) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_PER_OUTPUT_BATCH):
                    inputs = batch.slice(start, ROWS_PER_OUTPUT_BATCH)
                    results = pool.map(
                        func, *(inputs[name].to_pylist() for name in input_cols)
                    )
                    outputs = pa.RecordBatch.from_pylist(list(results), arrow_schema)
                    yield pa.record_batch(
                        inputs.columns + outputs.columns,
                        inputs.column_names + outputs.column_names,
                    )

    n_tasks = concurrency.tasks or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_tasks, F.expr(partition_by)).mapInArrow(
        process_batches, StructType([*df.schema, *result_schema])
    )


def split_into_batches(
    pending: DataFrame, key: str, batch_size: int
) -> list[DataFrame]:
    """Split pending calls into batches to run and store sequentially, so an interruption loses at most one batch.

    A staged batch is small enough on disk that only a few tasks would read it, so repartition each across all cores.
    """
    n_batches = math.ceil(pending.count() / batch_size)
    if n_batches <= 1:
        return [pending] * n_batches
    spark = pending.sparkSession
    folder = scratch_path(spark, "waves")
    with_batch_id = pending.withColumn(
        "wave", F.pmod(F.xxhash64(key), F.lit(n_batches))
    )
    writer = with_batch_id.hint("rebalance", "wave").write.option(
        "maxRecordsPerFile", ROWS_PER_BATCH_FILE
    )
    writer.parquet(folder, partitionBy="wave")
    staged = spark.read.schema(with_batch_id.schema).parquet(folder)
    parallelism = spark.sparkContext.defaultParallelism
    return [
        staged.where(f"wave = {batch_id}").drop("wave").repartition(parallelism)
        for batch_id in range(n_batches)
    ]
