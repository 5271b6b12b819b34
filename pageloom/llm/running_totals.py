"""Compute global running totals without an unpartitioned window, which would run in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pageloom.session import checkpoint

_RANGE_ID_COLUMN = "sorted_range"


def with_running_total(
    df: DataFrame, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of the integer column ``value_col`` ordered by ``order_by``.

    Rows are range-partitioned, sorted and checkpointed, and each partition is offset by the total of the preceding
    partitions. Only one sum per partition is collected to the driver. ``df`` is read twice, and ``order_by`` should
    not produce large groups of ties, which would skew the partitions.
    """
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = checkpoint(
        ordered.withColumn(_RANGE_ID_COLUMN, F.spark_partition_id())
    )
    partition_totals = dict(
        sorted(partitioned.groupBy(_RANGE_ID_COLUMN).agg(F.sum(value_col)).collect())
    )
    offsets = dict(
        zip(partition_totals, accumulate(partition_totals.values(), initial=0))
    )

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            values = batch[value_col].to_numpy().astype(np.int64)
            prefix_sums = (
                offsets[batch[_RANGE_ID_COLUMN][0].as_py()]
                + running_total
                + np.cumsum(values)
                - values
            )
            running_total += values.sum()
            yield batch.drop_columns(_RANGE_ID_COLUMN).append_column(
                output_col, pa.array(prefix_sums)
            )

    return partitioned.mapInArrow(
        add_prefix_sums, StructType([*df.schema, StructField(output_col, LongType())])
    )
