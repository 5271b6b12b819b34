"""Extract and remove text spans. A span is the half-open byte range ``[start, end)``."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pageloom.llm.batches import as_bytes, slice_by_bytes

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "kept": pa.binary(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)


def with_content(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate ``spans`` (``key, start, end, ...``) and add a ``content`` column with their bytes from ``texts``."""
    span_fields_df = spans.drop("key")
    spans_by_key_df = spans.groupBy("key").agg(
        F.collect_set(F.struct(*span_fields_df.columns)).alias("spans")
    )
    schema = StructType(
        [
            spans.schema["key"],
            *span_fields_df.schema,
            StructField("content", BinaryType()),
        ]
    )
    return (
        texts.join(spans_by_key_df, "key")
        .dropDuplicates(["key"])
        .mapInArrow(_read_spans, schema)
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect the sorted, distinct ``spans`` for each ``key``. Their count is bounded by the text's byte length."""
    return spans.groupBy("key").agg(
        F.expr("sort_array(collect_set(struct(start, end))) AS spans")
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove sorted spans from the text. Return a struct of the remaining bytes (``kept``) and the merged ``spans``."""
    return F.arrow_udf(
        _remove_spans_batch, f"kept binary, spans {SPANS_TYPE}"
    ).asNondeterministic()(text, spans)


def _read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        texts, text_indices = as_bytes(chunk["text"]), pc.list_parent_indices(
            chunk["spans"]
        )
        spans = pa.RecordBatch.from_struct_array(chunk["spans"].flatten())
        locations = zip(
            text_indices.to_pylist(),
            spans["start"].to_pylist(),
            spans["end"].to_pylist(),
        )
        contents = pa.array(
            [texts[text_index][start:end] for text_index, start, end in locations],
            pa.binary(),
        )
        yield spans.add_column(0, "key", chunk["key"].take(text_indices)).append_column(
            "content", contents
        )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        pa.array(
            map(
                _remove_text_spans,
                as_bytes(texts[row_slice]),
                spans[row_slice].to_pylist(),
            ),
            _REMOVAL_RESULT_TYPE,
        )
        for row_slice in slice_by_bytes(texts)
    )


def _remove_text_spans(text: bytes, spans: list[dict] | None) -> dict:
    kept_segments, merged_spans, cursor = [], [], 0
    for span in spans or ():
        if not merged_spans or span["start"] > cursor:
            kept_segments.append(text[cursor : span["start"]])
            merged_spans.append(span)
        cursor = merged_spans[-1]["end"] = max(cursor, span["end"])
    return {"kept": b"".join([*kept_segments, text[cursor:]]), "spans": merged_spans}
