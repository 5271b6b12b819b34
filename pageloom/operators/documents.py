"""Document-level operations: lineage, schema conformance, and checks against source pages or other extractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pageloom.functions import page_rules, text, times
from pageloom.functions.html_nodes import html_nodes
from pageloom.functions.sql_text import size_or_zero, literals, struct
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.schemas import (
    CONTENT_TYPES,
    DOCUMENT_SCHEMA,
    LINEAGE_COLUMN,
    MEDIA_TYPES,
    iter_field_paths,
)

HEADINGS = "content_body.sections.heading"
COMPARED_FIELDS = (
    f"{LINEAGE_COLUMN}.model_endpoint",
    "page_metadata.title",
    "page_metadata.content_type",
    HEADINGS,
)
EXTRACTED_AT = (
    f"{times.from_iso(f'{LINEAGE_COLUMN}.extraction_timestamp')} AS extracted_at"
)

# SQL predicates that detect invalid non-null values, keyed by field name in alphabetical order.
VIOLATION_CONDITIONS = {
    "content_type": f"page_metadata.content_type NOT IN ({literals(CONTENT_TYPES)})",
    "language": r"page_metadata.language NOT RLIKE r'^[a-z]{2}\z'",
    "media_type": f"exists(embedded_media.media_type, kind -> kind NOT IN ({literals(MEDIA_TYPES)}))",
    "publish_date": (
        f"page_metadata.publish_date IS NOT NULL AND {times.exact_date('page_metadata.publish_date')} IS NULL"
    ),
}


def with_lineage(docs: DataFrame, extracted_at: str, extractor: str) -> DataFrame:
    """Add a lineage struct from the source key and the SQL expressions ``extracted_at`` and ``extractor``."""
    lineage = struct(
        source_key="source_key",
        extraction_timestamp=times.to_iso(extracted_at),
        model_endpoint=extractor,
    )
    return docs.withColumn(LINEAGE_COLUMN, F.expr(lineage))


def document_overview(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each document's main fields and array sizes."""
    array_cols = {
        "authors": "authors",
        "sections": "content_body.sections",
        "quotes": "content_body.quotes",
        "chapters": "ebook_structure.chapters",
        "ctas": "calls_to_action",
        "related": "related_content",
        "media": "embedded_media",
    }
    return docs.selectExpr(
        *passthrough_cols,
        "page_metadata.source_url AS url",
        EXTRACTED_AT,
        "page_metadata.title",
        "page_metadata.content_type",
        "content_body.headline",
        *(
            f"{size_or_zero(array_col)} AS n_{name}"
            for name, array_col in array_cols.items()
        ),
        "compliance.cookie_consent_required",
    )


def conform(docs: DataFrame) -> DataFrame:
    """Replace null arrays with empty ones, count them in ``n_filled``, and list invalid fields in ``violations``."""
    flags = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in VIOLATION_CONDITIONS.items()
    )
    return docs.selectExpr(
        "source_key",
        *(
            f"{_fill_null_arrays(field.name, field.dataType)} AS {field.name}"
            for field in DOCUMENT_SCHEMA
        ),
        f"{' + '.join(_count_null_arrays(field.name, field.dataType) for field in DOCUMENT_SCHEMA)} AS n_filled",
        f"array_compact(array({flags})) AS violations",
    )


def audit_verbatim(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Count each document's headings and quotes, and how many of them appear verbatim in the source page."""
    audited_fields = {"headings": HEADINGS, "quotes": "content_body.quotes.text"}
    extracted_texts = docs.selectExpr(
        "source_key",
        *(
            f"array_compact(transform({field_path}, claim -> {text.collapse_whitespace('claim')})) AS {name}"
            for name, field_path in audited_fields.items()
        ),
    )
    page_texts = with_columns_evaluated_once(
        pages.withColumn("nodes", html_nodes("html")), page_text=page_rules.page_text()
    )
    count_exprs = []
    for name in audited_fields:
        matches = f"filter({name}, claim -> contains(page_text, claim))"
        count_exprs += [
            f"{size_or_zero(name)} AS n_{name}",
            f"{size_or_zero(matches)} AS n_{name}_found",
        ]
    return extracted_texts.join(page_texts, "source_key").selectExpr(
        "source_key", "fetch_id", *count_exprs
    )


def compare_extractions(old_docs: DataFrame, new_docs: DataFrame) -> DataFrame:
    """Measure agreement between two extractions of the same pages, per pair of endpoints."""

    def select_compared_fields(docs: DataFrame, prefix: str) -> DataFrame:
        names = (
            f"{prefix}_{name}" for name in ("endpoint", "title", "type", "headings")
        )
        fields = docs.select("source_key", *COMPARED_FIELDS).toDF("source_key", *names)
        return fields.withColumn(
            f"{prefix}_headings",
            F.expr(f"coalesce(array_compact({prefix}_headings), array())"),
        )

    jaccard_similarity = """try_divide(
        size(array_intersect(old_headings, new_headings)), size(array_union(old_headings, new_headings)))"""
    pairs = select_compared_fields(old_docs, "old").join(
        select_compared_fields(new_docs, "new"), "source_key"
    )
    return pairs.groupBy("old_endpoint", "new_endpoint").agg(
        F.expr("count(*) AS n_pages"),
        F.expr("count_if(old_title <=> new_title) AS n_same_title"),
        F.expr("count_if(old_type <=> new_type) AS n_same_type"),
        F.expr(f"avg(coalesce({jaccard_similarity}, 1D)) AS heading_overlap"),
    )


def _contains_array(data_type: DataType) -> bool:
    return any(
        isinstance(field_type, ArrayType)
        for _, field_type in iter_field_paths(data_type, "value")
    )


def _fill_null_arrays(value: str, data_type: DataType) -> str:
    """Return a SQL expression that recursively replaces null arrays with empty ones. Null elements stay null."""
    if not _contains_array(data_type):
        return value
    if isinstance(data_type, StructType):
        return struct(
            **{
                field.name: _fill_null_arrays(f"{value}.{field.name}", field.dataType)
                for field in data_type
            }
        )
    if _contains_array(data_type.elementType):
        value = f"transform({value}, item -> if(item IS NULL, NULL, {_fill_null_arrays('item', data_type.elementType)}))"
    return f"coalesce({value}, array())"


def _count_null_arrays(value: str, data_type: DataType) -> str:
    """Return a SQL expression that counts the null arrays replaced by ``_fill_null_arrays``."""
    if not _contains_array(data_type):
        return "0"
    if isinstance(data_type, StructType):
        fields = [field for field in data_type if _contains_array(field.dataType)]
        return " + ".join(
            _count_null_arrays(f"{value}.{field.name}", field.dataType)
            for field in fields
        )
    nested_count = (
        f"if(item IS NULL, 0, {_count_null_arrays('item', data_type.elementType)})"
    )
    return (
        f"coalesce(aggregate({value}, 0, (total, item) -> total + {nested_count}), 1)"
    )
