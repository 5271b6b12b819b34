"""Parse and profile staged JSON files held as raw text (``write_id, source_key, written_at, file_text``)."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StructType

from pageloom.functions import strict_json
from pageloom.functions.sql_text import literals
from pageloom.operators.columns import with_columns_evaluated_once
from pageloom.operators.groups import get_latest_records
from pageloom.schemas import DOCUMENT_SCHEMA, STRING, iter_field_paths, struct_type

WRITE_ORDER = ("written_at", "write_id")

# JSON type names for the Spark types in the document schema and the Python types returned by json.loads.
_SPARK_TO_JSON_TYPES = {
    "struct": "object",
    "array": "array",
    "string": "string",
    "integer": "number",
    "boolean": "boolean",
}
_PYTHON_TO_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}

_VALUE_COUNTS_SCHEMA = struct_type(
    path=STRING, json_type=STRING, n_values=LongType(), n_files=LongType()
)


def parse_files(files: DataFrame, schema: StructType = DOCUMENT_SCHEMA) -> DataFrame:
    """Parse ``file_text`` with ``schema`` into a ``doc`` column, null unless the file is exactly one JSON object."""
    return with_columns_evaluated_once(
        files, doc=strict_json.parse_object("file_text", schema)
    )


def find_corrupt_files(files: DataFrame) -> DataFrame:
    """Return the writes that are not a valid JSON object, with their raw text and the failure reason."""
    validated = with_columns_evaluated_once(
        files, is_valid=strict_json.is_object("file_text")
    )
    return validated.where("NOT is_valid").selectExpr(
        "write_id",
        "source_key",
        "written_at",
        rf"""CASE
            WHEN file_text NOT RLIKE r'\S' THEN 'empty'
            WHEN {strict_json.is_value("file_text")} THEN 'not_object'
            ELSE 'invalid' END AS reason""",
        "file_text",
    )


def parse_valid_documents(
    files: DataFrame, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Return the parsed document for each valid write, with its source key, write time and write id."""
    return (
        parse_files(files, schema)
        .where("doc IS NOT NULL")
        .selectExpr("source_key", *WRITE_ORDER, "doc.*")
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    return get_latest_records(writes, ["source_key"], WRITE_ORDER)


def get_latest_documents(
    files: DataFrame, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Return the latest valid document for each source key. Invalid writes never supersede valid ones."""
    return get_latest_writes(parse_valid_documents(files, schema))


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count each field path and JSON type in the valid files, and check them against the document schema."""
    valid_files = with_columns_evaluated_once(
        files, is_valid=strict_json.is_object("file_text")
    ).where("is_valid")
    batch_counts = valid_files.select("file_text").mapInArrow(
        _count_values, _VALUE_COUNTS_SCHEMA
    )
    counts = batch_counts.groupBy("path", "json_type").agg(
        F.expr("sum(n_values) AS n_values"), F.expr("sum(n_files) AS n_files")
    )
    type_map_args = [
        arg
        for path, data_type in iter_field_paths(DOCUMENT_SCHEMA)
        for arg in (path, _SPARK_TO_JSON_TYPES[data_type.typeName()])
    ]
    expected_type = f"map({literals(type_map_args)})[path]"
    return counts.selectExpr(
        "*",
        f"""CASE
            WHEN {expected_type} IS NULL THEN 'unknown_field'
            WHEN json_type NOT IN ('null', {expected_type}) THEN 'wrong_type'
            ELSE 'ok' END AS verdict""",
    )


def _count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count values and files by path and JSON type in each batch.

    Runs in Python because Spark expressions cannot recurse and unknown fields can be nested to any depth.
    """
    for batch in batches:
        value_counts: Counter = Counter()
        file_counts: Counter = Counter()
        for text in batch["file_text"].to_pylist():
            path_types = _list_paths_and_types(json.loads(text))
            value_counts.update(path_types)
            file_counts.update(set(path_types))
        rows = [
            (path.encode(errors="replace"), json_type, n, file_counts[path, json_type])
            for (path, json_type), n in value_counts.items()
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, to_arrow_type(_VALUE_COUNTS_SCHEMA))
        )


def _list_paths_and_types(root: dict) -> list[tuple[str, str]]:
    entries = list(root.items())
    for path, value in entries:
        if isinstance(value, dict):
            entries += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            entries += [(f"{path}[]", item) for item in value]
    return [
        (path, _PYTHON_TO_JSON_TYPES.get(type(value), "null"))
        for path, value in entries
    ]
