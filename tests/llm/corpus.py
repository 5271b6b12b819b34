"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row kept size spans serial point root digest start end count counts score position queue head features "
    "label length offset component_id a.b"
).split()


def generate_text(seed: object, n_words: int, words_per_line: int = 12) -> str:
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("etaoinshrdluéß", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return null and duplicate IDs, duplicate rows, and null, empty, blank, short, unusual and very long texts."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\x0b\x0c "),
        (9004, "One"),
        (9005, "one"),
        (9006, "nul\x00byte no\u00a0break ÀB 🙂 e\u0301 \u0301x <|endoftext|>it's"),
        (None, None),
        (None, generate_text("unnamed", 90)),
        (None, generate_text("other unnamed", 90)),
        (9007, generate_text("twin", 90)),
        (9007, generate_text("twin", 90)),
        (9008, generate_text("namesake", 90)),
        (9008, generate_text("other namesake", 90)),
        (-9009, generate_text("long", 40_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, with each conflicting column set to its own name."""
    table = pa.Table.from_pylist(
        [dict(zip(("doc_id", "text", "source"), row)) for row in rows], CORPUS_SCHEMA
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def has_extras(row: dict, replaced: Iterable[str] = ()) -> bool:
    return all(
        row[name] == name for name in CONFLICTING_COLUMNS if name not in replaced
    )


def encode_text(text: str | None) -> bytes:
    return (text or "").encode()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component containing each node."""
    components = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)
