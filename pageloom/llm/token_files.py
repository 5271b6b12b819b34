"""Store token ids as fixed-size lists in Arrow IPC files that a trainer can memory-map.

A folder holds one ``part-*.arrow`` file per range of document ids, and a Parquet ``manifest`` that lists them in
order. The manifest is written last, and only the files it lists are committed. Within a file, documents are
concatenated and packed into fixed-length sequences. Only the file's last sequence is padded. Each row has:

- ``input_ids``: the sequence, as 16-bit integers if the vocabulary fits, otherwise 32-bit;
- ``attention_mask``: one bit per token, false for padding;
- ``documents``: ``doc_id`` and ``offset`` of each document that begins in the sequence.

All batches but the last have the same number of rows, so the file footer allows random access to any sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.llm.texts import keyed_texts
from pageloom.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder
from pageloom.session import get_shuffle_partitions
from pageloom.sources import files

_FILE_STATS_SCHEMA = "file string, n_sequences bigint, n_tokens bigint"
_DOCUMENT_TYPE = pa.struct({"doc_id": pa.int64(), "offset": pa.int32()})


@dataclass(frozen=True)
class TokenFileLayout:
    sequence_length: int = 2048
    batch_sequences: int = 256
    pad_id: int = 0


class TokenFile:
    """Random-access reader for a token file. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, location: str) -> None:
        fs, path = _resolve_filesystem(location)
        self._source = (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_sequences + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and attention mask of the sequence at ``index``."""
        batch_index, row_index = divmod(index, self._batch_sequences)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(index)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: DocumentEncoder,
    layout: TokenFileLayout = TokenFileLayout(),
    n_files: int | None = None,
) -> DataFrame:
    """Tokenize ``docs``, write them to an empty folder in ascending ``doc_id`` order, and return the manifest.

    Executors write the files, so the folder must be on shared storage that Arrow can access. At most ``n_files``
    are written, defaulting to the session's shuffle partitions. Task retries are idempotent: each attempt writes
    a temporary file and renames it to the same final path once complete.

    Null or empty text yields only the end-of-document token, and long texts span multiple sequences. Every row is
    written, including duplicates. Null ids sort last, and ties are broken by text hash. Empty input produces an
    empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(docs.sparkSession, folder)
    if files.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    files.make_folder(spark, folder)
    id_type = (
        pa.uint16()
        if max(encoder.largest_id(), layout.pad_id) < 1 << 16
        else pa.uint32()
    )
    fields = {
        "input_ids": pa.list_(id_type, layout.sequence_length),
        "attention_mask": pa.list_(pa.bool_(), layout.sequence_length),
        "documents": pa.list_(_DOCUMENT_TYPE),
    }
    schema = pa.schema(
        fields,
        {"batch_sequences": str(layout.batch_sequences), "end_id": str(encoder.end_id)},
    )

    # Sort before tokenizing: texts are no larger than their token ids, and are cheap to sample for range partitioning.
    sort_keys = ("unnamed", "doc_id", "text_hash")
    partitioned_df = (
        keyed_texts(docs)
        .select("key.*", "text")
        .repartitionByRange(n_files or get_shuffle_partitions(spark), *sort_keys)
    )
    write_partition = partial(
        _write_file, folder, encoder.for_job(spark), layout, schema
    )
    file_stats = (
        partitioned_df.sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _FILE_STATS_SCHEMA)
        .toArrow()
        .sort_by("file")
    )
    starts = pc.subtract(
        pc.cumulative_sum(file_stats["n_tokens"]), file_stats["n_tokens"]
    )
    spark.createDataFrame(file_stats.append_column("start", starts)).coalesce(
        1
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per file. ``start`` is the file's global token offset, excluding padding."""
    return spark.read.schema(f"{_FILE_STATS_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` as bytes."""
    manifest_df = read_manifest(spark, folder)
    read_partition = partial(_read_files, files.qualify_path(spark, folder))
    docs = manifest_df.repartition(manifest_df.count() or 1).mapInArrow(
        read_partition, "doc_id bigint, start bigint, ids binary"
    )
    return docs.select(
        "doc_id",
        "start",
        F.expr(f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens"),
        "ids",
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if not re.match(r"\w+:/", location):
        return LocalFileSystem(), location
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", location), safe=":/@"))


def _write_file(
    folder: str,
    encoder: DocumentEncoder,
    layout: TokenFileLayout,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    packed_batches = _sequence_batches(encoder.encode(batches), layout, schema)
    if (first_batch := next(packed_batches, None)) is None:
        return
    task_context, (fs, path) = TaskContext.get(), _resolve_filesystem(folder)
    filename = f"part-{task_context.partitionId():08d}.arrow"
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}"
    n_sequences = n_tokens = 0
    with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, schema
    ) as writer:
        for batch in chain([first_batch], packed_batches):
            writer.write_batch(batch)
            n_sequences, n_tokens = (
                n_sequences + len(batch),
                n_tokens + batch["attention_mask"].flatten().true_count,
            )
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch(
        {"file": [filename], "n_sequences": [n_sequences], "n_tokens": [n_tokens]}
    )


def _sequence_batches(
    encoded_chunks: Iterable[tuple[pa.Array, list[bytes]]],
    layout: TokenFileLayout,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Pack documents into fixed-length sequences, yielding each full batch and then any remainder."""
    tokens_per_batch = layout.sequence_length * layout.batch_sequences
    token_ids = np.zeros(0, TOKEN_ID_DTYPE)
    doc_ids = pa.array([], pa.int64())
    starts = np.zeros(0, np.int64)
    for new_doc_ids, documents in encoded_chunks:
        token_counts = np.array(
            [len(document) // TOKEN_ID_DTYPE.itemsize for document in documents]
        )
        starts = np.append(
            starts, len(token_ids) + np.cumsum(token_counts) - token_counts
        )
        token_ids = np.append(
            token_ids, np.frombuffer(b"".join(documents), TOKEN_ID_DTYPE)
        )
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        while len(token_ids) >= tokens_per_batch:
            n_docs = int(np.searchsorted(starts, tokens_per_batch))
            yield _to_record_batch(
                token_ids[:tokens_per_batch],
                doc_ids[:n_docs],
                starts[:n_docs],
                layout,
                schema,
            )
            token_ids = token_ids[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
            starts = starts[n_docs:] - tokens_per_batch
    if len(token_ids):
        yield _to_record_batch(token_ids, doc_ids, starts, layout, schema)


def _to_record_batch(
    token_ids: np.ndarray,
    doc_ids: pa.Array,
    starts: np.ndarray,
    layout: TokenFileLayout,
    schema: pa.Schema,
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded = np.pad(
        token_ids, (0, -len(token_ids) % seq_len), constant_values=layout.pad_id
    )
    documents = pa.StructArray.from_arrays(
        [doc_ids, pa.array(starts % seq_len, pa.int32())], fields=list(_DOCUMENT_TYPE)
    )
    columns = [
        pa.FixedSizeListArray.from_arrays(
            pa.array(padded, schema.field("input_ids").type.value_type), seq_len
        ),
        pa.FixedSizeListArray.from_arrays(
            pa.array(np.arange(len(padded)) < len(token_ids)), seq_len
        ),
        pa.ListArray.from_arrays(
            np.searchsorted(starts, np.arange(0, len(padded) + 1, seq_len)), documents
        ),
    ]
    return pa.record_batch(columns, schema=schema)


def _read_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with TokenFile(f"{folder}/{entry['file']}") as token_file:
            yield from _read_documents(token_file, entry["start"])


def _read_documents(
    token_file: TokenFile, token_offset: int
) -> Iterator[pa.RecordBatch]:
    """Unpack sequences into documents. Each ends where the next begins, so the last is buffered across batches."""
    buffer, doc_ids, starts = bytearray(), [], []

    def flush_documents(bounds: list[int]) -> pa.RecordBatch:
        byte_offsets = [
            (bound - bounds[0]) * TOKEN_ID_DTYPE.itemsize for bound in bounds
        ]
        documents = pa.array(
            [buffer[start:end] for start, end in pairwise(byte_offsets)], pa.binary()
        )
        columns = [
            pa.array(doc_ids[: len(documents)], pa.int64()),
            pa.array(starts[: len(documents)], pa.int64()),
            documents,
        ]
        del (
            buffer[: byte_offsets[-1]],
            doc_ids[: len(documents)],
            starts[: len(documents)],
        )
        return pa.record_batch(columns, ["doc_id", "start", "ids"])

    for batch in token_file.batches():
        token_ids = (
            batch["input_ids"]
            .flatten()
            .filter(batch["attention_mask"].flatten())
            .to_numpy()
        )
        new_docs = batch["documents"].flatten()
        row_indices = pc.list_parent_indices(batch["documents"]).to_numpy()
        doc_ids += new_docs.field("doc_id").to_pylist()
        starts += (
            token_offset
            + row_indices * batch["input_ids"].type.list_size
            + new_docs.field("offset").to_numpy()
        ).tolist()
        buffer += token_ids.astype(TOKEN_ID_DTYPE).tobytes()
        token_offset += len(token_ids)
        yield flush_documents(list(starts))
    yield flush_documents([*starts, token_offset])
