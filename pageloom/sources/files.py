"""File and directory utilities for any file system supported by Spark."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageloom.session import scratch_path

RAW_FILE_SCHEMA = "file_name string, modified_at timestamp, content binary"
NAMES_AT_ONCE = 100_000


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its scheme. The catalog would resolve a relative path against the warehouse."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def resolve_arrow_path(spark: SparkSession, location: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path that Python workers use to access a location."""
    return FileSystem.from_uri(_to_arrow_uri(spark, location))


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)


def make_marker(spark: SparkSession, marker_path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, path = _resolve_hadoop_path(spark, marker_path)
    file_system.create(path, False).close()


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Callers must only pass folders they named and created in this run."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.delete(path, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read one row per UTF-8 file: ``source_key`` (file name without the suffix), ``modified_at`` and ``text``."""
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
    scanned_files = reader.load(folder).select(
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )
    # Spark skips empty files and names starting with "_" or ".". These are valid keys, so read them separately.
    file_names = _build_file_name_table(spark, folder).filter(
        F.col("file_name").endswith(suffix)
    )
    skipped_names = file_names.join(
        scanned_files.select("file_name"), "file_name", "left_anti"
    )
    skipped_files = skipped_names.mapInArrow(
        partial(_read_files, _to_arrow_uri(spark, folder)), RAW_FILE_SCHEMA
    )
    return scanned_files.unionByName(skipped_files).select(
        F.regexp_replace("file_name", rf"{re.escape(suffix)}\z", "").alias(
            "source_key"
        ),
        "modified_at",
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )


def _build_file_name_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write a folder listing to shared scratch storage and return it as a ``file_name`` table."""
    table_path = scratch_path(spark, "names")
    make_folder(spark, table_path)
    for names in _iter_file_name_chunks(spark, folder):
        spark.createDataFrame(pa.table({"file_name": names})).write.parquet(
            table_path, mode="append"
        )
    return spark.read.schema("file_name string").parquet(table_path)


def _iter_file_name_chunks(spark: SparkSession, folder: str) -> Iterator[list[str]]:
    """Yield file names in chunks, each sent to Python as one string. As in any scan, the listing stays in the JVM."""
    jvm, (file_system, path) = spark._jvm, _resolve_hadoop_path(spark, folder)
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(file_system.listStatus(path))
    for start in range(0, len(paths), NAMES_AT_ONCE):
        chunk = spark.sparkContext._gateway.new_array(
            jvm.Object, min(NAMES_AT_ONCE, len(paths) - start)
        )
        jvm.System.arraycopy(paths, start, chunk, 0, len(chunk))
        locations = jvm.org.apache.commons.lang3.StringUtils.join(chunk, "\0").split(
            "\0"
        )
        yield [location.rpartition("/")[2] for location in locations]


def _read_files(
    folder_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        file_system, base_path = FileSystem.from_uri(folder_uri)
        for info in file_system.get_file_info(
            [f"{base_path}/{name}" for name in batch["file_name"].to_pylist()]
        ):
            if info.is_file:
                with file_system.open_input_stream(
                    info.path, compression=None
                ) as stream:
                    record = {
                        "file_name": info.base_name,
                        "modified_at": info.mtime,
                        "content": stream.read(),
                    }
                yield pa.RecordBatch.from_pylist([record])


def _to_arrow_uri(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_hadoop_path(spark, location)
    return re.sub(
        "^s3a:", "s3:", file_system.makeQualified(path).toUri().toASCIIString()
    )


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
