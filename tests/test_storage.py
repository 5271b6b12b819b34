"""Tests for upserts, reruns and partial failures in folders, staging and tables. Corrupt files are synthetic."""

import json
import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pageloom import flows, maintenance
from pageloom.operators import documents, staged_json, star_schema
from pageloom.plans import (
    governance,
    ingest,
    plain_sql,
    reports,
    staging,
    streams,
    tables,
)
from pageloom.schemas import DOCUMENT_SCHEMA
from pageloom.session import get_shared_folder
from pageloom.sources import folders
from pageloom.sources.folders import AppendLog
from pageloom.sources.raw_html import read_html_files
from pageloom.sources.staging import (
    read_document_files,
    read_document_lines,
    staging_area,
)
from pageloom.sources.star_tables import MergedTables, overwrite_tables
from pageloom.sources.tables import read_table
from pageloom.sources.workspace import Workspace
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    collect_rows,
    run_sql,
    table,
    read_table_rows,
)

EDGE_CASE_KEYS = ["plain", "_under", ".dot", "with space", "ünï+100%"]


def make_doc(key, title, headings=(), chapters=()):
    content_type = "ebook_toc" if chapters else "article"
    return {
        "source_key": key,
        "page_metadata": {
            "source_url": "shared",
            "title": title,
            "content_type": content_type,
        },
        "content_body": {"sections": [{"heading": heading} for heading in headings]},
        "ebook_structure": {
            "chapters": [{"chapter_title": chapter} for chapter in chapters]
        },
    }


def collect_titles(docs_df):
    return {
        key: row["page_metadata"]["title"]
        for key, row in collect_by_key(docs_df).items()
    }


def with_failing_column(docs_df, column):
    """Replace a column with an expression that fails any job that evaluates it."""
    return docs_df.repartition(2).withColumn(
        column, F.expr(f"if(source_key = '', {column}, raise_error('stopped'))")
    )


def test_staging_round_trip_is_exact(spark, data_dir, workspace):
    area = staging_area(workspace)
    area.upsert(read_table(spark, data_dir, "page_docs"))
    assert_same_rows(area.read(), read_table_rows(data_dir, "page_docs"))


def test_staging_upserts_by_key_and_preserves_data_on_failed_write(spark, workspace):
    area = staging_area(workspace)
    assert collect_titles(area.read()) == {}
    area.upsert(
        table(spark, "page_docs", [make_doc("a", "old"), make_doc("A", "kept")])
    )
    area.upsert(
        table(spark, "page_docs", [make_doc("a", "newer"), make_doc("b", "added")])
    )
    with pytest.raises(Exception, match="stopped"):
        area.replace(
            with_failing_column(
                table(spark, "page_docs", [make_doc("a", "lost")]), "authors"
            )
        )
    assert collect_titles(area.read()) == {"a": "newer", "A": "kept", "b": "added"}

    area.upsert(table(spark, "page_docs", [make_doc("a", "newest")]))
    assert maintenance.compact(workspace) == [area.path]
    assert len(area.batches.live()) == 1
    assert collect_titles(area.read()) == {"a": "newest", "A": "kept", "b": "added"}


def test_deleting_superseded_folders_leaves_tables_unchanged(spark, workspace):
    area = staging_area(workspace)
    merged_tables = MergedTables(workspace)
    assert maintenance.superseded(workspace) == []
    for title in ("old", "new"):
        docs_df = table(spark, "page_docs", [make_doc("a", title)])
        area.replace(docs_df)
        merged_tables.rebuild(docs_df)
        workspace.overwrite_table("copies", docs_df)
        with pytest.raises(Exception, match="stopped"):
            area.upsert(with_failing_column(docs_df, "authors"))
    merged_tables.merge(table(spark, "page_docs", [make_doc("b", "added")]))

    # Expect one staged batch, the first failed write, six tables and one table version.
    # The second failed write is excluded because it could still be in progress.
    superseded_folders = maintenance.superseded(workspace)
    assert len(superseded_folders) == 9
    for folder in superseded_folders:
        shutil.rmtree(folder.removeprefix("file:"))
    assert maintenance.superseded(workspace) == []
    assert (
        collect_titles(area.read())
        == collect_titles(workspace.table("copies"))
        == {"a": "new"}
    )
    assert sorted(
        row.title for row in workspace.table(star_schema.PAGES_TABLE).collect()
    ) == ["added", "new"]


def test_append_ignores_uncommitted_files_from_interrupted_write(spark, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), "id bigint", ["id"])
    spark.range(3).write.parquet(
        f"{log.path}/_temporary/0/task_000000000000_0000_m_000000"
    )
    log.append_missing(spark.range(5))
    assert sorted(row.id for row in log.read().collect()) == [0, 1, 2, 3, 4]


def test_workspace_with_relative_path_stores_tables_under_its_root(
    spark, workspace, tmp_path
):
    folder = tmp_path / "my workspace"
    relative_workspace = Workspace(spark, os.path.relpath(folder), workspace.namespace)
    assert relative_workspace.overwrite_table("numbers", spark.range(3)).count() == 3
    assert list(folder.glob("tables/numbers/*/*.parquet"))


def test_merge_leaves_no_stale_child_rows_even_after_failure(spark, workspace):
    def collect_state(ws=workspace):
        columns = {
            star_schema.PAGES_TABLE: "title",
            star_schema.SECTIONS_TABLE: "heading",
            star_schema.CHAPTERS_TABLE: "chapter_title",
        }
        return [
            sorted(row[column] for row in ws.table(name).collect())
            for name, column in columns.items()
        ]

    merged_tables = MergedTables(workspace)
    merged_tables.merge(
        table(
            spark,
            "page_docs",
            [
                make_doc("a", "A1", ["a1", "a2"], ["ca"]),
                make_doc("b", "B1", ["b1"], ["cb"]),
            ],
        )
    )
    initial_state = collect_state()
    updates_df = table(
        spark, "page_docs", [make_doc("a", "A2", ["a3"]), make_doc("c", "C1", ["c1"])]
    )

    with pytest.raises(Exception, match="stopped"):
        merged_tables.merge(with_failing_column(updates_df, "calls_to_action"))
    merged_tables.publish()
    assert (
        collect_state()
        == initial_state
        == [["A1", "B1"], ["a1", "a2", "b1"], ["ca", "cb"]]
    )

    expected_state = [["A2", "B1", "C1"], ["a3", "b1", "c1"], ["cb"]]
    for step in (
        lambda: merged_tables.merge(updates_df),
        lambda: merged_tables.merge(updates_df),
        merged_tables.compact,
    ):
        step()
        assert collect_state() == expected_state

    new_catalog_workspace = Workspace(
        spark, workspace.root, f"{workspace.namespace}_again"
    )
    MergedTables(new_catalog_workspace).publish()
    assert collect_state(new_catalog_workspace) == expected_state


def test_loads_document_files_with_edge_case_names(spark, workspace, tmp_path):
    folder = tmp_path / "staged files"
    folder.mkdir()
    for key in EDGE_CASE_KEYS:
        (folder / f"{key}.json").write_text(
            json.dumps(make_doc("ignored", key), indent=2), encoding="utf-8"
        )
    for name, content in {
        "empty.json": "",
        "_cut.json": '{"authors": [',
        "list.json": "[]",
        "notes.txt": "{}",
    }.items():
        (folder / name).write_text(content)

    for _ in range(2):
        outputs = flows.load_staged_files(
            read_document_files(spark, str(folder)), workspace
        )
        assert {
            key: row["title"]
            for key, row in collect_by_key(
                workspace.table(star_schema.PAGES_TABLE)
            ).items()
        } == {key: key for key in EDGE_CASE_KEYS}
        reasons = {
            key: row["reason"]
            for key, row in collect_by_key(outputs["quarantine"]).items()
        }
        assert reasons == {"empty": "empty", "_cut": "invalid", "list": "not_object"}
    chapters_df = workspace.table(star_schema.CHAPTERS_TABLE)
    assert (chapters_df.count(), dict(chapters_df.dtypes)["chapter_number"]) == (
        0,
        "int",
    )


def test_reports_return_sorted_rows_from_published_tables_with_new_catalog(
    spark, data_dir, workspace
):
    overwrite_tables(
        read_table(spark, data_dir, "page_docs").filter("false"), workspace
    )
    overwrite_tables(read_table(spark, data_dir, "page_docs"), workspace)
    new_catalog_workspace = Workspace(
        spark, workspace.root, f"{workspace.namespace}_again"
    )
    for job, sort_column in (
        (reports.topics_by_content_type, "content_type"),
        (reports.cta_targets, "source_page"),
    ):
        rows = collect_rows(job(spark, "unread", new_catalog_workspace))
        expected = run_sql(plain_sql.load_statements()[job.__name__], data_dir)
        assert_same_rows(rows, expected)
        assert [row[sort_column] for row in rows] == [
            row[sort_column] for row in expected
        ]


def test_topics_within_content_type_are_ordered_by_position_across_pages(
    spark, tmp_path
):
    append_rows(
        tmp_path,
        "page_docs",
        [make_doc("a", "A", ["z", None, "x"]), make_doc("b", "B", ["z", "y"])],
    )
    topics = reports.topics_by_content_type(spark, str(tmp_path)).collect()
    assert "".join(row.section_topic for row in topics) == "zzzzyyxx"


def test_json_lines_are_parsed_like_document_files(spark, tmp_path):
    lines = [
        json.dumps(make_doc("a", 7)),
        '{"_pipeline": {"source_key": "b"}}',
        "",
        '{"source_key": "c"} junk',
    ]
    (tmp_path / "docs.jsonl").write_text("\n".join(lines))
    files_df = read_document_lines(spark, str(tmp_path))
    parsed_df = staged_json.parse_valid_documents(files_df).select(
        "source_key", "page_metadata.title"
    )
    assert dict(parsed_df.collect()) == {"a": "7", "b": None}
    assert [
        row.file_text for row in staged_json.find_corrupt_files(files_df).collect()
    ] == lines[-1:]


def test_files_are_listed_in_chunks_and_read_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("pageloom.sources.files.NAMES_AT_ONCE", 3)
    assert read_html_files(spark, str(tmp_path)).collect() == []

    html_by_key = {
        **{f"{prefix}{key}": key for key in EDGE_CASE_KEYS for prefix in ("", "_")},
        "empty": "",
        "_two\nlines": "x",
    }
    for key, html in html_by_key.items():
        (tmp_path / f"{key}.html").write_text(html, encoding="utf-8")
        os.utime(tmp_path / f"{key}.html", (0, timestamp_at(5).timestamp()))
    (tmp_path / "_folder.html").mkdir()
    expected = [
        {"source_key": key, "html": html, "fetched_at": timestamp_at(5)}
        for key, html in html_by_key.items()
    ]
    assert_same_rows(
        read_html_files(spark, str(tmp_path)).select(
            "source_key", "html", "fetched_at"
        ),
        expected,
    )


def test_html_files_are_read_byte_for_byte(spark, tmp_path):
    html_by_key = {
        **{key: f"<p>{key}\r\n\U0001f642\n" for key in EDGE_CASE_KEYS},
        "empty": "",
    }
    for key, html in html_by_key.items():
        (tmp_path / f"{key}.html").write_bytes(html.encode())
    assert {
        key: row["html"]
        for key, row in collect_by_key(read_html_files(spark, str(tmp_path))).items()
    } == html_by_key

    append_rows(tmp_path / "tables", "page_fetches", [])
    archived_pages = collect_by_key(
        ingest.raw_html_store(
            spark, str(tmp_path / "tables"), html_folder=str(tmp_path)
        )
    )
    assert {key: row["n_chars"] for key, row in archived_pages.items()} == {
        key: len(html) for key, html in html_by_key.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        ingest.raw_html_store,
        staging.stage_upsert,
        tables.merge_star_schema,
        tables.pages_table,
        governance.usage_log_append,
    ],
)
def test_job_is_idempotent(spark, data_dir, workspace, job):
    first_run_rows = collect_rows(job(spark, data_dir, workspace))
    assert_same_rows(job(spark, data_dir, workspace), first_run_rows)


def test_rejects_are_quarantined_once(spark, data_dir, workspace):
    for _ in range(2):
        entries = collect_rows(ingest.validate_manifest(spark, data_dir, workspace))
    assert_same_rows(
        workspace.quarantined("manifest"),
        [row for row in entries if row["verdict"] != "ok"],
    )
    valid_keys = {row["source_key"] for row in entries if row["verdict"] == "ok"}
    assert collect_by_key(workspace.table("page_list")).keys() == valid_keys


def test_late_usage_records_are_partitioned_by_call_date(spark, workspace, tmp_path):
    def make_call(request_id, day):
        return {
            "request_id": request_id,
            "requested_at": timestamp_at(day * 86_400),
            "logged_at": timestamp_at(9 * 86_400),
            "task": "chat",
        }

    append_rows(tmp_path, "gateway_payloads", [make_call(1, 0), make_call(4, 1)])
    append_rows(tmp_path, "gateway_usage", [make_call(1, 0), make_call(2, 2)])
    governance.usage_log_append(spark, str(tmp_path), workspace).collect()
    append_rows(
        tmp_path, "gateway_usage", [make_call(1, 0), make_call(3, 0), make_call(4, 1)]
    )
    totals = governance.usage_log_append(spark, str(tmp_path), workspace).collect()
    assert sorted((row.call_date.day, row.origin, row.n_calls) for row in totals) == [
        (3, "usage", 2),
        (4, "payload", 1),
        (5, "usage", 1),
    ]
    assert len(list(Path(workspace.root).glob("usage_log/call_date=*"))) == 3


def test_wide_table_preserves_full_document(spark, data_dir, workspace):
    rows_by_key = collect_by_key(
        tables.web_content_raw_table(spark, data_dir, workspace)
    )
    docs = read_table_rows(data_dir, "page_docs")
    assert len(rows_by_key) == len(docs)
    for doc in docs:
        row, body = rows_by_key[doc["source_key"]], doc["content_body"] or {}
        texts = [
            section["body_text"]
            for section in body.get("sections") or []
            if section and section["body_text"] is not None
        ]
        assert json.loads(row["raw_json"]) == {
            name: doc[name] for name in DOCUMENT_SCHEMA.names
        }
        assert (row["authors"], row["quotes"]) == (doc["authors"], body.get("quotes"))
        assert row["full_text"] == ("\n".join(texts) if texts else None)


def test_conform_only_fills_arrays_and_is_idempotent(spark, data_dir, workspace):
    def drop_empty_values(value):
        if isinstance(value, dict):
            return {
                name: cleaned
                for name, item in value.items()
                if (cleaned := drop_empty_values(item)) is not None
            } or None
        return (
            [drop_empty_values(item) for item in value] or None
            if isinstance(value, list)
            else value
        )

    staging.conform_documents(spark, data_dir, workspace)
    conformed_df = workspace.table("conformed_documents")
    assert documents.conform(conformed_df).filter("n_filled > 0").isEmpty()
    assert drop_empty_values(
        collect_by_key(conformed_df.drop("n_filled", "violations"))
    ) == drop_empty_values(
        {row["source_key"]: row for row in read_table_rows(data_dir, "page_docs")}
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_loads_merges_and_streams_run_sequentially_in_one_workspace(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "MAX_LIVE_BATCHES", 2)
    steps = [
        (tables.load_star_schema, "ab", ["a0", "b0"]),
        (tables.merge_star_schema, "bc", ["a0", "b1", "c1"]),
        (streams.stream_staged_pages, "c", ["a0", "b1", "c2"]),
        (tables.load_star_schema, "d", ["d3"]),
    ]
    for step, (job, keys, expected_headings) in enumerate(steps):
        texts = [
            json.dumps(make_doc(key, key, [f"{key}{step}"])).replace("shared", key)
            for key in keys
        ]
        staged_files = [
            dict(
                write_id=step, written_at=timestamp_at(step), source_key=k, file_text=t
            )
            for k, t in zip(keys, texts)
        ]
        append_rows(tmp_path / str(step), "staged_files", staged_files)
        job(spark, str(tmp_path / str(step)), workspace)
        topics = reports.topics_by_content_type(spark, "unread", workspace).collect()
        assert [row.section_topic for row in topics] == expected_headings
        assert len(MergedTables(workspace).batches.live()) <= 2
    assert reports.cta_targets(spark, "unread", workspace).collect() == [
        ("d", None, None, None)
    ]
    assert reports.attributed_quotes(spark, "unread", workspace).isEmpty()


def test_compaction_limits_live_batches_across_small_upserts(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(folders, "MAX_LIVE_BATCHES", 3)
    monkeypatch.setattr(folders, "WRITES_PER_COMPACTION", 8)
    batches = [
        spark.range(1).selectExpr(f"{step % 7} AS key", f"{step} AS step")
        for step in range(12)
    ]
    folder = workspace.keyed_folder("steps", batches[0].schema, "key")
    for batch_df in batches:
        folder.upsert(batch_df)
        folder.tidy()
        assert len(folder.batches.live()) <= 3
    assert sorted(row.step for row in folder.read().collect()) == list(range(5, 12))
