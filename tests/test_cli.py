"""Tests for the command-line interface."""

import pytest

from pageloom.cli import main
from pageloom.plans import catalog
from tests.support import read_table_rows


def test_jobs_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(catalog.discover_jobs())


def test_run_writes_table_and_parquet_output(spark, data_dir, workspace, tmp_path):
    workspace_args = ["--workspace", workspace.root, "--namespace", workspace.namespace]
    main(
        [
            "run",
            "pages_table",
            "--data",
            data_dir,
            "--output",
            str(tmp_path / "result.parquet"),
            *workspace_args,
        ]
    )
    n_pages = len(read_table_rows(data_dir, "page_docs"))
    assert (
        workspace.table("extracted_pages").count()
        == len(read_table_rows(tmp_path, "result"))
        == n_pages
    )


def test_load_reports_table_row_counts(spark, workspace, tmp_path, capsys):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "page.json").write_text("{}")
    workspace_args = ["--workspace", workspace.root, "--namespace", workspace.namespace]
    main(["load", "--files", str(tmp_path / "files"), *workspace_args])
    assert f"{workspace.namespace}.extracted_pages: 1 rows" in capsys.readouterr().out


def test_superseded_lists_overwritten_version_without_deleting_it(
    spark, workspace, capsys
):
    for n_rows in (1, 2):
        workspace.overwrite_table("numbers", spark.range(n_rows))
    main(
        [
            "superseded",
            "--workspace",
            workspace.root,
            "--namespace",
            workspace.namespace,
        ]
    )
    (superseded_dir,) = capsys.readouterr().out.splitlines()
    assert spark.read.parquet(superseded_dir).count() == 1


def test_extract_requires_model_url(spark, workspace):
    with pytest.raises(SystemExit, match="spark.pageloom.model.url"):
        main(
            [
                "extract",
                "--manifest",
                "unread",
                "--endpoint",
                "main",
                "--workspace",
                workspace.root,
            ]
        )
