"""Command-line interface. See ``python -m pageloom --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pageloom import flows, maintenance
from pageloom.plans import catalog
from pageloom.session import build_session
from pageloom.sources import staging
from pageloom.sources.call_logs import build_configured_client
from pageloom.sources.models import RETRIES_SETTING, URL_SETTING, get_configured_model
from pageloom.sources.page_store import PAGES_PER_BATCH
from pageloom.sources.tables import SCHEMAS
from pageloom.sources.web import HttpFetcher
from pageloom.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pageloom", description="Turn web pages into tables on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("jobs", help=_list_jobs.__doc__).set_defaults(
        command=_list_jobs
    )

    def add_command(
        name: str, handler, needs_workspace: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--workspace",
            required=needs_workspace,
            help="shared folder for all output; reuse to resume",
        )
        subparser.add_argument(
            "--namespace", default="pageloom", help="catalog namespace of the tables"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="KEY=VALUE",
            help="Spark setting",
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command("run", _run_job, needs_workspace=False)
    run_parser.add_argument("job", choices=catalog.discover_jobs(), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    extract_parser = add_command("extract", _extract)
    extract_parser.add_argument(
        "--manifest",
        required=True,
        help="Parquet table of entry_id, source_key and url",
    )
    extract_parser.add_argument(
        "--endpoint", required=True, help="name of the model endpoint"
    )
    extract_parser.add_argument(
        "--staging", help="staging folder, if not the workspace's own"
    )
    extract_parser.add_argument(
        "--header",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help="for fetches",
    )
    extract_parser.add_argument(
        "--refresh",
        action="store_true",
        help="fetch stored pages again and extract changed ones",
    )
    extract_parser.add_argument(
        "--retries", type=int, help="further tries of a model call that failed for now"
    )
    extract_parser.add_argument(
        "--retry-fetches",
        action="store_true",
        help="fetch pages again that failed in earlier runs",
    )
    extract_parser.add_argument(
        "--pages-per-wave",
        type=int,
        default=PAGES_PER_BATCH,
        help="fetches that are stored together",
    )
    extract_parser.add_argument(
        "--tasks-per-site",
        type=int,
        default=HttpFetcher.tasks_per_site,
        help="limits a site's load",
    )
    extract_parser.add_argument(
        "--topic",
        action="append",
        help="also enrich the pages, and offer the model this topic",
    )

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--files", required=True, help="folder of <source key>.json documents"
    )
    load_parser.add_argument(
        "--lines",
        action="store_true",
        help="the files hold one document per line instead",
    )

    add_command("compact", _compact)
    add_command("superseded", _list_superseded)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in catalog.discover_jobs().items():
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(args: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    job = catalog.discover_jobs()[args.job]
    spark = _get_spark_session(args)
    use_workspace = args.workspace and "workspace" in inspect.signature(job).parameters
    result: DataFrame = job(
        spark,
        args.data,
        **({"workspace": _get_workspace(args)} if use_workspace else {}),
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _extract(args: argparse.Namespace) -> None:
    """Fetch live pages, extract their content with the model service, and write the six star schema tables."""
    workspace = _get_workspace(args)
    model = get_configured_model(workspace.spark)
    if model is None:
        raise SystemExit(f"Name the model service with --conf {URL_SETTING}=URL.")
    manifest = workspace.spark.read.schema(SCHEMAS["page_manifest"]).parquet(
        args.manifest
    )
    if args.retries is not None:
        workspace.spark.conf.set(RETRIES_SETTING, args.retries)
    client = build_configured_client(workspace, model, resend=True)
    enrich = partial(
        flows.enrich_with_model,
        client=client,
        endpoint=args.endpoint,
        topics=args.topic,
    )
    outcomes = flows.run_extraction(
        manifest,
        args.endpoint,
        workspace,
        HttpFetcher(dict(args.header), tasks_per_site=args.tasks_per_site),
        model,
        args.staging,
        args.refresh,
        enrich=enrich if args.topic else None,
        retry_fetches=args.retry_fetches,
        pages_per_wave=args.pages_per_wave,
    )
    outcomes.groupBy("outcome").count().show()


def _load(args: argparse.Namespace) -> None:
    """Load a folder of JSON documents into the six star schema tables."""
    workspace = _get_workspace(args)
    read_documents = (
        staging.read_document_lines if args.lines else staging.read_document_files
    )
    for name, df in flows.load_staged_files(
        read_documents(workspace.spark, args.files), workspace
    ).items():
        print(f"{workspace.table_name(name)}: {df.count()} rows")


def _compact(args: argparse.Namespace) -> None:
    """Compact a workspace's accumulated updates to speed up reads. Do not run concurrently with other writers."""
    for folder in maintenance.compact(_get_workspace(args)):
        print(f"compacted {folder}")


def _list_superseded(args: argparse.Namespace) -> None:
    """List the folders of a workspace that are no longer read and can be expired. Nothing is deleted."""
    for folder in maintenance.superseded(_get_workspace(args)):
        print(folder)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(settings=dict(args.conf))


def _get_workspace(args: argparse.Namespace) -> Workspace:
    return Workspace(_get_spark_session(args), args.workspace, args.namespace)
