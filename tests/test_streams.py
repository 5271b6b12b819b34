"""Tests that streaming results match the batch queries despite out-of-order input, restarts and replayed batches."""

import json
import random
from pathlib import Path

import pytest

from pageloom.plans import plain_sql, streams, tables
from pageloom.sources import folders
from pageloom.sources.tables import stream_table
from pageloom.streaming import audit, usage
from tests.support import (
    append_rows,
    assert_same_rows,
    timestamp_at,
    run_sql,
    table,
    read_table_rows,
)

STREAMED_TABLES = {
    "stream_staged_pages": ["staged_files"],
    "stream_page_ingest": ["page_fetches"],
    "stream_usage_costs": ["gateway_usage"],
    "stream_rate_limit_alerts": ["gateway_usage"],
    "stream_payload_audit": ["gateway_usage", "gateway_payloads"],
}
N_PARTS = 3


def delete_last_commits(workspace):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    commit_dirs = list(Path(workspace.root).glob("checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(path.name) for path in commit_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_matches_reference_sql_after_out_of_order_batches_and_crash(
    spark, data_dir, workspace, tmp_path, name
):
    input_dir = tmp_path / "arriving"
    for static_table in ("model_prices", "gateway_endpoints"):
        append_rows(input_dir, static_table, read_table_rows(data_dir, static_table))
    rows_by_source = {
        source: read_table_rows(data_dir, source) for source in STREAMED_TABLES[name]
    }
    for source in rows_by_source.values():
        random.Random(0).shuffle(source)

    for part in range(N_PARTS):
        for source, all_rows in rows_by_source.items():
            append_rows(input_dir, source, all_rows[part::N_PARTS])
        result_df = getattr(streams, name)(spark, str(input_dir), workspace)
        if part == 1:
            delete_last_commits(workspace)
    assert_same_rows(result_df, run_sql(plain_sql.load_statements()[name], data_dir))

    if name == "stream_rate_limit_alerts":
        late_records_sql = "SELECT DISTINCT request_id FROM gateway_usage WHERE logged_at > requested_at + INTERVAL 10 MINUTE"
        assert_same_rows(
            usage.read_late_records(workspace).select("request_id"),
            run_sql(late_records_sql, data_dir),
        )
    if name == "stream_staged_pages":
        corrupt_files_sql = f"SELECT write_id FROM ({plain_sql.load_statements()['scan_staged_json']}) WHERE is_corrupt"
        assert_same_rows(
            workspace.quarantined("staged_files").select("write_id"),
            run_sql(corrupt_files_sql, data_dir),
        )


def test_stream_upserts_into_existing_merged_tables(spark, workspace, tmp_path):
    def make_staged_file(write_id, key, title):
        text = json.dumps({"page_metadata": {"title": title}})
        return {
            "write_id": write_id,
            "source_key": key,
            "written_at": timestamp_at(0),
            "file_text": text,
        }

    append_rows(
        tmp_path / "batch",
        "page_docs",
        [{"source_key": key, "page_metadata": {"title": "old"}} for key in "abc"],
    )
    append_rows(
        tmp_path / "batch", "staged_files", [make_staged_file(5, "b", "merged")]
    )
    tables.merge_star_schema(spark, str(tmp_path / "batch"), workspace)
    append_rows(
        tmp_path / "live",
        "staged_files",
        [make_staged_file(1, "a", "streamed"), make_staged_file(2, "b", "outdated")],
    )
    result_df = streams.stream_staged_pages(spark, str(tmp_path / "live"), workspace)
    assert dict(result_df.select("source_key", "title").collect()) == {
        "a": "streamed",
        "b": "merged",
        "c": "old",
    }


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_returns_no_rows_without_input_files(spark, workspace, tmp_path, name):
    for static_table in ("model_prices", "gateway_endpoints"):
        append_rows(tmp_path, static_table, [])
    for source in STREAMED_TABLES[name]:
        (tmp_path / f"{source}.parquet").mkdir()
    assert getattr(streams, name)(spark, str(tmp_path), workspace).collect() == []


def test_running_stream_counts_late_and_duplicate_records_exactly_once(
    spark, workspace, tmp_path
):
    def append_usage(*calls):
        rows = [
            {
                "request_id": i,
                "requested_at": timestamp_at(hour * 3600),
                "endpoint": "main",
            }
            for i, hour in calls
        ]
        append_rows(tmp_path, "gateway_usage", rows)

    append_usage((1, 0), (2, 100))
    usage_df = stream_table(spark, str(tmp_path), "gateway_usage")
    prices_df = table(spark, "model_prices", [])
    query = usage.start_hourly_costs(usage_df, prices_df, workspace, every="0 seconds")
    try:
        query.processAllAvailable()
        append_usage((2, 100), (3, 99), (4, 0))
        query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        {"hour_start": timestamp_at(hour * 3600), "n_calls": n}
        for hour, n in ((0, 2), (99, 1), (100, 1))
    ]
    assert_same_rows(
        usage.hourly_table(workspace).read().select("hour_start", "n_calls"), expected
    )


def log_calls(folder, used, sent):
    """Append calls to the usage log (`used`) and payload log (`sent`). Each maps request IDs to day offsets."""
    for table_name, day_by_request_id in (
        ("gateway_usage", used),
        ("gateway_payloads", sent),
    ):
        rows = [
            {
                "request_id": i,
                "requested_at": timestamp_at(day * 86400),
                "logged_at": timestamp_at(0),
            }
            for i, day in day_by_request_id.items()
        ]
        append_rows(folder, table_name, rows)


def collect_request_ids(df):
    return sorted(row.request_id for row in df.collect())


def test_pending_payloads_are_cleared_on_match_even_if_log_dates_differ(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "MAX_LIVE_BATCHES", 1)
    monkeypatch.setattr(folders, "WRITES_PER_COMPACTION", 1)
    log_calls(tmp_path, used={1: 0}, sent={2: 0, 3: 0})
    assert (
        collect_request_ids(
            streams.stream_payload_audit(spark, str(tmp_path), workspace)
        )
        == []
    )
    assert collect_request_ids(audit.read_pending_payloads(workspace)) == [2, 3]

    log_calls(tmp_path, used={2: 9}, sent={1: 5, 2: 0})
    assert collect_request_ids(
        streams.stream_payload_audit(spark, str(tmp_path), workspace)
    ) == [1, 2]
    assert collect_request_ids(audit.read_pending_payloads(workspace)) == [3]

    log_calls(tmp_path, used={4: 7}, sent={4: 8})
    assert collect_request_ids(
        streams.stream_payload_audit(spark, str(tmp_path), workspace)
    ) == [1, 2, 4]


@pytest.mark.parametrize("dates_agree, early", [(False, {}), (True, {7: 1})])
def test_audit_prunes_partitions_to_batch_dates_regardless_of_request_ids(
    spark, workspace, tmp_path, dates_agree, early
):
    log_calls(tmp_path, used={5: 0, 9: 1}, sent={5: 0, 1: 1})
    streams.stream_payload_audit(spark, str(tmp_path), workspace, dates_agree)
    first_day_files = list(
        Path(workspace.root).glob("payload_audit/*/call_date=2025-03-03/*.parquet")
    )
    assert {file.parts[-3] for file in first_day_files} == {"matched", "usage"}
    # Corrupt the first day's partitions so that any batch that reads them fails.
    for file in first_day_files:
        file.write_bytes(b"unreadable")

    log_calls(tmp_path, used={1: 1}, sent={9: 1, **early})
    streams.stream_payload_audit(spark, str(tmp_path), workspace, dates_agree)
    assert collect_request_ids(
        audit.audit_table(workspace).read().filter("call_date = DATE '2025-03-04'")
    ) == [1, 9]
