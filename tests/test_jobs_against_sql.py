"""Compare each job's output with its reference SQL, and smoke test the jobs that have no SQL equivalent."""

import pytest

from pageloom.plans import catalog, plain_sql
from pageloom.sources.tables import SCHEMAS
from tests.awkward_tables import write_tables
from tests.support import append_rows, assert_same_rows, collect_rows, run_sql

STATEMENTS = plain_sql.load_statements()
JOBS = catalog.discover_jobs()


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("awkward")
    write_tables(input_dir)
    return str(input_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        append_rows(input_dir, table_name, [])
    return str(input_dir)


def check(spark, input_dir, job_name):
    rows = collect_rows(JOBS[job_name](spark, input_dir))
    if job_name in STATEMENTS:
        assert_same_rows(rows, run_sql(STATEMENTS[job_name], input_dir))
    return rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_on_sample_tables(spark, data_dir, name):
    check(spark, data_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_edge_case_tables(spark, awkward_dir, settings, name):
    # Force the query plans used for large tables: shuffle joins and many partitions.
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    check(spark, awkward_dir, name)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = check(spark, empty_dir, name)
    assert name in STATEMENTS or rows == []
