"""Compare each job that has a reference SQL statement with DuckDB's result for that statement."""

import pytest

from orderloom.jobs import discover_jobs
from orderloom.statements import all_statements
from tests.comparing import assert_matches_sql, run_sql
from tests.running import start_checks

JOBS = discover_jobs()
STATEMENTS = all_statements()


def make_sql_check(spark, data_dir):
    return lambda name: assert_matches_sql(
        JOBS[name](spark, data_dir), STATEMENTS[name], data_dir
    )


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    yield from start_checks(request, make_sql_check(spark, sample_dir))


@pytest.fixture(scope="module")
def on_awkward(request, strained, awkward_dir):
    yield from start_checks(request, make_sql_check(strained, awkward_dir))


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_dir):
    def check_job(name):
        if name in STATEMENTS:
            make_sql_check(spark, empty_dir)(name)
        else:
            assert JOBS[name](spark, empty_dir).collect() == []

    yield from start_checks(request, check_job)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_sample_tables(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_dirty_skewed_tables_without_broadcasts(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_empty_tables(on_empty, name):
    on_empty[name].result()


def test_all_statements_return_rows_on_dirty_tables(awkward_dir):
    assert [
        name for name, sql in STATEMENTS.items() if not run_sql(sql, awkward_dir)
    ] == []
