"""Compare each job that can be expressed in SQL against its reference query."""

from functools import partial

import pytest

from gleanery.catalog import get_table_jobs
from gleanery.crosscheck import SQL_FILES
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_tables

JOBS = {name: job for name, job in get_table_jobs().items() if name in SQL_FILES}


def check(spark, data_dir: str, name: str) -> None:
    assert_matches_sql(JOBS[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_sample_tables(spark, small_dir, side_by_side, name):
    side_by_side(partial(check, spark, small_dir), name)


@pytest.fixture(scope="module")
def odd_rows_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd_rows"), **generate_edge_case_tables(seed=1)
    )


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_on_edge_cases(spark, odd_rows_dir, side_by_side, name):
    side_by_side(partial(check, spark, odd_rows_dir), name)


@pytest.mark.parametrize("name", JOBS)
def test_large_data_plans_match_sql_on_edge_cases(
    large_spark, samples, side_by_side, name
):
    edge_case_dir = samples / "odd"
    if not edge_case_dir.exists():
        pytest.skip("there is no sample with nulls and repeated keys")
    side_by_side(partial(check, large_spark, str(edge_case_dir)), name)
