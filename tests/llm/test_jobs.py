"""SQL cross-checks and CLI tests for the corpus jobs."""

from pathlib import Path

import duckdb
import pytest

from gleanery.cli import main
from gleanery.crosscheck import SQL_FILES, load_crosscheck_sql
from gleanery.llm.__main__ import CORPUS_JOBS
from tests.support import assert_rows


@pytest.mark.parametrize("name", sorted(CORPUS_JOBS.keys() & SQL_FILES.keys()))
def test_large_data_plans_match_reference_sql(
    large_spark, small_dir, side_by_side, name
):
    def assert_job_matches_sql(job_name: str) -> None:
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'"
            )
            expected = connection.sql(load_crosscheck_sql(job_name))
            result_df = CORPUS_JOBS[job_name](large_spark, small_dir)
            assert result_df.columns == expected.columns
            assert_rows(result_df, expected.fetchall())

    side_by_side(assert_job_matches_sql, name)


def test_job_runs_from_cli(spark, tiny_dir, target):
    main(["quality_ablations", tiny_dir, "--output", target], CORPUS_JOBS)
    n_kept_by_policy = dict(
        spark.read.parquet(target).select("policy", "n_kept").collect()
    )
    assert n_kept_by_policy["v1"] > n_kept_by_policy["v2"] > 0


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    assert [name for name in CORPUS_JOBS if f"`{name}`" not in readme] == []
