"""Compare every SQL-expressible query with DuckDB's result on the same input tables."""

from functools import partial

import pytest

from marketlake.queries.expected import load_expected_sql, list_queries_with_sql
from marketlake.queries.index import discover_queries
from marketlake.session import run_concurrently
from tests.compare import assert_same_table, connect


def check(spark, name, data_dir):
    expected = connect(data_dir).sql(load_expected_sql(name)).to_arrow_table()
    assert_same_table(
        discover_queries()[name](spark, str(data_dir)).toArrow(), expected
    )
    return expected.num_rows


@pytest.fixture(scope="module")
def as_if_large(spark):
    """Return a separate session with broadcast joins and small-table optimizations disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql_with_and_without_broadcast(
    spark, as_if_large, data_root, odd_dir, name
):
    cases = [(spark, data_root / "sf0.001"), (spark, odd_dir), (as_if_large, odd_dir)]
    checks = [partial(check, session, name, data_dir) for session, data_dir in cases]
    _, *edge_case_row_counts = run_concurrently(spark, *checks)
    assert min(edge_case_row_counts) > 0
