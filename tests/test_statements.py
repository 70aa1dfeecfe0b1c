"""Compare each query that can be expressed in SQL to its DuckDB reference statement."""

import pytest

from tallyport.queries.catalog import QUERIES
from tallyport.queries.statements import list_statement_names
from tests.support.frames import to_multiset
from tests.support.tables import run_statement


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_statement_names()]
)
def test_query_matches_reference_sql(spark, rough, name):
    reference_rows = run_statement(rough, name)
    result_df = QUERIES[name](spark, rough)
    assert reference_rows, "the sample does not exercise this query"
    assert result_df.columns == list(reference_rows[0])
    expected = to_multiset(row.values() for row in reference_rows)
    actual = to_multiset(result_df)
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])
