"""Tests for invariants shared by all queries."""

import pytest

from tallyport.queries.catalog import QUERIES
from tests.support.tables import write_tables

# Queries that always return one row per country, check, day or setting, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_cycle": 5,
    "publish_reports": 20,
    "publish_scorecards": 70,
    "scorecard": 70,
    "scorecard_digest": 5,
    "tolerance_sensitivity": 50,
    "trailing_period": 150,
}


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(spark, tmp_path, name):
    result_df = QUERIES[name](spark, write_tables(tmp_path, origin_map=[]))
    assert len(result_df.collect()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
