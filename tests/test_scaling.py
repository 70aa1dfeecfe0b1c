"""Test partition balance when one key holds a third of the rows, and column pruning in scans."""

import re
from unittest.mock import Mock

import pytest

from tallyport.operators import fill
from tallyport.operators.alignment import pair_by_position
from tallyport.operators.fill import forward_fill
from tallyport.operators.frames import project
from tallyport.operators.fuzzy import find_candidate_pairs
from tallyport.operators.skew import GROUP_LIMIT_SETTING
from tallyport.operators.windows import add_row_number
from tallyport.plans import monthly
from tallyport.plans.pairs import PAIRING_COLUMNS
from tallyport.queries.catalog import QUERIES
from tallyport.queries.wiring import open_audit
from tallyport.storage.scratch import materialize
from tests.support.frames import to_multiset

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark, settings):
    settings(GROUP_LIMIT_SETTING, 500)
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    return project(
        spark.range(NUM_ROWS),
        "id",
        key=f"if(id < {NUM_ROWS // 3}, 0, id DIV 5)",
        value="nullif(id % 9, 0)",
    )


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = to_multiset(
        materialize(project(df, "*", task="spark_partition_id()")), "task"
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_forward_fill_spreads_large_file_across_partitions(skewed):
    assert max_partition_share(forward_fill(skewed, ["value"], "key", "id")) < 0.15


def test_forward_fill_bounds_window_size_for_sparse_positions(
    spark, settings, monkeypatch
):
    settings(GROUP_LIMIT_SETTING, 500)
    summarize_spy = Mock(wraps=fill.summarize)
    monkeypatch.setattr(fill, "summarize", summarize_spy)
    df = project(
        spark.range(NUM_ROWS),
        file="'a'",
        place="id * 20000",
        value="nullif(id * int(id % 7000 = 1), 0)",
    )
    filled_df = forward_fill(df, ["value"], "file", "place")
    assert to_multiset(filled_df, "value") == to_multiset(
        (n - (n - 1) % 7000 if n else None,) for n in range(NUM_ROWS)
    )

    _, *block_call_args = (
        call.args
        for call in summarize_spy.call_args_list
        if call.args[0].sparkSession is spark
    )
    block_sizes = [to_multiset(blocks_df, *keys) for blocks_df, keys in block_call_args]
    assert (
        max(len(block_sizes[-1]), *(max(level.values()) for level in block_sizes))
        <= 500
    )


def test_long_codes_with_common_prefix_avoid_all_pairs_comparison(spark):
    def make_codes(column: str, start: int):
        return project(
            spark.range(start, start + 600),
            "0 AS key",
            **{column: "concat(repeat('A', 24), left(md5(string(id)), 12))"},
        )

    candidates = to_multiset(
        find_candidate_pairs(
            make_codes("a", 0), make_codes("b", 595), ["key"], "a", "b", 2
        ),
        "a",
        "b",
    )
    assert sum(a == b for a, b in candidates) == 5 and candidates.total() < 3_600


def test_row_number_spreads_hot_key_across_partitions(skewed):
    assert (
        max_partition_share(add_row_number(skewed, ["key"], ["value", "id"], "place"))
        < 0.15
    )


def test_pair_by_position_spreads_hot_key_across_partitions(skewed):
    right_df = project(skewed, "key", other_id="id")
    assert (
        max_partition_share(
            pair_by_position(skewed, right_df, ["key"], ["id"], ["other_id"])
        )
        < 0.15
    )


def test_period_scan_pushes_down_row_filter_and_prunes_columns(spark, sample, capsys):
    audit = open_audit(spark, sample)
    audit.declared_in_period("country", "hts").explain("formatted")
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: (.*)", capsys.readouterr().out
    )
    ((filters, columns),) = (scan for scan in scans if "hts" in scan[1])
    assert f"GreaterThanOrEqual(row_id,{audit.period.first_row})" in filters
    assert re.findall(r"(\w+):", columns) == [
        "row_id",
        "source_file",
        "country",
        "entry_date",
        "hts",
    ]


REQUIRED_COLUMNS = {
    "compare_exact": "incoterm currency",
    "compare_absolute": "line_amount unit_price",
    "compare_relative": "line_amount unit_price",
    "approx_gap_quantiles": "line_amount unit_price",
    "tolerance_sensitivity": "line_amount",
    "origin_share": "entry_no line_amount",
    "dominant_origin": "entry_no line_amount",
    "attach_tariff": "hts ship_ref",
    "override_rates": "hts line_amount fee fx",
    "vat_exemption": "hts line_amount fee fx unit_price vat",
    "declared_invoice_total": "invoice_total",
    "end_users_per_entry": "entry_no end_user",
}


@pytest.mark.parametrize("name", REQUIRED_COLUMNS)
def test_query_scans_only_required_columns(spark, sample, monkeypatch, name):
    class StopQuery(Exception):
        """Raised to abort the query once both join inputs are planned."""

    session = spark.newSession()
    scanned_columns = set()

    def scope_to_session(original, stub):
        return lambda *dfs: (stub if dfs[0].sparkSession is session else original)(*dfs)

    def record_scanned_columns(*dfs):
        plans = (df._jdf.queryExecution().sparkPlan().toString() for df in dfs)
        for columns in re.findall(r"FileScan parquet \[(row_id.*?)\]", "".join(plans)):
            scanned_columns.update(re.findall(r"(\w+)#", columns))
        raise StopQuery

    stubs = {
        "materialize": lambda df: df,
        "materialize_all": lambda *dfs: dfs,
        "align_lines": record_scanned_columns,
    }
    for func_name, stub in stubs.items():
        monkeypatch.setattr(
            monthly, func_name, scope_to_session(getattr(monthly, func_name), stub)
        )
    with pytest.raises(StopQuery):
        QUERIES[name](session, sample)
    assert scanned_columns == {
        *PAIRING_COLUMNS,
        "source_file",
        "entry_date",
        *REQUIRED_COLUMNS[name].split(),
    }
