"""Tests for reading published reports."""

from itertools import product

from tallyport.jobs.publishing import (
    AUDIENCES,
    REPORT_SORT_COLUMNS,
    read_reports,
    get_report_table_name,
)
from tests.support.frames import to_multiset, frame


def test_rows_are_tagged_with_their_report_without_parsing_file_paths(
    spark, store, capsys
):
    report_keys = list(product(AUDIENCES, ["AR", "PE"], REPORT_SORT_COLUMNS))
    table_names = [get_report_table_name(*report_key) for report_key in report_keys]
    with store.revise() as revision:
        revision.replace_csv(
            table_names,
            frame(spark, "home string, _table string", zip(table_names, table_names)),
        )

    report_dfs = read_reports(store, report_keys)
    actual = (
        row
        for df in report_dfs
        for row in to_multiset(df, "audience", "report", "home").elements()
    )
    assert to_multiset(actual) == to_multiset(
        (a, r, get_report_table_name(a, country, r)) for a, country, r in report_keys
    )
    for df in report_dfs:
        df.explain()
    assert "file_path" not in capsys.readouterr().out
