"""Tests that each CLI command accepts its path arguments and writes its output table."""

import pytest

from tallyport import cli
from tallyport.queries.staging import validate_declarations
from tallyport.storage.store import Store
from tallyport.streaming.landing import LandingZone
from tests.support.frames import to_multiset
from tests.support.tables import (
    make_arrow_table,
    declared,
    invoiced,
    make_classification_page,
    tariff,
    write_tables,
)
from tests.support.workbooks import make_export_file, build_workbook

pytestmark = pytest.mark.side_by_side

# (command, output table, expected row count for the inputs below)
COMMAND_CASES = [
    ("basic --data {data} --month 2021-07", "basic_lines", 1),
    ("basic --data {data} --month 2021-07 --only PE", "basic/PE", 1),
    ("corrections --data {data}", "lines", 1),
    ("backfill --data {data} --months 2021-07", "scorecards", 70),
    ("refresh --data {data} --source-file a.xlsx", "lines", 1),
    ("load exports --files {files}", "lines", 1),
    ("merge-exports --files {files}", "filings", 1),
    ("merge-rates --data {data} --files {files}", "tariffs", 2),
    ("merge-classification --data {data}", "products", 1),
    ("stream-faults --data {data} --landing {landing}", "faults", 1),
    ("stream invoice-balance --landing {landing}", "balances", 1),
]


@pytest.mark.parametrize(("command", "table", "rows"), COMMAND_CASES)
def test_command_writes_output_table(spark, tmp_path, command, table, rows):
    paths = {name: tmp_path / name for name in ("data", "files", "landing")}
    input_tables = {"declarations": [declared()], "invoices": [invoiced(origin="")]}
    write_tables(
        paths["data"],
        tariffs=[tariff()],
        classification_pages=[make_classification_page([("P1", "1")])],
        **input_tables,
    )
    landing = LandingZone(spark, str(paths["landing"]))
    for name, lines in input_tables.items():
        landing.deliver(name, spark.createDataFrame(make_arrow_table(name, lines)))
    paths["files"].mkdir()
    (paths["files"] / "export.xlsx").write_bytes(
        make_export_file("", [declared()])["content"]
    )
    rates_workbook = build_workbook({"PE": [["HTS", "DUTY", "VAT"], ["2", 0, 0.18]]})
    (paths["files"] / "rates.xlsx").write_bytes(rates_workbook)

    args = [arg.format(**paths) for arg in command.split()]
    assert cli.main([*args, "--out", str(tmp_path / "out")]) == 0
    assert Store(spark, str(tmp_path / "out")).read(table).count() == rows


def test_validation_findings_are_partitioned_by_source_file(spark, tmp_path):
    lines = [
        declared(fee="n/a"),
        declared(source_file="b.xlsx", origin="XX", entry_no=None),
    ]
    validate_declarations(
        spark, write_tables(tmp_path, declarations=lines), str(tmp_path / "out")
    )
    (findings_path,) = Store(spark, str(tmp_path / "out")).locations("findings")
    partition_df = spark.read.parquet(f"{findings_path}/part=b.xlsx")
    assert to_multiset(
        partition_df, "column_name", "problem", "raw_value"
    ) == to_multiset([("entry_no", "missing", None), ("origin", "unmapped", "XX")])


def test_out_of_range_numbers_are_reported_as_overflow(spark, tmp_path):
    lines = [
        declared(fee="1e10000", vat_pct="999.99995", fx="1000000"),
        declared(fee="1e-10000", vat_pct="999.99994", duty="999999999999.9999"),
        declared(duty="-999999999999.99995", vat="1e", fee=None, fx="0e99999999999"),
    ]
    findings_df = validate_declarations(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert to_multiset(findings_df, "row_id", "column_name", "problem") == to_multiset(
        [
            (1, "fee", "overflow"),
            (1, "vat_pct", "overflow"),
            (1, "fx", "overflow"),
            (3, "duty", "overflow"),
            (3, "vat", "bad_number"),
        ]
    )
