"""End-to-end CLI tests, from raw file ingestion to the published report."""

from pathlib import Path

from tallyport import cli
from tallyport.jobs.cycle import Workspace
from tallyport.jobs.intake import snapshot_invoices
from tallyport.schemas import INPUT_TABLES
from tallyport.storage.store import Store
from tests.support.frames import to_multiset, collect_records
from tests.support.tables import (
    make_arrow_table,
    declared,
    invoiced,
    make_classification_page,
)
from tests.support.workbooks import make_export_file, build_workbook


def run_ingest(
    root: Path, command: list[str], files: dict[str, bytes], *options: str
) -> int:
    input_dir = root / "-".join(command)
    for name, content in files.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_bytes(content)
    return cli.main(
        [*command, "--files", str(input_dir), "--data", str(root / "data"), *options]
    )


def test_selected_month_is_audited_from_raw_files(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    snapshot_invoices(
        spark.createDataFrame(
            make_arrow_table("invoices", [invoiced(product_no="Ñ1")])
        ),
        Store(spark, data_dir),
    )
    lines = [
        declared(origin="CHN", product_no="Ñ1"),
        *(declared(invoice_no="7", entry_date=day) for day in ("9.7.2021", "9.7.2201")),
    ]
    shipment_rows = [
        ["Terms", "country", "airway_bill", "delivery_id", "received_at"],
        ["DAP", "PE", None, 800.0, 44382.5625],
    ]
    exit_codes = [
        run_ingest(
            tmp_path,
            ["ingest-exports"],
            {"a.xlsx": make_export_file("", lines)["content"]},
        ),
        run_ingest(
            tmp_path,
            ["ingest-rates"],
            {
                "a.xlsx": build_workbook(
                    {"PE": [["HTS", "DUTY", "VAT"], [11112222, 0.1, 0.19]]}
                )
            },
        ),
        run_ingest(
            tmp_path,
            ["ingest-pages"],
            {
                "PE/export.xls": make_classification_page([("Ñ1", "11112222")])[
                    "html"
                ].encode("latin-1")
            },
        ),
        run_ingest(
            tmp_path,
            ["ingest-sheets", "origin_map"],
            {
                "a.xlsx": build_workbook(
                    {"Notes": [], "Codes": [["origin", "mapped_origin"], ["CHN", "CN"]]}
                )
            },
            "--sheet=Codes",
        ),
        run_ingest(
            tmp_path,
            ["ingest-sheets", "shipments_b"],
            {"a.xlsx": build_workbook({"Any": shipment_rows})},
            "--headers=incoterm=Terms",
        ),
        run_ingest(
            tmp_path,
            ["ingest-sheets", "shipments_a"],
            {"a.xlsx": build_workbook({"S": [list(INPUT_TABLES["shipments_a"])]})},
        ),
        cli.main(
            [
                "cycle",
                "--data",
                data_dir,
                "--out",
                str(tmp_path / "out"),
                "--countries=PE",
                "--period=2021-07",
            ]
        ),
    ]
    assert exit_codes == [0] * 7

    audit_store = Workspace(spark, str(tmp_path / "out")).audited
    (line,) = collect_records(audit_store.read("lines"))
    assert {
        result for column, result in line.items() if column.startswith("compare_")
    } == {"Equal"}
    assert to_multiset(
        audit_store.read("shipments"), "string(received_at)", "status"
    ) == to_multiset([("2021-07-05 13:30:00", "EQUAL")])


def test_exports_are_appended_once_in_arrival_order(spark, tmp_path):
    content = make_export_file("", [declared(), declared()])["content"]
    run_ingest(
        tmp_path,
        ["ingest-exports"],
        {"b.xlsx": content, "c.xlsx": content, "a.xlsx": b""},
    )
    assert to_multiset(
        Store(spark, str(tmp_path / "data")).read("rejected_exports"), "file_name"
    ) == to_multiset([("a.xlsx",)])

    run_ingest(tmp_path, ["ingest-exports"], {"a.xlsx": content})
    store = Store(spark, str(tmp_path / "data"))
    file_by_row_id = {
        row["row_id"]: row["source_file"][0]
        for row in collect_records(store.read("declarations"))
    }
    assert (
        "".join(file_by_row_id[row_id] for row_id in sorted(file_by_row_id)) == "bbccaa"
    )
    assert store.read("rejected_exports").isEmpty()


def test_missing_required_header_fails_without_writing_table(spark, tmp_path, capsys):
    assert (
        run_ingest(
            tmp_path,
            ["ingest-sheets", "origin_map"],
            {"a.xlsx": build_workbook({"S": [["origin"], ["CN"]]})},
        )
        == 2
    )
    assert "a.xlsx: S: no header mapped_origin" in capsys.readouterr().err
    assert "origin_map" not in Store(spark, str(tmp_path / "data"))


def test_all_invalid_sheets_are_counted_and_listed(spark, tmp_path, capsys):
    files = {f"{number} a+b.xlsx": b"" for number in range(25)}
    assert run_ingest(tmp_path, ["ingest-sheets", "origin_map"], files) == 2
    assert "25 unusable sheets" in capsys.readouterr().err
    invalid_sheets_df = Store(spark, str(tmp_path / "data")).read("unusable_sheets")
    assert to_multiset(invalid_sheets_df, "file_name") == to_multiset(zip(files))
