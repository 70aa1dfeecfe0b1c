"""Tests for the contents and directory layout of published basic reports, scorecards and notices."""

import csv
from pathlib import Path

import pytest

from tallyport import cli
from tallyport.queries.audit import (
    publish_basic_reports,
    publish_scorecards,
    reconcile_pe,
)
from tallyport.schemas import InputError
from tallyport.storage.store import Store
from tests.support.frames import to_multiset
from tests.support.tables import (
    declared,
    invoiced,
    make_classification_page,
    tariff,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def get_table_path(spark, output_dir: Path, name: str) -> Path:
    (location,) = Store(spark, str(output_dir)).locations(name)
    return Path(location)


def contents(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def read_output_rows(folder: Path) -> list[dict]:
    rows = []
    for path in folder.rglob("*.csv"):
        with path.open(encoding="utf-8-sig", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_basic_reports_preserve_text_and_overwrite_only_selected_countries(
    spark, tmp_path
):
    texts = [
        "",
        " a, b ",
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "007",
        "Ñandú",
        "\\",
        None,
    ]
    data_dir = write_tables(
        tmp_path / "data",
        declarations=[
            declared(invoice_no=f"9{n}", incoterm=text) for n, text in enumerate(texts)
        ],
        invoices=[
            invoiced(invoice_no=f"9{n}", unit_price="0") for n in range(len(texts))
        ],
    )
    output_dir = tmp_path / "out"
    expected_texts = ["-" if text is None else text for text in texts]
    report_df = publish_basic_reports(spark, data_dir, str(output_dir))
    assert to_multiset(
        report_df, "incoterms_cusres", "line_amount_gts", "unit_price_gts", "duty_gts"
    ) == to_multiset((text, "1000.00", "0.00", "-") for text in expected_texts)
    (empty_csv,) = get_table_path(spark, output_dir, "basic/AR").glob("*.csv")
    assert (
        empty_csv.read_text(encoding="utf-8-sig") == ",".join(report_df.columns) + "\n"
    )

    publish_basic_reports(spark, data_dir, str(output_dir), countries=["PE"])
    rows = read_output_rows(get_table_path(spark, output_dir, "basic/PE"))
    assert sorted(row["incoterms_cusres"] for row in rows) == sorted(expected_texts)
    assert get_table_path(spark, output_dir, "basic/AR") == empty_csv.parent
    with pytest.raises(InputError, match="CL"):
        publish_basic_reports(spark, data_dir, str(output_dir), countries=["CL"])


def test_scorecards_are_published_alongside_reports_without_modifying_them(
    spark, tmp_path
):
    def write_inputs(name: str, line_count: int) -> str:
        return write_tables(
            tmp_path / name,
            declarations=[declared()] * line_count,
            invoices=[invoiced()] * line_count,
            tariffs=[tariff()],
            classification_pages=[make_classification_page([("P1", "11112222")])],
        )

    output_dir = str(tmp_path / "out")
    published_dir = tmp_path / "out/published"
    assert publish_scorecards(spark, write_inputs("first", 1), output_dir).count() == 70
    reconcile_pe(spark, str(tmp_path / "first"), output_dir)
    broker_dir = get_table_path(spark, published_dir, "broker/PE/lines").parent
    unchanged_dirs = [
        broker_dir / "lines",
        get_table_path(spark, published_dir, "broker/AR/notice").parent,
    ]
    contents_before = list(map(contents, unchanged_dirs))

    command = [
        "scorecards",
        "--data",
        write_inputs("second", 2),
        "--out",
        output_dir,
        "--countries",
        "PE",
    ]
    assert cli.main(command) == 0
    assert {path.name for path in broker_dir.iterdir()} == {
        "lines",
        "shipments",
        "scorecard",
        "notice",
    }
    assert [
        (row["check_no"], row["equal"])
        for row in read_output_rows(broker_dir / "scorecard")
    ] == [(str(check_no), "2") for check_no in range(1, 15)]
    (notice,) = (path.read_text() for path in broker_dir.rglob("*.html"))
    assert "<th>QTY BLANKS IN CUSRES</th>" in notice
    assert "<tr> <td>COMPARE_DUTY</td> <td>2</td><td>0</td><td>0</td></tr>" in notice
    assert list(map(contents, unchanged_dirs)) == contents_before
    assert any(
        "/_archive/" in path for path in Store(spark, str(published_dir)).superseded()
    )
