"""Tests for tracking the status of a period's findings after corrected filings arrive."""

from collections import Counter
from datetime import datetime

import pytest

from tallyport.plans import pairs
from tallyport.queries.updates import track_corrections
from tallyport.schemas import HEADER_COLUMNS
from tallyport.storage.store import Store
from tests.support.frames import to_multiset
from tests.support.spies import calls_in
from tests.support.tables import (
    declared,
    invoiced,
    make_classification_page,
    read_table,
    run_statement,
    tariff,
    write_tables,
)
from tests.support.workbooks import (
    make_export_file,
    reference_export_lines,
    make_workbook_file,
)

pytestmark = pytest.mark.side_by_side


def entry(number: int, **changes) -> dict:
    return declared(**{"entry_no": f"E{number}", "invoice_no": f"9{number}"} | changes)


def test_findings_are_classified_as_fixed_open_new_or_withdrawn(spark, tmp_path):
    wrong_currency = {"currency": "EUR"}
    corrected_lines = [
        entry(0, entry_no=None),
        entry(1, entry_date="31.7.2021"),
        entry(2, entry_date=None, **wrong_currency),
        entry(3, **wrong_currency),
        entry(4, entry_date="1.8.2021", **wrong_currency),
        entry(6, entry_date="31.2.2021"),
    ]
    data_dir = write_tables(
        tmp_path,
        declarations=[
            entry(3),
            *(entry(number, **wrong_currency) for number in (1, 2, 4, 5, 5)),
        ],
        invoices=[invoiced(invoice_no=f"9{number}") for number in (1, 2, 3, 4, 5, 5)],
        tariffs=[tariff()],
        classification_pages=[make_classification_page([("P1", "11112222")])],
        declaration_workbooks=[
            make_export_file("late.xlsx", corrected_lines, day=2),
            make_export_file("sooner.xlsx", [entry(2)], day=1),
            # Synthetic corrupt workbook.
            make_workbook_file("broken.xlsx", b"PK"),
        ],
    )
    for _ in range(2):
        assert to_multiset(
            track_corrections(spark, data_dir, str(tmp_path / "out"))
        ) == to_multiset(
            [
                ("PE", "E1", "COMPARE_CURRENCY", "late.xlsx", 1, 0, "fixed"),
                ("PE", "E2", "COMPARE_CURRENCY", "late.xlsx", 1, 1, "open"),
                ("PE", "E3", "COMPARE_CURRENCY", "late.xlsx", 0, 1, "new"),
                ("PE", "E4", "COMPARE_CURRENCY", "late.xlsx", 1, 0, "withdrawn"),
                ("PE", "E5", "COMPARE_CURRENCY", "a.xlsx", 2, 2, "open"),
            ]
        )
    store = Store(spark, str(tmp_path / "out"))
    assert to_multiset(store.read("rejected_files"), "file_name") == to_multiset(
        [("broken.xlsx",)]
    )
    assert to_multiset(store.read("rejected_lines"), "row_id", "reason") == to_multiset(
        [(3, "no_entry"), (8, "no_date")]
    )
    assert to_multiset(
        store.read("lines", ["PE"]), "entry_no", "declared_row_id"
    ) == to_multiset([("E5", 5), ("E5", 6), ("E1", 7), ("E2", 8), ("E3", 9)])


def reference_latest_filings(data_dir: str) -> list[dict]:
    """Return the forward-filled lines of each entry's latest filing by scanning files in order."""
    lines_by_file: dict[str, list[dict]] = {}
    for line in sorted(
        read_table(data_dir, "declarations"), key=lambda line: line["row_id"]
    ):
        lines_by_file.setdefault(line["source_file"], []).append(line)
    files = sorted(lines_by_file.values(), key=lambda lines: lines[-1]["row_id"])
    last_row_id = files[-1][-1]["row_id"]
    workbooks = read_table(data_dir, "declaration_workbooks")
    for file in sorted(
        workbooks, key=lambda file: (file["modified_at"], file["file_name"])
    ):
        lines = list(enumerate(reference_export_lines(file), last_row_id + 1))
        files.append(
            [
                line | {"source_file": file["file_name"], "row_id": n}
                for n, line in lines
            ]
        )
        last_row_id += len(lines)

    latest_filings = {}
    for lines in files:
        header_values, filings = {}, {}
        for line in lines:
            header_values |= {
                name: line[name] for name in HEADER_COLUMNS if line[name] is not None
            }
            filled = line | header_values
            filled["country"] = {"PER": "PE"}.get(filled["country"], filled["country"])
            filings.setdefault((filled["country"], filled["entry_no"]), []).append(
                filled
            )
        latest_filings |= filings
    return [
        line
        for key, lines in latest_filings.items()
        if None not in key
        for line in lines
    ]


def test_finding_counts_match_separate_before_and_after_audits(spark, rough, tmp_path):
    (period,) = (row for row in run_statement(rough, "latest_month"))
    latest_lines = reference_latest_filings(rough)

    def is_in_period(line: dict) -> bool:
        try:
            entry_date = datetime.strptime(line["entry_date"] or "", "%d.%m.%Y").date()
        except ValueError:
            return False
        return entry_date.replace(day=1) == period["month_start"]

    unchanged_tables = (
        "invoices",
        "origin_map",
        "classification_pages",
        "tariffs",
        "special_tariffs",
    )
    corrected_dir = write_tables(
        tmp_path,
        declarations=filter(is_in_period, latest_lines),
        **{name: read_table(rough, name) for name in unchanged_tables},
    )
    before, after = (
        Counter(
            (row["country"], row["entry_no"], row["criterion"])
            for row in run_statement(data_dir, "discrepancy_list")
            if row["entry_no"] is not None
        )
        for data_dir in (rough, corrected_dir)
    )
    source_files = {
        (line["country"], line["entry_no"]): line["source_file"]
        for line in latest_lines
    }
    expected = [
        (*key, source_files[key[:2]], before[key], after[key]) for key in before | after
    ]
    assert before != after
    assert to_multiset(track_corrections(spark, rough).drop("status")) == to_multiset(
        expected
    )


def test_only_invoices_affected_by_corrections_are_paired_twice(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        declarations=[entry(1), entry(2, invoice_no="91"), *map(entry, range(3, 9))],
        invoices=[invoiced(invoice_no=f"9{number}") for number in range(1, 9)],
        tariffs=[tariff()],
        classification_pages=[make_classification_page([("P1", "11112222")])],
        declaration_workbooks=[
            make_export_file("a.xlsx", [entry(1, invoice_no="92")], day=1)
        ],
    )
    with calls_in(spark, pairs, "pair_by_position") as pairing_calls:
        findings_df = track_corrections(spark, data_dir)
    # E1 moves to another invoice, so E2 can now match the original invoice's only line.
    assert set(to_multiset(findings_df, "entry_no", "status")) == {("E2", "fixed")}
    paired_invoices = sum(
        (to_multiset(call[0], "invoice_no") for call in pairing_calls), Counter()
    )
    assert paired_invoices == to_multiset(
        (f"9{number}",) for number in (1, 1, *range(1, 9))
    )
