"""Incremental updates must give the same tables however inputs are batched, ordered or replayed."""

import re
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest

from tallyport.jobs import backfill, filings, masters
from tallyport.plans import monthly
from tallyport.queries import lookups, sources, updates
from tallyport.schemas import INPUT_TABLES, to_ddl
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store
from tests.support.frames import to_multiset, collect_records
from tests.support.plain import forward_fill, reference_parse_number
from tests.support.spies import calls_in
from tests.support.tables import (
    make_arrow_table,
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
    build_workbook,
    make_workbook_file,
)

pytestmark = pytest.mark.side_by_side


def table(spark, name, rows):
    return spark.createDataFrame(
        make_arrow_table(name, rows), to_ddl(INPUT_TABLES[name])
    )


def test_latest_filing_replaces_entry_regardless_of_load_order(spark, store):
    rows = [
        declared(source_file="long", entry_no="E2"),
        declared(source_file="short", entry_no=None),
        *[
            declared(source_file="short", entry_no=entry)
            for entry in ("E1", None, None, "E2")
        ],
        declared(source_file="long", entry_no="E3", line_amount="n/a"),
    ]
    latest_file = make_export_file("b", [declared(line_amount="5")], day=2)
    older_files = [
        make_export_file("a", [declared()] * 2, day=2),
        make_export_file("z", [declared()]),
        make_workbook_file("bad", b""),
    ]

    filings.merge_workbooks(table(spark, "declaration_workbooks", older_files), store)
    filings.merge_workbooks(
        table(spark, "declaration_workbooks", [latest_file, *older_files]), store
    )
    filings.merge_declarations(table(spark, "declarations", rows), store)
    assert to_multiset(filings.get_current_filings(store)) == to_multiset(
        [
            ("PE", "E1", "b", 4, 1, 5),
            ("PE", "E2", "long", 2, 1, 1000),
            ("PE", "E3", "long", 1, 1, None),
        ]
    )
    assert to_multiset(store.read("lines_without_entry"), "row_id") == to_multiset(
        [(2,)]
    )
    assert to_multiset(store.read("rejected_files"), "file_name") == to_multiset(
        [("bad",)]
    )


def test_declaration_upsert_matches_sequential_reference(spark, rough):
    rows_by_file = defaultdict(list)
    for row in sorted(read_table(rough, "declarations"), key=lambda row: row["row_id"]):
        rows_by_file[row["source_file"]].append(row)
    ordered_files = sorted(rows_by_file.items(), key=lambda item: item[1][-1]["row_id"])
    workbooks = sorted(
        read_table(rough, "declaration_workbooks"),
        key=lambda f: (f["modified_at"], f["file_name"]),
    )
    ordered_files += [
        (file["file_name"], reference_export_lines(file)) for file in workbooks
    ]

    latest_filings, filing_counts = {}, Counter()
    for name, lines in ordered_files:
        amounts_by_entry = defaultdict(list)
        for line in forward_fill(lines):
            amounts_by_entry[line["country"], line["entry_no"]].append(
                reference_parse_number(line["line_amount"])
            )
        for entry, amounts in amounts_by_entry.items():
            non_null_amounts = [amount for amount in amounts if amount is not None]
            filing_counts[entry] += 1
            latest_filings[entry] = (
                name,
                filing_counts[entry],
                len(amounts),
                sum(non_null_amounts) if non_null_amounts else None,
            )
    expected = (
        (*entry, *filing)
        for entry, filing in latest_filings.items()
        if None not in entry
    )
    assert to_multiset(updates.upsert_declarations(spark, rough)) == to_multiset(
        expected
    )


def test_stale_or_blank_classification_does_not_overwrite_code(spark, store):
    newer_page = make_classification_page(
        [("A", "2"), ("A", "3"), ("B", "")], day=5, export_id=1
    )
    older_page = make_classification_page([("A", "1"), ("B", "7")], day=2, export_id=2)
    for batch in (
        [newer_page],
        [older_page],
        [newer_page, make_classification_page([("A", "")], day=9, export_id=3)],
    ):
        masters.merge_classification(table(spark, "classification_pages", batch), store)
    july_2 = datetime(2021, 7, 2)
    july_5 = datetime(2021, 7, 5)
    assert to_multiset(masters.get_current_classification(store)) == to_multiset(
        [("PE", "A", "3", 1, july_5, july_2), ("PE", "B", "7", 2, july_2, july_2)]
    )


def test_latest_file_listing_a_code_replaces_all_its_rates(spark, store):
    def make_revised_rates(name, day, *rows):
        content = build_workbook({"PE": [["HTS", "DUTY", "VAT"], *rows]})
        return masters.read_revised_rates(
            table(spark, "tariff_workbooks", [make_workbook_file(name, content, day)])
        )

    final_df = make_revised_rates(
        "final",
        2,
        ["1111222201", 0.2, 0.18],
        ["1111222202", 0.3, 0.18],
        ["2", "junk", 0.18],
    )
    draft_df = make_revised_rates(
        "draft", 1, ["11112222", 0.9, 0.18], ["3", 0.4, 0.18], ["3", 0.4, 0.18]
    )
    manual_df = masters.get_manual_rates(
        table(spark, "tariffs", [tariff(), tariff(hts="2"), tariff(hts=None)])
    )
    for rates_df in (final_df, manual_df, draft_df, final_df):
        masters.merge_rates(rates_df, store)
    assert to_multiset(
        masters.get_current_rates(store), "hts", "double(duty_rate)", "rate_source"
    ) == to_multiset(
        [
            ("11112222", 0.2, "final"),
            ("11112222", 0.3, "final"),
            ("2", 0.1, "tariffs"),
            ("3", 0.4, "draft"),
        ]
    )


def test_tariff_upsert_and_change_impact_match_reference(spark, rough):
    def get_tariff_key(row):
        truncated_hts = {
            "PE": row["hts"][:8],
            "CO": re.sub(r"\.[^.]*$", "", row["hts"]),
        }
        return row["country"], truncated_hts.get(row["country"], row["hts"])

    rate_history = defaultdict(lambda: defaultdict(set))
    for row in [
        *read_table(rough, "tariffs"),
        *collect_records(sources.read_tariffs(spark, rough)),
    ]:
        if None not in row.values():
            source = row.get("modified_at", datetime.min), row.get(
                "file_name", "tariffs"
            )
            rate_history[get_tariff_key(row)][source].add(
                (row["duty_rate"], row["vat_rate"])
            )
    assert to_multiset(updates.upsert_tariffs(spark, rough)) == to_multiset(
        (*tariff_key, *rates, max(versions)[1])
        for tariff_key, versions in rate_history.items()
        for rates in versions[max(versions)]
    )

    amounts_by_group = defaultdict(list)
    for line in run_statement(rough, "clean_invoices"):
        if (
            line["hts"]
            and (versions := rate_history.get(get_tariff_key(line)))
            and min(versions)[1] == "tariffs"
        ):
            old_rate, new_rate = (
                max(versions[source])[0] for source in (min(versions), max(versions))
            )
            amounts_by_group[
                *get_tariff_key(line), line["currency"], old_rate, new_rate
            ].append(line["line_amount"] or 0)
    assert to_multiset(lookups.tariff_change_impact(spark, rough)) == to_multiset(
        (
            *group_key,
            old_rate,
            new_rate,
            len(amounts),
            sum(amounts),
            (sum(amounts) * (new_rate - old_rate)).quantize(
                Decimal("0.1"), ROUND_HALF_EVEN
            ),
        )
        for (*group_key, old_rate, new_rate), amounts in amounts_by_group.items()
        if old_rate != new_rate
    )


EXISTING_LINES = [
    declared(entry_no="shifted", quantity="9"),
    declared(entry_no="untouched", invoice_no="92"),
    declared(entry_no="summed", country="MX", invoice_no="93"),
    declared(entry_no="outvoted", country="CL", invoice_no="94"),
    declared(entry_no=None, country="AR", invoice_no="96", source_file="headless"),
]
INCREMENTAL_LOAD_CASES = {
    "within the period": (
        [
            declared(entry_no="new", quantity="1"),
            declared(entry_no="new", country="MX", invoice_no="93", product_no="P2"),
            declared(entry_no="outvoted", country="CL", invoice_no="75"),
            declared(entry_no="abroad", country="BR", invoice_no="97"),
        ],
        {"new": "added", "untouched": "unchanged"},
        "changed",
    ),
    "in a new period": (
        [declared(entry_no="new", entry_date="1.8.2021")],
        {"new": "added"},
        "removed",
    ),
    "months late": ([declared(entry_no="old", entry_date="1.2.2021")], {}, "unchanged"),
}


@pytest.mark.parametrize("arrival", INCREMENTAL_LOAD_CASES)
def test_incremental_refresh_matches_full_run(spark, tmp_path, arrival):
    new_lines, outcome_overrides, default_outcome = INCREMENTAL_LOAD_CASES[arrival]
    folder = write_tables(
        tmp_path / "in",
        declarations=[
            *EXISTING_LINES,
            *(line | {"source_file": "it's new"} for line in new_lines),
        ],
        invoices=[
            invoiced(),
            invoiced(country="CL", invoice_no="94"),
            invoiced(country="CL", invoice_no="75", origin="US", line_amount="5000"),
            *(invoiced(country="AR", invoice_no=number) for number in ("96", "97")),
        ],
        tariffs=[tariff()],
    )
    changes = collect_records(
        updates.refresh_line_report(spark, folder, str(tmp_path / "out"))
    )
    expected = (
        dict.fromkeys((line["entry_no"] for line in EXISTING_LINES), default_outcome)
        | outcome_overrides
    )
    assert {row["entry_no"]: row["outcome"] for row in changes} == expected
    full_run = to_multiset(
        row.values() for row in run_statement(folder, "reconcile_all")
    )
    assert to_multiset(Store(spark, str(tmp_path / "out")).read("lines")) == full_run


def test_incremental_refresh_parses_classification_once(spark, tmp_path):
    new_line_keys = {"invoice_no": "92", "product_no": "P2"}
    folder = write_tables(
        tmp_path / "in",
        declarations=[
            declared(),
            declared(entry_no="E2", source_file="b.xlsx", **new_line_keys),
        ],
        invoices=[invoiced(), invoiced(**new_line_keys), invoiced(invoice_no="93")],
        tariffs=[tariff()],
        classification_pages=[
            make_classification_page([("P1", "11112222"), ("P2", "33334444")])
        ],
    )
    with calls_in(spark, monthly, "read_classification") as parse_calls:
        changes_df = updates.refresh_line_report(spark, folder, str(tmp_path / "out"))
    assert to_multiset(changes_df, "entry_no", "outcome") == to_multiset(
        [("E1", "unchanged"), ("E2", "added")]
    )
    full_run = to_multiset(
        row.values() for row in run_statement(folder, "reconcile_all")
    )
    assert to_multiset(Store(spark, str(tmp_path / "out")).read("lines")) == full_run
    assert len(parse_calls) == 1


def test_reapplying_latest_sample_file_is_idempotent(spark, rough, tmp_path):
    full_run = to_multiset(
        row.values() for row in run_statement(rough, "reconcile_all")
    )
    outcomes = []
    for _ in range(2):
        outcomes.append(
            {
                row["outcome"]
                for row in collect_records(
                    updates.refresh_line_report(spark, rough, str(tmp_path))
                )
            }
        )
        assert to_multiset(Store(spark, str(tmp_path)).read("lines")) == full_run
    assert outcomes[0] > outcomes[1] == {"unchanged"}


def test_backfill_overwrites_only_requested_month(spark, tmp_path, store):
    def run_backfill(num_copies, months):
        lines = [
            declared(entry_date=day) for day in ("9.6.2021", "5.7.2021")
        ] * num_copies
        folder = write_tables(
            tmp_path / str(num_copies),
            declarations=lines,
            invoices=[invoiced()] * 2,
            tariffs=[tariff()],
        )
        history_df = backfill.backfill_scorecards(Tables(spark, folder), store, months)
        return to_multiset(
            history_df.filter("country = 'PE' AND check_no = 1"),
            "month(month_start)",
            "total_rows",
        )

    assert run_backfill(1, None) == to_multiset([(6, 1), (7, 1)])
    assert run_backfill(2, [date(2021, 7, 20)]) == to_multiset([(6, 1), (7, 2)])
