from datetime import datetime

import pytest

from tallyport.queries import invoices, lookups
from tests.support.frames import to_multiset
from tests.support.tables import (
    declared,
    invoiced,
    make_classification_page,
    tariff,
    write_tables,
)
from tests.support.worked import shown

pytestmark = pytest.mark.side_by_side


def test_invoice_total_check(spark, tmp_path):
    amounts = [
        *[("close", "495.0001", "1000")] * 2,
        ("ten off", "990", "1000"),
        ("ten off", None, None),
        ("two", "1", "1"),
        ("two", "0", "2"),
        ("none", None, None),
        (None, "1", "1"),
    ]
    invoice_rows = [
        invoiced(invoice_no=invoice_no, line_amount=line_amount, invoice_total=total)
        for invoice_no, line_amount, total in amounts
    ]
    assert shown(
        invoices.invoice_total_check(
            spark, write_tables(tmp_path, invoices=invoice_rows)
        )
    ) == to_multiset(
        [
            ("PE", "close", 2, 990.0002, 1000, 1000, "equal"),
            ("PE", "ten off", 2, 990, 1000, 1000, "different"),
            ("PE", "two", 2, 1, 1, 2, "conflicting"),
            ("PE", "none", 1, 0, None, None, "no_total"),
        ]
    )


def test_undeclared_invoice_aging(spark, tmp_path):
    invoice_rows = [
        invoiced(),
        *(
            invoiced(country="CL", invoice_date=date)
            for date in ("20210230", "20210731", "20210722")
        ),
        invoiced(invoice_no="92", invoice_date=None, line_amount=None),
        invoiced(country="BR"),
    ]
    declaration_rows = [
        declared(country=None, invoice_no="92"),
        declared(entry_date="never"),
    ]
    data_dir = write_tables(
        tmp_path, invoices=invoice_rows, declarations=declaration_rows
    )
    assert shown(invoices.undeclared_invoice_aging(spark, data_dir)) == to_multiset(
        [
            ("CL", "91", "2021-07-22", 10, 3, 3000, True),
            ("PE", "92", None, None, 1, None, False),
        ]
    )


def test_unit_price_outliers(spark, tmp_path):
    prices = {
        ("P1#X", " US Dollar "): ["49.9999", "200.0001"],
        ("P1", "USD"): ["50", "100", "150", "200"],
        ("five", None): ["9", "1", "1", "1", "1"],
        ("four", "USD"): ["9", "1", "1", "1", "0"],
    }
    invoice_rows = [
        invoiced(product_no=product, currency=currency, unit_price=price)
        for product, currency in prices
        for price in prices[product, currency]
    ]
    result_df = invoices.unit_price_outliers(
        spark, write_tables(tmp_path, invoices=invoice_rows)
    )
    assert shown(result_df.drop("country", "invoice_no")) == to_multiset(
        [
            (1, "P1", "USD", 49.9999, 100, 6, 0.499999),
            (2, "P1", "USD", 200.0001, 100, 6, 2.000001),
            (7, "five", None, 9, 1, 5, 9),
        ]
    )


def test_lookup_gaps(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        declarations=[
            declared(origin=origin) for origin in ("CN", "NA", "NA", "cn", None)
        ],
        origin_map=[{"origin": "CN", "mapped_origin": "CN"}, {"origin": "NA"}],
        invoices=[
            invoiced(hts="1111222299", product_no="P1#X"),
            invoiced(hts="", product_no="P2"),
            invoiced(country="CO", hts="7.0"),
            invoiced(country="BR"),
        ],
        tariffs=[tariff(), tariff("CO", "7", vat_rate=None)],
        classification_pages=[make_classification_page([("P1", "1"), ("P2", "")])],
    )
    assert shown(lookups.lookup_gaps(spark, data_dir)) == to_multiset(
        [
            ("origin", None, "NA", 2),
            ("origin", None, "cn", 1),
            ("tariff", "CO", "7", 1),
            ("classification", "PE", "P2", 1),
            ("classification", "CO", "P1", 1),
        ]
    )


def test_lookup_conflicts(spark, tmp_path):
    origin_mappings = [
        ("A", "X"),
        ("A", None),
        ("A", "X"),
        ("B", "X"),
        ("B", "X"),
        (None, "X"),
        (None, "Y"),
    ]
    data_dir = write_tables(
        tmp_path,
        origin_map=[
            {"origin": origin, "mapped_origin": target}
            for origin, target in origin_mappings
        ],
        tariffs=[
            tariff(hts="1111222201"),
            tariff(vat_rate="0"),
            tariff(duty_rate=None),
            tariff("MX"),
        ],
        special_tariffs=[
            tariff("CL", "5", rate, ship_ref=ship_ref)
            for ship_ref, rate in ("R0", "R1", "S0")
        ],
        classification_pages=[
            make_classification_page(
                [("P1", "1"), ("P1#X", ""), ("P2", "2"), ("P2", "2")]
            )
        ],
    )
    assert shown(lookups.lookup_conflicts(spark, data_dir)) == to_multiset(
        [
            ("origin", None, "A", None, 2, 3),
            ("tariff", "PE", "11112222", None, 2, 2),
            ("special", "CL", "5", "R", 2, 2),
            ("classification", "PE", "P1", None, 2, 2),
        ]
    )


def test_classification_history(spark, tmp_path):
    snapshots = [(5, "1"), (1, "1"), (2, "1"), (3, "9"), (3, "2"), (4, "")]
    pages = [make_classification_page([("P1", hts)], day=day) for day, hts in snapshots]
    result_df = lookups.classification_history(
        spark, write_tables(tmp_path, classification_pages=pages)
    )
    assert shown(
        result_df, "version_no", "master_hts", "day(valid_from)", "day(valid_to)"
    ) == to_multiset([(1, "1", 1, 3), (2, "2", 3, 5), (3, "1", 5, None)])


def test_classification_as_of(spark, tmp_path):
    pages = [
        make_classification_page(
            [("P1", "0"), ("P1", "1")], exported_at=datetime(2021, 7, 5, 23, 59)
        ),
        make_classification_page([("P1", "")], day=6),
        make_classification_page([("P1", "2")], day=7),
    ]
    declaration_rows = [
        *(declared(entry_date=f"{day}.7.2021") for day in (4, 5, 6, 7)),
        declared(country="CL"),
    ]
    data_dir = write_tables(
        tmp_path, classification_pages=pages, declarations=declaration_rows
    )
    result_df = lookups.classification_as_of(spark, data_dir)
    assert shown(
        result_df, "row_id", "master_hts", "day(exported_at)", "current_hts"
    ) == to_multiset(
        [
            (1, None, None, "2"),
            (2, "1", 5, "2"),
            (3, "1", 5, "2"),
            (4, "2", 7, "2"),
            (5, None, None, None),
        ]
    )
