import pytest

from tallyport.queries import logistics, rules
from tests.support.frames import to_multiset
from tests.support.tables import declared, invoiced, tariff, write_tables
from tests.support.worked import shown

pytestmark = pytest.mark.side_by_side


def make_receipt(
    delivery_id: str | None, received_at: str = "2021-07-05", **overrides
) -> dict:
    defaults = {
        "country": "PE",
        "delivery_id": delivery_id,
        "received_at": received_at,
        "incoterm": "DAP",
    }
    return defaults | overrides


def test_airway_bill_check(spark, tmp_path):
    bills = [("1", "007", "07"), ("1", "8", "9"), ("2", "70", "7"), ("3", "000", "7")]
    data_dir = write_tables(
        tmp_path,
        shipments_b=[
            *(make_receipt(doc_no, airway_bill=bill) for doc_no, bill, _ in bills),
            make_receipt("4"),
        ],
        invoices=[invoiced(invoice_no=doc_no, delivery_id=doc_no) for doc_no in "1234"],
        declarations=[
            declared(invoice_no=doc_no, airway_bill=bill) for doc_no, _, bill in bills
        ],
    )
    assert shown(
        logistics.airway_bill_check(spark, data_dir).drop("country", "invoice_no")
    ) == to_multiset(
        [("1", 2, 2, "Equal"), ("2", 1, 1, "Different"), ("3", 0, 1, "Blanks")]
    )


def test_declarations_without_receipt(spark, tmp_path):
    deliveries = {
        "whole": "11",
        "part": "12",
        "none": "2",
        "blank": [None],
        "unknown": "",
    }
    data_dir = write_tables(
        tmp_path,
        declarations=[
            *(declared(invoice_no=invoice_no) for invoice_no in deliveries),
            *(
                declared(invoice_no="part", entry_date=date)
                for date in ("2.7.2021", "2.6.2021")
            ),
        ],
        invoices=[
            invoiced(invoice_no=invoice_no, delivery_id=d)
            for invoice_no in deliveries
            for d in deliveries[invoice_no]
        ],
        shipments_b=[
            make_receipt("1.0", "2020-01-01", incoterm="FCA"),
            make_receipt("2", country="CL"),
        ],
    )
    assert shown(
        logistics.declarations_without_receipt(spark, data_dir)
    ) == to_multiset(
        [
            ("PE", "part", "2021-07-02", 2, 1, "partly_received"),
            ("PE", "none", "2021-07-05", 1, 0, "not_received"),
            ("PE", "blank", "2021-07-05", 0, 0, "no_delivery"),
            ("PE", "unknown", "2021-07-05", 0, 0, "no_invoice"),
        ]
    )


def test_feed_overlap(spark, tmp_path):
    feed_a_rows = [
        {
            "country_name": "Peru",
            "delivery_no": delivery_id,
            "received": "2021-07-05 23:59:59",
        }
        for delivery_id in ("1.0", "1.0", "2", "3")
    ]
    feed_b_rows = [
        make_receipt("1"),
        *(
            make_receipt(delivery_id, "2021-07-06")
            for delivery_id in ("1", "2", "4", None)
        ),
    ]
    data_dir = write_tables(tmp_path, shipments_a=feed_a_rows, shipments_b=feed_b_rows)
    result_df = logistics.feed_overlap(spark, data_dir)
    assert shown(
        result_df, "delivery_id", "rows_a", "rows_b", "day(first_b)", "status"
    ) == to_multiset(
        [
            ("1", 1, 2, 5, "same_day"),
            ("2", 1, 1, 6, "other_day"),
            ("3", 1, 0, None, "only_a"),
            ("4", 0, 1, 6, "only_b"),
        ]
    )


def test_clearance_lead_times(spark, tmp_path):
    invoice_dates = {
        "1": "20210707",
        "2": "20210704",
        "3": "20210703",
        "4": "20210626",
        "5": "2021",
    }
    data_dir = write_tables(
        tmp_path,
        invoices=[
            invoiced(
                invoice_no=doc_no,
                delivery_id=doc_no,
                invoice_date=invoice_dates[doc_no],
            )
            for doc_no in invoice_dates
        ],
        declarations=[
            *(declared(invoice_no=doc_no) for doc_no in invoice_dates),
            declared(invoice_no="1", entry_date="1.8.2021"),
        ],
        shipments_b=[
            make_receipt("5", "2021-07-08 23:00:00"),
            make_receipt("5", "2021-07-20"),
        ],
    )
    assert shown(logistics.clearance_lead_times(spark, data_dir)) == to_multiset(
        [
            ("PE", "2021-07-01", "invoice_to_entry", 4, 2.5, 1, 9),
            ("PE", "2021-07-01", "entry_to_receipt", 1, 3, 3, 3),
        ]
    )


def test_attach_tariff(spark, tmp_path):
    products = [
        ("listed", "84717000", "R1"),
        ("unlisted", "84717000", "R2"),
        ("plain", "1", "R1"),
    ]
    data_dir = write_tables(
        tmp_path,
        declarations=[
            *(
                declared(country="CL", product_no=product, ship_ref=ship_ref)
                for product, _, ship_ref in products
            ),
            declared(product_no="uninvoiced"),
        ],
        invoices=[
            *(
                invoiced(country="CL", product_no=product, hts=hts)
                for product, hts, _ in products
            ),
            invoiced(hts="1111222299"),
        ],
        tariffs=[tariff(), tariff("CL", "84717000"), tariff("CL", "1", "0.06")],
        special_tariffs=[
            tariff("CL", hts, "0", ship_ref="R1") for hts in ("84717000", "1")
        ],
    )
    result_df = rules.attach_tariff(spark, data_dir)
    assert shown(result_df, "product_no", "duty_rate_gts", "tariff") == to_multiset(
        [
            ("listed", 0, "special"),
            ("unlisted", None, "special"),
            ("plain", 0.06, "general"),
            ("P1", 0.1, "general"),
        ]
    )


def test_override_rates(spark, tmp_path):
    monitor_hts = "85285220000F"
    processor_hts = "84715010900N"
    data_dir = write_tables(
        tmp_path,
        declarations=[
            declared(country="AR", product_no=p, hts="8471.49.00.200J")
            for p in (monitor_hts, processor_hts)
        ],
        invoices=[
            invoiced(country="AR", product_no=hts, hts=hts)
            for hts in (monitor_hts, processor_hts)
        ],
        tariffs=[
            tariff("AR", monitor_hts),
            *(tariff("AR", "84714900200J", rate, "0.1") for rate in ("0.5", "0.2")),
        ],
    )
    result_df = rules.override_rates(spark, data_dir)
    assert shown(result_df, *result_df.columns[4:]) == to_multiset(
        [(monitor_hts, "84714900200J", 104, 217.4, 208, 124.8)]
    )


def test_vat_exemption(spark, tmp_path):
    computer_hts = "8471300000"
    products = [
        ("below", computer_hts, "1900.14"),
        ("at", computer_hts, "1900.15"),
        ("unpriced", computer_hts, None),
        ("other", "1", "1"),
    ]
    data_dir = write_tables(
        tmp_path,
        declarations=[
            declared(country="CO", product_no=product, fx="1000")
            for product, _, _ in products
        ],
        invoices=[
            invoiced(country="CO", product_no=product, hts=f"{hts}.0", unit_price=price)
            for product, hts, price in products
        ],
        tariffs=[tariff("CO", computer_hts, "0")],
    )
    result_df = rules.vat_exemption(spark, data_dir)
    assert shown(result_df, "product_no", "tariff_vat", "vat_cusres") == to_multiset(
        [("below", 190007.6, 217.36), ("unpriced", 190007.6, 217.36)]
    )
