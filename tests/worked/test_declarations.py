from hashlib import sha256

import pytest

from tallyport.queries import declarations
from tests.support.frames import to_multiset
from tests.support.tables import declared, write_tables
from tests.support.worked import shown

pytestmark = pytest.mark.side_by_side


def test_trailing_period(spark, tmp_path):
    lines = [
        declared(entry_date=day)
        for day in ("1.7.2021", "2.7.2021", None, "1.8.2021", "32.7.2021")
    ]
    lines.append(
        declared(
            entry_date="31.7.2021", source_file="b", entry_no=None, line_amount="n/a"
        )
    )
    daily_df = declarations.trailing_period(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(
        daily_df.filter("line_count + entry_count + line_amount != 0")
    ) == to_multiset([("PE", "2021-07-02", 2, 1, 2000), ("PE", "2021-07-31", 1, 0, 0)])
    assert daily_df.count() == 150


def test_duty_rollup(spark, tmp_path):
    lines = [
        declared(hts="11.11.5", vat=None),
        declared(hts=None, vat="19%"),
        declared(
            entry_date="30.6.2021", entry_no="E2", line_amount="0.00005", duty=None
        ),
        declared(entry_date="31.6.2021"),
    ]
    result_df = declarations.duty_rollup(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(result_df) == to_multiset(
        [
            ("heading", "PE", "2021-07-01", "1111", 1, 1, 1000, 104, None),
            ("heading", "PE", "2021-07-01", None, 1, 1, 1000, 104, None),
            ("heading", "PE", "2021-06-01", "1111", 1, 1, 0.0001, None, 217.36),
            ("month", "PE", "2021-07-01", None, 2, 1, 2000, 208, None),
            ("month", "PE", "2021-06-01", None, 1, 1, 0.0001, None, 217.36),
            ("country", "PE", None, None, 3, 2, 2000.0001, 208, 217.36),
        ]
    )


def test_frequent_products_and_codes(spark, tmp_path):
    products = ["A"] * 197 + ["B#1", "B 2", "rare"] + [None] * 50
    lines = [declared(product_no=product, hts=None) for product in products]
    lines[0]["hts"], lines[1]["hts"] = "1234.56.78", "12345600"
    folder = write_tables(tmp_path, declarations=lines)
    assert shown(
        declarations.frequent_products_and_codes(spark, folder)
    ) == to_multiset(
        [
            ("product_no", "A", 197, 200),
            ("product_no", "B", 2, 200),
            ("hts", "123456", 2, 2),
        ]
    )


def test_entry_contents(spark, tmp_path):
    lines = [
        declared(entry_no=None, end_user=None, invoice_no=None),
        declared(entry_no="E0", end_user=None, invoice_no=None),
        declared(end_user=None, invoice_no="92"),
        declared(end_user="Buyer", invoice_no="910"),
        declared(end_user="buyer", invoice_no="92", source_file="b"),
    ]
    result_df = declarations.entry_contents(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(result_df) == to_multiset(
        [("PE", "E0", 1, 1, 1, 0, None), ("PE", "E1", 3, 2, 3, 2, "910, 92")]
    )


def test_refiled_entries(spark, tmp_path):
    lines = [
        *[declared(source_file="z")] * 2,
        declared(source_file="z", duty=None),
        declared(source_file="m"),
        declared(source_file="m", duty=None),
        declared(source_file="a", line_amount="1000.0"),
        declared(source_file="a", duty="6"),
        declared(source_file="a", entry_no="E2"),
    ]
    result_df = declarations.refiled_entries(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(result_df) == to_multiset(
        [
            ("PE", "E1", 2, "m", "z", 0, 1, -1000, -104, -217.36),
            ("PE", "E1", 3, "a", "m", 2, 2, 0, 6, 0),
        ]
    )


def test_declared_tax_check(spark, tmp_path):
    lines = [
        declared(duty="104.25", vat=None),
        declared(country="MX", fx="2"),
        declared(country="CO", fx="2"),
        declared(fee=None),
        declared(country="BR"),
    ]
    result_df = declarations.declared_tax_check(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(result_df.drop("entry_no")) == to_multiset(
        [
            (1, "PE", 104, 217.4, 0.2, None),
            (2, "MX", 104, 434.7, 0, -217.3),
            (3, "CO", 208, 427.1, -104, -209.7),
            (4, "PE", None, None, None, None),
        ]
    )


def test_reporting_delays(spark, tmp_path):
    recorded_dates = [
        ("E1", "2.8.2021"),
        ("E1", "31.7.2021"),
        ("E2", "1.8.2021"),
        ("E3", "soon"),
    ]
    lines = [
        declared(entry_no=entry, recorded_date=day) for entry, day in recorded_dates
    ]
    result_df = declarations.reporting_delays(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(result_df) == to_multiset([("PE", None, "2021-07-01", 2, 1, 26.5, 27)])


def test_inconsistent_codes(spark, tmp_path):
    codes = {
        "P1": ["2", "1", None],
        "P2": ["1111222201", "1111222202"],
        "P3": "122",
        None: "12",
    }
    lines = [
        declared(product_no=product, hts=code)
        for product in codes
        for code in codes[product]
    ]
    result_df = declarations.inconsistent_codes(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(result_df) == to_multiset(
        [("PE", "P1", 2, 2, "1", 1), ("PE", "P3", 2, 3, "2", 1)]
    )


def test_review_sample(spark, tmp_path):
    lines = [declared(entry_no=entry) for entry in "ABCDE" * 2]
    lines += [declared(country="CL"), declared(entry_no="old", entry_date="1.1.2021")]
    first, second = sorted(
        "ABCDE", key=lambda entry: sha256(f"s|PE|{entry}".encode()).digest()
    )[:2]
    sample_df = declarations.review_sample(
        spark, write_tables(tmp_path, declarations=lines), "s", 2
    )
    assert shown(sample_df) == to_multiset(
        [
            ("PE", 1, first, 2, 5, 2.5),
            ("PE", 2, second, 2, 5, 2.5),
            ("CL", 1, "E1", 1, 1, 1),
        ]
    )


def test_fx_outliers(spark, tmp_path):
    rates = ["96.999999", "97", "100", "101", "103", "200", "200", "0", "n/a"]
    lines = [declared(entry_no=rate, fx=rate) for rate in rates]
    result_df = declarations.fx_outliers(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(result_df) == to_multiset(
        [
            ("PE", "2021-07-05", "96.999999", 96.999999, 100, 6, 0.96999999),
            ("PE", "2021-07-05", "200", 200, 100, 6, 2),
        ]
    )


def test_anomaly_scores_do_not_cap_extreme_tax_burden(spark, tmp_path):
    lines = [declared(entry_no=f"E{n}", duty="100", vat="200") for n in range(9)]
    lines += [
        declared(entry_no=duty, duty=duty, vat="0") for duty in ("150000", "4000000")
    ]
    scores_df = declarations.entry_anomaly_scores(
        spark, write_tables(tmp_path, declarations=lines)
    )
    assert shown(scores_df.filter("unusual"), "tax_burden", "score") == to_multiset(
        [(150, 7485), (4000, 199985)]
    )
