import pytest

from tallyport.queries import findings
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


def audited(folder, *line_overrides: dict, master: str = "11112222") -> str:
    """Write input tables with one declaration and invoice line per dict in ``line_overrides``.

    Each dict overrides fields of a valid declaration line. Its optional ``sold`` key holds
    overrides for the matching invoice line.
    """
    lines = [
        {"invoice_no": f"9{n}", "product_no": "P1"} | overrides
        for n, overrides in enumerate(line_overrides)
    ]
    invoice_lines = [
        invoiced(
            invoice_no=line["invoice_no"],
            product_no=line["product_no"],
            **line.pop("sold", {}),
        )
        for line in lines
    ]
    return write_tables(
        folder,
        declarations=[declared(**line) for line in lines],
        invoices=invoice_lines,
        tariffs=[tariff()],
        classification_pages=[make_classification_page([("P1", master)])],
    )


def test_discrepancy_list(spark, tmp_path):
    folder = audited(
        tmp_path,
        {},
        {"quantity": "11.5", "duty_pct": "0", "currency": None},
        {"product_no": "P2", "sold": {"unit_price": "0", "incoterm": "DDP"}},
    )
    result_df = findings.discrepancy_list(spark, folder)
    assert shown(result_df, *result_df.columns[4:]) == to_multiset(
        [
            (2, "COMPARE_LINE_QTY", "Different", "10", "11", "broker"),
            (2, "COMPARE_DUTY_RATE", "Different", "0.100000", "0.000000", "broker"),
            (2, "COMPARE_CURRENCY", "Blanks in Cusres", "USD", None, "broker"),
            (3, "COMPARE_UNIT_PRICE", "Zero in GTS", "0.0", "100.0", "seller"),
            (3, "COMPARE_INCOTERMS", "Error GTS", "DDP", "DAP", "seller"),
            (3, "COMPARE_HTS_CLASS", "Blanks in class", "11112222", None, "seller"),
        ]
    )


def test_tax_exposure(spark, tmp_path):
    folder = audited(
        tmp_path,
        {"entry_no": None, "vat": "200"},
        {"duty": "100"},
        {"duty": "110", "vat": "220"},
        {"duty": None},
        {"duty": "1", "sold": {"incoterm": "DDP"}},
    )
    assert shown(findings.tax_exposure(spark, folder)) == to_multiset(
        [("PE", None, 1, 0, 0, 17.4, 0), ("PE", "E1", 2, 4, 6, 0, 2.6)]
    )


def test_top_exposure_products(spark, tmp_path):
    tied_lines = [{"product_no": f"T{n:02}", "duty": "105"} for n in range(20)]
    folder = audited(
        tmp_path, {"duty": "94", "entry_no": None}, {"duty": "114"}, *tied_lines[::-1]
    )
    assert shown(findings.top_exposure_products(spark, folder)) == to_multiset(
        [
            ("PE", 1, "P1", 2, 1, 20, 0.5),
            *(("PE", n + 2, f"T{n:02}", 1, 1, 1, 0.025) for n in range(19)),
        ]
    )


def test_failure_patterns(spark, tmp_path):
    qty_and_currency_errors = {"quantity": "9", "currency": None}
    folder = audited(
        tmp_path,
        {},
        {"product_no": "P2"},
        qty_and_currency_errors,
        {"vat": "1"},
        {"sold": {"origin": None}},
    )
    assert shown(findings.failure_patterns(spark, folder)) == to_multiset(
        [
            ("PE", "", 0, 2, 0.5),
            ("PE", "COMPARE_CURRENCY, COMPARE_LINE_QTY", 2, 1, 0.25),
            ("PE", "COMPARE_VAT", 1, 1, 0.25),
        ]
    )


def test_hts_confusion_pairs(spark, tmp_path):
    folder = audited(
        tmp_path,
        {"hts": "3333444401"},
        {"hts": "3333444402", "product_no": "P2"},
        {"sold": {"hts": "33334444"}},
        {"hts": "1111222299"},
        {"hts": None},
        master="33334444",
    )
    assert shown(findings.hts_confusion_pairs(spark, folder)) == to_multiset(
        [
            ("PE", "11112222", "33334444", "Different", 2, 2, 0, 1),
            ("PE", "33334444", "11112222", "Different", 1, 1, 1, 0),
        ]
    )


def test_broker_weekly_trend(spark, tmp_path):
    def make_line(day: int, broker: str | None = "V", **overrides) -> dict:
        return {"entry_date": f"{day}.7.2021", "vendor_code": broker} | overrides

    folder = audited(
        tmp_path,
        make_line(4, duty=None),
        make_line(5),
        make_line(11, vat="1"),
        make_line(19),
        make_line(12, None),
    )
    assert shown(findings.broker_weekly_trend(spark, folder)) == to_multiset(
        [
            ("PE", "V", "2021-06-28", 1, 1, 1, None),
            ("PE", "V", "2021-07-05", 2, 1, 0.5, 1),
            ("PE", "V", "2021-07-19", 1, 0, 0, None),
            ("PE", None, "2021-07-12", 1, 0, 0, None),
        ]
    )
