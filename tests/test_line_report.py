"""Hand-computed cases for every country rule, each with its own entry and invoice in one small audit."""

from collections import defaultdict
from typing import NamedTuple

import pytest

from tallyport.operators.skew import GROUP_LIMIT_SETTING
from tallyport.queries.audit import reconcile_all
from tests.support.frames import collect_records
from tests.support.tables import (
    declared,
    invoiced,
    make_classification_page,
    tariff,
    write_tables,
)


class LineReportCase(NamedTuple):
    """Overrides to a matching declaration/invoice line pair, and the expected report values."""

    country: str
    declared: list[dict]
    invoiced: list[dict]
    shown: dict[str, list]


MONITOR = "85285220000F"
PROCESSOR = "84715010900N"
SYSTEM = "84714900200J"
LAPTOP, PRINTER_PART = "8471300000", "84439930"

CASES = {
    "taxes include the fee": LineReportCase(
        "PE",
        [{}],
        [{}],
        {"duty_gts": ["104.0"], "vat_gts": ["217.4"], "compare_vat": ["Equal"]},
    ),
    "a missing fee is not zero": LineReportCase(
        "PE",
        [{"fee": None}],
        [{}],
        {"vat_gts": [None], "compare_duty": ["Blanks in GTS"]},
    ),
    "Peru has no tolerance on duty": LineReportCase(
        "PE", [{"duty": "104.1"}], [{}], {"compare_duty": ["Different"]}
    ),
    "rates compare by value": LineReportCase(
        "PE", [{"duty_pct": "0.7"}], [{"hts": "7"}], {"compare_duty_rate": ["Equal"]}
    ),
    "Peru cuts codes before the lookup": LineReportCase(
        "PE",
        [{"hts": "1111222299"}],
        [{"hts": "1111222200"}],
        {"compare_hts": ["Equal"], "duty_rate_gts": ["0.100000"]},
    ),
    "Peru forgives a lost leading zero": LineReportCase(
        "PE",
        [{"product_no": "P0 X"}],
        [{"product_no": "P0#Y", "hts": "01234567"}],
        {"master_hts": ["1234567"], "compare_hts_class": ["Equal"]},
    ),
    "an unclassified product keeps its line": LineReportCase(
        "PE", [{}], [{}], {"compare_hts_class": ["Blanks in class"]}
    ),
    "conflicting rates both show": LineReportCase(
        "PE", [{}], [{"hts": "2"}], {"duty_rate_gts": ["0.100000", "0.200000"]}
    ),
    "an unmapped origin is blank": LineReportCase(
        "PE", [{"origin": "XX"}], [{}], {"compare_country_origin": ["Blanks in Cusres"]}
    ),
    "repeated products pair by position": LineReportCase(
        "PE",
        [{"quantity": "5"}, {"quantity": "2"}],
        [{"quantity": "2"}, {"quantity": "9"}, {"quantity": "5"}],
        {"line_qty_gts": ["5", "2"]},
    ),
    "one declared line meets the first of several": LineReportCase(
        "PE",
        [{"quantity": "5"}],
        [{"quantity": "5"}, {"quantity": "2"}],
        {"line_qty_gts": ["2"]},
    ),
    "only declared quantities are rounded": LineReportCase(
        "PE",
        [{"quantity": "2.96"}],
        [{"quantity": " 2.96 "}],
        {"line_qty_gts": ["2"], "line_qty_cusres": ["3"]},
    ),
    "a line without a product survives": LineReportCase(
        "PE",
        [{"product_no": None}],
        [{}],
        {"product_number_cusres": ["Blank"], "invoice_number_gts": [None]},
    ),
    "both amounts blank are equal": LineReportCase(
        "CO",
        [{"unit_price": "n/a"}],
        [{"unit_price": None}],
        {"compare_unit_price": ["Equal"]},
    ),
    "end users are counted before other documents are dropped": LineReportCase(
        "PE",
        [
            {"end_user": None},
            {"invoice_no": "CR1"},
            {"end_user": "Other", "invoice_no": "71"},
        ],
        [],
        {"end_user_count": ["3", "3"]},
    ),
    "Argentina taxes a monitor as part of its system": LineReportCase(
        "AR",
        [{"hts": "8471.49.00.200J"}],
        [{"hts": MONITOR}],
        {
            "compare_hts": ["SYSTEM"],
            "duty_rate_gts": ["0.350000"],
            "duty_gts": ["20.8"],
        },
    ),
    "Argentina taxes a processor at its own rate": LineReportCase(
        "AR",
        [{"hts": SYSTEM}],
        [{"hts": PROCESSOR}],
        {"compare_hts": ["SYSTEM"], "duty_gts": ["104.0"]},
    ),
    "Argentina tolerates less than ten": LineReportCase(
        "AR",
        [{"duty": "113.9"}, {"duty": "114"}],
        [{}, {}],
        {"compare_duty": ["Equal", "Different"]},
    ),
    "Chile's special codes never use the general tariff": LineReportCase(
        "CL",
        [{"ship_ref": "R1"}, {"ship_ref": "R2"}, {"ship_ref": None}],
        [{"hts": PRINTER_PART}] * 3,
        {"duty_rate_gts": ["0.060000", None, None], "ship_ref": ["R1", "R2", None]},
    ),
    "Chile cuts codes after the lookup": LineReportCase(
        "CL",
        [{}],
        [{"hts": "1111222200"}],
        {"hts_gts": ["11112222"], "duty_rate_gts": [None]},
    ),
    "a majority origin stands for the priced lines": LineReportCase(
        "CL",
        [{}] * 3,
        [
            {"line_amount": "60"},
            {"origin": "MY", "line_amount": "40"},
            {"origin": "US", "line_amount": None},
        ],
        {"country_origin_gts": ["CN", "CN", "US"]},
    ),
    "half is no majority": LineReportCase(
        "CL", [{}] * 2, [{}, {"origin": "US"}], {"country_origin_gts": ["CN", "US"]}
    ),
    "a blank origin can be the majority": LineReportCase(
        "CL",
        [{}] * 2,
        [{"line_amount": "1"}, {"origin": ""}],
        {"country_origin_gts": [None, None]},
    ),
    "of two majorities the greater code wins": LineReportCase(
        "CL",
        [{}] * 3,
        [{}, {"origin": "MY"}, {"origin": "US", "line_amount": "-1000"}],
        {"country_origin_gts": ["MY"] * 3},
    ),
    "Colombia leaves the fee unconverted in the VAT base": LineReportCase(
        "CO",
        [{"fx": "4000", "hts": "11112222.0"}],
        [{}],
        {"duty_gts": ["416000.0"], "vat_gts": ["839047.6"], "compare_hts": ["Equal"]},
    ),
    "Colombia exempts cheap and unpriced computers": LineReportCase(
        "CO",
        [{"fx": "4000"}] * 3,
        [{"hts": LAPTOP, "unit_price": price} for price in ("475.05", "475.1", None)],
        {
            "vat_gts": ["0.0", "839047.6", "0.0"],
            "vat_rate_gts": ["0.000000", "0.190000", "0.000000"],
        },
    ),
    "Mexico converts VAT and the total but not the duty": LineReportCase(
        "MX",
        [{"fx": "20"}],
        [{}],
        {
            "duty_gts": ["104.0"],
            "vat_gts": ["4347.2"],
            "total_inv_amt_gts": ["20000.0"],
            "ship_ref": [None],
        },
    ),
    "Mexico sums the rounded shares of the total": LineReportCase(
        "MX",
        [{"invoice_total": total} for total in ("100.04", "50.04", None)],
        [{}],
        {"total_inv_amt_cusres": ["150.0"] * 3},
    ),
    "lines of an earlier month are not audited": LineReportCase(
        "MX", [{"entry_date": "31.12.2020"}], [{}], {"fee": []}
    ),
}


@pytest.fixture(scope="module", params=[1000, 1], ids=["whole groups", "sliced groups"])
def report(request, spark, tmp_path_factory):
    declarations, invoices = [], []
    for index, (name, case) in enumerate(CASES.items()):
        join_keys = {"country": case.country, "invoice_no": f"9{index}"}
        declarations += [
            declared(entry_no=name, source_file=name, **join_keys) | overrides
            for overrides in case.declared
        ]
        invoices += [invoiced(**join_keys) | overrides for overrides in case.invoiced]
    data_dir = write_tables(
        tmp_path_factory.mktemp("cases"),
        declarations=declarations,
        invoices=invoices,
        classification_pages=[make_classification_page([("P0", "1234567")] * 2)],
        special_tariffs=[tariff("CL", PRINTER_PART, "0.06", ship_ref="R1")],
        tariffs=[
            *map(tariff, ["AR", "CL", "MX", "PE", "PE"]),
            tariff("CO", "11112222.0"),
            tariff("CO", LAPTOP),
            tariff("CL", PRINTER_PART),
            tariff("AR", MONITOR, "0.35"),
            tariff("AR", PROCESSOR),
            tariff("AR", SYSTEM, "0.02"),
            tariff("AR", SYSTEM, "0.16"),
            tariff("AR", SYSTEM, "0", None),
            tariff("PE", "7", "0.007"),
            tariff("PE", "2"),
            tariff("PE", "2", "0.2"),
        ],
    )
    session = spark.newSession()
    session.conf.set(GROUP_LIMIT_SETTING, request.param)
    rows_by_entry = defaultdict(list)
    for row in collect_records(
        reconcile_all(session, data_dir).orderBy("declared_row_id", "duty_rate_gts")
    ):
        rows_by_entry[row["entry_no"]].append(
            {name: None if value is None else str(value) for name, value in row.items()}
        )
    return rows_by_entry


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_values(report, name):
    expected = CASES[name].shown
    assert {
        column: [row[column] for row in report[name]] for column in expected
    } == expected
