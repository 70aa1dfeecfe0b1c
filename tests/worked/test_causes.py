import pytest

from tallyport.queries.findings import explain_differences
from tests.support.frames import collect_records
from tests.support.tables import (
    declared,
    invoiced,
    make_classification_page,
    tariff,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def test_assigns_first_matching_cause_to_each_difference(spark, tmp_path):
    half_line = {"quantity": "5", "line_amount": "500"}
    expensive_line = {"line_amount": "2000", "unit_price": "200"}
    cases = {
        "divided": ([half_line, half_line | {"line_amount": "509.9999"}], [{}]),
        "ten apart": ([half_line, half_line | {"line_amount": "510"}], [{}]),
        "incomplete": (
            [half_line, half_line, {"line_amount": None, "quantity": None}],
            [{}],
        ),
        "swapped": ([expensive_line, {}], [{}, expensive_line]),
        "wrong rate": ([{"vat_pct": "10", "vat": "114.4", "duty": "1"}], [{}]),
        "two origins": ([{"origin": "XX"}], [{}]),
    }
    input_tables = {"declarations": [], "invoices": []}
    for i, (name, (declared_lines, invoice_lines)) in enumerate(cases.items()):
        invoice_key = {"invoice_no": f"9{i}"}
        input_tables["declarations"] += [
            declared(entry_no=name, **invoice_key, **line) for line in declared_lines
        ]
        input_tables["invoices"] += [
            invoiced(**invoice_key, **line) for line in invoice_lines
        ]
    origin_mappings = [("CN", "CN"), ("XX", "CN"), ("XX", "US")]
    input_tables["invoices"].append(invoiced(invoice_no="95"))
    folder = write_tables(
        tmp_path,
        origin_map=[
            {"origin": code, "mapped_origin": mapped}
            for code, mapped in origin_mappings
        ],
        tariffs=[tariff()],
        classification_pages=[make_classification_page([("P1", "11112222")])],
        **input_tables,
    )
    actual = {name: set() for name in cases}
    for row in collect_records(explain_differences(spark, folder)):
        actual[row["entry_no"]].add(
            (row["criterion"].removeprefix("COMPARE_"), row["cause"])
        )
    assert actual == {
        "divided": {("LINE_AMOUNT", "regrouped"), ("LINE_QTY", "regrouped")},
        "ten apart": {("LINE_AMOUNT", "unexplained"), ("LINE_QTY", "unexplained")},
        "incomplete": {("LINE_AMOUNT", "unexplained"), ("LINE_QTY", "unexplained")},
        "swapped": {
            (check, "mispaired")
            for check in ("LINE_AMOUNT", "UNIT_PRICE", "DUTY", "VAT")
        },
        "wrong rate": {
            ("VAT_RATE", "unexplained"),
            ("VAT", "follows_input"),
            ("DUTY", "unexplained"),
        },
        "two origins": {("COUNTRY_ORIGIN", "lookup_conflict")},
    }
