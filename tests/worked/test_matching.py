import pytest

from tallyport.queries import pairs
from tests.support.frames import to_multiset
from tests.support.tables import declared, invoiced, write_tables
from tests.support.worked import shown

pytestmark = pytest.mark.side_by_side


def test_unmatched_lines(spark, tmp_path):
    declaration_rows = [
        *[declared()] * 2,
        *[declared(product_no="P2")] * 2,
        declared(invoice_no="92"),
        declared(source_file="b", invoice_no=None),
        declared(entry_date="5.6.2021", invoice_no="93"),
    ]
    invoice_rows = [
        invoiced(),
        invoiced(product_no=None),
        invoiced(country="CL"),
        invoiced(invoice_no="93"),
    ]
    result_df = pairs.unmatched_lines(
        spark,
        write_tables(tmp_path, declarations=declaration_rows, invoices=invoice_rows),
    )
    assert shown(result_df, "side", "row_id", "reason") == to_multiset(
        [
            ("declared", 3, "no_product"),
            ("declared", 4, "no_product"),
            ("declared", 5, "no_invoice"),
            ("declared", 6, "null_key"),
            ("invoiced", 2, "null_key"),
            ("invoiced", 3, "no_invoice"),
        ]
    )


def test_key_multiplicity(spark, tmp_path):
    declaration_rows = [
        declared(product_no=p) for p in ("P1", "P1#X", None, None, "P2", "P3")
    ]
    invoice_rows = [
        invoiced(product_no=p) for p in ("P1 Y", "P1", None, None, "P2", "P3", "P3")
    ]
    result_df = pairs.key_multiplicity(
        spark,
        write_tables(tmp_path, declarations=declaration_rows, invoices=invoice_rows),
    )
    assert shown(result_df) == to_multiset(
        [
            ("PE", "91", "P1", 2, 2, True),
            ("PE", "91", "Blank", 2, 0, False),
            ("PE", "91", "P3", 1, 2, False),
        ]
    )


def test_regrouped_lines(spark, tmp_path):
    second_lines = {
        "close": ("5", "509.9"),
        "ten off": ("5", "510"),
        "more": ("6", "500"),
        "blank": ("5", None),
    }
    declaration_rows = [
        declared(invoice_no=invoice_no, quantity=quantity, line_amount=amount)
        for invoice_no, second_line in second_lines.items()
        for quantity, amount in (("5", "500"), second_line)
    ]
    invoice_rows = [
        invoiced(invoice_no=invoice_no) for invoice_no in (*second_lines, "91")
    ]
    data_dir = write_tables(
        tmp_path, declarations=[*declaration_rows, declared()], invoices=invoice_rows
    )
    assert shown(pairs.regrouped_lines(spark, data_dir)) == to_multiset(
        [("PE", "close", "P1", 2, 1, 10, 9.9)]
    )


def test_near_match_products(spark, tmp_path):
    declaration_rows = [
        declared(product_no=p) for p in ("abcd", "ABXY", "AXYZ", "KLM0", "SAME", "SAMF")
    ]
    invoice_rows = [invoiced(product_no=p) for p in ("ABCD#1", "KLM2", "KLM1", "SAME")]
    invoice_rows.append(invoiced(invoice_no="92", product_no="AXYY"))
    data_dir = write_tables(
        tmp_path, declarations=declaration_rows, invoices=invoice_rows
    )
    assert shown(
        pairs.near_match_products(spark, data_dir).drop("country", "invoice_no")
    ) == to_multiset([("abcd", "ABCD", 0), ("ABXY", "ABCD", 2), ("KLM0", "KLM1", 1)])


def test_overdeclared_quantities(spark, tmp_path):
    declaration_rows = [
        declared(quantity="8"),
        declared(
            quantity="2.96", entry_no="E2", entry_date="1.1.2021", source_file="b"
        ),
        declared(quantity="n/a", entry_no="E3"),
        declared(product_no="P2", quantity="10.94"),
        declared(product_no="P3"),
    ]
    invoice_rows = [
        invoiced(),
        invoiced(product_no="P2"),
        invoiced(product_no="P3", quantity=None),
    ]
    data_dir = write_tables(
        tmp_path, declarations=declaration_rows, invoices=invoice_rows
    )
    assert shown(pairs.overdeclared_quantities(spark, data_dir)) == to_multiset(
        [("PE", "91", "P1", 11, 10, 1, 3, 2)]
    )


def test_document_clusters(spark, tmp_path):
    declaration_rows = [
        *(
            declared(entry_no=None, invoice_no=invoice_no)
            for invoice_no in ("96", "97")
        ),
        *(declared(invoice_no=invoice_no) for invoice_no in ("92", "93", "93")),
    ]
    invoice_rows = [
        *(invoiced(invoice_no=invoice_no) for invoice_no in ("93", "910")),
        invoiced(country="CL", invoice_no="92"),
        *(
            invoiced(invoice_no=invoice_no, delivery_id=None)
            for invoice_no in ("96", "97", None)
        ),
    ]
    data_dir = write_tables(
        tmp_path, declarations=declaration_rows, invoices=invoice_rows
    )
    assert shown(pairs.document_clusters(spark, data_dir)) == to_multiset(
        [
            *(("PE", invoice_no, "910", 3) for invoice_no in ("92", "93", "910")),
            ("CL", "92", "92", 1),
            ("PE", "96", "96", 1),
            ("PE", "97", "97", 1),
        ]
    )


def test_origin_share(spark, tmp_path):
    line_items = [
        ("half", "CN", "50.05"),
        ("half", "US", "50"),
        ("credit", None, "150"),
        ("credit", "US", "-50"),
        ("credit", "MY", None),
        ("void", "CN", "0"),
    ]
    data_dir = write_tables(
        tmp_path,
        declarations=[
            declared(country="CL", entry_no=row[0], product_no=str(i))
            for i, row in enumerate(line_items)
        ],
        invoices=[
            invoiced(country="CL", product_no=str(i), origin=origin, line_amount=amount)
            for i, (_, origin, amount) in enumerate(line_items)
        ],
    )
    assert shown(pairs.origin_share(spark, data_dir)) == to_multiset(
        [
            ("half", "CN", 1, 50, 0.5, False),
            ("half", "US", 1, 50, 0.5, False),
            ("credit", None, 1, 150, 1.5, True),
            ("credit", "US", 1, -50, -0.5, False),
            ("void", "CN", 1, 0, 0, False),
        ]
    )


def test_tolerance_sensitivity(spark, tmp_path):
    amounts = [
        ("98.5", "101.5"),
        ("1000", "1010"),
        ("0", "0.05"),
        ("-95", "-105"),
        ("7", None),
    ]
    data_dir = write_tables(
        tmp_path,
        declarations=[
            declared(product_no=str(i), line_amount=amount)
            for i, (_, amount) in enumerate(amounts)
        ],
        invoices=[
            invoiced(product_no=str(i), line_amount=amount)
            for i, (amount, _) in enumerate(amounts)
        ],
    )
    result_df = (
        pairs.tolerance_sensitivity(spark, data_dir)
        .filter("country = 'PE'")
        .drop("country")
    )
    assert shown(result_df) == to_multiset(
        [
            ("absolute", 1, 4, 3, 0),
            ("absolute", 5, 4, 2, 3),
            ("absolute", 10, 4, 2, 3),
            ("absolute", 50, 4, 0, 23),
            ("absolute", 100, 4, 0, 23),
            ("relative", 1, 4, 2, 10),
            ("relative", 2, 4, 2, 10),
            ("relative", 3, 4, 1, 13),
            ("relative", 5, 4, 1, 13),
            ("relative", 10, 4, 0, 23),
        ]
    )
