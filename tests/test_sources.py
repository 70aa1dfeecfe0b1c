from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from tallyport import cli
from tallyport.jobs import intake
from tallyport.queries import sources
from tallyport.schemas import (
    EXPORT_COLUMNS,
    INPUT_TABLES,
    LEGACY_EXPORT_COLUMNS,
    InputError,
)
from tallyport.sources.database import DatabaseTable, to_invoices
from tallyport.sources.folders import read_workbook_folder
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store
from tests.support.frames import to_multiset, collect_records
from tests.support.tables import (
    make_arrow_table,
    invoiced,
    make_classification_page,
    read_table,
    write_tables,
)
from tests.support.workbooks import (
    make_corrupted_copies,
    make_export_file,
    reference_export_lines,
    reference_parse_sheets,
    build_workbook,
    make_workbook_file,
)


def table(spark, base_dir, name, rows):
    return Tables(spark, write_tables(base_dir / "inputs", **{name: rows}))[name]


def test_decodes_all_cell_types(spark, tmp_path, store):
    sheet_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="AA2" t="s"><v>1</v></c>'
        '<c r="AB2" t="s"><v>2</v></c></row>'
        '<row r="3"><c r="A3" s="1"/></row>'
        '<row><c><v>1.50E+3</v></c><c t="b"><v>1</v></c><c t="str"><f>A1</f><v>sum</v></c>'
        '<c t="d"><v>2021-07-05T00:00:00</v></c>'
        '<c t="inlineStr"><is><t> a_x000D_\nñ </t></is></c></row>'
    )
    shared_strings = [
        "<r><t>two </t></r><r><rPr/><t>runs</t></r><rPh><t>hint</t></rPh>",
        "<t>a&amp;b</t>",
        "<t/>",
    ]
    content = build_workbook(
        {"R&D": sheet_xml, "Empty": [], "Last": [["x"]]}, shared_strings
    )
    files_df = table(
        spark, tmp_path, "declaration_workbooks", [make_workbook_file("f", content)]
    )
    assert to_multiset(
        intake.load_cells(files_df, store).drop("file_name")
    ) == to_multiset(
        [
            (1, "R&D", 2, 2, "two runs", False),
            (1, "R&D", 2, 27, "a&b", False),
            (1, "R&D", 4, 1, "1.50E+3", True),
            (1, "R&D", 4, 2, "1", False),
            (1, "R&D", 4, 3, "sum", False),
            (1, "R&D", 4, 4, "2021-07-05T00:00:00", True),
            (1, "R&D", 4, 5, " a\r\nñ ", False),
            (3, "Last", 1, 1, "x", False),
        ]
    )


def test_decodes_escaped_characters_in_all_string_cell_types(spark, tmp_path, store):
    escaped = "_x2013__x000D__xD83D__xDE00_ _x005F_x0041_ _xD800_"
    row_xml = (
        f'<row><c t="s"><v>0</v></c><c t="str"><v>{escaped}</v></c>'
        f'<c t="inlineStr"><is><t>{escaped}</t></is></c></row>'
    )
    content = build_workbook({"S": row_xml}, [f"<t>{escaped}</t>"])
    files_df = table(
        spark, tmp_path, "declaration_workbooks", [make_workbook_file("f", content)]
    )
    assert to_multiset(intake.load_cells(files_df, store), "cell_value") == {
        ("–\r😀 _x0041_ \ufffd",): 3
    }


def test_corrupt_workbooks_are_skipped_and_reported(spark, tmp_path, store):
    long_sheet = [[n] for n in range(5000)]
    valid_workbook = build_workbook({"S": long_sheet})
    # The corruption in these files is synthetic.
    files = {
        "whole año.xlsx": valid_workbook,
        "cut.xlsx": valid_workbook[: len(valid_workbook) // 2],
        "flipped.xlsx": valid_workbook[:200] + bytes(40) + valid_workbook[240:],
        "late.XLSX": build_workbook({"S": long_sheet, "T": "<row><c>"}),
        "dangling.xlsx": build_workbook({"S": '<row><c t="s"><v>5</v></c></row>'}),
        "huge.xlsx": build_workbook({"S": '<row><c r="ZZZZZZZZ1"><v>5</v></c></row>'}),
        **make_corrupted_copies(valid_workbook, 12),
        "notes.txt": b"not a workbook",
    }
    (tmp_path / "files").mkdir()
    for name, content in files.items():
        (tmp_path / "files" / name).write_bytes(content)
    cells_df = intake.load_cells(
        read_workbook_folder(spark, str(tmp_path / "files")), store
    )
    assert to_multiset(cells_df, "file_name") == {("whole año.xlsx",): 5000}
    assert to_multiset(store.read("unreadable_files"), "file_name") == to_multiset(
        zip(list(files)[1:-1])
    )


def test_reads_current_and_legacy_export_layouts_and_quarantines_others(
    spark, tmp_path, store
):
    lines = [
        {
            "country": "PER",
            "entry_date": 44382.75,
            "description": "box",
            "duty_pct": 6,
            "hts": "0101",
        },
        {},
        {"entry_date": "44382"},
    ]
    extra_column_sheet = [
        ["Banner"],
        list(EXPORT_COLUMNS),
        [None] * 47 + ["note"],
        ["V1"] + [None] * 46 + ["note"],
    ]
    files = [
        make_export_file("new", lines),
        make_export_file("old", lines[:1], columns=LEGACY_EXPORT_COLUMNS),
        make_workbook_file(
            "beyond", build_workbook({"Other": [["x"]], "Sheet1": extra_column_sheet})
        ),
        make_export_file("narrow", lines, columns=EXPORT_COLUMNS[:46]),
        make_export_file("no lines", []),
        make_workbook_file("blank", build_workbook({"Sheet1": []})),
        make_workbook_file("renamed", build_workbook({"Hoja1": extra_column_sheet})),
        make_workbook_file("empty", b""),
    ]
    exports_df = intake.load_exports(
        table(spark, tmp_path, "declaration_workbooks", files), store
    )
    actual = to_multiset(
        exports_df,
        "file_name",
        "row_no",
        "country",
        "entry_date",
        "description",
        "hts",
        "duty_pct",
    )
    assert actual == to_multiset(
        [
            ("new", 3, "PER", "05.07.2021", "box", "0101", "6"),
            ("new", 5, None, "44382", None, None, None),
            ("old", 3, "PER", "05.07.2021", None, "0101", "6"),
            ("beyond", 4, None, None, None, None, None),
        ]
    )
    assert to_multiset(
        store.read("rejected_files"), "file_name", "substring_index(reason, ':', 1)"
    ) == to_multiset(
        [
            ("narrow", "unknown layout of 46 columns"),
            ("blank", "unknown layout of 0 columns"),
            ("renamed", "no sheet named Sheet1"),
            ("empty", "unreadable"),
        ]
    )


def test_rate_columns_are_resolved_by_header_name(spark, tmp_path, store):
    sheets = {
        "AR": [
            ["VAT", None, "HTS", "DUTY"],
            [0.21, None, "01A", 0.0000005],
            ["21%", "x", 8471, 10],
            [0.1],
        ],
        "CL": [["HTS", "DUTY", "VAT", "NOTE"], ["1", 0, 0.19, "kept"], ["2", 0, 0.19]],
        "CO": [["HTS", "DUTY"], ["3", 0]],
        "BR": [["HTS", "DUTY", "VAT"], ["4", 0, 0]],
        "CL SPECIAL INSTRUCTION": [
            ["NOTE", "SHIP_REF", "HTS", "DUTY", "VAT"],
            [None, "R", "5", 0, 0.19],
            ["x", None, "6", 0, 0],
        ],
    }
    intake.load_rates(
        table(
            spark,
            tmp_path,
            "tariff_workbooks",
            [make_workbook_file("f", build_workbook(sheets))],
        ),
        store,
    )
    actual = to_multiset(
        store.read("rates"),
        "country",
        "row_no",
        "hts",
        "string(duty_rate)",
        "string(vat_rate)",
    )
    assert actual == to_multiset(
        [
            ("AR", 2, "01A", "0.000001", "0.210000"),
            ("AR", 3, "8471", None, None),
            ("CL", 2, "1", "0.000000", "0.190000"),
        ]
    )
    assert to_multiset(store.read("special_rates")) == to_multiset(
        [("f", 2, "CL", "5", "R", 0, Decimal("0.19"))]
    )
    assert to_multiset(store.read("unusable_sheets")) == to_multiset(
        [("f", "CO", "no header VAT")]
    )


def test_sample_exports_match_reference_parser(spark, sample):
    files = read_table(sample, "declaration_workbooks")
    assert to_multiset(sources.read_workbooks(spark, sample)) == to_multiset(
        (file["file_name"], sheet_no, sheet, row_no, column_no, *cell)
        for file in files
        for sheet_no, (sheet, rows) in enumerate(
            reference_parse_sheets(file["content"]).items(), 1
        )
        for row_no, cells in rows.items()
        for column_no, cell in cells.items()
    )
    expected_lines = (
        line.values() for file in files for line in reference_export_lines(file)
    )
    assert to_multiset(sources.read_declaration_export(spark, sample)) == to_multiset(
        expected_lines
    )


def test_sample_rates_match_reference_parser(spark, sample):
    def parse_rate(text):
        try:
            number = Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        except InvalidOperation:
            return None
        return number if abs(number) < 10 else None

    expected_general, expected_special = [], []
    for file in read_table(sample, "tariff_workbooks"):
        for sheet, rows in reference_parse_sheets(file["content"]).items():
            header = {name: column for column, (name, _) in rows.pop(1).items()}
            for row_no, cells in rows.items():
                row = {
                    name: cells[column][0]
                    for name, column in header.items()
                    if column in cells
                }
                if not {"HTS", "DUTY", "VAT"} <= set(row):
                    continue
                rates = parse_rate(row["DUTY"]), parse_rate(row["VAT"])
                if "SHIP_REF" in row:
                    expected_special.append(
                        (
                            file["file_name"],
                            row_no,
                            "CL",
                            row["HTS"],
                            row["SHIP_REF"],
                            *rates,
                        )
                    )
                elif len(sheet) == 2 and len(row) == len(header):
                    expected_general.append(
                        (
                            file["file_name"],
                            file["modified_at"],
                            sheet,
                            row_no,
                            row["HTS"],
                            *rates,
                        )
                    )
    assert to_multiset(sources.read_tariffs(spark, sample)) == to_multiset(
        expected_general
    )
    assert to_multiset(sources.read_special_tariffs(spark, sample)) == to_multiset(
        expected_special
    )


def test_parses_classification_pages_with_malformed_html(spark, tmp_path, store):
    empty_cells = "<td></td>" * 5
    html = f"""<!-- <table><tr><tr><td>HIDDEN -->
        <TABLE summary="a > b"><thead><TR><TH>Product</TH></TR></thead>
        <tr class='x'><td title="1>0">&nbsp;<b>A1</b>&#35;OPT </td>
            {empty_cells}<td>\n 0101\xa0</td><td>note</td></tr>
        <tr><td>&nbsp;</td>{empty_cells}<td>2</td></tr>
        <tr></tr>
        <tr><td>b&amp;amp;&lt;i&gt;&eacute;&#x41;&apos; X</td><td>short</td></tr>
        <tr><td>#ONLY{"<td>" * 6}3 < 4
        <tr><td>A1</td>{empty_cells}<td> </td></tr>
        </TABLE><table><tr><td>Legend</td></tr><tr><td>SECOND</td></tr></table>"""
    pages = [
        make_classification_page([], html=html),
        make_classification_page([], html="<p>Sign in again.</p>"),
        make_classification_page([]),
    ]
    classification_df = intake.load_classification(
        table(spark, tmp_path, "classification_pages", pages), store
    )
    assert to_multiset(
        classification_df, "row_no", "product_no", "master_hts"
    ) == to_multiset(
        [
            (1, "A1", "0101"),
            (4, "b&amp;<i>éA'", None),
            (5, "", "3 < 4"),
            (6, "A1", None),
        ]
    )
    assert to_multiset(store.read("pages_without_table")) == to_multiset(
        [(2, "PE", datetime(2021, 7, 1))]
    )


def test_flattens_nested_tables_to_cell_text_and_decodes_html_entities(
    spark, tmp_path, store
):
    nested_table = (
        "<TABLE><tr><td>no<table><tr><td>te</td></tr></table></td></tr></TABLE>"
    )
    page = make_classification_page(
        [
            ("A", f"1</td><td>{nested_table}"),
            ("B&AMP;C&num;OPT", f"2{nested_table}"),
            ("C&amp&bogus;&NotEqualTilde;&#x1F600;&", "3&period;0&#99999999;"),
        ]
    )
    page["html"] += make_classification_page([("LATER", "4")])["html"]
    classification_df = intake.load_classification(
        table(spark, tmp_path, "classification_pages", [page]), store
    )
    assert to_multiset(
        classification_df, "row_no", "product_no", "master_hts"
    ) == to_multiset(
        [
            (1, "A", "1"),
            (2, "B&C", "2note"),
            (3, "C&&bogus;\u2242\u0338😀&", "3.0&#99999999;"),
        ]
    )


def test_snapshot_maps_columns_casts_types_and_generates_row_ids(spark, tmp_path):
    source_df = spark.range(7).selectExpr(
        "int(id DIV 2) AS DOC",
        "DATE '2021-07-05' AS POSTED",
        "8471300000D AS CODE",
        "2.5D AS QUANTITY",
        "1234.5678D AS NET",
        "float(0.1) AS UNIT_PRICE",
        "nullif(id DIV 2, 0) AS INVOICE_TOTAL",
        *(
            f"'x' AS {name}"
            for name in "COUNTRY PRODUCT_NO DELIVERY_ID ORIGIN INCOTERM CURRENCY".split()
        ),
    )
    # Embedded in-memory Derby database; it runs in the Spark process and opens no port.
    url = "jdbc:derby:memory:own;create=true"
    source_df.write.jdbc(url, "sales")
    command = [
        "snapshot",
        "--url",
        url,
        "--table",
        "sales",
        "--data",
        str(tmp_path),
        "--columns",
    ]
    command += ["invoice_no=doc", "invoice_date=Posted", "hts=CODE", "line_amount=net"]

    snapshots = []
    for read_options in (
        ["--connections=1"],
        ["--connections=3", "--split-column=doc"],
    ):
        assert cli.main([*command, *read_options]) == 0
        snapshots.append(Tables(spark, str(tmp_path))["invoices"])
    assert to_multiset(snapshots[0]) == to_multiset(snapshots[1])
    assert to_multiset(snapshots[0], "row_id", "invoice_no") == to_multiset(
        (n + 1, str(n // 2)) for n in range(7)
    )
    assert to_multiset(
        snapshots[0], "invoice_date", "hts", "quantity", "line_amount", "unit_price"
    ) == {("20210705", "8471300000", "2.5", Decimal("1234.5678"), Decimal("0.1")): 7}


def test_snapshot_rejects_lossy_casts_and_invalid_column_mappings(spark):
    invoices_df = spark.createDataFrame(make_arrow_table("invoices", [invoiced()] * 2))
    invalid_df = invoices_df.selectExpr("*", "0.00001D AS tiny", "'n/a' AS junk")
    with pytest.raises(
        InputError, match="2 values of line_amount .*; 2 values of unit_price"
    ):
        to_invoices(invalid_df, {"line_amount": "tiny", "unit_price": "junk"})
    with pytest.raises(
        InputError, match="price is no invoice column; absent is missing"
    ):
        to_invoices(invalid_df, {"price": "tiny", "hts": "absent"})


def test_jdbc_snapshot_preserves_schema_and_values(spark, store):
    rows = [
        invoiced(
            row_id=n**3, currency=" US Dollar ", origin="", hts=None, product_no="ñ"
        )
        for n in range(-2, 9)
    ]
    source_df = spark.createDataFrame(make_arrow_table("invoices", rows))
    # Embedded in-memory Derby database; it runs in the Spark process and opens no port.
    url = "jdbc:derby:memory:seller;create=true"
    varchar_columns = [
        f"{name.upper()} varchar(40)"
        for name, dtype in INPUT_TABLES["invoices"].items()
        if dtype == "string"
    ]
    jdbc_df = source_df.fillna("-").toDF(*map(str.upper, source_df.columns))
    jdbc_df.write.option("createTableColumnTypes", ", ".join(varchar_columns)).jdbc(
        url, "lines"
    )
    select_list = ", ".join(
        "NULLIF(hts, '-') AS hts" if name == "hts" else name
        for name in source_df.columns
    )

    for _ in range(2):
        view = DatabaseTable(url, f"(SELECT {select_list} FROM lines) v", connections=3)
        snapshot_df = intake.snapshot_invoices(view, store)
    assert snapshot_df.dtypes == source_df.dtypes
    assert to_multiset(snapshot_df) == to_multiset(source_df)


def test_downstream_jobs_read_snapshot_written_to_data_directory(spark, tmp_path):
    data_dir = write_tables(tmp_path, invoices=[invoiced(invoice_no="old")])
    old_fingerprint = Tables(spark, data_dir).fingerprint("invoices")
    new_df = spark.createDataFrame(
        make_arrow_table("invoices", [invoiced(invoice_no="new")])
    )
    intake.snapshot_invoices(new_df, Store(spark, data_dir))
    assert to_multiset(Tables(spark, data_dir)["invoices"]) == to_multiset(new_df)
    assert Tables(spark, data_dir).fingerprint("invoices") != old_fingerprint


def test_repr_omits_credentials():
    # These are dummy credentials.
    source = DatabaseTable(
        "jdbc:x://host?password=opensesame", "lines", {"password": "opensesame"}
    )
    assert "opensesame" not in repr(source)


def test_schema_mismatch_leaves_existing_snapshot_unchanged(spark, store):
    source_df = spark.createDataFrame(make_arrow_table("invoices", [invoiced()]))
    intake.snapshot_invoices(source_df, store)
    invalid_df = source_df.drop("hts").withColumn(
        "unit_price", source_df.unit_price.cast("double")
    )
    with pytest.raises(
        InputError, match=r"hts is missing; unit_price is double, not decimal"
    ):
        intake.snapshot_invoices(invalid_df, store)
    assert collect_records(store.read("invoices")) == collect_records(source_df)
