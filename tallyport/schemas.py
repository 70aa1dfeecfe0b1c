"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

MONEY_TYPE = "decimal(16,4)"
MONEY_SUM_TYPE = "decimal(26,4)"
ROUNDED_TYPE = "decimal(24,1)"
ROUNDED_SUM_TYPE = "decimal(38,1)"
RATE_TYPE = "decimal(7,6)"
PERCENT_TYPE = "decimal(7,4)"
EXCHANGE_RATE_TYPE = "decimal(12,6)"

# The columns of a broker's export, in file order.
EXPORT_COLUMNS = tuple("""
    vendor_code flow_flag importer_no exporter_no dispatch_country country import_place
    recorded_date entry_no entry_date entry_time importer_vat_id exporter_vat_id end_user
    end_user_2 end_user_3 end_user_4 division invoice_no invoice_item product_no description
    origin sales_order legacy_order purchase_order ship_ref lading_bill airway_bill master_bill
    incoterm currency hts statistical_value invoice_total statistical_value_cu quantity fx duty
    vat vat_pct line_amount logistics_charge unit_price vat_usd fee duty_pct
    """.split())
LEGACY_EXPORT_COLUMNS = tuple(
    c for c in EXPORT_COLUMNS if c not in ("flow_flag", "description")
)

# Export columns to forward-fill: brokers leave them empty to repeat the previous row's value.
HEADER_COLUMNS = ("country", "entry_no", "entry_date", "end_user", "invoice_no")

# Export columns that hold numbers as strings, mapped to the type each is cast to.
EXPORT_NUMERIC_TYPES = {
    "statistical_value": MONEY_TYPE,
    "invoice_total": MONEY_TYPE,
    "quantity": MONEY_TYPE,
    "fx": EXCHANGE_RATE_TYPE,
    "duty": MONEY_TYPE,
    "vat": MONEY_TYPE,
    "vat_pct": PERCENT_TYPE,
    "line_amount": MONEY_TYPE,
    "logistics_charge": MONEY_TYPE,
    "unit_price": MONEY_TYPE,
    "vat_usd": MONEY_TYPE,
    "fee": MONEY_TYPE,
    "duty_pct": PERCENT_TYPE,
}


def _string_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_RATE_FIELDS = {"duty_rate": RATE_TYPE, "vat_rate": RATE_TYPE}
_WORKBOOK_SCHEMA = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "content": "binary",
}

INPUT_TABLES: dict[str, Schema] = {
    "declarations": {
        "row_id": "bigint",
        **_string_fields("source_file", *EXPORT_COLUMNS),
    },
    "invoices": {
        "row_id": "bigint",
        **_string_fields(
            "country", "invoice_no", "invoice_date", "product_no", "delivery_id"
        ),
        **_string_fields("origin", "incoterm", "currency", "hts", "quantity"),
        **dict.fromkeys(("line_amount", "unit_price", "invoice_total"), MONEY_TYPE),
    },
    "shipments_a": _string_fields(
        "country_name", "bill_no", "delivery_no", "received", "incoterm"
    ),
    "shipments_b": _string_fields(
        "country", "airway_bill", "delivery_id", "received_at", "incoterm"
    ),
    "classification_pages": {
        "export_id": "bigint",
        "country": "string",
        "exported_at": "timestamp_ntz",
        "html": "string",
    },
    "origin_map": _string_fields("origin", "mapped_origin"),
    "tariffs": {**_string_fields("country", "hts"), **_RATE_FIELDS},
    "special_tariffs": {**_string_fields("country", "hts", "ship_ref"), **_RATE_FIELDS},
    "declaration_workbooks": _WORKBOOK_SCHEMA,
    "tariff_workbooks": _WORKBOOK_SCHEMA,
}


class InputError(ValueError):
    """Raised when an input table is missing, or a required column is missing or mistyped."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string that Spark's readers accept."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against the input table's schema and select its columns in schema order.

    Raises ``InputError`` listing every column that is missing or has the wrong type.
    """
    expected_schema = INPUT_TABLES[table_name]
    actual_schema = dict(df.dtypes)
    errors = [
        (
            f"{name} is {actual_schema[name]}, not {dtype}"
            if name in actual_schema
            else f"{name} is missing"
        )
        for name, dtype in expected_schema.items()
        if actual_schema.get(name) != dtype
    ]
    if errors:
        raise InputError(f"table {table_name}: " + "; ".join(errors))
    return (
        df
        if list(actual_schema) == list(expected_schema)
        else df.selectExpr(*expected_schema)
    )
