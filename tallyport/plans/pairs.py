"""One-to-one alignment of declared and invoiced lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.numbers import percent_to_fraction
from tallyport.functions.sql import Sql
from tallyport.operators.alignment import pair_by_position
from tallyport.operators.frames import with_columns, project

INVOICE_KEY = ["country", "invoice_no"]
ENTRY_KEY = ["country", "entry_no"]
LINE_KEY = [*INVOICE_KEY, "product_no"]
PAIR_KEY = [*LINE_KEY, "occurrence"]

# Fields present on both sides, as a mapping of report field name to source column.
_SHARED_TEXT_FIELDS = {
    "invoice_number": "invoice_no",
    "product_number": "product_no",
    "country_origin": "origin",
    "incoterms": "incoterm",
    "currency": "currency",
    "hts": "hts",
}
_SHARED_NUMERIC_FIELDS = {
    "line_amount": "line_amount",
    "total_inv_amt": "invoice_total",
    "line_qty": "quantity",
    "unit_price": "unit_price",
}
_SHARED_FIELDS = _SHARED_TEXT_FIELDS | _SHARED_NUMERIC_FIELDS

DECLARED_CHARGES: dict[str, Sql] = {
    "statistical_value": "statistical_value",
    "duty_rate_cusres": percent_to_fraction("duty_pct"),
    "duty_cusres": "duty",
    "vat_rate_cusres": percent_to_fraction("vat_pct"),
    "vat_cusres": "vat",
    "fee": "fee",
    "fx": "fx",
}
INVOICE_SIDE: dict[str, Sql] = {
    "invoice_row_id": "row_id",
    **{f"{field}_gts": column for field, column in _SHARED_FIELDS.items()},
}
DECLARED_SIDE: dict[str, Sql] = {
    "declared_row_id": "row_id",
    **{f"{field}_cusres": column for field, column in _SHARED_FIELDS.items()},
    **DECLARED_CHARGES,
}

TEXT_PAIR_COLUMNS = [
    f"{field}_{side}" for field in _SHARED_TEXT_FIELDS for side in ("gts", "cusres")
]
NUMERIC_PAIR_COLUMNS = [
    f"{field}_{side}" for field in _SHARED_NUMERIC_FIELDS for side in ("gts", "cusres")
]

_ENTRY_COLUMNS = ("entry_no", "end_user", "entry_date")

# Join key and sort columns that both sides need for pairing.
PAIRING_COLUMNS = ("row_id", *LINE_KEY, "origin", "quantity")


def align_lines(
    declared: DataFrame, invoiced: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Pair staged lines one to one within each (country, invoice, product).

    When a product repeats, both sides are sorted by origin and quantity and matched by position.
    Every line with a complete join key appears exactly once. ``scope`` lists additional key columns
    that separate audits, such as the month. Only ``PAIRING_COLUMNS`` and the master code are
    required; output fields derived from any other missing column are omitted.
    """
    join_keys = [*scope, *LINE_KEY]
    pairs = pair_by_position(
        _select_available_columns(
            declared, *join_keys, *_ENTRY_COLUMNS, "ship_ref", **DECLARED_SIDE
        ),
        _select_available_columns(invoiced, *join_keys, "master_hts", **INVOICE_SIDE),
        join_keys,
        ["country_origin_cusres", "line_qty_cusres", "declared_row_id"],
        ["country_origin_gts", "line_qty_gts", "invoice_row_id", "master_hts"],
    )
    return _select_available_columns(
        with_columns(pairs, occurrence="int(occurrence)"),
        *join_keys,
        "occurrence",
        "declared_row_id",
        "invoice_row_id",
        *_ENTRY_COLUMNS,
        *TEXT_PAIR_COLUMNS,
        "master_hts",
        *NUMERIC_PAIR_COLUMNS,
        *DECLARED_CHARGES,
        "ship_ref",
    )


def _select_available_columns(lines: DataFrame, *kept: str, **fields: Sql) -> DataFrame:
    """Select ``kept`` and ``fields``, skipping any whose source column is not in ``lines``."""
    fields = {name: name for name in kept} | fields
    available_exprs = {*lines.columns, *map(percent_to_fraction, lines.columns)}
    return project(
        lines, **{name: sql for name, sql in fields.items() if sql in available_exprs}
    )
