"""Helpers for building input table directories from hand-written rows or perturbed sample data."""

import random
import re
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyport.queries.statements import build_statement
from tallyport.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_COMMON_DEFAULTS = {
    "invoice_no": "91",
    "product_no": "P1",
    "origin": "CN",
    "incoterm": "DAP",
    "currency": "USD",
    "hts": "11112222",
    "quantity": "10",
    "line_amount": "1000",
    "unit_price": "100",
    "invoice_total": "1000",
}


def declared(**overrides) -> dict:
    """Build a declaration line whose defaults match ``invoiced()`` and ``tariff()`` on every check."""
    entry = {
        "source_file": "a.xlsx",
        "country": "PER",
        "entry_no": "E1",
        "entry_date": "5.7.2021",
    }
    taxes = {
        "fee": "40",
        "fx": "1",
        "duty_pct": "10",
        "duty": "104",
        "vat_pct": "19",
        "vat": "217.36",
    }
    return entry | _COMMON_DEFAULTS | taxes | {"end_user": "Buyer"} | overrides


def invoiced(**overrides) -> dict:
    return (
        _COMMON_DEFAULTS
        | {"country": "PE", "invoice_date": "20210701", "delivery_id": "800"}
        | overrides
    )


def tariff(
    country="PE", hts="11112222", duty_rate="0.1", vat_rate="0.19", **more
) -> dict:
    return {
        "country": country,
        "hts": hts,
        "duty_rate": duty_rate,
        "vat_rate": vat_rate,
    } | more


def make_classification_page(
    codes: Iterable[tuple[str, str]], country="PE", day=1, **overrides
) -> dict:
    """Build a classification page that lists (product, master code) pairs."""
    rows = "".join(
        f"<tr><td>{product}</td>{'<td></td>' * 5}<td>{code}</td></tr>"
        for product, code in codes
    )
    html = f"<table><tr><td>Product</td></tr>{rows}</table>"
    return {
        "country": country,
        "exported_at": datetime(2021, 7, day),
        "html": html,
    } | overrides


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build input table ``name``. Missing IDs default to the 1-based row number, other values to null."""
    rows_with_ids = [
        {"row_id": n, "export_id": n} | row for n, row in enumerate(rows, 1)
    ]
    columns = {}
    for column, data_type in INPUT_TABLES[name].items():
        values = [row.get(column) for row in rows_with_ids]
        if data_type in _ARROW_TYPES:
            columns[column] = pa.array(values, _ARROW_TYPES[data_type])
        else:
            decimals = [None if value is None else Decimal(value) for value in values]
            columns[column] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            )
    return pa.table(columns)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir``. Omitted tables are empty, except for the origin map."""
    default_origins = [
        {"origin": code, "mapped_origin": code} for code in ("CN", "US", "MY")
    ]
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        rows = tables.get(name, default_origins if name == "origin_map" else [])
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_perturbed_tables(source_dir: str, target_dir: Path) -> str:
    """Copy the tables, injecting duplicates, nulls and values from other rows, then shuffling."""
    rng = random.Random(7)
    tables = {name: read_table(source_dir, name) for name in INPUT_TABLES}
    for name, rows in tables.items():
        if "html" in rows[0] or "content" in rows[0]:
            continue
        protected_columns = {"row_id", "source_file"} | (
            {"country"} if name.endswith("tariffs") else set()
        )
        perturbed_rows = [
            dict(row) for row in rows for _ in range(1 + (rng.random() < 0.05))
        ]
        for index, row in enumerate(perturbed_rows):
            for column in [column for column in row if column not in protected_columns]:
                if rng.random() < 0.02:
                    row[column] = rng.choice([None, rng.choice(rows)[column]])
            row["row_id"] = 3 * index - 50
        rng.shuffle(perturbed_rows)
        tables[name] = perturbed_rows
    return write_tables(target_dir, **tables)


def run_statement(data_dir: str, name: str) -> list[dict]:
    """Run the named DuckDB statement on the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(build_statement(name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]
