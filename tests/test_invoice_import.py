"""Tests for importing a snapshot of the seller's table, which has its own column names and no row ID."""

from decimal import Decimal

import pytest

from tallyport import cli
from tallyport.jobs.intake import import_invoices
from tallyport.operators.skew import GROUP_LIMIT_SETTING
from tallyport.schemas import INPUT_TABLES, InputError
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store
from tests.support.frames import to_multiset, frame

pytestmark = pytest.mark.side_by_side

COLUMN_MAPPING = {
    name: f"SELLER_{name}" for name in INPUT_TABLES["invoices"] if name != "row_id"
}


def make_source_rows(spark, *lines: tuple[str | None, str | None]):
    """Build one row per (text, amount) pair, filling every text and amount column respectively."""
    schema = ", ".join(f"{name} string" for name in COLUMN_MAPPING.values())
    return frame(
        spark, schema, [(text,) * 10 + (amount,) * 3 for text, amount in lines]
    )


def test_row_ids_are_independent_of_input_order_and_partitioning(
    spark, store, settings, tmp_path
):
    lines = [
        ("a", "1.50"),
        ("a", "1.50"),
        ("", "-15e-4"),
        (None, None),
        (" 007é", "0.00000"),
    ]
    first_import = to_multiset(
        import_invoices(make_source_rows(spark, *lines), COLUMN_MAPPING, store)
    )
    assert to_multiset(
        store.read("invoices"), "row_id", "hts", "unit_price"
    ) == to_multiset(
        [
            (1, "", Decimal("-0.0015")),
            (2, " 007é", 0),
            (3, "a", Decimal("1.5")),
            (4, "a", Decimal("1.5")),
            (5, None, None),
        ]
    )
    shuffled_df = make_source_rows(spark, *reversed(lines)).repartition(3)
    settings(GROUP_LIMIT_SETTING, 2)
    assert (
        to_multiset(import_invoices(shuffled_df, COLUMN_MAPPING, store)) == first_import
    )

    snapshot_dir = str(tmp_path / "copy")
    data_dir = str(tmp_path / "data")
    shuffled_df.write.parquet(snapshot_dir)
    mapping_args = ["--columns", *map("=".join, COLUMN_MAPPING.items())]
    assert (
        cli.main(
            [
                "ingest-invoices",
                "--files",
                snapshot_dir,
                "--data",
                data_dir,
                *mapping_args,
            ]
        )
        == 0
    )
    assert to_multiset(Tables(spark, data_dir)["invoices"]) == first_import


def test_lossy_cast_is_rejected_and_preserves_existing_table(spark, tmp_path):
    import_invoices(
        make_source_rows(spark, ("a", "1")), COLUMN_MAPPING, Store(spark, str(tmp_path))
    )
    lossy_amounts = ["1.00005", "1.0000000000000000000001", "1e-30", "1e12", "n/a", ""]
    source_df = make_source_rows(spark, *(("b", amount) for amount in lossy_amounts))
    with pytest.raises(InputError, match="6 values of line_amount"):
        import_invoices(source_df, COLUMN_MAPPING, Store(spark, str(tmp_path)))
    assert to_multiset(
        Store(spark, str(tmp_path)).read("invoices"), "hts"
    ) == to_multiset([("a",)])
