"""Streaming jobs must produce the same tables regardless of batch boundaries or restarts."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallyport import cli
from tallyport.queries import streams
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store
from tallyport.streaming import invoices, receipts, sink
from tallyport.streaming.landing import LandingZone, split_into_loads
from tests.support.frames import to_multiset
from tests.support.plain import (
    forward_fill,
    reference_parse_date,
    reference_parse_number,
)
from tests.support.tables import (
    make_arrow_table,
    declared,
    invoiced,
    read_table,
    tariff,
    write_tables,
)
from tests.support.workbooks import (
    make_corrupted_copies,
    make_export_file,
    reference_export_lines,
)


@pytest.fixture(
    params=["unbroken", "stopped before each commit", "stopped after each commit"]
)
def follow(request, spark, tmp_path):
    """Return a runner that lands each batch, restarts the job on it, and returns the store."""
    landing = LandingZone(spark, str(tmp_path / "landing"))
    output_dir = str(tmp_path / "out")

    def make_failing_store() -> Store:
        store = Store(spark, output_dir)
        commit = store.folder.create_text

        def failing_commit(*args):
            if "after" in request.param:
                commit(*args)
            raise OSError("stopped")

        store.folder.create_text = failing_commit
        return store

    def run_batches(start_query, batches) -> Store:
        for batch in batches:
            for name, rows in batch.items():
                landing.deliver(
                    name, spark.createDataFrame(make_arrow_table(name, rows))
                )
            if request.param != "unbroken":
                with pytest.raises(StreamingQueryException, match="stopped"):
                    start_query(
                        *map(landing.stream, batch), make_failing_store()
                    ).awaitTermination()
            start_query(
                *map(landing.stream, batch), Store(spark, output_dir)
            ).awaitTermination()
        return Store(spark, output_dir)

    return run_batches


def make_receipt_notice(
    received_at: str, delivery_id: str = "800", **overrides
) -> dict:
    return {
        "country": "PE",
        "delivery_id": delivery_id,
        "received_at": received_at,
        "incoterm": "DAP",
    } | overrides


def test_forward_fills_header_values_across_batches(follow):
    null_headers = {"country": None, "invoice_no": None}
    batches = [
        {
            "declarations": [declared(), declared(source_file="b", **null_headers)],
            "invoices": [],
        },
        {
            "declarations": [
                declared(row_id=3, line_amount="9.99", **null_headers),
                declared(row_id=4, country=None, invoice_no="92"),
            ],
            "invoices": [invoiced(), invoiced(invoice_no="93", line_amount=None)],
        },
    ]
    balances_df = invoices.get_invoice_balances(
        follow(invoices.start_invoice_balance, batches)
    )
    actual = to_multiset(
        balances_df,
        "invoice_no",
        "declared_lines",
        "double(declared_amount)",
        "invoiced_amount",
        "status",
    )
    assert actual == to_multiset(
        [
            ("91", 2, 1009.99, 1000, "balanced"),
            ("92", 1, 1000, 0, "not_invoiced"),
            ("93", 0, 0, 0, "not_declared"),
        ]
    )


def test_appends_each_validation_error_exactly_once(spark, follow):
    tariffs_df = spark.createDataFrame(make_arrow_table("tariffs", [tariff()] * 2))
    batches = [
        {
            "invoices": [
                invoiced(incoterm="DDP", hts=""),
                invoiced(hts="1111222299"),
                invoiced(country="BR", hts=None),
            ]
        },
        {
            "invoices": [
                invoiced(
                    row_id=4, hts="9", origin=None, unit_price="0", line_amount=None
                )
            ]
        },
    ]
    store = follow(
        lambda lines_df, store: invoices.start_invoice_validation(
            lines_df, tariffs_df, store
        ),
        batches,
    )
    assert to_multiset(store.read("faults"), "row_id", "fault") == to_multiset(
        [
            (1, "ddp"),
            (1, "no_hts"),
            (4, "no_tariff"),
            (4, "no_origin"),
            (4, "zero_amount"),
            (4, "no_amount"),
        ]
    )


def test_daily_receipts_include_late_notices_and_ignore_duplicates(follow):
    initial_notices = [
        make_receipt_notice("2021-07-05"),
        make_receipt_notice("2020-01-01", country=None),
    ]
    late_notices = [
        make_receipt_notice("2020-01-01 08:00:00", country=None, incoterm="DDP"),
        make_receipt_notice("2021-07-05", incoterm="FCA"),
    ]
    store = follow(
        receipts.start_daily_receipts,
        [
            {"shipments_b": initial_notices},
            {"shipments_b": initial_notices + late_notices},
        ],
    )
    assert to_multiset(store.read("days")) == to_multiset(
        [
            ("PE", date(2021, 7, 5), 1, 0, datetime(2021, 7, 5)),
            (None, date(2020, 1, 1), 2, 1, datetime(2020, 1, 1, 8)),
        ]
    )


@pytest.mark.parametrize("follow", ["unbroken"], indirect=True)
def test_first_receipts_handle_out_of_order_arrival(follow):
    earliest_receipt = {
        "country_name": "Peru",
        "delivery_no": "800.0",
        "received": "2021-07-01",
    }
    batches = [
        {
            "shipments_a": [],
            "shipments_b": [
                make_receipt_notice("2021-07-05"),
                make_receipt_notice("2021-07-01"),
                make_receipt_notice("2021-07-05", "801"),
            ],
        },
        {
            "shipments_a": [
                earliest_receipt,
                earliest_receipt | {"received": "2021-02-30"},
            ],
            "shipments_b": [],
        },
    ]
    receipts_df = follow(receipts.start_first_receipts, batches).read("receipts")
    actual = to_multiset(
        receipts_df,
        "delivery_id",
        "day(first_received_at)",
        "day(last_received_at)",
        "first_feed",
        "in_both",
    )
    assert actual == to_multiset([("800", 1, 5, "a", True), ("801", 5, 5, "b", False)])


@pytest.mark.parametrize("follow", ["unbroken"], indirect=True)
def test_invoices_match_receipts_in_either_arrival_order(follow):
    batches = [
        {
            "shipments_b": [
                make_receipt_notice("2021-07-05"),
                make_receipt_notice("2021-07-05", "802"),
            ],
            "invoices": [invoiced(delivery_id="801")],
        },
        {
            "shipments_b": [make_receipt_notice("2021-07-06", "801.0")],
            "invoices": [
                invoiced(invoice_no="92"),
                invoiced(),
                invoiced(delivery_id="801"),
                invoiced(delivery_id="803"),
            ],
        },
    ]
    deliveries_df = receipts.get_received_deliveries(
        follow(receipts.start_shipment_invoicing, batches)
    )
    assert to_multiset(
        deliveries_df, "delivery_id", "invoice_count", "first_invoice_no", "status"
    ) == to_multiset(
        [
            ("800", 2, "91", "INVOICED"),
            ("801", 1, "91", "INVOICED"),
            ("802", 0, None, "MISSING IN GTS"),
        ]
    )


def test_ingests_workbooks_incrementally_from_folder(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    content = make_export_file(
        "", [declared(entry_date=None), declared(), declared(entry_date=None)]
    )["content"]
    corrupt_files = {"cut.xlsx": content[:99], **make_corrupted_copies(content, 6)}
    for new_files in ({"a.xlsx": content, **corrupt_files}, {"b.xlsx": content}):
        for name, data in new_files.items():
            (input_dir / name).write_bytes(data)
        assert (
            cli.main(["stream-exports", "--files", str(input_dir), "--out", output_dir])
            == 0
        )

    store = Store(spark, output_dir)
    assert to_multiset(store.read("lines"), "file_name", "row_no") == to_multiset(
        (f"{stem}.xlsx", row_no) for stem in "ab" for row_no in (4, 5)
    )
    assert to_multiset(store.read("rejected_lines"), "row_no", "reason") == {
        (3, "missing"): 2
    }
    assert to_multiset(store.read("rejected_files"), "file_name") == to_multiset(
        zip(corrupt_files)
    )


def test_streamed_sample_workbooks_match_reference(spark, sample):
    assert to_multiset(
        streams.stream_declaration_intake(spark, sample, batches=3)
    ) == to_multiset(
        (
            *(
                line[column]
                for column in ("file_name", "row_no", "country", "entry_no")
            ),
            reference_parse_date(line["entry_date"]),
            *(
                line[column]
                for column in ("end_user", "invoice_no", "product_no", "hts")
            ),
            *(
                reference_parse_number(line[column])
                for column in ("quantity", "line_amount", "duty", "vat")
            ),
        )
        for file in read_table(sample, "declaration_workbooks")
        for line in forward_fill(reference_export_lines(file))
        if reference_parse_date(line["entry_date"])
    )


def test_replays_multi_file_table_without_copying(spark, tmp_path, store):
    notices = [
        make_receipt_notice("2021-07-05", str(delivery_id)) for delivery_id in range(12)
    ]
    notices_df = spark.createDataFrame(
        make_arrow_table("shipments_b", notices)
    ).coalesce(1)
    notices_df.write.option("maxRecordsPerFile", 2).parquet(
        str(tmp_path / "shipments_b.parquet")
    )
    landing = LandingZone(spark, str(tmp_path / "landing"))
    stream_df = landing.replay(Tables(spark, str(tmp_path)), "shipments_b", batches=3)
    receipts.start_daily_receipts(stream_df, store).awaitTermination()
    assert (store.edition, to_multiset(store.read("days"), "notice_count")) == (
        3,
        to_multiset([(12,)]),
    )
    assert not (tmp_path / "landing").exists()


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "query", [streams.stream_invoice_balance, streams.stream_invoice_faults]
)
def test_rerunning_query_on_same_target_is_idempotent(spark, tmp_path, query):
    folder = write_tables(
        tmp_path, declarations=[declared()] * 4, invoices=[invoiced()] * 4
    )
    first_result = to_multiset(query(spark, folder, str(tmp_path / "out")))
    assert (
        first_result
        and to_multiset(query(spark, folder, str(tmp_path / "out"))) == first_result
    )


@pytest.mark.side_by_side
def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    folder = write_tables(tmp_path, shipments_b=[make_receipt_notice("2021-07-05")])
    streams.stream_daily_receipts(spark, folder, str(tmp_path / "out"))
    assert list((tmp_path / "out").rglob("*.changelog"))
    assert not any(spark.conf.get(name, None) for name in sink.ROCKSDB_STATE_SETTINGS)


def test_resuming_without_checkpoint_raises(spark, tmp_path, store):
    with store.revise() as txn:
        txn.notes["batch"] = 3
    (tmp_path / "shipments_b").mkdir()
    with pytest.raises(ValueError, match="cannot resume"):
        receipts.start_daily_receipts(
            LandingZone(spark, str(tmp_path)).stream("shipments_b"), store
        )


def test_split_into_loads_covers_every_row_once_in_order(spark):
    loads = split_into_loads(spark.range(-4, 7), "id", 3)
    assert [row.id for load in loads for row in load.collect()] == list(range(-4, 7))
