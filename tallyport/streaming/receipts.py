"""Streaming queries on the logistics feeds: receipts, daily counts and uninvoiced deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyport.functions.sql import literal, present
from tallyport.functions.verdicts import SHIPMENT_NOT_INVOICED
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.plans.shipments import (
    DELIVERED_BY_SELLER,
    DELIVERY_KEY,
    parse_feed_a_receipts,
    parse_feed_b_receipts,
)
from tallyport.storage.store import Revision, Store
from tallyport.streaming import sink


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of ``stream_df`` once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped_df = with_columns(stream_df, _batch="current_timestamp()")
    distinct_df = summarize(
        timestamped_df, stream_df.columns, _is_new="min(_batch) = max(_batch)"
    )
    return distinct_df.filter("_is_new").drop("_is_new")


def start_first_receipts(
    feed_a: DataFrame, feed_b: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts one row per delivery into the ``receipts`` table.

    Handles duplicate and late-arriving records.
    """
    receipts_df = union_by_name(
        parse_feed_a_receipts(feed_a), parse_feed_b_receipts(feed_b)
    ).filter(present(*DELIVERY_KEY))
    deliveries_df = summarize(
        receipts_df,
        DELIVERY_KEY,
        first_received_at="min(received_at)",
        last_received_at="max(received_at)",
        first_feed="if(min(if(feed = 'a', received_at, NULL)) = min(received_at), 'a', 'b')",
        in_both="max(feed = 'a') AND max(feed = 'b')",
    )

    def upsert_receipts(batch_df: DataFrame, revision: Revision) -> None:
        revision.merge("receipts", batch_df, DELIVERY_KEY)

    return sink.start(deliveries_df, store, upsert_receipts, every)


def start_daily_receipts(
    feed_b: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that counts distinct notices per country and day in the ``days`` table.

    A late-arriving notice updates the count for its event date.
    """
    notices_df = project(
        parse_feed_b_receipts(deduplicate_stream(feed_b.filter(DELIVERED_BY_SELLER))),
        "country",
        received_on="date(received_at)",
        notice_count="1",
        ddp_count="int(incoterm = 'DDP')",
        last_received_at="received_at",
    )

    def update_daily_counts(batch_df: DataFrame, revision: Revision) -> None:
        revision.accumulate(
            "days",
            batch_df,
            ["country", "received_on"],
            notice_count="sum(notice_count)",
            ddp_count="sum(ddp_count)",
            last_received_at="max(last_received_at)",
        )

    return sink.start(notices_df, store, update_daily_counts, every)


def start_shipment_invoicing(
    feed_b: DataFrame, invoices: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains each delivery's receipt time, invoices and status.

    Read the result with ``get_received_deliveries``. The streams are unioned and aggregated rather
    than joined, so a receipt and its invoice may arrive in either order and with any delay.
    """
    events_df = union_by_name(
        project(
            parse_feed_b_receipts(feed_b).filter(DELIVERED_BY_SELLER),
            *DELIVERY_KEY,
            "received_at",
        ),
        project(invoices.filter(present("invoice_no")), *DELIVERY_KEY, "invoice_no"),
    )

    def update_deliveries(batch_df: DataFrame, revision: Revision) -> None:
        revision.accumulate(
            "deliveries",
            with_columns(
                batch_df,
                invoice_count="int(invoice_no IS NOT NULL)",
                first_invoice_no="invoice_no",
            ),
            DELIVERY_KEY,
            received_at="min(received_at)",
            invoice_count="sum(invoice_count)",
            first_invoice_no="min(first_invoice_no)",
            status=f"if(sum(invoice_count) = 0, {literal(SHIPMENT_NOT_INVOICED)}, 'INVOICED')",
        )

    return sink.start(
        deduplicate_stream(events_df.filter(present(*DELIVERY_KEY))),
        store,
        update_deliveries,
        every,
    )


def get_received_deliveries(store: Store) -> DataFrame:
    """Return the deliveries received so far with their invoicing status."""
    return store.read("deliveries").filter(present("received_at"))
