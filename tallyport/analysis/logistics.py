"""Logistics reports: airway bills, goods receipts and clearance lead times."""

from pyspark.sql import DataFrame

from tallyport.analysis.invoices import FIRST_INVOICE_DATE
from tallyport.functions.dates import month_start
from tallyport.functions.sql import case_when, literal, present
from tallyport.functions.text import empty_to_null, strip_leading_zeros
from tallyport.functions.verdicts import (
    BLANK_EITHER,
    DIFFERENT,
    EQUAL,
    SHIPMENT_COMPLETE,
)
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.pairs import INVOICE_KEY
from tallyport.plans.shipments import DELIVERY_KEY
from tallyport.profiles import in_countries


def check_airway_bills(shipment_report: DataFrame) -> DataFrame:
    """Check whether the carrier and broker report the same airway bill per delivery and invoice."""
    carrier_bill = empty_to_null(strip_leading_zeros("airway_bill"))
    declared_bill = empty_to_null("airway_bill_cusres")
    unpivoted_bills = project(
        shipment_report.filter(f"status = {literal(SHIPMENT_COMPLETE)}"),
        *DELIVERY_KEY,
        "invoice_number_gts AS invoice_no",
        f"stack(2, true, {carrier_bill}, false, {declared_bill}) AS (by_carrier, bill)",
    )
    consignment_key = [*DELIVERY_KEY, "invoice_no"]
    bills = summarize(
        unpivoted_bills,
        [*consignment_key, "bill"],
        carried="bill IS NOT NULL AND max(by_carrier)",
        declared="bill IS NOT NULL AND NOT min(by_carrier)",
    )
    return summarize(
        bills,
        consignment_key,
        carrier_bills="count_if(carried)",
        declared_bills="count_if(declared)",
        verdict=case_when(
            ("NOT (max(carried) AND max(declared))", literal(BLANK_EITHER)),
            ("max(carried AND declared)", literal(EQUAL)),
            otherwise=literal(DIFFERENT),
        ),
    )


def compare_receipt_feeds(receipts: DataFrame) -> DataFrame:
    """Summarize both logistics feeds per delivery and compare their first receipt dates."""
    deliveries = summarize(
        receipts.filter(present(*DELIVERY_KEY)),
        DELIVERY_KEY,
        **{f"rows_{feed}": f"count_if(feed = '{feed}')" for feed in "ab"},
        **{
            f"first_{feed}": f"min(if(feed = '{feed}', received_at, NULL))"
            for feed in "ab"
        },
    )
    status = case_when(
        ("rows_b = 0", "'only_a'"),
        ("rows_a = 0", "'only_b'"),
        ("date(first_a) = date(first_b)", "'same_day'"),
        otherwise="'other_day'",
    )
    return with_columns(deliveries, status=status)


def _build_invoice_timelines(
    declared_lines: DataFrame, invoices: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return each declared invoice's first invoice, entry and receipt dates and delivery counts."""
    deliveries = summarize(
        invoices, [*INVOICE_KEY, "delivery_id"], invoice_day=FIRST_INVOICE_DATE
    )
    first_receipts = summarize(
        receipts, DELIVERY_KEY, receipt_day="date(min(received_at))"
    )
    events = union_by_name(
        with_columns(
            skew_safe_join(deliveries, first_receipts, DELIVERY_KEY), invoiced="true"
        ),
        project(declared_lines, *INVOICE_KEY, "entry_date", invoiced="false"),
    )
    timelines = summarize(
        events.filter(present(*INVOICE_KEY)),
        INVOICE_KEY,
        invoiced="max(invoiced)",
        invoice_day="min(invoice_day)",
        entry_date="min(entry_date)",
        receipt_day="min(receipt_day)",
        delivery_count="count(delivery_id)",
        received_count="count(receipt_day)",
    )
    return timelines.filter(present("entry_date"))


def find_unreceived_declarations(
    declared_lines: DataFrame, invoices: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Find declared invoices whose goods the logistics feeds do not report as fully received."""
    status = case_when(
        ("NOT invoiced", "'no_invoice'"),
        ("delivery_count = 0", "'no_delivery'"),
        ("received_count = 0", "'not_received'"),
        ("received_count < delivery_count", "'partly_received'"),
    )
    timelines = _build_invoice_timelines(declared_lines, invoices, receipts).filter(
        in_countries()
    )
    columns = (*INVOICE_KEY, "entry_date", "delivery_count", "received_count")
    return project(timelines, *columns, status=status).filter(present("status"))


def compute_lead_times(
    declared_lines: DataFrame, invoices: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Compute invoice-to-entry and entry-to-receipt lead times in days, per country and month."""
    lead_times = project(
        _build_invoice_timelines(declared_lines, invoices, receipts),
        "country",
        f"{month_start('entry_date')} AS month_start",
        "stack(2, 'invoice_to_entry', datediff(entry_date, invoice_day),"
        " 'entry_to_receipt', datediff(receipt_day, entry_date)) AS (leg, days)",
    )
    # The exact percentile keeps one counter per distinct number of days, not one per invoice.
    return summarize(
        lead_times.filter(present("days")),
        ["country", "month_start", "leg"],
        invoice_count="count(*)",
        mean_days="sum(days) / count(*)",
        median_days="int(percentile_disc(0.5) WITHIN GROUP (ORDER BY days))",
        p90_days="int(percentile_disc(0.9) WITHIN GROUP (ORDER BY days))",
    )
