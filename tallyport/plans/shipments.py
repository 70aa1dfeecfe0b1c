"""Receipts from the two logistics feeds, joined to their invoices and declarations."""

from pyspark.sql import DataFrame

from tallyport.functions.dates import parse_timestamp
from tallyport.functions.sql import is_in
from tallyport.functions.text import normalize_delivery_id, strip_leading_zeros
from tallyport.functions.verdicts import shipment_status
from tallyport.operators.frames import with_columns, project
from tallyport.operators.joins import skew_safe_join, fan_out
from tallyport.plans.pairs import INVOICE_KEY
from tallyport.plans.period import Period
from tallyport.profiles import PROFILES, Profiles, country_from_name, in_countries
from tallyport.storage.scratch import materialize

DELIVERY_KEY = ["country", "delivery_id"]

# Incoterms under which the seller delivers into the country and so is responsible for the import.
DELIVERED_BY_SELLER = is_in("incoterm", ("DAP", "DDP"))


def _parse_notices(notices: DataFrame) -> DataFrame:
    parsed = with_columns(
        notices,
        delivery_id=normalize_delivery_id("delivery_id"),
        received_at=parse_timestamp("received_at"),
    )
    return parsed.filter("received_at IS NOT NULL")


def parse_feed_a_receipts(notices: DataFrame) -> DataFrame:
    """Parse feed A notices (batch or streaming), keeping those with a valid receipt timestamp."""
    renamed = project(
        notices,
        feed="'a'",
        country=country_from_name("country_name"),
        airway_bill="bill_no",
        delivery_id="delivery_no",
        received_at="received",
        incoterm="incoterm",
    )
    return _parse_notices(renamed)


def parse_feed_b_receipts(notices: DataFrame) -> DataFrame:
    """Parse feed B notices (batch or streaming), keeping those with a valid receipt timestamp."""
    columns = ("country", "airway_bill", "delivery_id", "received_at", "incoterm")
    return _parse_notices(project(notices, "'b' AS feed", *columns))


def union_feeds(feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Union both feeds' receipts, dropping exact duplicates within but not across feeds."""
    return parse_feed_a_receipts(feed_a.distinct()).unionByName(
        parse_feed_b_receipts(feed_b.distinct())
    )


def mistimed_notices(feed_a: DataFrame) -> DataFrame:
    """Return the feed A notices whose receipt timestamp is non-null but cannot be parsed."""
    return feed_a.filter(
        f"received IS NOT NULL AND {parse_timestamp('received')} IS NULL"
    )


def build_shipment_report(
    receipts: DataFrame,
    invoiced: DataFrame,
    declared: DataFrame,
    period: Period,
    profiles: Profiles = PROFILES,
) -> DataFrame:
    """Join each shipment received in ``period`` to its invoices and then to their declarations.

    ``invoiced`` and ``declared`` cover all dates, since the documents may be from another month.
    """
    received = receipts.filter(
        f"{in_countries(profiles)} AND {DELIVERED_BY_SELLER}"
        f" AND {period.covers_time('received_at')}"
    )
    deliveries = project(
        invoiced.filter(in_countries(profiles)),
        *DELIVERY_KEY,
        "invoice_no",
        delivery_id_gts="delivery_id",
    )
    headers = project(
        declared.filter(in_countries(profiles)),
        *INVOICE_KEY,
        "entry_date",
        bill="airway_bill",
        declared_no="invoice_no",
    )
    with_invoice = materialize(
        fan_out(received, materialize(deliveries.distinct()), DELIVERY_KEY)
    )
    invoice_keys = project(with_invoice, *INVOICE_KEY).distinct()
    headers = materialize(
        skew_safe_join(headers, invoice_keys, INVOICE_KEY, "semi").distinct()
    )
    with_declaration = fan_out(with_invoice, headers, INVOICE_KEY)
    return project(
        with_declaration,
        "country",
        "airway_bill",
        "delivery_id",
        "received_at",
        "incoterm",
        delivery_id_gts="delivery_id_gts",
        invoice_number_gts="invoice_no",
        airway_bill_cusres=strip_leading_zeros("bill"),
        invoice_number_cusres="declared_no",
        entry_date="entry_date",
        status=shipment_status("invoice_no", "declared_no"),
    )
