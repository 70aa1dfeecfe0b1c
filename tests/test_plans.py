"""Hand-computed test cases for the reporting period, shipment report, basic audit and digest."""

from datetime import date

import pytest

from tallyport.plans.period import Period, find_period
from tallyport.queries import audit, pairs, sources, staging
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store
from tests.support.frames import to_multiset, collect_records
from tests.support.tables import (
    declared,
    invoiced,
    make_classification_page,
    tariff,
    write_tables,
)


def test_period_uses_latest_month_across_year_boundary(spark, tmp_path):
    entry_dates = [
        "30.11.2021",
        "20.12.2021",
        "20.12.2021",
        "9.1.2022",
        None,
        "03.01.2022",
        "31.02.2022",
    ]
    lines = [
        declared(entry_date=day, country="CL" if n < 3 else "PER")
        for n, day in enumerate(entry_dates)
    ]
    data_dir = write_tables(tmp_path, declarations=lines)
    period = find_period(Tables(spark, data_dir)["declarations"])
    assert (
        period
        == Period.parse(str(period))
        == Period(date(2022, 1, 3), date(2022, 1, 9))
    )
    actual = to_multiset(
        staging.reporting_period(spark, data_dir),
        "scope",
        "line_count",
        "week",
        "label",
    )
    assert actual == to_multiset(
        [
            ("ALL", 3, "01", "03.01.2022 al 09.01.2022"),
            ("PE", 3, "01", "03.01.2022 al 09.01.2022"),
            ("CL", 2, "51", "20.12.2021 al 20.12.2021"),
        ]
    )


@pytest.mark.side_by_side
def test_header_values_are_forward_filled_from_before_the_period(spark, tmp_path):
    lines = [
        declared(entry_date="1.6.2021", invoice_no="95"),
        declared(country=None, invoice_no=None),
    ]
    aligned_df = pairs.align_lines(spark, write_tables(tmp_path, declarations=lines))
    assert to_multiset(
        aligned_df, "declared_row_id", "country", "invoice_no"
    ) == to_multiset([(2, "PE", "95")])


@pytest.mark.side_by_side
def test_join_keys_do_not_collide_and_invoice_declared_in_other_country_is_audited(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        declarations=[
            declared(invoice_no="91", product_no="2A"),
            declared(invoice_no="912", country="BR"),
        ],
        invoices=[
            invoiced(invoice_no="912", product_no="A"),
            invoiced(invoice_no="93"),
        ],
    )
    aligned_df = pairs.align_lines(spark, data_dir)
    assert to_multiset(aligned_df, "declared_row_id", "invoice_row_id") == to_multiset(
        [(1, None), (None, 1)]
    )


def test_lookup_batches_fill_to_capacity_and_list_each_product_once(
    spark, tmp_path, any_group_size
):
    products = [f"P{n}" for n in range(801, 0, -1)]
    lines = [invoiced(product_no=product) for product in [*products, None, "P5#X"]]
    data_dir = write_tables(tmp_path, declarations=[declared()], invoices=lines)
    batches = collect_records(
        staging.lookup_batches(spark, data_dir).orderBy("batch_no")
    )
    assert [batch["product_count"] for batch in batches] == [400, 400, 1]
    assert "\n".join(batch["products"] for batch in batches).split("\n") == products


@pytest.mark.side_by_side
def test_shipment_completeness_matches_across_all_dates(spark, tmp_path):
    def make_notice(delivery_id, received_at="2021-07-05", incoterm="DAP"):
        return {
            "country": "PE",
            "delivery_id": delivery_id,
            "received_at": received_at,
            "incoterm": incoterm,
        }

    feed_a_row = {
        "country_name": "Peru",
        "delivery_no": "800.0",
        "received": "2021-07-05",
        "incoterm": "DDP",
    }
    data_dir = write_tables(
        tmp_path / "inputs",
        declarations=[
            declared(entry_date="1.3.2021", airway_bill="007"),
            *(
                declared(entry_date=day, invoice_no=None, source_file="b")
                for day in ("2.7.2021", "9.7.2021")
            ),
        ],
        invoices=[
            invoiced(),
            invoiced(),
            invoiced(delivery_id="801", invoice_no="92"),
            invoiced(delivery_id="802", invoice_no=None),
        ],
        shipments_a=[
            feed_a_row,
            feed_a_row,
            feed_a_row | {"received": "soon"},
            feed_a_row | {"received": None},
        ],
        shipments_b=[
            *map(make_notice, ["800", "801", "802", None]),
            make_notice("last midnight", "2021-07-09 00:00:00"),
            make_notice("later that day", "2021-07-09 00:00:01"),
            make_notice("other terms", incoterm="FCA"),
        ],
    )
    report_df = audit.shipment_completeness(spark, data_dir)
    assert to_multiset(
        report_df, "delivery_id", "delivery_id_gts", "airway_bill_cusres", "status"
    ) == to_multiset(
        [
            *[("800", "800", "7", "EQUAL")] * 2,
            ("801", "801", None, "MISSING IN CUSRES"),
            ("802", "802", None, "MISSING IN GTS"),
            (None, None, None, "MISSING IN GTS"),
            ("last midnight", None, None, "MISSING IN GTS"),
        ]
    )
    sources.union_shipment_feeds(spark, data_dir, str(tmp_path / "out"))
    assert to_multiset(
        Store(spark, str(tmp_path / "out")).read("mistimed_notices"), "received"
    ) == to_multiset([("soon",)])


@pytest.mark.side_by_side
def test_basic_audit_fans_out_duplicate_keys_and_filters_by_month(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        declarations=[
            declared(),
            declared(duty="104.01"),
            declared(country="CO", fx="2", vat="434.72"),
        ],
        invoices=[
            invoiced(invoice_date="20210305", **overrides)
            for overrides in (
                {},
                {},
                {"product_no": "P2"},
                {"invoice_no": "92"},
                {"country": "CO"},
            )
        ]
        + [invoiced()],
        tariffs=[tariff(), tariff("CO")],
    )
    report_df = audit.reconcile_basic(spark, data_dir, month="202103")
    actual = to_multiset(
        report_df,
        "invoice_row_id",
        "declared_row_id",
        "compare_duty_rate",
        "compare_duty",
        "compare_vat",
    )
    assert actual == to_multiset(
        [
            *((row_id, 1, "Equal", "Equal", "Equal") for row_id in (1, 2)),
            *((row_id, 2, "Equal", "Different", "Equal") for row_id in (1, 2)),
            (3, None, "Blanks", "Blanks", "Blanks"),
            (5, 3, "Equal", "Equal", "Equal"),
        ]
    )
    with pytest.raises(ValueError, match="yyyyMM"):
        audit.reconcile_basic(spark, data_dir, month="2021")


@pytest.mark.side_by_side
def test_digest_counts_only_broker_actionable_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        declarations=[declared(), declared(origin="US"), declared(product_no="P2")],
        invoices=[invoiced(), invoiced(), invoiced(product_no="P2", incoterm="DDP")],
        classification_pages=[make_classification_page([("P1", "11112222")])],
        tariffs=[tariff()],
    )
    digests = {
        row["country"]: row
        for row in collect_records(audit.scorecard_digest(spark, data_dir))
    }
    assert {country: row["total_rows"] for country, row in digests.items()} == dict(
        AR=0, CL=0, CO=0, MX=0, PE=2
    )
    assert (digests["AR"]["week"], digests["AR"]["label"]) == (
        "27",
        "05.07.2021 al 05.07.2021",
    )
    assert digests["PE"]["html_rows"].startswith(
        "<tr> <td>COMPARE_PRODUCT_NUMBER</td> <td>2</td><td>0</td><td>0</td></tr>"
        "<tr> <td>COMPARE_COUNTRY_ORIGIN</td> <td>1</td><td>1</td><td>0</td></tr>"
    )
