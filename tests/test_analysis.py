"""Tests for reports with no exact reference SQL, using error bounds and injected anomalies."""

from collections import defaultdict

import pytest

from tallyport.queries import declarations, invoices, pairs
from tests.support.frames import to_multiset, collect_records
from tests.support.tables import declared, invoiced, run_statement, write_tables

pytestmark = pytest.mark.side_by_side


def test_approx_distinct_counts_are_within_five_percent(spark, rough):
    groups = defaultdict(list)
    for line in run_statement(rough, "dated_invoices"):
        if line["country"] is not None and line["invoice_day"]:
            for month in ("ALL", line["invoice_date"][:6]):
                groups[line["country"], month].append(line)

    estimates = {
        (row["country"], row["invoice_month"]): row
        for row in collect_records(invoices.approx_distinct_volumes(spark, rough))
    }
    assert {key: row["line_count"] for key, row in estimates.items()} == {
        key: len(group) for key, group in groups.items()
    }
    for key, group in groups.items():
        for column in ("invoice_no", "delivery_id", "product_no"):
            exact = len({line[column] for line in group} - {None})
            assert abs(estimates[key][f"{column.split('_')[0]}_count"] - exact) <= max(
                2, 0.05 * exact
            )


def test_approx_gap_quantiles_are_observed_values_within_rank_tolerance(spark, rough):
    groups = defaultdict(list)
    for pair in run_statement(rough, "align_lines"):
        for field in ("line_amount", "unit_price", "line_qty"):
            gts = pair[f"{field}_gts"]
            cusres = pair[f"{field}_cusres"]
            if None not in (gts, cusres) and gts != cusres:
                groups[pair["country"], field].append(abs(gts - cusres))

    estimates = {
        (row["country"], row["field"]): row
        for row in collect_records(pairs.approx_gap_quantiles(spark, rough))
    }
    assert set(estimates) == set(groups)
    for key, gaps in groups.items():
        assert (estimates[key]["gap_count"], estimates[key]["max_gap"]) == (
            len(gaps),
            max(gaps),
        )
        for percentile in (50, 90, 99):
            estimate = estimates[key][f"p{percentile}"]
            assert estimate in gaps
            assert sum(gap <= estimate for gap in gaps) * 100 >= (
                percentile - 0.5
            ) * len(gaps)
            assert sum(gap < estimate for gap in gaps) * 100 <= (
                percentile + 0.5
            ) * len(gaps)


def test_gap_exceeding_double_precision_is_reported_exactly(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        declarations=[declared(quantity="0.0001")],
        invoices=[invoiced(quantity="9" * 18)],
    )
    assert to_multiset(
        pairs.approx_gap_quantiles(spark, data_dir), "string(p50)"
    ) == to_multiset([("9" * 17 + "8.9999",)])


def test_anomaly_scores_flag_each_anomaly_type(spark, tmp_path):
    def make_entry(entry_no, amount=1000, **overrides):
        taxes = {"duty": str(amount // 10), "vat": str(amount // 5)}
        return declared(entry_no=entry_no, line_amount=str(amount), **taxes) | overrides

    normal_entries = [
        make_entry(f"E{n}", 800 + 5 * n, origin=("CN", "US")[n % 2]) for n in range(80)
    ]
    peso_entries = [
        make_entry(
            f"E{n}", country="CO", fx=f"{n}000", duty=f"{n}00000", vat=f"{2 * n}00000"
        )
        for n in range(1, 9)
    ]
    anomalies = [
        make_entry("value", 5_000_000),
        make_entry("tax_burden", duty="0", vat="0"),
        make_entry("origin_rarity", origin="MY"),
        make_entry("product_rarity", hts="9999"),
    ]
    lines = [
        *normal_entries,
        *peso_entries,
        make_entry("no amounts", line_amount="n/a"),
        *anomalies,
    ]
    scores_df = declarations.entry_anomaly_scores(
        spark, write_tables(tmp_path, declarations=lines)
    )
    ranked = collect_records(scores_df.orderBy("score", ascending=False))
    assert len(ranked) == len(lines)
    assert [row["unusual"] for row in ranked] == [True] * 4 + [False] * (len(lines) - 4)
    assert all(row["main_reason"] == row["entry_no"] for row in ranked[:4])


def test_entity_resolution_merges_name_variants_but_not_similar_companies(
    spark, tmp_path
):
    # The company names and addresses are fictitious.
    canonical_name = "Compañía Andina S.A."
    similar_name = "Compañía Andino S.A."
    cases = [
        *[(canonical_name, "Calle Uno 1", canonical_name)] * 2,
        (" COMPAÑÍA  ANDINA SA ", None, canonical_name),
        ("Compania Andna S.A.", "calle uno, 1", canonical_name),
        ("Compania Amdina S.A.", "CALLE UNO 1", canonical_name),
        ("Compaía Andina S.A.", "Calle Tres 3", canonical_name),
        ("Compañía Andina S.A.S.", "Calle Cuatro 4", "Compañía Andina S.A.S."),
        (similar_name, "Calle Dos 2", similar_name),
        *(
            (name, "Calle Uno 1", name)
            for name in ("Bodega Norte 1", "Bodega Norte 2", "ABC", "ABD", "?", "-")
        ),
    ]
    lines = [
        declared(end_user=None),
        *(declared(end_user=name, end_user_2=address) for name, address, _ in cases),
    ]
    data_dir = write_tables(tmp_path, declarations=lines)
    resolved_df = declarations.end_user_resolution(spark, data_dir)
    assert to_multiset(resolved_df, "end_user", "firm_name") == to_multiset(
        {(name, company) for name, _, company in cases}
    )
    assert to_multiset(declarations.firms_per_entry(spark, data_dir)) == to_multiset(
        [("PE", "E1", 14, 10)]
    )
