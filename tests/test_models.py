"""Tests that each model outperforms a simple baseline on the held-out audit period."""

from collections import Counter, defaultdict
from statistics import mean, median

import pandas as pd
import pytest

from tallyport.profiles import country_codes
from tallyport.queries import models
from tallyport.schemas import INPUT_TABLES
from tests.support.frames import to_multiset, collect_records
from tests.support.tables import (
    declared,
    invoiced,
    read_table,
    run_statement,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def write_modified_tables(
    source_dir: str, target_dir, table: str, get_overrides
) -> str:
    tables = {name: read_table(source_dir, name) for name in INPUT_TABLES}
    return write_tables(
        target_dir,
        **tables | {table: [row | get_overrides(row) for row in tables[table]]}
    )


def area_under_curve(labels: list[bool], scores: list[float]) -> float:
    positive_ranks = pd.Series(scores).rank()[labels]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(labels) - len(positive_ranks)
    )


def test_risk_model_outperforms_broker_discrepancy_rate_baseline(
    spark, rough, tmp_path
):
    lines = run_statement(rough, "dated_declarations")
    join_keys = (
        "country",
        "invoice_no",
        "product_no",
        "incoterm",
        "currency",
        "quantity",
    )
    invoice_amounts = defaultdict(list)
    for line in run_statement(rough, "stage_invoices"):
        invoice_amounts[tuple(map(line.get, join_keys))].append(line["line_amount"])

    def has_discrepancy(line) -> bool:
        key = tuple(map(line.get, join_keys))
        amount = line["line_amount"]
        return None in (*key, amount) or not any(
            candidate is not None and abs(candidate - amount) < 10
            for candidate in invoice_amounts[key]
        )

    audited_lines = [line for line in lines if line["country"] in country_codes()]
    train_lines, holdout_lines = (
        [line for line in audited_lines if line["in_period"] == in_period]
        for in_period in (False, True)
    )
    predictions = {
        row["row_id"]: row
        for row in collect_records(models.discrepancy_risk_model(spark, rough))
    }
    assert {row_id: row["disagrees"] for row_id, row in predictions.items()} == {
        line["row_id"]: has_discrepancy(line) for line in holdout_lines
    }

    train_labels = pd.Series(
        map(has_discrepancy, train_lines), [line["vendor_code"] for line in train_lines]
    )
    broker_rates = train_labels.groupby(level=0).mean().to_dict()
    labels = list(map(has_discrepancy, holdout_lines))
    risk_scores = [predictions[line["row_id"]]["risk"] for line in holdout_lines]
    baseline_scores = [
        broker_rates.get(line["vendor_code"], train_labels.mean())
        for line in holdout_lines
    ]
    assert 0 <= min(risk_scores) <= max(risk_scores) <= 1
    assert (
        area_under_curve(labels, risk_scores)
        > area_under_curve(labels, baseline_scores) + 0.1
    )

    train_invoice_nos = {line["invoice_no"] for line in train_lines}
    perturbed_dir = write_modified_tables(
        rough,
        tmp_path,
        "invoices",
        lambda row: {} if row["invoice_no"] in train_invoice_nos else {"incoterm": "?"},
    )
    perturbed_predictions = collect_records(
        models.discrepancy_risk_model(spark, perturbed_dir)
    )
    assert {row["row_id"]: row["risk"] for row in perturbed_predictions} == {
        row_id: row["risk"] for row_id, row in predictions.items()
    }


def test_heading_model_outperforms_first_word_mode_baseline(spark, rough, tmp_path):
    lines = run_statement(rough, "dated_declarations")
    heading_counts = defaultdict(Counter)
    first_words = {}
    for line in lines:
        heading = (line["hts"] or "").replace(".", "")[:4]
        if line["description"] is not None and line["in_period"]:
            first_words[line["row_id"]] = line["description"].lower().split(" ")[0]
        elif (
            line["description"] is not None and heading.isdigit() and len(heading) == 4
        ):
            for word in (None, line["description"].lower().split(" ")[0]):
                heading_counts[word][heading] += 1
    mode_by_word = {
        word: min(counts, key=lambda h: (-counts[h], h))
        for word, counts in heading_counts.items()
    }

    predictions_df = models.hts_heading_model(spark, rough)
    rows = collect_records(predictions_df)
    assert sorted(row["row_id"] for row in rows) == sorted(first_words)
    assert all(
        row["predicted_heading"] in heading_counts[None] and 0 <= row["confidence"] <= 1
        for row in rows
    )
    correct_count = sum(
        row["declared_heading"] == row["predicted_heading"] for row in rows
    )
    baseline_headings = (
        mode_by_word.get(first_words[row["row_id"]], mode_by_word[None]) for row in rows
    )
    assert correct_count > sum(
        row["declared_heading"] == baseline
        for row, baseline in zip(rows, baseline_headings)
    )

    def perturb_holdout_row(row):
        if row["row_id"] not in first_words:
            return {}
        return {"hts": "0000", "description": row["description"].upper()}

    perturbed_predictions_df = models.hts_heading_model(
        spark,
        write_modified_tables(rough, tmp_path, "declarations", perturb_holdout_row),
    )
    assert to_multiset(
        perturbed_predictions_df.drop("declared_heading")
    ) == to_multiset(predictions_df.drop("declared_heading"))


def test_clearance_time_model_outperforms_country_median_baseline(
    spark, rough, tmp_path
):
    lines = run_statement(rough, "dated_declarations")
    invoice_dates = defaultdict(list)
    entries_by_invoice = defaultdict(list)
    for line in run_statement(rough, "dated_invoices"):
        if (
            line["invoice_day"]
            and line["invoice_no"]
            and line["country"] in country_codes()
        ):
            invoice_dates[line["country"], line["invoice_no"]].append(
                line["invoice_day"]
            )
    for line in lines:
        entries_by_invoice[line["country"], line["invoice_no"]].append(
            (line["entry_date"], line["in_period"])
        )
    train_days, actual_days = defaultdict(list), {}
    for invoice_key, issue_dates in invoice_dates.items():
        entry_date, in_period = min(
            entries_by_invoice[invoice_key], default=(None, True)
        )
        if in_period:
            actual_days[invoice_key] = (
                entry_date and (entry_date - min(issue_dates)).days
            )
        else:
            train_days[invoice_key[0]].append((entry_date - min(issue_dates)).days)

    predictions_df = models.clearance_time_model(spark, rough)
    assert to_multiset(predictions_df.drop("predicted_days")) == to_multiset(
        (*invoice_key, days) for invoice_key, days in actual_days.items()
    )
    labeled_rows = [
        row for row in collect_records(predictions_df) if row["actual_days"] is not None
    ]
    median_days = {country: median(days) for country, days in train_days.items()}
    model_mae = mean(
        abs(row["actual_days"] - row["predicted_days"]) for row in labeled_rows
    )
    assert model_mae < mean(
        abs(row["actual_days"] - median_days[row["country"]]) for row in labeled_rows
    )

    def delay_entry_date(row):
        return (
            {"entry_date": "31.7.2021"}
            if row["row_id"] in holdout_row_ids and row["entry_date"]
            else {}
        )

    holdout_row_ids = {line["row_id"] for line in lines if line["in_period"]}
    perturbed_predictions_df = models.clearance_time_model(
        spark, write_modified_tables(rough, tmp_path, "declarations", delay_entry_date)
    )
    assert to_multiset(perturbed_predictions_df.drop("actual_days")) == to_multiset(
        predictions_df.drop("actual_days")
    )


def test_models_return_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, declarations=[declared(description="")], invoices=[invoiced()]
    )
    assert to_multiset(models.discrepancy_risk_model(spark, data_dir)) == to_multiset(
        [(1, "PE", False, 0.5)]
    )
    assert to_multiset(models.hts_heading_model(spark, data_dir)) == to_multiset(
        [(1, "1111", None, 0)]
    )
    assert to_multiset(models.clearance_time_model(spark, data_dir)) == to_multiset(
        [("PE", "91", 4, None)]
    )
