"""Queries that train models on the months before the reporting period and score the period."""

from pyspark.sql import DataFrame, SparkSession

from tallyport.models import clearance_time, discrepancy_risk, tariff_heading
from tallyport.operators.frames import project
from tallyport.plans.pairs import INVOICE_KEY
from tallyport.profiles import in_countries
from tallyport.queries.wiring import open_audit, open_store
from tallyport.storage.scratch import materialize


def discrepancy_risk_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score the period's declared lines by their probability of a mismatch with the invoice."""
    audit = open_audit(spark, data_dir)
    store = open_store(spark, target)
    declared_df = audit.declared(*discrepancy_risk.DECLARED_COLUMNS).filter(
        in_countries()
    )
    features_df = discrepancy_risk.add_risk_features(materialize(declared_df))
    labeled_df = materialize(discrepancy_risk.label_lines(features_df, audit.invoiced))
    in_period = audit.period.covers("entry_date")
    discrepancy_risk.fit(labeled_df.filter(f"NOT {in_period}"), store)
    predictions_df = discrepancy_risk.predict(labeled_df.filter(in_period), store)
    return project(predictions_df, "row_id", "country", "disagrees", "risk")


def hts_heading_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a tariff heading for each of the period's lines from its description."""
    audit = open_audit(spark, data_dir)
    store = open_store(spark, target)
    descriptions_df = audit.declared("description", "hts").filter(
        "description IS NOT NULL"
    )
    labeled_df = materialize(
        project(
            descriptions_df,
            "row_id",
            "description",
            declared_heading=tariff_heading.declared_heading("hts"),
            in_period=audit.period.covers("entry_date"),
        )
    )
    tariff_heading.fit(labeled_df.filter("NOT in_period"), store)
    predictions_df = tariff_heading.predict(labeled_df.filter("in_period"), store)
    return project(
        predictions_df, "row_id", "declared_heading", "predicted_heading", "confidence"
    )


def clearance_time_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the days to declaration for every invoice not declared before the period."""
    audit = open_audit(spark, data_dir)
    store = open_store(spark, target)
    features_df = clearance_time.build_invoice_features(
        audit.invoiced, audit.declared(*INVOICE_KEY)
    )
    invoices_df = materialize(features_df)
    period_start, _ = audit.period.bounds
    before_period = f"coalesce(entry_date < {period_start}, false)"
    clearance_time.fit(invoices_df.filter(before_period), store)
    predictions_df = clearance_time.predict(
        invoices_df.filter(f"NOT {before_period}"), store
    )
    return project(predictions_df, *INVOICE_KEY, "actual_days", "predicted_days")
