"""Run the monthly cycle (stage, audit, publish), resuming after the last completed step."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.sql import literal
from tallyport.functions.verdicts import DIFFERENT, SHIPMENT_COMPLETE
from tallyport.jobs.publishing import publish, read_reports, store_audit
from tallyport.jobs.staging import STAGING_INPUTS, StagedAudit, stage_inputs
from tallyport.operators.frames import project, union_by_name, summarize, values
from tallyport.plans.line_report import has_any_verdict
from tallyport.plans.period import Period
from tallyport.profiles import PROFILES, Profiles, country_codes
from tallyport.sources.tables import Tables
from tallyport.storage.store import Store

log = logging.getLogger(__name__)

CYCLE_INPUTS = (
    *STAGING_INPUTS,
    "tariffs",
    "special_tariffs",
    "shipments_a",
    "shipments_b",
)


class Workspace:
    """The staged, audited and published stores of the monthly cycle, under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.staged = Store(spark, f"{folder}/staged")
        self.audited = Store(spark, f"{folder}/audited")
        self.published = Store(spark, f"{folder}/published")


def run_cycle(
    tables: Tables,
    workspace: Workspace,
    profiles: Profiles = PROFILES,
    month: date | None = None,
    run_id: str | None = None,
) -> None:
    """Run the steps not yet completed for ``run_id``. Errors from a failed step propagate.

    Each step commits the run id atomically with its output, so the checkpoint is never ahead of
    the data. The default id is a fingerprint of the input files: a repeated call resumes, and
    changed inputs start a new run. Pass a new id to force a rerun after changing the rules.
    """
    tables.require(*CYCLE_INPUTS)
    run_id = run_id or f"{month or 'latest'}-{tables.fingerprint(*CYCLE_INPUTS)}"

    def get_pending_profiles(store: Store) -> Profiles:
        return [
            p for p in profiles if store.notes.get(p.code, {}).get("run_id") != run_id
        ]

    if workspace.staged.notes.get("run_id") != run_id:
        stage_inputs(tables, workspace.staged, month, run_id)
    if pending := get_pending_profiles(workspace.audited):
        log.info("auditing %s", ", ".join(country_codes(pending)))
        store_audit(
            StagedAudit(workspace.staged, tables, pending), workspace.audited, run_id
        )
    if pending := get_pending_profiles(workspace.published):
        log.info("publishing %s", ", ".join(country_codes(pending)))
        publish(workspace.audited, workspace.published, pending)


def summarize_cycle(workspace: Workspace, profiles: Profiles = PROFILES) -> DataFrame:
    """Return one row per country with the period and the row counts of its published reports."""
    published = workspace.published
    countries = country_codes(profiles)
    conditions_by_report = {
        ("full", "lines"): {"report_rows": "true"},
        ("broker", "lines"): {
            "broker_rows": "true",
            "different_rows": has_any_verdict([DIFFERENT]),
        },
        ("full", "shipments"): {
            "shipment_rows": "true",
            "missing_shipment_rows": f"status != {literal(SHIPMENT_COMPLETE)}",
        },
    }
    flagged_dfs = (
        project(report_df, "country", **conditions)
        for (audience, report), conditions in conditions_by_report.items()
        for report_df in read_reports(
            published, [(audience, country, report) for country in countries]
        )
    )
    start, end = Period.parse(workspace.staged.notes["period"]).bounds
    return summarize(
        union_by_name(
            *flagged_dfs, values(published.spark, ["country"], zip(countries))
        ),
        ["country"],
        period_start=start,
        period_end=end,
        **{
            name: f"count_if({name})"
            for conditions in conditions_by_report.values()
            for name in conditions
        },
    )
