"""Predict the number of days until an invoice is declared, using only invoice features.

The model adds three effects to the overall median: the country, the origin of the goods, and the
expected weekday of arrival at customs. Each effect is the median residual after the previous ones,
which minimises absolute error and is robust to the few invoices that are months late.
"""

from pyspark.sql import DataFrame

from tallyport.analysis.invoices import FIRST_INVOICE_DATE
from tallyport.functions.sql import Sql, literal, present
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.pairs import INVOICE_KEY
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Store

_FEATURE_COLUMNS = ("country", "main_origin", "weekday")

# Effects in fitting order, as name -> (level expression, minimum number of invoices per level).
_EFFECTS = {
    "country": ("country", 1),
    "origin": ("main_origin", 5),
    "arrival": ("string(pmod(weekday + int(floor(predicted_days)), 7))", 30),
}


def build_invoice_features(
    invoice_lines: DataFrame, declared_lines: DataFrame
) -> DataFrame:
    """Return one row per dated invoice with its features.

    The earliest ``entry_date`` and ``actual_days`` are included where available.
    """
    origins = summarize(
        invoice_lines.filter(present("invoice_no")),
        [*INVOICE_KEY, "origin"],
        day=FIRST_INVOICE_DATE,
        lines="count(*)",
        first_row="min(row_id)",
    )
    invoices = summarize(
        origins,
        INVOICE_KEY,
        day="min(day)",
        main_origin="min(struct(origin IS NULL, -lines, first_row, origin)).origin",
    )
    entries = summarize(declared_lines, INVOICE_KEY, entry_date="min(entry_date)")
    return with_columns(
        invoices.filter(present("day")).join(entries, INVOICE_KEY, "left"),
        weekday="weekday(day)",
        actual_days="datediff(entry_date, day)",
    )


def fit(examples: DataFrame, store: Store) -> None:
    """Fit a model that predicts ``actual_days`` from invoice features, and save it in ``store``."""
    counts = materialize(
        summarize(examples, [*_FEATURE_COLUMNS, "actual_days"], invoices="count(*)")
    )
    overall_median = counts.selectExpr(
        "percentile(actual_days, 0.5, invoices)"
    ).first()[0]
    predictions = with_columns(
        counts, predicted_days=f"double({literal(overall_median)})"
    )
    with store.revise() as revision:
        revision.notes["overall"] = overall_median
        if overall_median is None:
            return
        for name, (level, min_support) in _EFFECTS.items():
            medians = summarize(
                with_columns(predictions, level=level),
                ["level"],
                effect="percentile(actual_days - predicted_days, 0.5, invoices)",
                support="sum(invoices)",
            )
            effects = materialize(medians.filter(f"support >= {min_support}"))
            revision.replace(name, effects)
            predictions = _add_effect(predictions, level, effects)


def predict(invoices: DataFrame, store: Store) -> DataFrame:
    """Add ``predicted_days``, which is null only if the saved model had no training data."""
    overall_median = store.notes["overall"]
    predictions = with_columns(
        invoices, predicted_days=f"double({literal(overall_median)})"
    )
    if overall_median is None:
        return predictions
    for name, (level, _) in _EFFECTS.items():
        predictions = _add_effect(predictions, level, store.read(name))
    return predictions


def _add_effect(df: DataFrame, level: Sql, effects: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        with_columns(df, level=level), project(effects, "level", "effect"), ["level"]
    )
    adjusted = with_columns(
        joined, predicted_days="predicted_days + coalesce(effect, 0D)"
    )
    return adjusted.drop("level", "effect")
