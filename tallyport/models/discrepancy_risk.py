"""Predict the probability that a declared line disagrees with its invoice, using only declarations.

A logistic regression combines risk flags on the line itself with the historical discrepancy rates
of its broker and of similar lines.
"""

import uuid

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.sql import literal, present, regex_replace
from tallyport.functions.text import BLANK
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import over
from tallyport.plans.pairs import INVOICE_KEY, LINE_KEY
from tallyport.profiles import WITHIN_TEN
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Store

DECLARED_COLUMNS = (
    "vendor_code",
    *LINE_KEY,
    "incoterm",
    "currency",
    "statistical_value_cu",
    "quantity",
    "unit_price",
    "line_amount",
)

_MATCH_COLUMNS = [*LINE_KEY, "incoterm", "currency", "quantity"]

_RISK_FLAGS = {
    "incomplete": f"NOT {present(*_MATCH_COLUMNS, 'line_amount')} OR product_no = {literal(BLANK)}",
    "fractional_quantity": "quantity != floor(quantity)",
    "amount_slightly_off": "abs(quantity * unit_price - line_amount) >= 0.5",
    "amount_far_off": "abs(quantity * unit_price - line_amount) >= 10",
    "two_currencies": "currency != statistical_value_cu",
    "terms_unlike_invoice": "terms_share <= 0.5",
    "product_repeated": "product_lines > 1",
}

# Target-encoded by historical discrepancy rate. ``shape`` is the product number format, e.g. ``A9A``.
_CATEGORICAL_FEATURES = {
    "broker": "vendor_code",
    "terms": "concat_ws('/', incoterm, currency)",
    "shape": regex_replace(regex_replace("product_no", "[A-Z]", "A"), r"\d", "9"),
}
_LOG_ODDS_COLUMNS = [f"{feature}_odds" for feature in _CATEGORICAL_FEATURES]

# Pseudo-count that smooths each category's discrepancy rate towards the overall rate.
_PRIOR_LINES = 10


def label_lines(declared_lines: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Add the ``disagrees`` label, which is true if no invoice line matches the declared line.

    A match has the same key, terms and quantity, and an amount within tolerance. Invoice amounts
    are bucketed into bands as wide as the tolerance and aggregated to their extremes, so each line
    is checked against only three bands, however many invoice lines share its key.
    """
    band = f"floor(line_amount / {WITHIN_TEN.limit})"
    exploded = with_columns(
        invoice_lines, band=f"explode(array({band} - 1, {band}, {band} + 1))", own=band
    )
    amount_bounds = summarize(
        exploded,
        [*_MATCH_COLUMNS, "band"],
        below="max(if(own <= band, line_amount, NULL))",
        above="min(if(own >= band, line_amount, NULL))",
    )
    within_tolerance = " OR ".join(
        WITHIN_TEN.accepts("line_amount", bound) for bound in ("below", "above")
    )
    return project(
        skew_safe_join(
            with_columns(declared_lines, band=band),
            amount_bounds,
            [*_MATCH_COLUMNS, "band"],
        ),
        *declared_lines.columns,
        disagrees=f"NOT coalesce({within_tolerance}, false)",
    )


def add_risk_features(declared_lines: DataFrame) -> DataFrame:
    """Add the risk flags and categorical features. ``declared_lines`` is scanned several times."""
    terms_key = [*INVOICE_KEY, "incoterm", "currency"]
    terms_counts = summarize(declared_lines, terms_key, lines="count(*)")
    terms_shares = project(
        terms_counts, *terms_key, terms_share=f"lines / sum(lines) {over(INVOICE_KEY)}"
    )
    product_counts = summarize(declared_lines, LINE_KEY, product_lines="count(*)")
    with_terms = skew_safe_join(
        declared_lines,
        terms_shares.filter("terms_share < 1"),
        terms_key,
        nulls_match=True,
    )
    enriched = skew_safe_join(
        with_terms, product_counts.filter("product_lines > 1"), LINE_KEY
    )
    flags = {
        name: f"coalesce({condition}, false)" for name, condition in _RISK_FLAGS.items()
    }
    return project(enriched, *declared_lines.columns, **flags, **_CATEGORICAL_FEATURES)


def fit(examples: DataFrame, store: Store) -> None:
    """Fit the model on labelled lines with risk features, and save it in ``store``."""
    counts = materialize(
        summarize(
            examples,
            [*_CATEGORICAL_FEATURES, *_RISK_FLAGS, "disagrees"],
            lines="count(*)",
        )
    )
    positives_expr = "coalesce(sum(if(disagrees, lines, 0)), 0)"
    num_lines, num_positives = counts.selectExpr(
        "coalesce(sum(lines), 0)", positives_expr
    ).first()
    base_rate = (num_positives + 1) / (num_lines + 2)
    smoothed_rate = f"({positives_expr} + {_PRIOR_LINES * base_rate}D) / (sum(lines) + {_PRIOR_LINES})"
    rate_tables = {
        feature: summarize(counts, [feature], record=smoothed_rate)
        for feature in _CATEGORICAL_FEATURES
    }

    model_path = None
    if 0 < num_positives < num_lines:
        model_path = f"regression/{uuid.uuid4().hex}"
        _fit_logistic_regression(_add_log_odds(counts, rate_tables, base_rate)).save(
            store.folder.locate(model_path)
        )
    with store.revise() as revision:
        for feature, table in rate_tables.items():
            revision.replace(feature, table)
        revision.notes.update(overall=base_rate, regression=model_path)


def predict(lines: DataFrame, store: Store) -> DataFrame:
    """Add ``risk`` to lines with risk features, using the model saved in ``store``."""
    base_rate = store.notes["overall"]
    model_path = store.notes["regression"]
    if model_path is None:
        return with_columns(lines, risk=f"{base_rate}D")
    model = LogisticRegressionModel.load(store.folder.locate(model_path))
    rate_tables = {feature: store.read(feature) for feature in _CATEGORICAL_FEATURES}
    scored = model.transform(
        _assemble_features(_add_log_odds(lines, rate_tables, base_rate))
    )
    return scored.select(
        *lines.columns, vector_to_array("probability")[1].alias("risk")
    )


def _fit_logistic_regression(counts: DataFrame) -> LogisticRegressionModel:
    """Fit on one weighted row per distinct combination of features and label.

    Boolean flags and rounded log odds bound the number of combinations. A single sorted partition
    fixes the solver's summation order, which makes the result bit-for-bit reproducible.
    """
    group_columns = [*_LOG_ODDS_COLUMNS, *_RISK_FLAGS, "label"]
    weighted_rows = summarize(
        with_columns(counts, label="int(disagrees)"), group_columns, weight="sum(lines)"
    )
    training_df = materialize(
        weighted_rows.repartition(1).sortWithinPartitions(*group_columns)
    )
    estimator = LogisticRegression(weightCol="weight", regParam=2e-3, tol=1e-4)
    return estimator.fit(_assemble_features(training_df))


def _add_log_odds(
    df: DataFrame, rate_tables: dict[str, DataFrame], base_rate: float
) -> DataFrame:
    """Add each categorical feature's discrepancy rate as log odds, rounded to one decimal place."""
    rate = f"coalesce(record, {base_rate}D)"
    for feature, table in rate_tables.items():
        log_odds = {f"{feature}_odds": f"round(ln({rate} / (1 - {rate})), 1)"}
        df = with_columns(skew_safe_join(df, table, [feature]), **log_odds).drop(
            "record"
        )
    return df


def _assemble_features(df: DataFrame) -> DataFrame:
    inputs = ", ".join(f"double({name})" for name in (*_LOG_ODDS_COLUMNS, *_RISK_FLAGS))
    return df.withColumn("features", array_to_vector(F.expr(f"array({inputs})")))
