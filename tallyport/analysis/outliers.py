"""Outlier detection for values that pass every audit check but are still suspicious."""

from pyspark.sql import DataFrame

from tallyport.functions.numbers import safe_ratio
from tallyport.functions.sql import Sql, present
from tallyport.functions.taxes import in_invoice_currency, in_local_currency
from tallyport.functions.text import hts_level, normalize_currency, normalize_product
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.quantiles import lower_median, lower_quantiles
from tallyport.plans.pairs import ENTRY_KEY, INVOICE_KEY
from tallyport.profiles import PROFILES, CountryProfile, case_by_country
from tallyport.storage.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# Minimum spread for each entry feature. Without this floor, small deviations would produce huge
# z-scores in a country where nearly all entries are alike.
_MIN_FEATURE_SPREAD = {
    "value": 0.1,
    "tax_burden": 0.02,
    "origin_rarity": 0.25,
    "product_rarity": 0.25,
}


def find_exchange_rate_outliers(
    declared: DataFrame, tolerance_pct: int = 3
) -> DataFrame:
    """Return entries whose exchange rate is over ``tolerance_pct`` percent off the daily median."""
    day_key = ["country", "entry_date"]
    valid_lines = declared.filter(f"{present(*day_key, 'entry_no')} AND fx > 0")
    rates = materialize(project(valid_lines, *day_key, "entry_no", "fx").distinct())
    with_median = skew_safe_join(
        rates, lower_median(rates, day_key, "fx"), day_key, "inner"
    )
    return project(
        with_median.filter(f"abs(fx - median) * 100 > median * {tolerance_pct:d}"),
        *rates.columns,
        median_fx="median",
        day_count="size",
        ratio=safe_ratio("fx", "median"),
    )


def find_unit_price_outliers(
    invoices: DataFrame, factor: int = 2, min_peers: int = 5
) -> DataFrame:
    """Return invoice lines priced over ``factor`` times above or below their product's median."""
    product_key = ["product_no", "currency"]
    prices = project(
        invoices.filter("product_no IS NOT NULL AND unit_price > 0"),
        "row_id",
        *INVOICE_KEY,
        product_no=normalize_product("product_no"),
        currency=normalize_currency("currency"),
        unit_price="unit_price",
    )
    medians = lower_median(prices, product_key, "unit_price").filter(
        f"size >= {min_peers:d}"
    )
    with_median = skew_safe_join(
        prices, medians, product_key, "inner", nulls_match=True
    )
    return project(
        with_median.filter(
            f"unit_price > median * {factor:d} OR unit_price * {factor:d} < median"
        ),
        *prices.columns,
        median_price="median",
        peer_count="size",
        ratio=safe_ratio("unit_price", "median"),
    )


def score_entries(parsed_lines: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Compute each entry's anomaly score within its country, from its filled and parsed lines.

    Each entry has four features: its log value, its tax-to-value ratio, and the mean surprisal, in
    bits, of its lines' origins and of their tariff headings. Each is converted to a robust z-score
    using the country's median and IQR; negative rarity z-scores are clipped to zero. ``score`` is
    the Euclidean norm of the four, ``main_reason`` is the feature with the largest absolute
    z-score, and the entry is flagged ``unusual`` if that value exceeds ``threshold``.
    """
    entries = materialize(_build_entry_features(parsed_lines))
    with_quartiles = skew_safe_join(entries, _compute_quartiles(entries), ["country"])

    def z_score(feature: str) -> Sql:
        q1, median, q3 = (f"{feature}_quartiles[{index}]" for index in range(3))
        spread = (
            f"greatest(({q3} - {q1}) / {_NORMAL_IQR}, {_MIN_FEATURE_SPREAD[feature]}D)"
        )
        score = f"round(coalesce(({feature} - {median}) / {spread}, 0D), 3)"
        return f"greatest({score}, 0D)" if feature.endswith("rarity") else score

    z_scores = {f"{feature}_z": z_score(feature) for feature in _MIN_FEATURE_SPREAD}
    magnitudes = ", ".join(
        f"struct(abs({f}_z) AS size, '{f}' AS trait)" for f in _MIN_FEATURE_SPREAD
    )
    return project(
        with_columns(with_quartiles, **z_scores),
        *ENTRY_KEY,
        "line_count",
        "line_amount",
        "tax_burden",
        *z_scores,
        score=f"round(sqrt({' + '.join(f'{z} * {z}' for z in z_scores)}), 3)",
        main_reason=f"greatest({magnitudes}).trait",
        unusual=f"greatest({magnitudes}).size > {threshold:f}",
    )


def _compute_quartiles(entries: DataFrame) -> DataFrame:
    """Return one row per country, with an array of the three quartiles for each feature."""
    unpivoted = entries.unpivot(
        "country", list(_MIN_FEATURE_SPREAD), "trait", "amount"
    ).dropna()
    quartiles = lower_quantiles(
        unpivoted, ["country", "trait"], "amount", low=25, middle=50, high=75
    )
    pivot_aggs = {
        f"{feature}_quartiles": f"max(if(trait = '{feature}', array(low, middle, high), NULL))"
        for feature in _MIN_FEATURE_SPREAD
    }
    return summarize(quartiles, ["country"], **pivot_aggs)


def _taxes_in_invoice_currency(profile: CountryProfile) -> Sql:
    if profile.tax_formula is in_invoice_currency:
        return "double(duty + vat)"
    if profile.tax_formula is in_local_currency:
        return "try_divide(double(duty + vat), fx)"
    return "duty + try_divide(double(vat), fx)"


def _build_entry_features(parsed_lines: DataFrame) -> DataFrame:
    lines = with_columns(
        parsed_lines.filter(present(*ENTRY_KEY)),
        product=hts_level("hts", 4),
        taxes=case_by_country(
            PROFILES, _taxes_in_invoice_currency, otherwise="double(duty + vat)"
        ),
    )
    has_tax_data = present("taxes", "line_amount")
    groups = materialize(
        summarize(
            lines,
            [*ENTRY_KEY, "origin", "product"],
            lines="count(*)",
            net="sum(line_amount)",
            gross="sum(abs(line_amount))",
            taxes=f"sum(if({has_tax_data}, try_cast(abs(taxes) AS decimal(18,4)), NULL))",
            taxed=f"sum(if({has_tax_data}, abs(line_amount), NULL))",
        )
    )
    country_totals = summarize(groups, ["country"], whole="sum(lines)")
    enriched = groups
    for column in ("origin", "product"):
        counts = skew_safe_join(
            summarize(groups, ["country", column], part="sum(lines)"),
            country_totals,
            ["country"],
        )
        surprisal_expr = {f"{column}_bits": "cast(log2(whole / part) AS decimal(8,4))"}
        surprisals = project(counts, "country", column, **surprisal_expr)
        enriched = skew_safe_join(
            enriched, surprisals, ["country", column], nulls_match=True
        )
    return summarize(
        enriched,
        ENTRY_KEY,
        line_count="sum(lines)",
        line_amount="cast(sum(net) AS decimal(26,4))",
        value="round(log10(1 + sum(gross)), 3)",
        tax_burden="if(sum(taxed) > 0, round(double(sum(taxes) / sum(taxed)), 3), NULL)",
        origin_rarity="round(double(sum(origin_bits * lines)) / sum(lines), 3)",
        product_rarity="round(double(sum(product_bits * lines)) / sum(lines), 3)",
    )
