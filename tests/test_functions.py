import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest

from tallyport.functions import dates, numbers, text
from tallyport.functions.sql import literal
from tallyport.functions.taxes import TaxInputs
from tallyport.plans.pricing import compute_taxes
from tallyport.profiles import (
    PROFILES,
    country_from_name,
    declared_country,
    get_profiles,
)
from tallyport.schemas import EXCHANGE_RATE_TYPE, MONEY_TYPE, RATE_TYPE
from tests.support.frames import evaluate_expression, frame, collect_records

MALFORMED_NUMBERS = [
    "",
    " ",
    "n/a",
    "1.204,50",
    "18.40-",
    "19%",
    "1 2",
    "NaN",
    "Infinity",
    "1d",
    "12\n",
    "١٢",
]

TEXT_CASES = {
    text.normalize_product: {
        "A#B#C": "A#B",
        "A B C": "A B",
        "A B#C D": "A",
        "#A": "",
        "A#\nB": "A",
        "é": "é",
    },
    text.normalize_currency: {
        " US Dollar\t": "USD",
        "EUR\xa0": "EUR",
        "us dollar": "us dollar",
        " ": "",
    },
    text.hts_prefix: {"1234567890": "12345678", "12": "12"},
    text.hts_remove_dots: {"8471.49.00.200J": "84714900200J"},
    text.hts_drop_fraction: {"8471300000.0": "8471300000", "1.2.3": "1.2", "84": "84"},
    text.normalize_delivery_id: {
        "800.0": "800",
        "800.05": "800.05",
        "8.0.0": "8.0",
        "8.0\n": "8.0\n",
    },
    text.strip_leading_zeros: {"007": "7", "700": "700", "00": ""},
    declared_country: {"PER": "PE", "per": "per", "CL": "CL"},
    country_from_name: {"Peru": "PE", "Perú": "Perú", "Mexico": "MX", "CHILE": "CHILE"},
    numbers.to_number: {
        " -12.5 ": Decimal("-12.5"),
        "+1.5E+2": 150,
        "0.00005": Decimal("0.0001"),
        **dict.fromkeys(
            ["1e-9999", "1e-10000", "-1e-999999999", "1e-" + "9" * 30, "0e99999"], 0
        ),
        **dict.fromkeys(["1e10000", "1e999999999", "1e2147483647", "1e" + "9" * 30]),
        "0." + "0" * 10_000 + "25e10001": Decimal("2.5"),
        "1e12": None,
        "999999999999.99995": None,
        **dict.fromkeys(MALFORMED_NUMBERS),
    },
    numbers.is_number: {"1e10000": True, "1e-10000": True, "1e": False},
    numbers.truncate_quantity: {
        " 2.96 ": 2,
        "\t-3\n": -3,
        "7.x": 7,
        **dict.fromkeys(["", "1,204.5", "1.2.3", "2 .5", ".5", "1e3", "9" * 20]),
    },
    dates.parse_day_first: {
        "5.7.2021": date(2021, 7, 5),
        "29.02.2020": date(2020, 2, 29),
        **dict.fromkeys(
            [
                "29.2.2021",
                "5.7.21",
                "5.7.2021 ",
                "2021-07-05",
                "005.7.2021",
                "1.1.0000",
                "",
            ]
        ),
    },
    dates.parse_compact: {
        "20210705": date(2021, 7, 5),
        **dict.fromkeys(["20211305", "2021075", "00000000"]),
    },
    dates.parse_timestamp: {
        "2021-07-05": datetime(2021, 7, 5),
        "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
        **dict.fromkeys(
            [
                "2021-7-5",
                "2021-07-05T10:00:00",
                "2021-07-05 24:00:00",
                "2021-06-31",
                "2021",
            ]
        ),
    },
    dates.from_day_serial: {
        "44382": date(2021, 7, 5),
        "44382.99": date(2021, 7, 5),
        "1e30": None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
@pytest.mark.parametrize("strict", [True, False], ids=["ansi", "lenient session"])
def test_strings_are_parsed_and_normalized_as_documented(
    spark, settings, function, strict
):
    settings("spark.sql.ansi.enabled", strict)
    settings("spark.sql.session.timeZone", "UTC" if strict else "America/New_York")
    cases = TEXT_CASES[function] | {None: None}
    assert (
        dict(
            zip(
                cases, evaluate_expression(spark, function("x"), "x string", zip(cases))
            )
        )
        == cases
    )


def test_literal_escapes_special_characters(spark):
    special_chars = 'it\'s \\ ${spark.app.name} \n "é" %s {x}'
    assert evaluate_expression(spark, literal(special_chars), "x int", [(1,)]) == [
        special_chars
    ]


def test_rounding_is_half_even_and_quantities_are_rounded_before_truncation(spark):
    values = [(Decimal(value),) for value in ("0.25", "0.35", "-0.25", "2.96", "-2.94")]
    rounded = evaluate_expression(
        spark, numbers.round_amount("x"), "x decimal(16,4)", values
    )
    assert list(map(str, rounded)) == ["0.2", "0.4", "-0.2", "3.0", "-2.9"]
    assert evaluate_expression(
        spark, numbers.to_integer_quantity("x"), "x decimal(16,4)", values
    ) == [0, 0, 0, 3, -2]


def test_period_labels(spark):
    periods = [
        (date(2021, 1, 1), date(2021, 1, 3)),
        (date(2021, 1, 4), date(2021, 1, 9)),
    ]
    assert evaluate_expression(
        spark, dates.iso_week("b"), "a date, b date", periods
    ) == ["53", "01"]
    labels = evaluate_expression(
        spark, dates.format_period("a", "b"), "a date, b date", periods
    )
    assert labels[0] == "01.01.2021 al 03.01.2021"


def test_round_product_does_not_treat_near_ties_as_ties(spark):
    cases = [
        (Decimal(f"{sign}{whole}.{fraction}"), Decimal(factor))
        for sign in "+-"
        for whole in ("0", "999999998", "1000000000", "123456789012345678901")
        for fraction in (
            "25",
            "35",
            "5",
            "2500000000000001",
            "3499999999999999",
            "5000000000000001",
        )
        for factor in ("1", "0.5", "0.1", "-3")
    ]
    products = evaluate_expression(
        spark,
        numbers.round_product("a", "b"),
        "a decimal(37,16), b decimal(12,6)",
        cases,
    )
    assert list(map(Fraction, products)) == [
        round(Fraction(a) * Fraction(b), 1) for a, b in cases
    ]


def test_taxes_are_exact_across_full_input_range(spark):
    rng = random.Random(1)

    def random_decimal(precision: int, scale: int) -> Decimal:
        max_unscaled = 10 ** rng.choice([precision, rng.randint(1, precision)]) - 1
        return Decimal(
            rng.choice([max_unscaled, rng.randint(-max_unscaled, max_unscaled)])
        ).scaleb(-scale)

    lines = [
        (
            country,
            random_decimal(16, 4),
            random_decimal(16, 4),
            random_decimal(12, 6),
            random_decimal(7, 6),
            random_decimal(7, 6),
        )
        for country in ("PE", "MX", "CO") * 300
    ]
    schema = f"country string, a {MONEY_TYPE}, f {MONEY_TYPE}, x {EXCHANGE_RATE_TYPE}, d {RATE_TYPE}, v {RATE_TYPE}"
    taxes_df = compute_taxes(
        frame(spark, schema, lines), PROFILES, TaxInputs(*"afxdv"), "duty", "vat"
    )
    for row in collect_records(taxes_df):
        amount, fee, fx, duty_rate, vat_rate = (Fraction(row[name]) for name in "afxdv")
        duty = (amount + fee) * duty_rate
        expected = {
            "PE": (duty, (duty + amount + fee) * vat_rate),
            "MX": (duty, (duty + amount + fee) * vat_rate * fx),
            "CO": (duty * fx, (duty * fx + amount * fx + fee) * vat_rate),
        }[row["country"]]
        assert [Fraction(row["duty"]), Fraction(row["vat"])] == [
            round(tax, 1) for tax in expected
        ]


def test_get_profiles_rejects_unknown_country():
    with pytest.raises(ValueError, match="BR"):
        get_profiles(["PE", "BR"])
