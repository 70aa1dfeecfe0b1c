from decimal import Decimal

import pytest

from tallyport.functions.verdicts import (
    ClassificationMatchRule,
    TextMatchRule,
    same_and_present,
    shipment_status,
)
from tallyport.profiles import (
    ARGENTINA,
    CHILE,
    MEXICO,
    PRICE_WITHIN_TEN,
    WITHIN_THREE_PERCENT,
)
from tests.support.frames import evaluate_expression

TEXT_RULE_CASES = {
    "exact": (
        TextMatchRule(),
        [
            ("DDP", "DDP", "Error GTS"),
            ("DDP", None, "Error GTS"),
            ("DAP", "DDP", "Different"),
            (None, None, "Equal"),
            (None, "Blank", "Equal"),
            ("X", None, "Blanks in Cusres"),
            ("X", "Blank", "Blanks in Cusres"),
            ("Blank", "X", "Blanks in GTS"),
            ("usd", "USD", "Different"),
        ],
    ),
    "known pairs": (
        ARGENTINA.rules["hts"],
        [
            ("84715010900N", "84714900200J", "SYSTEM"),
            ("85285220000F", "84714900200J", "SYSTEM"),
            ("84714900200J", "84715010900N", "Different"),
        ],
    ),
    "master code": (
        ClassificationMatchRule(),
        [
            ("01234567", "1234567", "Different"),
            ("1", None, "Blanks in class"),
            (None, "1", "Blanks in GTS"),
            (None, None, "Equal"),
        ],
    ),
    "master code by value": (
        ClassificationMatchRule(by_value=True),
        [
            ("01234567", "1234567", "Equal"),
            ("123456", "123456.0", "Equal"),
            ("1234567D", "1234567", "Different"),
            ("1234E567", "1235E567", "Different"),
            ("AB", "AB", "Equal"),
        ],
    ),
    "basic": (
        same_and_present,
        [(None, None, "Blanks"), ("DDP", "DDP", "Equal"), ("a", "b", "Different")],
    ),
    "shipment": (
        shipment_status,
        [
            (None, None, "MISSING IN GTS"),
            ("91", None, "MISSING IN CUSRES"),
            ("91", "91", "EQUAL"),
        ],
    ),
}

NUMERIC_RULE_CASES = {
    "absolute": (
        PRICE_WITHIN_TEN,
        [
            ("100", "109.9", "Equal"),
            ("100", "110", "Different"),
            ("0", "5", "Zero in GTS"),
            ("0", None, "Zero in GTS"),
            ("0", "0", "Equal"),
            (None, None, "Equal"),
            (None, "0", "Blanks in GTS"),
        ],
    ),
    "relative": (
        WITHIN_THREE_PERCENT,
        [
            ("98.5", "101.5", "Equal"),
            ("100", "103.1", "Different"),
            ("0", "5", "Different"),
            ("0", "0", "Equal"),
            ("-100", "-200", "Different"),
            ("-100", "-101", "Equal"),
            ("-5", "5", "Different"),
        ],
    ),
    "Chilean quantity": (
        CHILE.rules["line_qty"],
        [("1", "10", "Equal"), ("1", "11", "Different"), ("0", "5", "Equal")],
    ),
    "Mexican duty": (
        MEXICO.rules["duty"],
        [("0", None, "Blanks in Cusres"), ("0", "5", "Zero in GTS")],
    ),
}


@pytest.mark.parametrize("name", TEXT_RULE_CASES)
def test_text_match_rules(spark, name):
    rule, cases = TEXT_RULE_CASES[name]
    actual = evaluate_expression(
        spark, rule("a", "b"), "a string, b string", [case[:2] for case in cases]
    )
    assert actual == [case[2] for case in cases]


@pytest.mark.parametrize("name", NUMERIC_RULE_CASES)
def test_numeric_match_rules(spark, name):
    rule, cases = NUMERIC_RULE_CASES[name]
    pairs = [(a and Decimal(a), b and Decimal(b)) for a, b, _ in cases]
    actual = evaluate_expression(
        spark, rule("a", "b"), "a decimal(24,1), b decimal(24,1)", pairs
    )
    assert actual == [case[2] for case in cases]
