"""All credentials in this module are fake test data."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest

from tallyport.llm.queries import secret_findings
from tallyport.llm.secret_rules import BASE_RULES
from tallyport.llm.secret_scan import SecretScanStore, find_secrets, redact_secrets
from tests.llm.plain import make_corpus, find_secret_spans
from tests.support.frames import to_multiset, frame, collect_records
from tests.support.tables import read_table

pytestmark = pytest.mark.side_by_side

HEX_DIGITS = "0123456789abcdef"
ACCESS_KEY_PREFIX = "AKIA" + "X" * 14
FRAGMENTS = [
    *("password", "PassWd", "api_key", "APIKEY", "toKen", "ſecret", "secret"),
    *("=", " : ", '"', "'", " ", "\n", "😀", "é", "short", "long-enough.1", "AKIA"),
    *(
        HEX_DIGITS,
        HEX_DIGITS[1:],
        ACCESS_KEY_PREFIX,
        ACCESS_KEY_PREFIX[:-1],
        "token=",
        "token=token=",
    ),
]


def collect_spans_by_key(findings) -> dict:
    rows = ((row.pop("spans"), *row.values()) for row in collect_records(findings))
    return {
        tuple(key): [(s["kind"], s["start"], s["end"]) for s in spans]
        for spans, *key in rows
    }


def test_spans_match_reference_scan(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(600)]
    texts += [None, "", HEX_DIGITS, f"😀 {HEX_DIGITS} " * 30_000, "f" * 500_000]
    actual = collect_spans_by_key(find_secrets(make_corpus(spark, enumerate(texts))))
    assert actual == {
        (doc_id,): find_secret_spans(text) for doc_id, text in enumerate(texts)
    }


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, tmp_path):
    def open_store(*rules) -> SecretScanStore:
        return SecretScanStore(spark, str(tmp_path), rules or BASE_RULES)

    history = [("a", 1, HEX_DIGITS), ("copy", 1, HEX_DIGITS), ("a", 2, "removed")]
    initial_df = frame(spark, "path string, commit int, text string", history)
    updated_df = initial_df.union(
        frame(
            spark,
            initial_df.schema.toDDL(),
            [("b", 3, ACCESS_KEY_PREFIX), ("a", 3, HEX_DIGITS)],
        )
    )
    assert [
        open_store().record(versions)
        for versions in (initial_df, initial_df, updated_df)
    ] == [6, 0, 3]
    assert collect_spans_by_key(
        find_secrets(updated_df, open_store(), ["path", "commit"])
    ) == {
        **dict.fromkeys([("a", 1), ("copy", 1), ("a", 3)], [("hex", 0, 16)]),
        ("a", 2): [],
        ("b", 3): [("access", 0, 18)],
    }

    strict_store = open_store(*BASE_RULES[:2], replace(BASE_RULES[2], least_length=17))
    assert strict_store.record(updated_df) == 3
    findings = find_secrets(updated_df, strict_store, ["path"]).filter(
        "size(spans) > 0"
    )
    assert to_multiset(findings, "path") == {("b",): 1}
    assert HEX_DIGITS not in str(strict_store.entries().collect())


def test_redaction_removes_all_secrets_and_preserves_other_content(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ\n-----END RSA PRIVATE KEY-----"
    )
    tokens = [
        "ghp_" + "Z" * 36,
        "xoxb-1-" + "Z" * 10,
        "AIza" + "Z" * 35,
        "eyJZZZZZZZZ." * 2 + "Z" * 8,
    ]
    cases = [
        (None, f'😀 token = "{HEX_DIGITS}" é', '😀 token = "[REDACTED]" é'),
        (None, f"{ACCESS_KEY_PREFIX}{HEX_DIGITS}", "[REDACTED]"),
        *[
            (
                1,
                f"see {private_key}, db://me:hunter2@host",
                "see [REDACTED], db://me:[REDACTED]@host",
            )
        ]
        * 2,
        (1, " ".join(tokens), " ".join(["[REDACTED]"] * 4)),
        (2, f"{HEX_DIGITS} x " * 20_000, "[REDACTED] x " * 20_000),
        *((3, text, text) for text in (None, "", "password = short")),
    ]
    input_df, expected_df = (
        make_corpus(spark, [(case[0], case[text_index]) for case in cases]).selectExpr(
            "*", "length(text) AS n_chars"
        )
        for text_index in (1, 2)
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes and to_multiset(
        redacted_df
    ) == to_multiset(expected_df)
    assert find_secrets(expected_df).filter("size(spans) > 0").isEmpty()


def test_sample_findings_match_reference_scan(spark, sample):
    def build_expected_row(doc_id: int, spans: list[tuple]) -> tuple:
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (serialized.count(rule.kind) for rule in BASE_RULES)
        return doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized

    expected = (
        build_expected_row(doc["doc_id"], find_secret_spans(doc["text"]))
        for doc in read_table(sample, "documents")
    )
    assert to_multiset(secret_findings(spark, sample)) == to_multiset(expected)
