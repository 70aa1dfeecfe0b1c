"""Incremental secret scanning of content-addressed blobs, using only Spark built-in functions.

Each file version is identified by the SHA-256 of its text. The scan store records which rule
versions have scanned each blob and the offsets of any findings; it never stores the secrets.
As a result, a text is scanned once no matter how many paths and commits contain it, later runs scan
only new texts, and changing a rule reruns only that rule on previously scanned texts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.sql import Sql, bind, case_when, literal, is_in
from tallyport.llm.corpus import ROW_KEY, replace_spans, rewrite_texts
from tallyport.llm.secret_rules import RULES, SecretRule
from tallyport.llm.workspace import Workspace
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.windows import ROWS_THROUGH_CURRENT, over
from tallyport.storage.scratch import new_scratch_folder
from tallyport.storage.store import Store

REDACTION_MARKER = "[REDACTED]"

_BLOB_ID = "unhex(sha2(coalesce(text, ''), 256))"
_SCANS_TABLE = "scans"
_NO_MATCHES = (
    "cast(array() AS array<struct<gap: int, length: int, secret_length: int>>)"
)


class SecretScanStore:
    """Scan results persisted at ``location``, which defaults to a new shared scratch directory.

    Each run commits its results atomically, so an interrupted run can be safely retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        rules: Sequence[SecretRule] = RULES,
    ):
        if not rules:
            raise ValueError("a secret scan needs at least one rule")
        self._store = Store(spark, location or new_scratch_folder(spark, "ledger"))
        self._rules = {rule.version: rule for rule in rules}

    def entries(self) -> DataFrame:
        """Return one row per scanned ``blob_id`` and ``rule_version``, with the matched ``spans``."""
        return self._store.read(_SCANS_TABLE)

    def record(self, file_versions: DataFrame) -> int:
        """Scan and store the (``text``, rule) pairs not yet recorded, and return their count."""
        texts = project(file_versions, blob_id=_BLOB_ID, text="coalesce(text, '')")
        blobs = texts.dropDuplicates(["blob_id"])
        pending_rules = f"array({', '.join(map(literal, self._rules))})"
        if _SCANS_TABLE in self._store:
            applied_rules = summarize(
                self._current(), ["blob_id"], seen="collect_set(rule_version)"
            )
            blobs = blobs.join(applied_rules, "blob_id", "left")
            pending_rules = f"array_except({pending_rules}, coalesce(seen, array()))"
        with Workspace(self._store.spark) as workspace:
            scans = workspace.keep(
                _scan(
                    with_columns(blobs, pending=pending_rules),
                    list(self._rules.values()),
                )
            )
            count = scans.count()
            if count or _SCANS_TABLE not in self._store:
                with self._store.revise() as revision:
                    revision.append(_SCANS_TABLE, scans)
        return count

    def findings(self) -> DataFrame:
        """Return one row per ``blob_id`` that matched a current rule, with all of its ``spans``."""
        matched_scans = self._current().filter("size(spans) > 0")
        return summarize(
            matched_scans, ["blob_id"], spans="sort_array(flatten(collect_list(spans)))"
        )

    def _current(self) -> DataFrame:
        return self.entries().filter(is_in("rule_version", self._rules))


def _match_sizes_expr(rule: SecretRule) -> Sql:
    """Build SQL for the lengths of each match in ``text``, its secret and the preceding gap."""
    pattern = literal(rule.pattern)
    secrets = (
        f"regexp_extract_all(text, {pattern}, {rule.group})" if rule.group else "found"
    )
    sizes = (
        "transform(found, (match, i) -> named_struct("
        "'gap', length(gaps[i]), 'length', length(match), 'secret_length', length(secrets[i])))"
    )
    bound_sizes = bind(
        "gaps", f"split(text, {pattern})", bind("secrets", secrets, sizes)
    )
    matches = f"regexp_extract_all(text, {pattern}, 0)"
    return bind("found", matches, f"if(size(found) > 0, {bound_sizes}, {_NO_MATCHES})")


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's ``pending`` rules and return scan entries, without reshuffling the blobs."""
    matches = case_when(
        *(
            (f"version = {literal(rule.version)}", _match_sizes_expr(rule))
            for rule in rules
        )
    )
    matches_per_rule = f"transform(pending, version -> struct(version, {matches}))"
    scans = project(
        blobs, "blob_id", f"inline({matches_per_rule}) AS (rule_version, found)"
    )
    scan_key = ["blob_id", "rule_version"]
    match_offsets = with_columns(
        project(scans, *scan_key, "posexplode_outer(found) AS (match_no, match)"),
        end=f"int(sum(match.gap + match.length) {over(scan_key, ['match_no'], ROWS_THROUGH_CURRENT)})",
    )

    def rule_field_expr(field: str) -> Sql:
        return case_when(
            *(
                (f"rule_version = {literal(r.version)}", literal(getattr(r, field)))
                for r in rules
            )
        )

    span = (
        f"named_struct('start', end - match.length, 'end', end, 'kind', {rule_field_expr('kind')},"
        " 'secret_start', end - match.secret_length)"
    )
    meets_min_length = f"match.secret_length >= {rule_field_expr('least_length')}"
    return summarize(
        match_offsets,
        scan_key,
        spans=f"collect_list(if({meets_min_length}, {span}, NULL))",
    )


def find_secrets(
    file_versions: DataFrame,
    scan_store: SecretScanStore | None = None,
    keys: Sequence[Sql] = ("doc_id",),
) -> DataFrame:
    """Return the ``keys``, such as path and commit, and the secret ``spans`` of each input row.

    A span has ``start``, ``end``, ``kind`` and ``secret_start``. Offsets are zero-based code points
    and ``end`` is exclusive. Spans are sorted by those fields, and spans from different rules may
    overlap. A null or empty text has no spans. Null and duplicate keys are passed through, other
    columns are ignored, and empty input produces empty output. ``scan_store`` defaults to a new
    store with the standard rules.
    """
    scan_store = scan_store or SecretScanStore(file_versions.sparkSession)
    scan_store.record(file_versions)
    blob_refs = project(
        file_versions, path=f"struct({', '.join(keys)})", blob_id=_BLOB_ID
    )
    findings = skew_safe_join(blob_refs, scan_store.findings(), ["blob_id"])
    return project(findings, "path.*", spans="coalesce(spans, array())")


def redact_secrets(
    docs: DataFrame,
    scan_store: SecretScanStore | None = None,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each secret in ``docs`` with ``marker``, preserving all rows and columns.

    Adjacent or overlapping secrets share one marker. Null texts and texts without secrets are
    unchanged.
    """
    findings = find_secrets(
        docs, scan_store, [f"{key} AS {name}" for name, key in ROW_KEY.items()]
    )
    edits = findings.filter("size(spans) > 0").dropDuplicates(list(ROW_KEY))
    secret_spans = "transform(spans, span -> named_struct('start', span.secret_start, 'end', span.end))"
    return rewrite_texts(
        docs,
        edits,
        lambda text: replace_spans(f"split({text}, '')", secret_spans, marker),
    )
