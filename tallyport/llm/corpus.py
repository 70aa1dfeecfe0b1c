"""Helpers for keying, sampling, filtering and rewriting the rows of a corpus."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.sql import Sql, bind, literal
from tallyport.operators.frames import project, summarize
from tallyport.operators.joins import skew_safe_join

# IDs may be null or duplicated, so the row key combines the ID with a hash of the text.
ROW_KEY = {"doc_id": "bigint(doc_id)", "text_hash": "xxhash64(text)"}

# Maximum number of row keys (16 bytes each) to broadcast. Larger key sets use a shuffle join.
MOST_BROADCAST_KEYS = 500_000


def semi_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose row key is in the materialized table ``keys``."""
    return _filter_by_key(docs, keys, "semi")


def anti_join_by_row_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose row key is not in the materialized table ``keys``."""
    return _filter_by_key(docs, keys, "anti")


def _filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = keys.select(*ROW_KEY)
    if keys.count() <= MOST_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return skew_safe_join(
        _wrap_in_struct(docs), keys, list(ROW_KEY), how, nulls_match=True
    ).select("document.*")


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct alongside its row key to avoid column name collisions."""
    return project(docs, document="struct(*)", **ROW_KEY)


def rewrite_texts(
    docs: DataFrame, edits: DataFrame, edit_fn: Callable[[Sql], Sql]
) -> DataFrame:
    """Apply ``edit_fn`` to the text of the rows in ``docs`` that have ``spans`` in ``edits``.

    ``edits`` has one row per row key. If present, ``n_chars`` is updated to match the new text.
    """
    joined_df = skew_safe_join(
        _wrap_in_struct(docs), edits, list(ROW_KEY), nulls_match=True
    )
    edited_df = project(
        joined_df,
        "document",
        new=f"if(size(spans) > 0, {edit_fn('document.text')}, NULL)",
    )
    document = F.col("document")
    for column, expr in {"text": "new", "n_chars": "length(new)"}.items():
        if column in docs.columns:
            new_value = F.expr(expr).cast(docs.schema[column].dataType)
            document = document.withField(
                column, F.coalesce(new_value, f"document.{column}")
            )
    return edited_df.select(F.inline(F.array(document)))


def covered_positions(spans: Sql) -> Sql:
    """Return the distinct positions covered by an array of non-empty [start, end) ``spans``."""
    return f"array_distinct(flatten(transform({spans}, s -> sequence(s.start, s.end - 1))))"


def replace_spans(units: Sql, spans: Sql, marker: str) -> Sql:
    """Concatenate ``units``, replacing each contiguous range ``spans`` cover with ``marker``."""
    follows_gap = "place > coalesce(get(kept, k - 1), -1) + 1"
    fragment = f"concat(if({follows_gap}, {literal(marker)}, ''), coalesce(get(units, int(place)), ''))"
    uncovered_positions = (
        f"array_except(sequence(0, size(units)), {covered_positions(spans)})"
    )
    joined_text = f"array_join(transform(kept, (place, k) -> {fragment}), '')"
    return bind("units", units, bind("kept", uncovered_positions, joined_text))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts with a ``label``, deterministically by ``doc_id``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1; other rows and null texts are ignored.
    Conflicting labels are averaged. An ID with several texts uses the one that sorts first.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND double(label) IN (0, 1)")
    mean_labels = summarize(valid_labels, ["doc_id"], label="avg(double(label))")
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    deduplicated_docs = summarize(labelled_docs, ["doc_id", "label"], text="min(text)")
    return summarize(
        deduplicated_docs, ["text"], doc_id="min(doc_id)", label="avg(label)"
    )
