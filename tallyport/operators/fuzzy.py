"""Edit-distance joins that use signature blocking to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.storage.scratch import materialize_pass

# A string counts as short if length ** edits is within this budget.
_DELETION_BUDGET = 1024

# A segment bucket is skewed if it holds more than this many strings on both sides.
_MAX_BUCKET_SIZE = 16


def fuzzy_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_text: Sql,
    right_text: Sql,
    edits: int,
) -> DataFrame:
    """Join rows with equal ``keys`` and a Levenshtein distance up to ``edits``, adding ``distance``.

    The result may contain duplicate pairs.
    """
    candidates_df = find_candidate_pairs(
        left_df, right_df, keys, left_text, right_text, edits
    )
    scored_df = with_columns(
        candidates_df, distance=f"levenshtein({left_text}, {right_text}, {edits})"
    )
    return scored_df.filter("distance >= 0")


def find_candidate_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    left_text: Sql,
    right_text: Sql,
    edits: int,
) -> DataFrame:
    """Join rows on signatures that any two strings within edit distance ``edits`` must share.

    Short strings are joined on their variants with up to ``edits`` characters deleted. Long strings
    would have too many variants, so they are joined on segments: one of the right string's
    ``edits + 1`` segments must appear unchanged in the left string, near the same offset. A skewed
    segment, such as a common prefix, is not selective. It is removed from the strings that contain
    it, and their remainders are matched in the next iteration.
    """
    max_short_length = max(int(_DELETION_BUDGET ** (1 / edits)), edits)
    tolerances = (edits, 0)
    bucket_keys = [*keys, "_shared"]
    side_dfs = with_columns(left_df, _text=left_text, _shared="0L"), with_columns(
        right_df, _text=right_text, _shared="0L"
    )
    candidate_dfs = []
    while True:
        variant_dfs, segment_dfs = [], []
        for df, tolerance in zip(side_dfs, tolerances):
            input_cols = df.drop("_text", "_shared").columns
            variants_expr = f"explode({_deletion_variants('_text', edits)}) AS _variant"
            short_df = df.filter(f"length(_text) <= {max_short_length + tolerance}")
            variant_dfs.append(project(short_df, *input_cols, "_shared", variants_expr))
            segments_expr = f"inline({_segment_signatures('_text', edits + 1, tolerance)}) AS (_shared, _text)"
            segment_dfs.append(
                project(
                    df.filter(f"length(_text) > {max_short_length - tolerance}"),
                    *input_cols,
                    segments_expr,
                )
            )

        large_bucket_dfs = (
            summarize(df, bucket_keys, size="count(*)").filter(
                f"size > {_MAX_BUCKET_SIZE}"
            )
            for df in segment_dfs
        )
        skewed_df = materialize_pass(
            next(large_bucket_dfs).join(next(large_bucket_dfs), bucket_keys, "semi")
        )
        candidate_dfs.append(
            variant_dfs[0].join(variant_dfs[1], [*bucket_keys, "_variant"])
        )
        candidate_dfs.append(
            skew_safe_join(segment_dfs[0], skewed_df, bucket_keys, "anti")
            .drop("_text")
            .join(segment_dfs[1], bucket_keys)
        )
        if skewed_df.isEmpty():
            return union_by_name(*candidate_dfs).drop("_shared", "_variant", "_text")
        side_dfs = [
            materialize_pass(skew_safe_join(df, skewed_df, bucket_keys, "semi"))
            for df in segment_dfs
        ]


def _deletion_variants(text: Sql, edits: int) -> Sql:
    """Build an array of the distinct variants of ``text`` with up to ``edits`` characters deleted."""
    variants = f"array({text})"
    for _ in range(edits):
        single_deletions = "transform(sequence(0, length(v)), i -> concat(left(v, i), substring(v, i + 2)))"
        variants = (
            f"array_distinct(flatten(transform({variants}, v -> {single_deletions})))"
        )
    return variants


def _segment_signatures(text: Sql, num_segments: int, tolerance: int) -> Sql:
    """Build an array of segment signatures for matching ``text`` within ``tolerance`` edits.

    It covers every length and offset that the other string's ``num_segments`` segments could have.
    Each element holds a hash of the segment and the previous ``_shared`` value, followed by the
    remainder of ``text`` with that segment removed.
    """
    start = f"int(i * n DIV {num_segments}) + shift"
    end = f"int((i + 1) * n DIV {num_segments}) + shift"
    segment = f"substring({text}, {start} + 1, {end} - ({start}))"
    remainder = f"concat(left({text}, {start}), substring({text}, {end} + 1))"
    shifts = f"filter(sequence(-{tolerance}, {tolerance}), shift -> {start} >= 0)"
    signatures = f"transform({shifts}, shift -> struct(xxhash64(_shared, n, i, {segment}), {remainder}))"
    segments = f"flatten(transform(sequence(0, {num_segments - 1}), i -> {signatures}))"
    lengths = f"sequence(length({text}) - {tolerance}, length({text}) + {tolerance})"
    return f"array_distinct(flatten(transform({lengths}, n -> {segments})))"
