"""Detect and remove benchmark contamination in a corpus using only built-in Spark functions.

The benchmark's word n-grams are broadcast and joined to every document n-gram by hash. Each match
is then verified against the actual words to rule out hash collisions. Only matches are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyport.functions.sql import Sql, literal
from tallyport.llm.corpus import (
    ROW_KEY,
    covered_positions,
    replace_spans,
    rewrite_texts,
    anti_join_by_row_key,
)
from tallyport.llm.workspace import Workspace, keep
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD = 0.05

# A larger benchmark is split into chunks of this size, and the corpus is scanned once per chunk.
BROADCAST_THRESHOLD_BYTES = 64 << 20

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_BYTES_PER_VALUE = 16


def _tokenize(text: Sql) -> Sql:
    lowercased = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, {literal(_WORD_PATTERN)}, 0)"


def _ngram_args(width: int) -> Sql:
    """Build a SQL argument list of the ``width`` words from ``start``, null if out of bounds."""
    return ", ".join(f"get(words, start + {offset})" for offset in range(width))


def _explode_words(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per word, with its index ``start`` and the text's full ``words`` array."""
    tokenized = project(df, *passthrough_cols, words=_tokenize("text"))
    return project(
        tokenized,
        *passthrough_cols,
        "words",
        "posexplode_outer(words) AS (start, word)",
    ).drop("word")


def _build_benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct n-gram with its ``hash``, ``length`` and the ``items`` containing it."""
    positions = _explode_words(benchmark, "item_id")
    ngrams = project(
        positions.filter(f"start <= greatest(size(words) - {width}, 0)"),
        "item_id",
        hash=f"xxhash64({_ngram_args(width)})",
        phrase=f"concat_ws(' ', {_ngram_args(width)})",
        length=f"least(size(words), {width})",
    )
    return summarize(ngrams, ["hash", "phrase", "length"], items="collect_set(item_id)")


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return the word spans that match ``ngrams``, and their benchmark items, per row key."""
    positions = _explode_words(project(docs, "text", **ROW_KEY), *ROW_KEY)
    hashes = ", ".join(f"xxhash64({_ngram_args(length)})" for length in lengths)
    probes = with_columns(positions, hash=f"explode(array({hashes}))")
    verified = probes.join(F.broadcast(ngrams), "hash").filter(
        "array_join(slice(words, start + 1, length), ' ') = phrase"
    )
    return summarize(
        with_columns(verified, n_words="bigint(size(words))"),
        [*ROW_KEY, "n_words"],
        spans="collect_set(named_struct('start', start, 'end', start + length))",
        items="array_distinct(flatten(collect_set(items)))",
    )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Return the row key, matched spans and items of each document with a benchmark n-gram.

    ``benchmark`` has ``item_id`` and ``text``. An n-gram is ``width`` consecutive words of an item,
    or all words of a shorter item; an item without words has none. An item with a null id can match
    but is omitted from ``items``. ``spans`` are zero-based word offsets with an exclusive end.
    """
    with Workspace(docs.sparkSession) as workspace:
        ngrams = workspace.keep(_build_benchmark_ngrams(benchmark, width))
        size_bytes, lengths = ngrams.selectExpr(
            f"sum(octet_length(phrase) + {_BYTES_PER_VALUE} * (4 + size(items)))",
            "sort_array(collect_set(length))",
        ).first()
        num_chunks = math.ceil((size_bytes or 1) / broadcast_bytes)
        chunks = (
            ngrams.filter(f"pmod(hash, {num_chunks}) = {chunk_id}")
            for chunk_id in range(num_chunks)
        )
        matches = union_by_name(
            *(
                workspace.keep(_find_ngram_matches(docs, chunk, lengths or [width]))
                for chunk in chunks
            )
        )
        overlaps = summarize(
            matches,
            [*ROW_KEY, "n_words"],
            spans="sort_array(flatten(collect_list(spans)))",
            items="sort_array(array_distinct(flatten(collect_list(items))))",
        )
        return keep(
            with_columns(overlaps, n_hit=f"bigint(size({covered_positions('spans')}))")
        )


def _is_contaminated(threshold: float) -> Sql:
    return f"coalesce(n_hit >= {threshold}BD * n_words, false)"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    threshold: float = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Return benchmark contamination metrics for each row of ``docs``.

    ``n_hit`` counts the words covered by ``spans``, which match n-grams of the listed ``items``. A
    row is ``contaminated`` if it has a match and ``n_hit / n_words`` is at least ``threshold``.
    Null or empty text has no words, and an empty benchmark matches nothing. Null and duplicate ids
    are preserved, duplicate items count once, other columns are ignored, and empty input returns
    an empty result.
    """
    overlaps = find_overlaps(docs, benchmark, width).drop("n_words")
    n_words = f"bigint(regexp_count(coalesce(text, ''), {literal(_WORD_PATTERN)}))"
    word_counts = project(docs, **ROW_KEY, n_words=n_words)
    return project(
        skew_safe_join(word_counts, overlaps, list(ROW_KEY), nulls_match=True),
        "doc_id",
        "n_words",
        n_hit="coalesce(n_hit, 0)",
        spans="coalesce(spans, array())",
        items="coalesce(items, array())",
        contaminated=_is_contaminated(threshold),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = NGRAM_SIZE,
    threshold: float = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, keeping all columns."""
    return anti_join_by_row_key(
        docs, find_overlaps(docs, benchmark, width).filter(_is_contaminated(threshold))
    )


def redact_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, width: int = NGRAM_SIZE, marker: str = "\n"
) -> DataFrame:
    """Replace each run of matched words with ``marker``, keeping all rows and columns of ``docs``.

    Separators that follow a matched word are removed with it. Null and unmatched texts are
    unchanged.
    """
    token_pattern = literal(rf"\G[{_SEPARATORS}]*+{_WORD_PATTERN}[{_SEPARATORS}]*+")

    def redact(text: Sql) -> Sql:
        return replace_spans(
            f"regexp_extract_all({text}, {token_pattern}, 0)", "spans", marker
        )

    return rewrite_texts(docs, find_overlaps(docs, benchmark, width), redact)
