"""Cluster near-duplicate documents with a Chosen Path similarity join.

Identical shingle sets are deduplicated first, so exact duplicates cost only one row each. The trees
then generate candidates from small sketches, and only candidate documents are read again to compute
their full shingle sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyport.llm.chosen_path import ChosenPathForest, find_candidate_groups
from tallyport.llm.corpus import ROW_KEY, semi_join_by_row_key, anti_join_by_row_key
from tallyport.llm.linking import find_connected_components
from tallyport.llm.shingles import compute_minhash_tokens, set_id, compute_shingle_sets
from tallyport.llm.tasks import Rows, batch_by_bytes, map_rows, to_utf8_bytes
from tallyport.llm.workspace import Workspace, keep
from tallyport.operators.frames import with_columns, project, summarize
from tallyport.operators.joins import skew_safe_join

SHINGLE_SIZE = 5

_SKETCH_SCHEMA = "n_shingles bigint, set_id binary, roots array<bigint>, sketch binary"

# Orders row keys by id, with null ids last.
_ROW_ORDER_KEY = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"


def find_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    width: int = SHINGLE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Each document is represented by its set of ``width``-word shingles, after splitting on ASCII
    whitespace and lowercasing A-Z; a shorter text is a single shingle. Two documents are linked if
    the Jaccard similarity of their full sets is at least the forest's threshold. ``component_id``
    is the lowest id in the connected component, and ``kept`` marks the document with that id.

    Texts that are null or have no words are never linked. Null and duplicate ids are passed
    through, and ``component_id`` is null only if every id in the component is null. Other columns
    are ignored, and empty input produces empty output.
    """
    with Workspace(docs.sparkSession) as workspace:
        components = _assign_components(docs, forest, width, workspace)
        output_columns = {
            "component_id": "keeper.doc_id",
            "kept": "doc_id <=> keeper.doc_id",
        }
        return keep(project(components, "doc_id", "n_shingles", **output_columns))


def drop_near_duplicates(
    docs: DataFrame,
    forest: ChosenPathForest = ChosenPathForest(),
    width: int = SHINGLE_SIZE,
) -> DataFrame:
    """Return exactly one row, with all its columns, per component of ``find_near_duplicates``.

    This holds even if the lowest id is null or duplicated, or if the entire row is.
    """
    with Workspace(docs.sparkSession) as workspace:
        components = _assign_components(docs, forest, width, workspace)
        key_stats = summarize(
            components,
            ROW_KEY,
            stays=f"any(keeper = {_ROW_ORDER_KEY})",
            copies="count(*)",
        )
        duplicate_keys = keep(key_stats.filter("NOT stays OR copies > 1"))
    unique_docs = anti_join_by_row_key(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_by_row_key(docs, repeated_keys).dropDuplicates(["doc_id", "text"])
    )


def _assign_components(
    docs: DataFrame, forest: ChosenPathForest, width: int, workspace: Workspace
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``keeper``, the key of its component's representative."""
    texts = project(docs, **ROW_KEY, text="text").withColumn(
        "text", to_utf8_bytes("text")
    )
    sketch_fn = partial(_compute_sketches, width=width, trees=forest.trees)
    sketches = workspace.keep(
        map_rows(texts, sketch_fn, f"doc_id bigint, text_hash bigint, {_SKETCH_SCHEMA}")
    )
    set_aggs = {
        name: f"any_value({name})" for name in ("n_shingles", "roots", "sketch")
    }
    distinct_sets = workspace.keep(
        summarize(
            sketches.filter("n_shingles > 0"),
            ["set_id"],
            holder=f"min({_ROW_ORDER_KEY})",
            **set_aggs,
        )
    )

    set_keys = distinct_sets.select("set_id", "n_shingles", "holder")
    groups = workspace.keep(
        skew_safe_join(
            find_candidate_groups(distinct_sets, forest, workspace),
            set_keys,
            ["set_id"],
            "inner",
        )
    )
    candidate_texts = semi_join_by_row_key(
        docs, groups.select("holder.*").distinct()
    ).select(to_utf8_bytes("text"))
    shingle_sets = map_rows(
        candidate_texts,
        partial(_serialize_shingle_sets, width=width),
        "set_id binary, shingles binary",
    )
    shingle_sets = workspace.keep(shingle_sets.dropDuplicates(["set_id"]))
    roots = find_connected_components(
        groups.drop("holder"),
        shingle_sets,
        forest.threshold,
        forest.leaf_size,
        workspace,
    )

    labelled = skew_safe_join(
        set_keys, project(roots, "root", set_id="node"), ["set_id"]
    )
    labelled = with_columns(labelled, root="coalesce(root, set_id)")
    representatives = skew_safe_join(
        labelled, summarize(labelled, ["root"], keeper="min(holder)"), ["root"]
    )
    return project(
        skew_safe_join(
            sketches, representatives.select("set_id", "keeper"), ["set_id"]
        ),
        *ROW_KEY,
        "n_shingles",
        keeper=f"coalesce(keeper, {_ROW_ORDER_KEY})",
    )


def _with_shingles(rows: Rows, width: int) -> Iterator[tuple[tuple, np.ndarray]]:
    """Yield each row's leading fields and the shingles of its last field, the text."""
    for batch in batch_by_bytes(rows):
        yield from zip(
            (row[:-1] for row in batch),
            compute_shingle_sets([row[-1] for row in batch], width),
        )


def _compute_sketches(rows: Rows, width: int, trees: int) -> Rows:
    for key, shingles in _with_shingles(rows, width):
        if len(shingles):
            yield *key, len(shingles), set_id(shingles), *compute_minhash_tokens(
                shingles, trees
            )
        else:
            yield *key, 0, None, None, None


def _serialize_shingle_sets(rows: Rows, width: int) -> Rows:
    return (
        (set_id(shingles), shingles.tobytes())
        for _, shingles in _with_shingles(rows, width)
    )
