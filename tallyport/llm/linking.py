"""Cluster shingle sets by exact Jaccard similarity within groups, without materialising all pairs.

Each task compares all sets in one bounded-size tile and returns only a spanning forest of the
matches. A group too large for one tile is first hash-partitioned into several. This connects most
of a near-duplicate cluster, since each tree partitions it differently. Sets that are already
connected need no further comparison, so only the remaining outliers are then compared with the
whole cluster, again tile by tile. Before that pass, counting the shingles unique to each set prunes
sets that only share a template.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyport.llm.arrays import label_connected_components
from tallyport.llm.shingles import compute_intersection_sizes
from tallyport.llm.tasks import Rows, map_groups
from tallyport.llm.workspace import Workspace
from tallyport.operators.components import lowest_connected
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join

# A set with more shingles than this occupies more than one slot in a tile.
_SHINGLES_PER_SLOT = 1_024


def find_connected_components(
    groups: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    tile_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Map each set (``node``) to the lowest set id (``root``) in its connected component.

    Edges join similar sets in the same group. ``groups`` has ``group``, ``set_id`` and
    ``n_shingles``, and ``shingle_sets`` has the ``shingles`` of each ``set_id``. Sets that are
    their own ``root`` are omitted.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        with_shingles = skew_safe_join(tiles, shingle_sets, ["set_id"], "inner").select(
            "tile", "label", "shingles"
        )
        find_tile_edges = partial(
            _find_spanning_edges, threshold=Fraction(str(threshold))
        )
        return map_groups(with_shingles, find_tile_edges, "node binary, root binary")

    num_tiles = f"ceil(sum(places) / {tile_size})"
    members = with_columns(
        groups, places=f"greatest(n_shingles / {_SHINGLES_PER_SLOT}, 1)"
    )
    members = skew_safe_join(
        members, summarize(members, ["group"], tiles=num_tiles), ["group"], "inner"
    )
    members = workspace.keep(members)
    tile_id = "xxhash64(group, pmod(xxhash64(group, set_id), tiles))"
    tiled = project(members, "set_id", label="set_id", tile=tile_id)
    roots = lowest_connected(find_edges(tiled), "node", "root")

    multi_tile_members = members.filter("tiles > 1")
    if multi_tile_members.isEmpty():
        return roots
    clusters = workspace.keep(
        _merge_groups_and_flag_outliers(multi_tile_members, roots)
    )
    if clusters.filter("is_stray").isEmpty():
        return roots
    grids = workspace.keep(_build_comparison_grids(clusters, shingle_sets, threshold))
    extra_edges = workspace.keep(find_edges(_split_into_tiles(grids, tile_size)))
    return (
        roots
        if extra_edges.isEmpty()
        else lowest_connected(union_by_name(roots, extra_edges), "node", "root")
    )


def _merge_groups_and_flag_outliers(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Merge groups that have the same largest component, and flag sets outside it as outliers."""
    labelled = skew_safe_join(
        members, project(roots, "root", set_id="node"), ["set_id"]
    )
    labelled = with_columns(labelled, label="coalesce(root, set_id)")
    component_sizes = summarize(labelled, ["group", "label"], size="count(*)")
    largest = summarize(
        component_sizes, ["group"], crowd="min_by(label, struct(-size, label))"
    )
    flagged = with_columns(
        skew_safe_join(labelled, largest, ["group"], "inner"), is_stray="label != crowd"
    )
    return flagged.select(
        "crowd", "set_id", "label", "n_shingles", "places", "is_stray"
    ).distinct()


def _build_comparison_grids(
    clusters: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Build two grids per cluster whose row-column pairs cover every possible outlier match.

    A shingle unique to one set cannot be in any intersection. At threshold t, the fraction of
    unique shingles is at most 1 - t for any matching set, and at most (1 - t) / (1 + t) for the
    smaller set of a matching pair.
    """
    cluster_sets = shingle_sets.join(clusters, "set_id", "semi")
    occurrences = cluster_sets.select(
        "set_id", F.explode_outer(_unpack_shingles("shingles")).alias("shingle")
    )
    unique_shingles = summarize(
        occurrences, ["shingle"], sets="count(*)", set_id="min(set_id)"
    ).filter("sets = 1")
    with_counts = skew_safe_join(
        clusters, summarize(unique_shingles, ["set_id"], own="count(*)"), ["set_id"]
    )

    num_unique = "coalesce(own, 0)"
    max_unique = f"(1 - {threshold}BD) * n_shingles"
    candidates = with_counts.filter(f"{num_unique} <= {max_unique}")
    flagged = with_columns(
        candidates, may_be_smaller=f"{num_unique} * (1 + {threshold}BD) <= {max_unique}"
    )
    grid_specs = (
        "xxhash64(crowd, 1), is_stray AND may_be_smaller, true",
        "xxhash64(crowd, 2), is_stray AND NOT may_be_smaller, may_be_smaller AND NOT is_stray",
    )
    stack_expr = f"stack(2, {', '.join(grid_specs)}) AS (grid, in_rows, in_columns)"
    return project(flagged, "set_id", "label", "places", stack_expr).filter(
        "in_rows OR in_columns"
    )


def _unpack_shingles(col_name: str) -> Column:
    def unpack_batch(packed_sets: pa.Array) -> pa.Array:
        shingle_sets = [
            np.frombuffer(packed, np.int64) for packed in packed_sets.to_pylist()
        ]
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    return F.arrow_udf(unpack_batch, "array<bigint>")(col_name)


def _split_into_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Split each grid into tiles, replicating each set across a tile row, a tile column or both."""
    shapes = summarize(
        members,
        ["grid"],
        height=f"ceil(sum(if(in_rows, places, 0)) / {tile_size})",
        width=f"ceil(sum(if(in_columns, places, 0)) / {tile_size})",
    )
    row, column = (
        f"pmod(xxhash64(set_id), {dimension}) + 1" for dimension in ("height", "width")
    )
    row_tiles = f"transform(sequence(1L, width), x -> xxhash64(grid, {row}, x))"
    column_tiles = f"transform(sequence(1L, height), y -> xxhash64(grid, y, {column}))"
    tiles = f"array_union(if(in_rows, {row_tiles}, array()), if(in_columns, {column_tiles}, array()))"
    return project(
        skew_safe_join(
            members, shapes.filter("height > 0 AND width > 0"), ["grid"], "inner"
        ),
        "set_id",
        "label",
        tile=f"explode({tiles})",
    )


def _find_spanning_edges(_: int, members: Rows, threshold: Fraction) -> Rows:
    """Return edges from each set's label to the lowest label in its component within one tile."""
    labels, packed_sets = zip(*sorted(members))
    intersection_sizes = compute_intersection_sizes(
        [np.frombuffer(packed, np.uint64) for packed in packed_sets]
    )
    union_sizes = (
        np.add.outer(intersection_sizes.diagonal(), intersection_sizes.diagonal())
        - intersection_sizes
    )
    roots = label_connected_components(
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    return sorted(
        {
            (label, labels[root])
            for label, root in zip(labels, roots)
            if label != labels[root]
        }
    )
