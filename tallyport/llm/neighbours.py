"""Approximate nearest neighbour search by inner product, using a few stable random projections.

Implements Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). The top levels of the kd-tree are fitted on a sample and
partition the vectors into cells for Spark to distribute; each task builds the lower levels. A query
searches its own cell first, and then only the cells that the chi-square test cannot prune.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyport.functions.sql import Sql
from tallyport.llm.arrays import to_list_array
from tallyport.llm.kd_tree import (
    NO_NEIGHBOUR,
    KdTree,
    RandomProjection,
    TopKSearch,
    chi_square_quantile,
    build_kd_tree,
)
from tallyport.llm.workspace import Workspace, keep
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join

# Limits on how much data is collected and broadcast. Oversized cells are split into partitions.
MAX_CELLS = 4_096
SAMPLE_ROWS = 65_536

_VECTOR_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class VectorIndex:
    """A ``table`` of all vectors keyed by partition (``part``), and each cell's partition count."""

    space: RandomProjection
    tree: KdTree
    parts_of_cell: np.ndarray
    table: DataFrame


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``norm`` for rows with an id and a finite, non-zero vector."""
    typed_df = project(
        vectors, vec_id="bigint(vec_id)", vector="cast(embedding AS array<double>)"
    )
    with_norm_df = with_columns(
        typed_df, norm="sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    )
    return with_norm_df.filter(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    )


def build_vector_index(
    vectors: DataFrame,
    projections: int = 12,
    confidence: float = 0.99,
    part_rows: int = 8_192,
) -> VectorIndex:
    """Index rows of ``vec_id`` and ``embedding`` using an even number of random ``projections``.

    A search finds each true neighbour with probability at least ``confidence``. Rows are excluded
    if the id is null, or if the vector is null or zero, has a null or non-finite component, or does
    not have the most common dimension. Each task holds about ``part_rows`` vectors.
    """
    if projections < 2 or projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "need an even number of projections and a confidence between 0 and 1"
        )
    valid_df = with_columns(filter_valid_vectors(vectors), length="size(vector)")
    dim_stats = summarize(valid_df, ["length"], size="count(*)", radius="max(norm)")
    dim, num_vectors, radius = dim_stats.orderBy(F.desc("size"), "length").first() or (
        1,
        0,
        1.0,
    )
    directions = np.random.default_rng(0).normal(size=(dim + 1, projections))
    space = RandomProjection(
        directions, radius, chi_square_quantile(confidence, projections)
    )

    @F.arrow_udf("array<double>")
    def project_vectors(column: pa.Array) -> pa.Array:
        points = space.of_candidates(_to_matrix(column, dim))
        return to_list_array(points.ravel(), np.full(len(points), projections))

    with Workspace(vectors.sparkSession) as workspace:
        valid_df = valid_df.filter(f"length = {dim}").withColumn(
            "point", project_vectors("vector")
        )
        valid_df = workspace.keep(
            with_columns(
                valid_df, draw="xxhash64(vec_id, monotonically_increasing_id())"
            )
        )
        sample = (
            valid_df.orderBy("draw")
            .limit(SAMPLE_ROWS)
            .select("point")
            .toArrow()["point"]
        )
        tree = build_kd_tree(
            _to_matrix(sample, projections), min(num_vectors / part_rows, MAX_CELLS)
        )

        @F.arrow_udf("bigint")
        def assign_cell(column: pa.Array) -> pa.Array:
            return pa.array(tree.leaf_of(_to_matrix(column, projections)))

        valid_df = valid_df.withColumn("cell", assign_cell("point"))
        cells = workspace.keep(
            summarize(valid_df, ["cell"], parts=f"ceil(count(*) / {part_rows})")
        )
        partitions_per_cell = np.zeros(len(tree.lows), np.int64)
        for cell, num_partitions in cells.collect():
            partitions_per_cell[cell] = num_partitions
        partition_expr = f"cell + {len(tree.lows)} * pmod(draw, parts)"
        table = project(
            valid_df.join(F.broadcast(cells), "cell"),
            "vec_id",
            "vector",
            part=partition_expr,
        )
        return VectorIndex(space, tree, partitions_per_cell, keep(table))


def find_nearest_neighbours(
    queries: DataFrame,
    index: VectorIndex,
    k: int,
    block_rows: int = 1_024,
    leaf_size: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` must have ``vec_id`` and ``embedding``; queries that would be invalid for the index
    produce no rows. A query never matches a candidate with the same id, ties are broken by lower
    id, and scores are exact. Duplicate query ids are searched once, using the greatest vector, while
    duplicate candidates are each listed. Other columns are ignored, and the result is empty if there
    are no queries or no candidates.
    """
    dim = len(index.space.directions) - 1
    valid_queries = filter_valid_vectors(queries).filter(f"size(vector) = {dim}")
    search_fn = partial(_search_block, space=index.space, k=k, leaf_size=leaf_size)

    def search_partitions(
        routed_queries: DataFrame, *prior_results: DataFrame
    ) -> DataFrame:
        """Split each partition's queries into blocks, and search a replica of the partition per block."""
        block_counts = summarize(
            routed_queries, ["part"], blocks=f"ceil(count(*) / {block_rows})"
        )
        query_side, index_side = (
            skew_safe_join(df, block_counts, ["part"], "inner")
            for df in (routed_queries, index.table)
        )
        query_side = _group_by_block(
            query_side, "1 + pmod(xxhash64(vec_id), blocks)", "floor"
        )
        cogrouped = query_side.cogroup(
            _group_by_block(index_side, "explode(sequence(1L, blocks))")
        )
        matches = cogrouped.applyInArrow(
            search_fn, "query_id bigint, vec_id bigint, score double"
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        ranked = project(
            union_by_name(matches, *prior_results),
            "query_id",
            f"{rank_expr} AS rank",
            "vec_id",
            "score",
        )
        return ranked.filter(f"rank <= {k}")

    with Workspace(queries.sparkSession) as workspace:
        unique_queries = workspace.keep(
            summarize(valid_queries, ["vec_id"], vector="max(vector)")
        )
        neg_inf = "double('-inf')"
        own_cell_results = workspace.keep(
            search_partitions(
                workspace.keep(
                    _route(with_columns(unique_queries, floor=neg_inf), index, True)
                )
            )
        )
        min_scores = project(
            own_cell_results.filter(f"rank = {k}"), vec_id="query_id", floor="score"
        )
        bounded_queries = with_columns(
            unique_queries.join(min_scores, "vec_id", "left"),
            floor=f"coalesce(floor, {neg_inf})",
        )
        return keep(
            search_partitions(
                workspace.keep(_route(bounded_queries, index, False)), own_cell_results
            )
        )


def _group_by_block(df: DataFrame, block_expr: Sql, *extra_columns: str) -> GroupedData:
    return project(
        df, "part", "vec_id", "vector", *extra_columns, block=block_expr
    ).groupBy("part", "block")


def _route(queries: DataFrame, index: VectorIndex, is_first_pass: bool) -> DataFrame:
    """Return one row per query and partition (``part``) to search.

    The first pass covers only the first partition of the query's own cell. The second covers all
    other partitions whose cell is within the search radius.
    """
    space = index.space
    tree = index.tree
    partitions_per_cell = index.parts_of_cell

    def select_cells(vectors: np.ndarray, min_scores: np.ndarray) -> pa.Array:
        query_points = space.of_queries(vectors)
        is_own_cell = tree.leaf_of(query_points)[:, None] == np.arange(
            len(partitions_per_cell)
        )
        squared_radii = space.reach(np.linalg.norm(vectors, axis=1), min_scores)
        if is_first_pass:
            start, end = 0 * is_own_cell, 1 * is_own_cell
        else:
            within_radius = (
                tree.squared_distances(query_points) <= squared_radii[:, None]
            )
            start = 1 * is_own_cell
            end = partitions_per_cell * within_radius
        is_selected = end > start
        fields = {
            "cell": np.nonzero(is_selected)[1],
            "first": start[is_selected],
            "end": end[is_selected],
        }
        cells = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return to_list_array(cells, is_selected.sum(axis=1))

    @F.arrow_udf("array<struct<cell: bigint, first: bigint, end: bigint>>")
    def select_cells_udf(column: pa.Array, min_scores: pa.Array) -> pa.Array:
        vectors = _to_matrix(column, len(space.directions) - 1)
        split_indices = range(_VECTOR_BATCH_SIZE, len(vectors), _VECTOR_BATCH_SIZE)
        chunks = zip(
            np.split(vectors, split_indices),
            np.split(min_scores.to_numpy(), split_indices),
        )
        return pa.concat_arrays([select_cells(*chunk) for chunk in chunks])

    routed = queries.select(
        "*", F.inline_outer(select_cells_udf("vector", "floor"))
    ).dropna(subset="cell")
    partition_expr = f"explode(transform(sequence(first, end - 1), n -> cell + {len(partitions_per_cell)} * n))"
    return project(routed, "vec_id", "vector", "floor", part=partition_expr)


def _search_block(
    queries: pa.Table,
    candidates: pa.Table,
    *,
    space: RandomProjection,
    k: int,
    leaf_size: int,
) -> pa.Table:
    dim = len(space.directions) - 1
    query_ids = queries["vec_id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    search = TopKSearch(query_ids, _to_matrix(queries["vector"], dim), min_scores, k)
    if len(queries) and len(candidates):
        vectors = _to_matrix(candidates["vector"], dim)
        search.run(candidates["vec_id"].to_numpy(), vectors, space, leaf_size)
    is_match = search.neighbours != NO_NEIGHBOUR
    columns = (
        np.repeat(query_ids, is_match.sum(axis=1)),
        search.neighbours[is_match],
        search.scores[is_match],
    )
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, dim)
