import numpy as np
import pytest

from tallyport.llm.kd_tree import (
    RandomProjection,
    TopKSearch,
    chi_square_quantile,
    build_kd_tree,
)
from tallyport.llm.neighbours import build_vector_index, find_nearest_neighbours
from tallyport.llm.queries import embedding_neighbours
from tests.support.frames import to_multiset, frame
from tests.support.tables import read_table


def make_vectors(spark, rows):
    df = frame(spark, "vec_id bigint, embedding array<double>", rows)
    return df.selectExpr(
        "*", *(f"0 AS {name}" for name in ("score", "part", "norm", "vector"))
    )


def brute_force_neighbours(rows, query_stride: int, k: int) -> list[tuple]:
    ids, matrix = map(np.array, zip(*rows))
    results = []
    for query in np.flatnonzero(ids % query_stride == 0):
        scores = (matrix * matrix[query]).cumsum(axis=1)[:, -1]
        nearest = [row for row in np.lexsort((ids, -scores)) if ids[row] != ids[query]][
            :k
        ]
        results += [
            (ids[query], rank, ids[n], float(scores[n]))
            for rank, n in enumerate(nearest, 1)
        ]
    return results


def recall(actual, expected: list[tuple]) -> float:
    relevant = to_multiset(
        (query, neighbour, score) for query, _, neighbour, score in expected
    )
    assert to_multiset(actual, "query_id", "rank") == to_multiset(
        row[:2] for row in expected
    )
    return (
        to_multiset(actual, "query_id", "vec_id", "score") & relevant
    ).total() / relevant.total()


@pytest.mark.side_by_side
def test_recall_across_partitions_with_varying_norms_and_duplicate_skew(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, 16))[rng.integers(0, 12, 1_500)] + rng.normal(
        0, 0.3, (1_500, 16)
    )
    matrix *= rng.uniform(0.5, 1, (1_500, 1))
    matrix[::3] = 1.5 * matrix[0]
    rows = list(enumerate(matrix.tolist()))
    index = build_vector_index(make_vectors(spark, rows), part_rows=100)
    assert max(
        to_multiset(index.table, "part").values()
    ) < 150 and index.table.count() == len(rows)
    actual = find_nearest_neighbours(
        make_vectors(spark, rows[::10]), index, 8, block_rows=40, leaf_size=16
    )
    expected = brute_force_neighbours(rows, 10, 8)
    assert recall(actual, expected) > 0.97
    assert to_multiset(actual.filter("query_id = 30")) == to_multiset(
        row for row in expected if row[0] == 30
    )


@pytest.mark.side_by_side
def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [(4, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0]), (1, [-2.0, 1.0])]
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = make_vectors(spark, [*valid, *enumerate(invalid, 5), (None, [1.0, 1.0])])
    actual = find_nearest_neighbours(df.union(df), build_vector_index(df), 20)
    assert to_multiset(actual) == to_multiset(brute_force_neighbours(valid, 1, 20))


def test_early_termination_prunes_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(0)
    matrix = np.repeat(rng.normal(size=(100, 32)), 40, axis=0) + rng.normal(
        0, 0.1, (4_000, 32)
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    projection = RandomProjection(
        rng.normal(size=(33, 8)), 1.0, chi_square_quantile(0.99, 8)
    )
    ids = np.arange(4_000)
    search = TopKSearch(ids[::40], matrix[::40], np.full(100, -np.inf), 10)
    search.run(ids, matrix, projection, leaf_size=32)
    expected = np.reshape(
        [row[2] for row in brute_force_neighbours(list(enumerate(matrix)), 40, 10)],
        (100, 10),
    )
    assert np.isin(search.neighbours, expected).mean() > 0.97
    assert search.verified < 0.05 * 100 * 4_000


def test_points_lie_within_leaf_bounding_box():
    points = np.random.default_rng(0).integers(0, 3, (500, 3)).astype(float)
    tree = build_kd_tree(points, 50)
    assert len(tree.lows) == 64
    assert not tree.squared_distances(points)[
        np.arange(500), tree.leaf_of(points)
    ].any()


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


@pytest.mark.side_by_side
def test_recall_on_sample(spark, sample):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_table(sample, "embeddings")
    ]
    assert (
        recall(
            embedding_neighbours(spark, sample), brute_force_neighbours(rows, 20, 20)
        )
        > 0.95
    )
