import random
from collections import defaultdict
from unittest.mock import Mock

import pytest
from hypothesis import given, strategies
from hypothesis import settings as trials

from tallyport.operators import nearest
from tallyport.operators.frames import project
from tallyport.operators.greedy import find_certain_pairs
from tallyport.operators.nearest import pair_by_nearest
from tallyport.operators.skew import GROUP_LIMIT_SETTING
from tallyport.queries.pairs import best_match_alignment
from tests.support.frames import to_multiset, frame
from tests.support.tables import run_statement


def reference_greedy_matches(points) -> list[tuple]:
    """Return greedy (gap, left id, right id) matches of (value, is left, id) points by brute force."""
    left_points, right_points = (
        [point for point in points if point[1] == side] for side in (True, False)
    )
    matched, matches = set(), []
    for gap, left_id, right_id in sorted(
        (abs(a[0] - b[0]), a[2], b[2]) for a in left_points for b in right_points
    ):
        if not {(True, left_id), (False, right_id)} & matched:
            matched |= {(True, left_id), (False, right_id)}
            matches.append((gap, left_id, right_id))
    return matches


def expected_rows(groups) -> list[tuple]:
    """Return (key, left id, right id, pick number, gap) for each match and unmatched point."""
    rows = []
    for key, points in groups.items():
        matches = reference_greedy_matches(points)
        rows += [
            (key, left_id, right_id, pick_no, gap)
            for pick_no, (gap, left_id, right_id) in enumerate(matches, 1)
        ]
        matched = {
            (side, match[2 - side]) for match in matches for side in (True, False)
        }
        unmatched = [point for point in points if point[1:] not in matched]
        rows += [
            (key, n if side else None, None if side else n, None, None)
            for _, side, n in unmatched
        ]
    return rows


@strategies.composite
def one_sided_values(draw) -> list[tuple]:
    sides = draw(strategies.lists(strategies.booleans(), min_size=14, max_size=14))
    values = draw(strategies.lists(strategies.integers(0, 13), max_size=24))
    return sorted((value, sides[value], row_id) for row_id, value in enumerate(values))


@given(one_sided_values())
@trials(max_examples=500, deadline=None, database=None)
def test_complete_group_is_paired_closest_first(points):
    assert list(
        find_certain_pairs((*point, False) for point in points)
    ) == reference_greedy_matches(points)


@given(
    one_sided_values(),
    strategies.sets(strategies.integers(0, 13)),
    strategies.sets(strategies.integers(0, 23)),
)
@trials(max_examples=1000, deadline=None, database=None)
def test_certain_pairs_remain_valid_when_uncertain_points_are_removed(
    points, uncertain_values, removed_ids
):
    certain_pairs = set(
        find_certain_pairs((*point, point[0] in uncertain_values) for point in points)
    )
    remaining = [
        point
        for point in points
        if point[0] not in uncertain_values or point[2] not in removed_ids
    ]
    assert certain_pairs <= set(reference_greedy_matches(remaining))


@pytest.mark.parametrize("limit", [1000, 4], ids=["in one task", "in slices"])
@pytest.mark.side_by_side
def test_edge_case_distributions_match_brute_force(spark, settings, limit):
    settings(GROUP_LIMIT_SETTING, limit)
    rng = random.Random(1)
    distributions = {
        "mixed": [(rng.randrange(400), rng.random() < 0.5) for _ in range(160)],
        "tied": [(value, value % 2 == 0) for value in rng.choices(range(30), k=110)],
        "apart": [(n, True) for n in range(35)]
        + [(1000 + 3 * n, False) for n in range(30)],
        "copies": [(0, True)] * 60
        + [(rng.randrange(-40, 40), False) for _ in range(35)],
        "heaps": [(0, True)] * 70
        + [(2, False)] * 50
        + [(-3, False)] * 45
        + [(1, False)] * 2,
        "tied heaps": [(0, True)] * 45 + [(2, False)] * 30 + [(-2, False)] * 30,
        "runs": [(n + 9 * (n // 25) ** 2, n // 25 % 2 == 0) for n in range(125)],
        "one side": [(n, False) for n in range(50)],
        "single": [(-5, True), (7, False)],
    }
    ids = iter(rng.sample(range(1000), 1000))
    groups = {
        key: [(*point, next(ids)) for point in points]
        for key, points in distributions.items()
    }
    rows = [(key, *point) for key, points in groups.items() for point in points]
    pairs_df = pair_by_nearest(
        frame(spark, "key string, value bigint, is_left boolean, id bigint", rows),
        ["key"],
    )
    assert to_multiset(
        pairs_df, "key", "left_id", "right_id", "pick_no", "gap"
    ) == to_multiset(expected_rows(groups))


def test_heavily_duplicated_values_need_at_most_two_passes(
    spark, settings, monkeypatch
):
    settings(GROUP_LIMIT_SETTING, 10)
    materialize_spy = Mock(wraps=nearest.materialize_pass)
    monkeypatch.setattr(nearest, "materialize_pass", materialize_spy)
    points_df = project(
        spark.range(5000),
        "id",
        key="sign(id + 1)",
        value="id % 2",
        is_left="id % 2 = 0",
    )
    pairs_df = pair_by_nearest(points_df, ["key"])
    assert to_multiset(pairs_df, "left_id", "right_id") == to_multiset(
        (n, n + 1) for n in range(0, 5000, 2)
    )
    assert sum(
        call.args[0].sparkSession is spark for call in materialize_spy.call_args_list
    ) in (1, 2)


def test_non_overlapping_value_ranges_need_one_pass(spark, settings, monkeypatch):
    settings(GROUP_LIMIT_SETTING, 10)
    materialize_spy = Mock(wraps=nearest.materialize_pass)
    monkeypatch.setattr(nearest, "materialize_pass", materialize_spy)
    points_df = project(
        spark.range(4000), "id", key="sign(id + 1)", value="id", is_left="id < 2000"
    )
    pairs_df = pair_by_nearest(points_df, ["key"])
    assert to_multiset(pairs_df, "left_id", "right_id") == to_multiset(
        (n, 3999 - n) for n in range(2000)
    )
    assert (
        sum(
            call.args[0].sparkSession is spark
            for call in materialize_spy.call_args_list
        )
        == 1
    )


@pytest.mark.side_by_side
def test_best_match_alignment_matches_brute_force(spark, rough):
    groups = defaultdict(list)
    for line in run_statement(rough, "period_lines"):
        if None not in line.values():
            key = line["country"], line["invoice_no"], line["product_no"]
            groups[key].append(
                (line["line_amount"], line["side"] == "declared", line["row_id"])
            )
    expected = (
        (left_id, right_id, *key, pick_no, gap)
        for key, left_id, right_id, pick_no, gap in expected_rows(groups)
    )
    assert to_multiset(best_match_alignment(spark, rough)) == to_multiset(expected)
