"""Compare each operator to a brute-force reference on data with nulls, duplicates and a hot key."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate, product, zip_longest
from statistics import median_low

import pytest

from tallyport.operators import skew
from tallyport.operators.alignment import pair_by_position
from tallyport.operators.components import lowest_connected
from tallyport.operators.fill import forward_fill
from tallyport.operators.frames import project, summarize
from tallyport.operators.fuzzy import fuzzy_join
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.quantiles import lower_median
from tallyport.operators.windows import (
    add_row_number,
    add_previous_value,
    add_running_total,
)
from tests.support.frames import to_multiset, frame

SCHEMA = "key string, rank int, id bigint"


def make_skewed_rows(seed: int, size: int = 150) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [None] * 5 + [f"k{n}" for n in range(35)]
    return [
        (rng.choice(keys), rng.choice([None, 1, 2, 3]), n)
        for n in rng.sample(range(999), size)
    ]


def group_and_sort_rows(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is None, row[1], row[2])):
        groups[row[0]].append(row)
    return groups


@pytest.mark.parametrize("start", [None, -7, 40])
def test_forward_fill_fills_each_column_per_file(spark, any_group_size, start):
    rng = random.Random(1)
    values = [None] * 8 + ["", "x", "y"]
    rows = [
        (rng.choice("aaab"), n, rng.choice(values), rng.choice(values))
        for n in range(-30, 90)
    ]
    rows.append(("a", 10**15, None, None))
    last_values = defaultdict(lambda: (None, None))
    expected = []
    for file, position, *row_values in rows:
        last_values[file] = [
            old if new is None else new
            for old, new in zip(last_values[file], row_values)
        ]
        if start is None or position >= start:
            expected.append((file, position, *last_values[file]))

    rng.shuffle(rows)
    df = frame(spark, "file string, position bigint, u string, v string", rows)
    assert to_multiset(
        forward_fill(df, ["u", "v"], "file", "position", start)
    ) == to_multiset(expected)


def test_row_number_and_running_total_follow_sort_order(spark, any_group_size):
    rows = make_skewed_rows(2)
    numbered_df = add_row_number(
        frame(spark, SCHEMA, rows), ["key"], ["rank", "id"], "place"
    )
    totals_df = add_running_total(numbered_df, ["key"], ["rank", "id"], "id", "so_far")
    assert to_multiset(totals_df) == to_multiset(
        (*row, row_number, running_total)
        for group in group_and_sort_rows(rows).values()
        for row_number, (row, running_total) in enumerate(
            zip(group, accumulate(row[2] for row in group)), 1
        )
    )


def test_previous_value_crosses_slice_boundaries(spark, any_group_size):
    rows = [(key, 0, n) for key, _, n in make_skewed_rows(3)]
    lagged_df = add_previous_value(
        frame(spark, SCHEMA, rows), ["key"], "id", "-id", "before"
    )
    assert to_multiset(lagged_df) == to_multiset(
        (*row, previous)
        for group in group_and_sort_rows(rows).values()
        for row, previous in zip(group, [None, *(-row[2] for row in group)])
    )


def test_row_number_is_exact_with_too_many_skewed_keys_to_list(spark, settings):
    settings(skew.GROUP_LIMIT_SETTING, 2)
    df = project(spark.range(3600), "id", key="id DIV 3")
    assert skew.build_skew_predicate(df, ["key"]) == "true"
    assert to_multiset(add_row_number(df, ["key"], ["id"], "place")) == to_multiset(
        (n, n // 3, n % 3 + 1) for n in range(3600)
    )


def test_pair_by_position_uses_each_row_with_non_null_key_once(spark, any_group_size):
    left_rows = make_skewed_rows(4)
    right_rows = make_skewed_rows(5, 100)
    pairs_df = pair_by_position(
        frame(spark, SCHEMA, left_rows),
        frame(spark, "key string, other_rank int, other_id bigint", right_rows),
        ["key"],
        ["rank", "id"],
        ["other_rank", "other_id"],
    )
    left_groups = group_and_sort_rows(left_rows)
    right_groups = group_and_sort_rows(right_rows)
    null_row = [None] * 3
    assert to_multiset(pairs_df) == to_multiset(
        (key, position, *a[1:], *b[1:])
        for key in {*left_groups, *right_groups} - {None}
        for position, (a, b) in enumerate(
            zip_longest(left_groups[key], right_groups[key], fillvalue=null_row), 1
        )
    )


def test_lower_median_returns_lower_middle_value(spark, any_group_size):
    rows = [
        (key, 0, Decimal(n % 17).scaleb(-4) + 999_999_999_999)
        for key, _, n in make_skewed_rows(6)
    ]
    medians_df = lower_median(
        frame(spark, "key string, rank int, price decimal(16,4)", rows),
        ["key"],
        "price",
    )
    groups = group_and_sort_rows(rows).items()
    assert to_multiset(medians_df) == to_multiset(
        (key, len(group), median_low(row[2] for row in group)) for key, group in groups
    )


@pytest.mark.side_by_side
def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(7)
    shuffled_nodes = rng.sample(range(150), 150)
    edges = [
        *(("rising", n, n + 1) for n in range(150)),
        *(("scrambled", a, b) for a, b in zip(shuffled_nodes, shuffled_nodes[1:])),
        *(("star", 99, n) for n in range(100)),
        *(("tangle", rng.randrange(120), rng.randrange(120)) for _ in range(90)),
    ]
    labels = {(scope, node): node for scope, *endpoints in edges for node in endpoints}
    for _, (scope, a, b) in product(range(150), edges):
        labels[scope, a] = labels[scope, b] = min(labels[scope, a], labels[scope, b])

    edges_df = frame(
        spark, "scope string, a int, b int", [*edges, *edges[::9], ("star", None, 5)]
    )
    roots_df = lowest_connected(edges_df, "a", "b", ["scope"])
    assert to_multiset(roots_df) == to_multiset(
        (*node, root) for node, root in labels.items() if node[1] != root
    )


@pytest.mark.side_by_side
def test_long_chain_converges_to_one_component(spark):
    chain_df = project(spark.range(2**17), a="id", b="id + 1")
    roots_df = summarize(
        lowest_connected(chain_df, "a", "b"), ["root"], members="count(*)"
    )
    assert to_multiset(roots_df) == to_multiset([(0, 2**17)])


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_fuzzy_join_returns_exactly_the_pairs_within_edit_distance(spark, edits):
    rng = random.Random(8)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos] + rng.choice(["", "a", "ñ"]) + text[pos + rng.randrange(2) :]
            )
        return text

    words = [
        "".join(rng.choices("abñ😀", k=size))
        for size in (0, 1, 2, 5, 7, 29, 30, 31, 32, 33, 34, 70)
    ]
    left, right = ({add_typos(word) for word in words * 7} for _ in range(2))
    matches_df = fuzzy_join(
        frame(spark, "key int, a string", [(1, text) for text in left] + [(1, None)]),
        frame(
            spark,
            "key int, b string",
            [(key, text) for text in right for key in (1, 2)],
        ),
        ["key"],
        "a",
        "b",
        edits,
    )
    candidates = (
        (a, b) for a, b in product(left, right) if abs(len(a) - len(b)) <= edits
    )
    scored_pairs = ((a, b, edit_distance(a, b)) for a, b in candidates)
    assert set(to_multiset(matches_df, "a", "b", "distance")) == {
        pair for pair in scored_pairs if pair[2] <= edits
    }


def test_null_join_keys_match_only_when_enabled(spark):
    df = frame(spark, "key string", [("a",), (None,), ("",)])
    lookup_df = frame(spark, "key string, fact int", [("a", 1), (None, 2)])
    assert to_multiset(skew_safe_join(df, lookup_df, ["key"])) == to_multiset(
        [("a", 1), (None, None), ("", None)]
    )
    assert to_multiset(
        skew_safe_join(df, lookup_df, ["key"], nulls_match=True)
    ) == to_multiset([("a", 1), (None, 2), ("", None)])
    assert to_multiset(skew_safe_join(df, lookup_df, ["key"], "anti")) == to_multiset(
        [(None,), ("",)]
    )


@pytest.mark.parametrize(
    "facts",
    [
        lambda df: summarize(df, ["key"], size="count(*)"),
        lambda df: lower_median(df, ["key"], "id"),
    ],
    ids=["size", "median"],
)
def test_aqe_splits_skewed_partition_when_joining_to_own_aggregate(
    spark, settings, capsys, facts
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10kb")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10kb")
    settings("spark.sql.shuffle.partitions", 40)
    df = project(
        spark.range(0, 90_000, 1, 8),
        "id",
        key="if(id % 3 = 0, 0, id)",
        load="md5(string(id))",
    )
    joined_df = skew_safe_join(df, facts(df), ["key"])
    assert len(joined_df.collect()) == 90_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
