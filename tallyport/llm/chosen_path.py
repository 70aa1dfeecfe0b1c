"""Chosen-path trees, which partition similar sets into small candidate groups.

This follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each
node samples some MinHash tokens at random and assigns each of its sets to one child per token.
Branching stops in two cases:

* in a small node (a leaf), the sketches of all sets are compared pairwise;
* a dense cluster of mutually similar sets would never split, so it is emitted as a single group.

Nodes sample enough tokens that two sets at the threshold share more than one child on average.
Their collision probability therefore has a lower bound at any depth, and so at any corpus size.
"""

import hashlib
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql
from tallyport.llm.arrays import label_connected_components
from tallyport.llm.shingles import SKETCH_TOKENS
from tallyport.llm.tasks import Rows, map_groups
from tallyport.llm.workspace import Workspace
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join

# Relative tolerance: sets within this fraction of the threshold are treated as meeting it.
_SLACK = 0.15

# A pair is pruned only if its sketch similarity is this many standard deviations below threshold.
_NUM_STD_DEVS = 6


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find pairs of Jaccard similarity ``threshold`` with probability ``recall``.

    This is the worst case, for a tree of infinite depth. The false negative rate is much lower for
    more similar pairs, and for pairs that reach a leaf of at most ``leaf_size`` sets early.
    """

    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 512

    def __post_init__(self):
        if not (
            0.5 <= self.threshold <= 1 and 0 < self.recall < 1 and self.leaf_size > 1
        ):
            raise ValueError(
                "need a threshold from 0.5 to 1, a recall below 1 and leaves of two"
            )

    @property
    def crowd_likeness(self) -> float:
        """The dense-cluster similarity, at which branching copies sets as fast as it splits them."""
        return self.threshold * (1 - _SLACK)

    @property
    def branching(self) -> float:
        """The branching factor: the mean number of tokens that a non-root node samples."""
        return 1 / self.crowd_likeness

    @property
    def trees(self) -> int:
        """The number of trees needed, given the extinction probability of a pair's shared paths."""
        frac_part, int_part = math.modf(self.branching)
        miss_prob = 0.0
        for _ in range(200):
            miss_prob = 1 - self.threshold * (
                1 - miss_prob**int_part * (1 - frac_part + frac_part * miss_prob)
            )
        return (
            math.ceil(math.log(1 - self.recall) / math.log(miss_prob))
            if miss_prob
            else 1
        )

    @property
    def least_likeness(self) -> float:
        """The fraction of matching sketch tokens that a pair at the threshold almost always has."""
        std_dev = math.sqrt(self.threshold * (1 - self.threshold) / SKETCH_TOKENS)
        return self.threshold - _NUM_STD_DEVS * std_dev


def find_candidate_groups(
    sets: DataFrame, forest: ChosenPathForest, workspace: Workspace
) -> DataFrame:
    """Return (``group``, ``set_id``) rows such that similar sets share a group.

    ``sets`` has one row per distinct ``set_id``, with its ``roots`` and ``sketch``. All trees are
    built together, one level per pass. Nodes that contain a single set are dropped.
    """
    roots = _with_node_size(project(sets, "set_id", node="explode(roots)"))
    level = workspace.keep(roots.join(sets.select("set_id", "sketch"), "set_id"))
    leaves, dense_clusters = [], []
    while True:
        leaves.append(level.filter(f"size <= {forest.leaf_size}"))
        large_nodes = level.filter(f"size > {forest.leaf_size}")
        if large_nodes.isEmpty():
            break
        members = workspace.keep(_flag_dense_clusters(large_nodes, forest))
        dense_clusters.append(
            project(members.filter("in_crowd"), "set_id", group="node")
        )
        children = project(
            members.filter("NOT in_core"),
            "set_id",
            "sketch",
            node=_explode_child_nodes(forest),
        )
        level = workspace.keep(_with_node_size(children))

    group_leaf = partial(
        _group_similar_in_leaf, least_tokens=forest.least_likeness * SKETCH_TOKENS
    )
    leaf_members = union_by_name(*leaves).select("node", "set_id", "sketch")
    return union_by_name(
        map_groups(leaf_members, group_leaf, "group bigint, set_id binary").distinct(),
        *dense_clusters,
    )


def _with_node_size(members: DataFrame) -> DataFrame:
    node_sizes = summarize(members, ["node"], size="count(*)")
    return skew_safe_join(members, node_sizes.filter("size > 1"), ["node"], "inner")


def _explode_child_nodes(forest: ChosenPathForest) -> Sql:
    """Return SQL for one row per child node, hashing the path, a sampled token and its value."""
    num_tokens = f"int({forest.branching}D + pmod(xxhash64(node), 1024) / 1024)"
    token_value = (
        f"substring(sketch, 1 + int(pmod(xxhash64(node, choice), {SKETCH_TOKENS})), 1)"
    )
    return f"explode(transform(sequence(1, {num_tokens}), choice -> xxhash64(node, choice, {token_value})))"


def _flag_dense_clusters(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Compare each set with a random pivot from its node and flag any dense cluster around it.

    The sets most similar to the pivot form the cluster's core. By the triangle inequality, all
    their matches lie within the cluster's wider radius, so the core need not branch again.
    """
    pivots = summarize(
        members, ["node"], pivot="min_by(sketch, xxhash64(node, set_id))"
    )
    token_matches = "substring(sketch, token, 1) = substring(pivot, token, 1)"
    similarity = f"size(filter(sequence(1, {SKETCH_TOKENS}), token -> {token_matches})) / {SKETCH_TOKENS}"
    scored_df = with_columns(
        skew_safe_join(members, pivots, ["node"], "inner"), likeness=similarity
    )

    is_core = f"likeness >= {forest.crowd_likeness}D"
    is_near = f"likeness >= {forest.crowd_likeness - (1 - forest.least_likeness)}D"
    is_dense = f"2 * count_if({is_core}) >= greatest(count_if({is_near}), {forest.leaf_size // 2})"
    # Join on a copy of the key so this join gets its own shuffle, which Spark can split on skew.
    scored_df = with_columns(scored_df, same_node="~node")
    node_flags = summarize(scored_df, ["same_node"], is_crowd=is_dense)
    return project(
        skew_safe_join(scored_df, node_flags, ["same_node"], "inner"),
        "node",
        "set_id",
        "sketch",
        in_crowd=f"is_crowd AND {is_near}",
        in_core=f"is_crowd AND {is_core}",
    )


def _group_similar_in_leaf(_: int, members: Rows, least_tokens: float) -> Rows:
    """Group a leaf's sets into connected components by sketch similarity.

    The group ID is a hash of the member IDs. Several trees usually find the same group, so a
    deterministic ID lets it be deduplicated and verified only once.
    """
    set_ids, sketches = zip(*sorted(members))
    tokens = np.frombuffer(b"".join(sketches), np.uint8).reshape(
        len(set_ids), SKETCH_TOKENS
    )
    match_counts = np.zeros((len(set_ids), len(set_ids)), np.uint8)
    for start in range(0, len(set_ids), 32):
        match_counts[start : start + 32] = (
            tokens[start : start + 32, None] == tokens
        ).sum(2, np.uint8)
    labels = label_connected_components(match_counts >= least_tokens)
    for root in np.flatnonzero(np.bincount(labels) > 1):
        group = [set_ids[member] for member in np.flatnonzero(labels == root)]
        group_id = int.from_bytes(
            hashlib.sha256(b"".join(group)).digest()[:8], signed=True
        )
        yield from ((group_id, member) for member in group)
