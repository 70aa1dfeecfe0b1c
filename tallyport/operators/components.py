"""Connected components by hooking and pointer jumping.

Implements the connect, shortcut and alter scheme of Liu and Tarjan, "Simple Concurrent Labeling
Algorithms for Connected Components" (2019). It needs O(log^2 n) iterations, even on a long chain,
and the number of edges never grows between iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql
from tallyport.operators.frames import project, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.storage.scratch import materialize_pass


def lowest_connected(
    edges: DataFrame, src: str, dst: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` of the edges (src, dst) to ``root``, the smallest node in its component.

    Root nodes are omitted from the result. Edges only connect nodes within the same ``scope``.
    """

    def normalize_edges(
        df: DataFrame, src_expr: Sql, dst_expr: Sql, moved: Sql
    ) -> DataFrame:
        directed_edges = project(
            df,
            *scope,
            node=f"greatest({src_expr}, {dst_expr})",
            root=f"least({src_expr}, {dst_expr})",
            moved=moved,
        )
        deduplicated = summarize(
            directed_edges.filter("node != root"),
            [*scope, "node", "root"],
            moved="max(moved)",
        )
        return materialize_pass(deduplicated)

    current_edges = normalize_edges(edges, src, dst, "true")
    while not current_edges.filter("moved").isEmpty():
        parents = summarize(current_edges, [*scope, "node"], parent="min(root)")
        root_parents = project(parents, *scope, root="node", above="parent")
        joined = skew_safe_join(
            skew_safe_join(current_edges, parents, [*scope, "node"], "inner"),
            root_parents,
            [*scope, "root"],
        )
        # Shortcut each node's parent edge to its grandparent and move its other edges to the parent.
        current_edges = normalize_edges(
            joined,
            "if(root = parent, node, parent)",
            "coalesce(above, root)",
            "root != parent OR above IS NOT NULL",
        )
    return current_edges.drop("moved")
