"""Aggregations over hierarchies of any depth, using pointer doubling. Tables have at most one row per node.

``parents`` always maps each ``node`` to its single ``parent``; root nodes have no row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugehouse.operators.graphs import connected_components
from gaugehouse.sources.scratch import materialize


def find_cycles(parents: DataFrame) -> DataFrame:
    """Return each ``node`` that is part of a cycle, with the cycle's smallest node as ``loop``."""
    jump_df = materialize(parents.select("node", "parent"))
    previous_count = None
    # Each doubling shrinks the set of distinct ancestors, until only nodes in cycles remain.
    while (ancestor_count := jump_df.select("parent").distinct().count()) not in (
        0,
        previous_count,
    ):
        jump_df = _jump_pointers(jump_df)
        previous_count = ancestor_count
    cycles_df = parents.join(
        jump_df.select(F.col("parent").alias("node")), "node", "left_semi"
    ).select("node", "parent")
    labeled_df = cycles_df.join(connected_components(cycles_df), "node", "left")
    return materialize(
        labeled_df.select("node", F.coalesce("root", "node").alias("loop"))
    )


class Forest:
    """A set of trees defined by ``nodes`` and the edges in ``parents``, which must be acyclic."""

    def __init__(self, nodes: DataFrame, parents: DataFrame) -> None:
        self._nodes = nodes.select("node")
        self._jumps = []
        self._parents = jump_df = materialize(parents.select("node", "parent"))
        while not jump_df.isEmpty():
            self._jumps.append(jump_df)
            jump_df = _jump_pointers(jump_df)

    def subtree_sums(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Sum ``columns`` of ``df`` over each node and all of its descendants."""
        sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in columns]
        totals_df = (
            df.unionByName(self._nodes, allowMissingColumns=True)
            .groupBy("node")
            .agg(*sum_exprs)
        )
        for jump_df in self._jumps:
            rollup_df = totals_df.join(jump_df, "node", "left").withColumn(
                "node", F.explode(F.array("node", "parent"))
            )
            totals_df = rollup_df.dropna(subset="node").groupBy("node").agg(*sum_exprs)
        return totals_df

    def distinct_marks(self, pairs_df: DataFrame, member_col: str) -> DataFrame:
        """Return ``node`` and ``mark`` rows whose subtree sums give the distinct count of ``member_col``.

        Each distinct (node, member) pair contributes 1. Pairs of the same member that are consecutive in
        preorder contribute -1 at their lowest common ancestor, so each subtree counts a member once.
        """
        preorder_df = self._preorder()
        members_df = (
            pairs_df.select("node", member_col).distinct().join(preorder_df, "node")
        )
        previous_position = F.lag("place").over(
            Window.partitionBy(member_col).orderBy("place")
        )
        lifted_df = members_df.select(
            "node", previous_position.alias("previous")
        ).dropna()
        # Binary lifting: ancestors after the previous pair in preorder are exactly those below the common ancestor.
        for jump_df in reversed(self._jumps):
            ancestors_df = jump_df.join(
                preorder_df.withColumnRenamed("node", "parent"), "parent"
            )
            next_node = F.when(
                F.col("place") > F.col("previous"), F.col("parent")
            ).otherwise(F.col("node"))
            lifted_df = lifted_df.join(ancestors_df, "node", "left").select(
                next_node.alias("node"), "previous"
            )
        common_ancestors_df = lifted_df.join(self._parents, "node").select(
            "parent", F.lit(-1)
        )
        return members_df.select("node", F.lit(1).alias("mark")).union(
            common_ancestors_df
        )

    def _preorder(self) -> DataFrame:
        """Return each node's position in a preorder traversal as ``place``."""
        sizes_df = self.subtree_sums(self._nodes.withColumn("size", F.lit(1)), ["size"])
        sibling_offset = F.sum("size").over(
            Window.partitionBy("parent").orderBy("node")
        ) - F.col("size")
        offsets_df = sizes_df.join(self._parents, "node", "left").select(
            "node", (sibling_offset + 1).alias("place")
        )
        positions_df = materialize(offsets_df)
        for jump_df in self._jumps:
            ancestors_df = jump_df.join(positions_df.toDF("parent", "above"), "parent")
            position = (F.col("place") + F.zeroifnull("above")).alias("place")
            positions_df = materialize(
                positions_df.join(ancestors_df, "node", "left").select("node", position)
            )
        return positions_df


def _jump_pointers(jump_df: DataFrame) -> DataFrame:
    return materialize(
        jump_df.toDF("node", "via")
        .join(jump_df.toDF("via", "parent"), "via")
        .select("node", "parent")
    )
