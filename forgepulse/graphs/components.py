"""Connected components of an undirected graph in which most nodes are leaves."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    nullif,
    struct,
    when,
)

from forgepulse.operators.joins import SKEW_THRESHOLD_ROWS, skew_safe_lookup
from forgepulse.sources.scratch import stage, temporary_stages


def connected_components(
    links: DataFrame, first: str, second: str, harmless_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return each ``node`` in ``links`` with the ``root`` that identifies its component.

    A leaf belongs to the component of its only neighbour, so leaves are pruned and only the edges
    between non-leaf nodes are iterated over. In the fork graph, that is about a tenth of the edges.
    """
    with temporary_stages(links.sparkSession) as stage_temp:
        valid_links = links.dropna(subset=[first, second])
        edges = stage_temp(
            _canonicalise_edges(valid_links, col(first), col(second)).distinct()
        )
        nodes = stage_temp(_aggregate_neighbours(edges))
        inner_edges = _with_parents(edges, nodes.where(~col("is_leaf")), harmless_rows)
        inner_roots = _contract_edges(
            inner_edges.select(edges.columns), stage_temp, harmless_rows
        )

        # In an isolated pair of leaves, the smaller node is the parent of both and becomes the root.
        root = when(col("is_leaf"), col("parent")).otherwise(coalesce("root", "node"))
        roots = nodes.join(inner_roots, "node", "left").select("node", root, "degree")
        root_lookup = stage_temp(roots.toDF("anchor", "root", "degree"))

        join_key = when(col("is_leaf"), col("least_neighbour")).otherwise(col("node"))
        keyed_nodes = nodes.select("node", join_key.alias("anchor"))
        labelled_nodes = skew_safe_lookup(
            keyed_nodes, root_lookup, "anchor", "degree", harmless_rows
        )
        return stage(labelled_nodes.select("node", "root"))


def label_components_by_min_node(
    links: DataFrame,
    first: str,
    second: str,
    stage_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each ``node`` in ``links`` with the minimum node of its component as ``root``.

    ``stage_temp`` materialises each iteration. The result is valid only while that data exists.
    """
    edges = _canonicalise_edges(
        links.dropna(subset=[first, second]), col(first), col(second)
    )
    return _contract_edges(edges, stage_temp, SKEW_THRESHOLD_ROWS)


def _contract_edges(
    edges: DataFrame, stage_temp: Callable[[DataFrame], DataFrame], harmless_rows: int
) -> DataFrame:
    """Return each ``node`` in ``edges`` with the minimum node of its component as ``root``.

    In each iteration, a node's parent is the minimum of itself and its neighbours. A node's edge to
    its parent is then rewired to its grandparent, and any other edge to the parents of its
    endpoints. This preserves the components, never adds an edge, and halves path lengths, so each
    component converges to a star in a few iterations (based on Liu and Tarjan, "Simple Concurrent
    Labeling Algorithms for Connected Components", 2019).
    """
    is_parent_edge = col("low") == col("high_parent")
    new_src = when(is_parent_edge, col("high")).otherwise(col("high_parent"))
    new_dst = col("low_parent")
    is_leaf_or_root = col("is_leaf") | (col("parent") == col("node"))
    while True:
        edges = stage_temp(edges.distinct())
        nodes = stage_temp(_aggregate_neighbours(edges))
        if nodes.where(~is_leaf_or_root).isEmpty():
            return nodes.select("node", col("parent").alias("root"))
        edges = _with_parents(edges, nodes, harmless_rows)
        edges = _canonicalise_edges(edges.where(new_src != new_dst), new_src, new_dst)


def _canonicalise_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    return df.select(greatest(src, dst).alias("high"), least(src, dst).alias("low"))


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    def orient_edge(node: str, neighbour: str) -> Column:
        return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))

    adjacency = edges.select(
        inline(array(orient_edge("high", "low"), orient_edge("low", "high")))
    )
    other_node = nullif(col("neighbour"), col("node"))
    return adjacency.groupBy("node").agg(
        F.min(other_node).alias("least_neighbour"),
        least("node", F.min(other_node)).alias("parent"),
        count("*").alias("degree"),
        (count(other_node) == 1).alias("is_leaf"),
    )


def _with_parents(edges: DataFrame, nodes: DataFrame, harmless_rows: int) -> DataFrame:
    """Add the parent of each endpoint, keeping only edges with both endpoints in ``nodes``."""
    parents = nodes.select("node", "parent", "degree")
    for endpoint in ("high", "low"):
        parent_lookup = parents.toDF(
            endpoint, f"{endpoint}_parent", f"{endpoint}_degree"
        )
        edges = skew_safe_lookup(
            edges, parent_lookup, endpoint, f"{endpoint}_degree", harmless_rows
        )
    return edges
