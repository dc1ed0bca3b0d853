"""Graph operations on the bipartite user-item graph: k-core filtering and connected components."""

from collections.abc import Callable
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    min_by,
    when,
    xxhash64,
)

from tastegrid.functions.batches import Batches, rebatch
from tastegrid.model import PAIR_KEY, union_sides
from tastegrid.operators.skew import fits_broadcast, lookup
from tastegrid.settings import group_rows, task_count
from tastegrid.sources.storage import cut_lineage


def _ids_with_min_degree(edges: DataFrame, key: str, min_degree: int) -> DataFrame:
    return cut_lineage(
        edges.groupBy(key).count().filter(col("count") >= min_degree).select(key)
    )


def filter_k_core(
    ratings: DataFrame, min_items: int = 5, min_users: int = 5
) -> DataFrame:
    """Filter ratings to the k-core, where every user and item has enough distinct neighbours.

    Dropping an item can push a user below the threshold and vice versa, so filtering repeats until
    convergence. The edges are cached once; each iteration only materializes the remaining ids.
    """
    items = _ids_with_min_degree(ratings, "item_id", min_users)
    can_broadcast_items = fits_broadcast(items)
    edges = lookup(ratings.select(*PAIR_KEY), items, "item_id", "left_semi").distinct()
    if can_broadcast_items:
        # A user's degree is bounded by the item count, so it is safe to partition by user.
        # Each iteration can then compute user degrees without a shuffle.
        edges = edges.repartition(task_count(ratings.sparkSession), "user_id")
        edges = edges.sortWithinPartitions("user_id")

    def prune_edges(items: DataFrame) -> DataFrame:
        if can_broadcast_items:
            active_edges = edges.join(broadcast(items), "item_id", "left_semi")
            with_degree = active_edges.withColumn(
                "n", F.count("*").over(Window.partitionBy("user_id"))
            )
            return with_degree.filter(col("n") >= min_items)
        active_edges = lookup(edges, items, "item_id", "left_semi")
        return lookup(
            active_edges,
            _ids_with_min_degree(active_edges, "user_id", min_items),
            "user_id",
            "left_semi",
        )

    edges.cache()
    try:
        previous_count, item_count = None, items.count()
        while item_count != previous_count:
            items = _ids_with_min_degree(prune_edges(items), "item_id", min_users)
            previous_count, item_count = item_count, items.count()
        users = _ids_with_min_degree(prune_edges(items), "user_id", min_items)
    finally:
        edges.unpersist()
    core_ratings = lookup(
        lookup(ratings, items, "item_id", "left_semi"), users, "user_id", "left_semi"
    )
    return core_ratings.select(*ratings.columns)


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return each id's connected component as ``(side, id, component, n_users, n_items)``.

    A component is identified by its smallest user id. Each user is first contracted into one of
    their items, which leaves a much smaller item-only graph.
    """
    user_nodes = cut_lineage(
        ratings.groupBy("user_id").agg(F.min("item_id").alias("node"))
    )
    edges = lookup(ratings.select(*PAIR_KEY), user_nodes, "user_id", "inner")
    edges = cut_lineage(edges.selectExpr("node AS a", "item_id AS b").distinct())
    labels = connected_components(edges)
    users = lookup(user_nodes, labels, "node", "inner").select("user_id", "label")
    members = union_sides(users, labels.withColumnRenamed("node", "item_id"))
    is_user = col("side") == "user"
    components = members.groupBy("label").agg(
        F.min(when(is_user, col("id"))).alias("component"),
        count_if(is_user).alias("n_users"),
        count_if(~is_user).alias("n_items"),
    )
    return lookup(members, cut_lineage(components), "label", "inner").drop("label")


def connected_components(
    edges: DataFrame, join: Callable[..., DataFrame] = lookup
) -> DataFrame:
    """Return ``(node, label)`` for edges ``(a, b)``, with one label per connected component.

    Uses randomised contraction (Boegeholz et al., 2020): every node is relabelled to the
    minimum-hash node it is known to be connected to, until no edge joins two different labels. Even
    a long chain shrinks by a constant factor per iteration. Each task runs union-find on its local
    edges instead of only checking direct neighbours, so typical graphs converge in two iterations.
    ``join`` is the left join used to apply the new labels.
    """

    def relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
        joined = join(df, label_mapping.toDF(column, "name"), column)
        return joined.withColumn(column, coalesce("name", column)).drop("name")

    labels = None
    batch_rows = 4 * group_rows(edges.sparkSession)
    for iteration in count():
        hashes = (
            xxhash64(endpoint, lit(iteration)).alias(f"hash_{endpoint}")
            for endpoint in "ab"
        )
        local_roots = edges.select(
            col("a").cast("long"), col("b").cast("long"), *hashes
        ).mapInArrow(
            partial(_find_local_roots, batch_rows), "node long, root long, hash long"
        )
        label_mapping = cut_lineage(
            local_roots.groupBy("node").agg(min_by("root", "hash").alias("name"))
        )
        if labels is None:
            labels = label_mapping.withColumnRenamed("name", "label")
        else:
            labels = cut_lineage(relabel(labels, "label", label_mapping))
        contracted = relabel(
            relabel(edges, "a", label_mapping), "b", label_mapping
        ).filter("a != b")
        edges = cut_lineage(
            contracted.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        )
        if edges.isEmpty():
            return labels.select("node", "label")


def union_find(root: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component.

    ``root`` holds the current root of each node and ``endpoints`` is a 2 x N array of edges.
    """
    endpoints = root[endpoints]
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return root


def _find_local_roots(batch_rows: int, batches: Batches) -> Batches:
    """Map each node to the minimum-hash node connected to it within a bounded batch of edges."""
    for batch in rebatch(batches, batch_rows):
        a, b, hash_a, hash_b = (column.to_numpy() for column in batch.columns)
        nodes, first_index, endpoints = np.unique(
            np.append(a, b), return_index=True, return_inverse=True
        )
        hashes = np.append(hash_a, hash_b)[first_index]
        hash_order = np.argsort(hashes)
        nodes = nodes[hash_order]
        hashes = hashes[hash_order]
        endpoints = np.argsort(hash_order)[endpoints]
        root = union_find(np.arange(len(nodes)), endpoints.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "hash": hashes[root]}
        )
