"""Connected components, for both distributed edge tables and small in-memory edge lists within a task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm import arrays, frames


def connected_components(
    links: DataFrame, store: frames.Store, links_per_shard: int = 500_000
) -> DataFrame:
    """Given materialised (``node``, ``root``) edges, return each ``node`` with its component's minimum id as ``root``.

    Alternates the small-star and large-star steps of Kiveris et al. (2014), which converge in a number of
    iterations roughly logarithmic in the component size. Here, a small-star step merges all nodes connected
    within a shard of about ``links_per_shard`` edges. Self-loops are ignored.
    """
    links = links.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    ).filter("node != root")
    num_shards = max(1, math.ceil(links.count() / links_per_shard))
    # Shard by both endpoints first, so a node with very many lower-id neighbours keeps only one per shard.
    links = store(_small_star(links, ["node", "root"], num_shards))
    while not _is_star_forest(links):
        links = store(_small_star(_large_star(links, store), ["node"], num_shards))
    return links.union(links.selectExpr("root AS node", "root").distinct())


def _small_star(links: DataFrame, shard_keys: list[str], num_shards: int) -> DataFrame:
    sharded_df = links.withColumn(
        "shard", F.pmod(F.xxhash64(*shard_keys), F.lit(num_shards))
    )
    return frames.map_groups(
        sharded_df, ["shard"], _contract_to_stars, "node long, root long"
    )


def _contract_to_stars(links: pa.Table) -> frames.Columns:
    nodes = arrays.distinct(
        np.concatenate([links["node"].to_numpy(), links["root"].to_numpy()])
    )
    roots = nodes.values[
        union_sets(np.arange(len(nodes.values)), *np.split(nodes.inverse, 2))
    ]
    is_leaf = roots != nodes.values
    return {"node": nodes.values[is_leaf], "root": roots[is_leaf]}


def _large_star(links: DataFrame, store: frames.Store) -> DataFrame:
    # Materialise the minimum neighbours as a plain join input so Spark can split skewed roots across tasks.
    min_neighbours = store(
        links.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("least"))
    )
    return links.join(min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each (left, right) pair and return each element's new root, the smallest member of its set."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
