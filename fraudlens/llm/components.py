"""Find connected components in a graph of any size by repeated local contraction.

Each task contracts a bounded subset of the edges into stars. When a node ends up in several stars,
their centres are connected, and the resulting smaller graph is contracted recursively. Centres are chosen
in a new random order on each pass, so even long chains shrink by a constant factor per pass.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.rows import join_lookup
from fraudlens.session import stage_as_parquet

EDGES_PER_TASK = 500_000


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index reachable from each node. Nodes are indexed from 0."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition's edges to its ``centre``, the lowest-ranked node of its local component."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate(
            [edges["left"].to_numpy(), edges["right"].to_numpy()]
        )
        ranks = np.concatenate(
            [edges["left_rank"].to_numpy(), edges["right_rank"].to_numpy()]
        )
        _, first_indices, node_indices = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "centre": nodes[
                    min_reachable_nodes(len(nodes), *np.split(node_indices, 2))
                ],
            }
        )


def _find_roots(edges: DataFrame, links_per_task: int, depth: int) -> DataFrame:
    num_partitions = math.ceil(edges.count() / links_per_task)
    # Hashing a single 64-bit integer is a permutation, so ranks never tie.
    ranked = edges.withColumns(
        {f"{side}_rank": F.xxhash64(F.lit(depth), side) for side in ("left", "right")}
    )
    stars_schema = "node bigint, centre bigint"
    if num_partitions <= 1:
        return stage_as_parquet(
            ranked.coalesce(1).mapInArrow(_contract_partition, stars_schema), "stars"
        )

    # Co-locate a node's edges to lower-ranked nodes, salting the key if there are too many for one task.
    with_owner = ranked.withColumn("owner", F.greatest("left_rank", "right_rank"))
    salt_counts = with_owner.groupBy("owner").agg(
        F.ceil(F.count("*") / links_per_task).alias("shares")
    )
    with_salt_counts = join_lookup(
        with_owner,
        stage_as_parquet(salt_counts.filter(F.col("shares") > 1), "hubs"),
        "owner",
    )
    partitioned = with_salt_counts.repartition(
        num_partitions, "owner", F.pmod(F.xxhash64("left", "right"), "shares")
    )
    stars = stage_as_parquet(
        partitioned.mapInArrow(_contract_partition, stars_schema), "stars"
    )

    parents = stage_as_parquet(
        stars.groupBy("node").agg(F.min("centre").alias("parent")), "parents"
    )
    centre_edges = join_lookup(stars, parents, "node").select(
        F.col("centre").alias("left"), F.col("parent").alias("right")
    )
    remaining_edges = stage_as_parquet(
        centre_edges.filter(F.col("left") != F.col("right")).distinct(), "links"
    )
    parent_roots = _find_roots(
        remaining_edges, links_per_task, depth + 1
    ).withColumnRenamed("node", "parent")
    resolved = join_lookup(parents, parent_roots, "parent").select(
        "node", F.coalesce("centre", "parent").alias("centre")
    )
    return stage_as_parquet(resolved, "centres")


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its component's ``centre``, given materialized edges of ``left`` and ``right`` ids."""
    return _find_roots(edges.select("left", "right"), links_per_task, depth=0)
