"""Histogram-based gradient-boosted trees with MLlib semantics: log loss, variance splits and weighted-mean leaves.

Each tree level runs as one job. Only the smaller child of each split is aggregated; its sibling is derived by
histogram subtraction. Several features share one joint histogram, whose marginals are the per-feature histograms.
"""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from fraudlens.frames import create_small_df
from fraudlens.operators.fitting.blocks import to_block_rdd, sum_partitions
from fraudlens.session import new_temp_path, ensure_checkpoint_dir

# Keep each joint histogram small enough to fit in the CPU cache.
MAX_JOINT_HISTOGRAM_SIZE = 1200
# Reapplying a few trees on each pass is cheaper than caching updated margins after every tree.
TREES_PER_CACHE = 5
TREES_PER_CHECKPOINT = 50

_NODES_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""

# Labels, row counts, bins by feature, and margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Node, feature and threshold (bins <= threshold go left). The root is 0; split k creates nodes 2k + 1 and 2k + 2.
Split = tuple[int, int, int]
# A tree's splits and each node's contribution to the margin.
BoostingStep = tuple[Sequence[Split], np.ndarray]
_ROWS, _WEIGHT, _RESIDUAL = range(3)


@dataclass
class _Tree:
    """A regression tree: per-node totals (row count, weight, weighted residual), splits and split gains."""

    totals: list[np.ndarray]
    splits: list[Split] = field(default_factory=list)
    gains: list[float] = field(default_factory=list)

    @property
    def values(self) -> np.ndarray:
        return np.array([total[_RESIDUAL] / total[_WEIGHT] for total in self.totals])

    def halved(self) -> "_Tree":
        """Return the equivalent tree for residuals scaled by 0.5."""
        return _Tree(
            [total * [1, 1, 0.5] for total in self.totals],
            self.splits,
            [gain / 4 for gain in self.gains],
        )


def _build_block(labels: np.ndarray, counts: np.ndarray, *bins: np.ndarray) -> Block:
    def downcast(values: np.ndarray) -> np.ndarray:
        return values.astype(np.min_scalar_type(int(values.max())))

    return (
        downcast(labels),
        downcast(counts),
        downcast(np.stack(bins)),
        np.zeros(len(labels)),
    )


def _assign_leaves(bins: np.ndarray, splits: Sequence[Split]) -> np.ndarray:
    nodes = np.zeros(bins.shape[1], np.min_scalar_type(2 * len(splits)))
    for split_index, (node, feature, threshold) in enumerate(splits):
        child_offset = (bins[feature] > threshold).view(np.uint8) + nodes.dtype.type(
            2 * split_index + 1 - node
        )
        nodes += (nodes == node).view(np.uint8) * child_offset
    return nodes


def _update_margins(steps: Sequence[BoostingStep], block: Block) -> Block:
    labels, counts, bins, margins = block
    for splits, values in steps:
        margins = margins + values.take(_assign_leaves(bins, splits))
    return labels, counts, bins, margins


def _group_features(sizes: Sequence[int]) -> list[list[int]]:
    """Group features so that each group's bin combinations fit in one joint histogram."""
    groups = []
    for feature in sorted(range(len(sizes)), key=sizes.__getitem__):
        if (
            not groups
            or math.prod(sizes[index] for index in [*groups[-1], feature])
            > MAX_JOINT_HISTOGRAM_SIZE
        ):
            groups.append([])
        groups[-1].append(feature)
    return groups


def _compute_partition_histograms(
    sizes: Sequence[int],
    steps: Sequence[BoostingStep],
    splits: Sequence[Split],
    nodes: Sequence[int],
    blocks: Iterable[Block],
) -> np.ndarray:
    """Compute one partition's row counts and residual sums by node, label, feature and bin."""
    groups = _group_features(sizes)
    joint_histograms = [
        np.zeros((2, len(nodes), 2, *(sizes[feature] for feature in group)))
        for group in groups
    ]
    slot_by_node = np.full(2 * len(splits) + 1, -1, np.int32)
    slot_by_node[nodes] = range(len(nodes))
    for block in blocks:
        row_slots = slot_by_node.take(_assign_leaves(block[2], splits))
        active_rows = np.flatnonzero(row_slots >= 0)
        labels, counts, bins, margins = _update_margins(
            steps, [array.take(active_rows, -1) for array in block] if splits else block
        )
        signs = 2.0 * labels - 1
        row_counts = counts.astype(float)
        residuals = row_counts * 4 * signs / (1 + np.exp(2 * signs * margins))
        node_label_index = row_slots.take(active_rows) * 2 + labels
        for group, joint in zip(groups, joint_histograms):
            flat_index = node_label_index
            for feature in group:
                flat_index = flat_index * sizes[feature] + bins[feature]
            flat_index = flat_index.astype(np.intp)
            for sums, values in zip(joint.reshape(2, -1), (row_counts, residuals)):
                sums += np.bincount(flat_index, values, len(sums))

    histograms = np.zeros((2, len(nodes), 2, len(sizes), max(sizes)))
    for group, joint in zip(groups, joint_histograms):
        for feature in group:
            histograms[..., feature, : sizes[feature]] = joint.reshape(
                *joint.shape[:4], -1
            ).sum(axis=-1)
            joint = joint.sum(axis=3)
    return histograms


def _aggregate_histograms(
    blocks: RDD,
    sizes: Sequence[int],
    fraud_weight: float,
    steps: list[BoostingStep],
    splits: list[Split],
    nodes: list[int],
) -> np.ndarray:
    """Sum row counts, weights and weighted residuals by node, feature and bin across all partitions."""
    row_counts, residuals = np.moveaxis(
        sum_partitions(
            blocks, partial(_compute_partition_histograms, sizes, steps, splits, nodes)
        ),
        2,
        -1,
    )
    class_weights = np.array([1.0, fraud_weight])
    return np.stack(
        [row_counts, row_counts * class_weights, residuals * class_weights], axis=-2
    ).sum(axis=-1)


def _find_best_split(
    histogram: np.ndarray, min_leaf_rows: int
) -> tuple[int, int, float, np.ndarray] | None:
    """Return the feature, threshold, gain and child totals of the split that reduces variance most, if any."""
    left_totals = histogram.cumsum(axis=1)
    child_totals = np.stack([left_totals, left_totals[:, -1:] - left_totals])
    row_counts, weights, residuals = np.moveaxis(child_totals, -1, 0)
    is_valid = ((row_counts >= min_leaf_rows) & (weights > 0)).all(axis=0)
    means = residuals / np.where(is_valid, weights, np.inf)
    gains = weights.prod(axis=0) * ((means[0] - means[1]) / weights.sum(axis=0)) ** 2
    if not gains.max() > np.finfo(float).eps:
        return None
    # Break ties by taking the first split, with a tolerance so rounding error cannot affect the choice.
    feature, threshold = map(int, np.argwhere(gains >= gains.max() * (1 - 1e-10))[0])
    return (
        feature,
        threshold,
        float(gains[feature, threshold]),
        child_totals[:, feature, threshold].copy(),
    )


def _grow_tree(
    compute_histograms: Callable[[list[Split], list[int]], np.ndarray],
    depth: int,
    min_leaf_rows: int,
) -> _Tree:
    (root_histogram,) = compute_histograms([], [0])
    tree = _Tree([root_histogram[0].sum(axis=0)])
    frontier = {0: root_histogram}
    for remaining_depth in reversed(range(depth)):
        sibling_pairs = []
        for node, histogram in frontier.items():
            if best_split := _find_best_split(histogram, min_leaf_rows):
                feature, threshold, gain, child_totals = best_split
                smaller, larger = (
                    len(tree.totals) + int(side)
                    for side in child_totals[:, _ROWS].argsort()
                )
                tree.totals.extend(child_totals)
                tree.splits.append((node, feature, threshold))
                tree.gains.append(gain)
                if remaining_depth and tree.totals[larger][_ROWS] >= 2 * min_leaf_rows:
                    sibling_pairs.append((smaller, larger, histogram))
        if not sibling_pairs:
            break
        child_histograms = compute_histograms(
            tree.splits, [smaller for smaller, _, _ in sibling_pairs]
        )
        frontier = {}
        for (smaller, larger, parent_histogram), histogram in zip(
            sibling_pairs, child_histograms
        ):
            frontier |= {smaller: histogram, larger: parent_histogram - histogram}
    return tree


def _serialize_nodes(tree: _Tree) -> list[tuple]:
    """Convert a tree to MLlib node records.

    Impurities are NaN because squared residuals are never summed. Scoring and feature importances do not need them.
    """
    leaf_fields = (-1.0, -1, -1, (-1, [], -1))
    split_fields = {
        node: (
            gain,
            2 * split_index + 1,
            2 * split_index + 2,
            (feature, [threshold + 0.5], -1),
        )
        for split_index, ((node, feature, threshold), gain) in enumerate(
            zip(tree.splits, tree.gains)
        )
    }
    return [
        (
            node,
            value,
            math.nan,
            [weight, residual, math.nan],
            int(row_count),
            *split_fields.get(node, leaf_fields),
        )
        for node, (value, (row_count, weight, residual)) in enumerate(
            zip(tree.values, tree.totals)
        )
    ]


def _to_mllib_model(
    spark: SparkSession,
    forest: Sequence[tuple[_Tree, float]],
    features: int,
    booster: GBTClassifier,
) -> GBTClassificationModel:
    """Write the trees in MLlib's persistence format and load them, the only way MLlib accepts pretrained trees."""

    def build_metadata(class_name: str, **extra_fields: object) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **header,
                "uid": booster.uid,
                "paramMap": {},
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    params = {param.name: value for param, value in booster.extractParamMap().items()}
    dimensions = {"numFeatures": features, "numTrees": len(forest)}
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", paramMap=params, **dimensions
    )
    tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, (_, weight) in enumerate(forest)
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, (tree, _) in enumerate(forest)
        for node in _serialize_nodes(tree)
    ]
    model_path = new_temp_path(spark, "trees")
    for name, file_format, schema, rows in (
        ("metadata", "text", "value string", [(model_metadata,)]),
        (
            "treesMetadata",
            "parquet",
            "treeID int, metadata string, weights double",
            tree_rows,
        ),
        ("data", "parquet", _NODES_SCHEMA, node_rows),
    ):
        create_small_df(spark, schema, rows).coalesce(1).write.save(
            f"{model_path}/{name}", file_format
        )
    return GBTClassificationModel.load(model_path)


def fit_gbt(
    booster: GBTClassifier,
    binned_df: DataFrame,
    sizes: Sequence[int],
    fraud_weight: float,
) -> GBTClassificationModel:
    """Fit a GBT model using the booster's tree count, max depth, step size, minimum leaf size and column names.

    The columns of ``binned_df`` are the label, the number of source rows that each row represents, and one
    bin index per feature. Each bin index must be less than that feature's bin count in ``sizes``.
    """
    ensure_checkpoint_dir(binned_df.sparkSession)
    storage_level = StorageLevel.MEMORY_AND_DISK_DESER
    cached_rdds = [to_block_rdd(binned_df, _build_block).persist(storage_level)]
    forest = []
    steps = []
    depth = booster.getMaxDepth()
    min_leaf_rows = booster.getMinInstancesPerNode()
    try:
        for iteration in range(booster.getMaxIter()):
            if len(steps) == TREES_PER_CACHE:
                cached_rdds.append(
                    cached_rdds[-1]
                    .map(partial(_update_margins, steps))
                    .persist(storage_level)
                )
                steps = []
                if iteration % TREES_PER_CHECKPOINT == 0:
                    cached_rdds[-1].checkpoint()
            tree = _grow_tree(
                partial(
                    _aggregate_histograms, cached_rdds[-1], sizes, fraud_weight, steps
                ),
                depth,
                min_leaf_rows,
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            # The first tree fits the -1/+1 labels directly, which equal half the residuals at a margin of 0.
            tree, weight = (
                (tree, booster.getStepSize()) if iteration else (tree.halved(), 1.0)
            )
            forest.append((tree, weight))
            steps.append((tree.splits, tree.values * weight))
    finally:
        for blocks in cached_rdds:
            blocks.unpersist()
    return _to_mllib_model(binned_df.sparkSession, forest, len(sizes), booster)
