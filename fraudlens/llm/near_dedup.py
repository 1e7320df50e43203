"""Near-duplicate detection using min-max hash LSH, with every edge verified against the full shingle sets.

1. Documents with identical shingle sets are linked and deduplicated to one representative.
2. Sets that match in a band share a bucket, and are compared in groups (cells) that include its pivot (smallest id).
   This resolves every bucket that fits in one cell, and connects most of a large duplicate cluster.
3. If a larger bucket still spans several components, members outside the largest one are compared with all
   members, block by block. Sets with too many unshared shingles to meet the threshold are pruned
   first, which eliminates the hot buckets caused by frequently quoted passages.

Buckets are never capped or sampled. Each cell is bounded in size and emits one edge per member, not all pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.components import connected_components, min_reachable_nodes
from fraudlens.llm.min_max_hash import Banding, shingle_sets
from fraudlens.llm.rows import (
    join_lookup,
    join_lookup_to_docs,
    pack_columns,
    stage_side_table,
    text_or_empty,
    unpack_columns,
    with_computed_columns,
)
from fraudlens.session import (
    SMALL_ARROW_BATCH_CONF,
    get_shuffle_partitions,
    stage_as_parquet,
)

# Approximate shingles per block, unless the ``SimilarityConfig.block_sets`` limit is reached first.
BLOCK_SHINGLES = 2**18

SHINGLES_PER_TASK = 2**20
_COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings. Documents match if their word shingles have a Jaccard similarity of at least ``threshold``.

    ``miss_chance`` bounds the false negative rate: the probability that a pair at the threshold shares no bucket.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 1e-6
    block_sets: int = 256

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_chance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold and the miss chance must be fractions, and a shingle needs a word."
            )

    def is_reached(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, in exact arithmetic. Accepts arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    banding = Banding.for_threshold(config.threshold, config.miss_chance)
    shingle_size = config.shingle_words

    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        sets = shingle_sets(batch, shingle_size)
        sizes = [len(hashes) for hashes in sets]
        digests = [xxhash.xxh128_digest(hashes.tobytes()) for hashes in sets]
        return [
            pa.array(sizes, pa.int64()),
            pa.array(digests, pa.binary()),
            _to_list_array(list(banding.buckets(sets))),
        ]

    schema = "n_shingles bigint, digest binary, buckets array<bigint>"
    return stage_as_parquet(
        with_computed_columns(texts, F.col("text"), schema, sketch_batch, ["text"]),
        "sketches",
        SMALL_ARROW_BATCH_CONF,
    )


def _candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_size: int
) -> DataFrame:
    """Recompute shingles for texts that share a bucket. Storing all sets up front would take twice the corpus size."""
    nodes = stage_side_table(
        candidates.groupBy("node").agg(F.max("n_shingles").alias("size")), "candidates"
    )
    num_partitions = math.ceil(
        (nodes.agg(F.sum("size")).first()[0] or 1) / SHINGLES_PER_TASK
    )
    candidate_texts = (
        join_lookup_to_docs(texts, nodes.select("node"), "node", how="left_semi")
        .distinct()
        .coalesce(num_partitions)
    )
    sets = with_computed_columns(
        candidate_texts,
        F.col("text"),
        "shingles array<bigint>",
        lambda batch: [_to_list_array(shingle_sets(batch, shingle_size))],
        ["text"],
    )
    return stage_as_parquet(sets, "shingles", SMALL_ARROW_BATCH_CONF)


def intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Return the intersection size of each pair of different sets in a cell. Items in only one set are skipped."""
    _, item_ids, doc_freq = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = doc_freq[item_ids] > 1
    row_idx = sets.value_parent_indices().to_numpy()[is_shared]
    col_idx = (np.cumsum(doc_freq > 1) - 1)[item_ids[is_shared]]
    num_shared = np.count_nonzero(doc_freq > 1)
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, num_shared, _COLUMN_BATCH_SIZE):
        in_batch = (col_idx >= start) & (col_idx < start + _COLUMN_BATCH_SIZE)
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_shared - start)), np.float32
        )
        incidence[row_idx[in_batch], col_idx[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _verify_candidate_edges(
    cells: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges spanning the connected components within each cell, given (``cell``, ``node``) assignments."""

    def compute_edges(cell: pa.Table) -> pa.Table:
        shingles = cell["shingles"].combine_chunks()
        nodes = cell["node"].to_numpy()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        intersections = intersection_sizes(shingles)
        is_similar = config.is_reached(
            intersections, sizes[:, None] + sizes - intersections
        )
        roots = nodes[
            min_reachable_nodes(len(nodes), *np.nonzero(np.triu(is_similar, 1)))
        ]
        return pa.table({"left": nodes[nodes != roots], "right": roots[nodes != roots]})

    cell_sets = join_lookup(cells, sets, "node", how="inner").repartition(
        get_shuffle_partitions(cells.sparkSession), "cell"
    )
    return stage_side_table(
        cell_sets.groupBy("cell").applyInArrow(
            compute_edges, "left bigint, right bigint"
        ),
        "links",
    )


def _count_blocks(config: SimilarityConfig, condition: Column | bool = True) -> Column:
    """Return an aggregate for the number of blocks needed to hold a group's sets that match ``condition``."""
    block_fraction = F.greatest(
        F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1 / config.block_sets)
    )
    return F.ceil(
        F.sum(
            F.when(F.lit(condition), F.least(block_fraction, F.lit(1.0))).otherwise(0.0)
        )
    )


def _node_block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks_col)


def _find_candidate_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, with each bucket's smallest node as ``pivot``."""
    members = unique_sketches.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    pivots = stage_side_table(
        node_ranges.filter(F.col("pivot") < F.col("last")).drop("last"), "pivots"
    )
    return stage_side_table(
        join_lookup(members, pivots, "bucket", how="inner"), "buckets"
    )


def _assign_pivot_cells(candidates: DataFrame, split_pivots: DataFrame) -> DataFrame:
    """Assign each candidate to one of its pivot's cells, and replicate the pivot to all of them."""
    with_counts = join_lookup(candidates, split_pivots, "pivot").fillna({"blocks": 1})
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    node_block = F.array(_node_block_id("blocks"))
    block = F.explode(
        F.when(F.col("node") == F.col("pivot"), all_blocks).otherwise(node_block)
    )
    return with_counts.withColumn("block", block).select(
        F.xxhash64("pivot", "block").alias("cell"), "node"
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of buckets spanning several components, once per ``anchor`` (the bucket's largest component)."""
    labelled = join_lookup(members, components, "node").withColumn(
        "centre", F.coalesce("centre", "node")
    )
    largest_component = F.max_by("centre", F.struct("count", "centre")).alias("anchor")
    buckets = (
        labelled.groupBy("bucket", "centre")
        .count()
        .groupBy("bucket")
        .agg(largest_component, F.count("*").alias("parts"))
    )
    anchors = stage_side_table(
        buckets.filter(F.col("parts") > 1).drop("parts"), "anchors"
    )
    is_non_anchor = (F.col("centre") != F.col("anchor")).alias("is_outsider")
    unresolved = join_lookup(labelled, anchors, "bucket", how="inner").select(
        "anchor", "node", "n_shingles", is_non_anchor
    )
    return stage_side_table(unresolved.distinct(), "unsettled")


def _prune_by_overlap(
    members: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members whose overlap with the union of all other members' shingles is enough to meet the threshold."""
    member_sets = join_lookup(
        sets, members.select("node").distinct(), "node", how="left_semi"
    )
    hashed_sets = member_sets.select(
        "node", F.xxhash64("shingles").alias("set"), "shingles"
    )
    owner_aggs = [F.first(name).alias(name) for name in ("node", "set")]
    by_shingle = hashed_sets.withColumn("shingles", F.explode("shingles")).groupBy(
        "shingles"
    )
    unshared_shingles = by_shingle.agg(*owner_aggs, F.count("*").alias("count")).filter(
        F.col("count") == 1
    )
    counts = unshared_shingles.select("node", "set", "count").unionByName(
        hashed_sets.select(
            "node", "set", F.size("shingles").cast("bigint").alias("size")
        ),
        allowMissingColumns=True,
    )
    totals = counts.groupBy("node", "set").agg(
        F.max("size").alias("size"), F.count("count").alias("private")
    )
    eligible_nodes = totals.filter(
        config.is_reached(F.col("size") - F.col("private"), F.col("size"))
    ).select("node")
    return join_lookup(
        members, stage_side_table(eligible_nodes, "linkable"), "node", how="left_semi"
    )


def _assign_block_pair_cells(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Per anchor, assign cells pairing each non-anchor block with every later one and with every anchor block."""
    non_anchor_blocks = F.col("outside")
    is_non_anchor = F.col("is_outsider")
    block_counts = members.groupBy("anchor").agg(
        _count_blocks(config, is_non_anchor).alias("outside"),
        _count_blocks(config, ~is_non_anchor).alias("inside"),
    )
    with_counts = join_lookup(
        members,
        stage_side_table(block_counts.filter(non_anchor_blocks > 0), "blocks"),
        "anchor",
        how="inner",
    )
    block_id = F.when(is_non_anchor, _node_block_id("outside")).otherwise(
        non_anchor_blocks + _node_block_id("inside")
    )
    max_paired_block = (
        F.when(is_non_anchor, non_anchor_blocks + F.col("inside")).otherwise(
            non_anchor_blocks
        )
        - 1
    )
    assignments = with_counts.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), max_paired_block))
    )
    return assignments.select(
        F.xxhash64(
            "anchor", F.least(block_id, "partner"), F.greatest(block_id, "partner")
        ).alias("cell"),
        "node",
    )


def _find_component_roots(
    texts: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected component root (``centre``) for every ``node`` that has an edge."""
    valid_sketches = sketches.filter(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    node_ranges = valid_sketches.groupBy("digest").agg(
        F.min("node").alias("original"), F.max("node").alias("last")
    )
    with_originals = join_lookup(
        valid_sketches,
        stage_side_table(
            node_ranges.filter(F.col("original") < F.col("last")), "originals"
        ),
        "digest",
    )
    is_duplicate = F.coalesce(F.col("original") < F.col("node"), F.lit(False))
    duplicate_edges = with_originals.filter(is_duplicate).select(
        F.col("node").alias("left"), F.col("original").alias("right")
    )

    members = _find_candidate_buckets(with_originals.filter(~is_duplicate))
    candidates = stage_side_table(members.drop("bucket").distinct(), "partners")
    sets = _candidate_shingle_sets(texts, candidates, config.shingle_words)
    split_pivots = stage_side_table(
        candidates.groupBy("pivot")
        .agg(_count_blocks(config).alias("blocks"))
        .filter("blocks > 1"),
        "split",
    )
    edges = stage_side_table(duplicate_edges, "copies").unionByName(
        _verify_candidate_edges(
            _assign_pivot_cells(candidates, split_pivots), sets, config
        )
    )
    components = connected_components(edges)
    if split_pivots.isEmpty():
        return components

    unresolved = _find_unresolved_members(
        join_lookup(members, split_pivots, "pivot", how="left_semi"), components
    )
    cells = _assign_block_pair_cells(
        _prune_by_overlap(unresolved, sets, config), config
    )
    return connected_components(
        components.toDF("left", "right").unionByName(
            _verify_candidate_edges(cells, sets, config)
        )
    )


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest connected id) and ``kept`` flag.

    A row is kept if its id is the component id. Text is split on ASCII whitespace, with A-Z lowercased. Null or
    blank text has no shingles and matches nothing. Rows that share an id are treated as one document, which can
    match through any of its texts. Rows with a null id are excluded from matching: they have no component and
    are kept. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("node"), text_or_empty().alias("text")
    )
    sketches = _compute_sketches(texts, config)
    components = _find_component_roots(texts, sketches, config)
    min_ids = stage_side_table(
        components.groupBy("centre").agg(F.min("node").alias("smallest")), "smallest"
    )
    labelled = join_lookup(
        sketches,
        stage_side_table(
            join_lookup(components, min_ids, "centre").drop("centre"), "components"
        ),
        "node",
    )
    component_id = F.coalesce("smallest", "node")
    is_canonical = component_id.eqNullSafe(F.col("node")).alias("kept")
    return labelled.select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows ``find_duplicate_groups`` keeps, unchanged. For duplicate ids, keep one row with the max text."""
    id_counts = (
        find_duplicate_groups(docs, config).groupBy("doc_id", "kept").count().dropna()
    )
    duplicate_ids = stage_side_table(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count"),
        "exceptions",
    )
    flagged = join_lookup_to_docs(
        pack_columns(docs, doc_id=F.col("doc_id").cast("bigint")),
        duplicate_ids,
        "doc_id",
    )
    unique_docs = unpack_columns(flagged.filter(F.col("kept").isNull()))
    duplicate_id_docs = unpack_columns(flagged.filter("kept"))
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("greatest")
    return unique_docs.union(
        duplicate_id_docs.groupBy("doc_id").agg(max_text_row).select("greatest.*")
    )
