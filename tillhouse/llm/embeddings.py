"""Exact near-duplicate detection for embeddings, using dual-tree traversal of cover trees.

The top level of the tree is partitioned with Spark. Cell centroids come from the largest nodes of a cover tree built on
a bounded sample. Each vector is assigned to its nearest cell, in one of two concentric nodes:

- The *core* lies within half the link distance of the centroid. All of its vectors are linked to each other, so they
  are counted without pairwise comparison. This keeps the cost linear for very large groups of duplicates.
- The *shell* is the rest of the cell.

A vector is replicated to another node only if it is in range of that node's covering radius and within half the link
distance of the boundary between the two cells. For any linked pair that spans two cells, at least one vector qualifies.
A node's own vectors (*hosts*) and the vectors replicated to it (*guests*) are split into blocks, and each task
traverses the cover trees of two blocks, keeping only link counts and a spanning forest of the matching pairs. The
sample affects only how the work is partitioned, never which links are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    distinct,
    from_list_array,
    offsets_to_parent_indices,
    union_components,
)
from tillhouse.llm.bounded import join_lookup, sample_rows
from tillhouse.llm.cover_tree import CoverTree, cosine_to_distance
from tillhouse.llm.tasks import Columns, map_portions
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import pin

Cells = dict[int, tuple[int, np.ndarray]]
"""Maps vector dimension to (first cell index, centroids). Cell c has core node 2c and shell node 2c + 1."""

_SAMPLES_PER_CELL = 32
_TOLERANCE = 1e-6
_NODE_BYTES = 64


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    cell_rows: int = 4_096,
    max_sample_rows: int = 16_384,
) -> DataFrame:
    """Link all pairs of vectors whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row with its integer id, ``n_links`` (the number of directly linked vectors),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is the row's own id).
    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value, or has a null id.
    Vectors of different dimensions are never linked to each other. Rows with the same id are deduplicated to the
    smallest valid vector and all receive its result.

    One cell is created per ``cell_rows`` vectors, capped by the sample of up to ``max_sample_rows`` rows collected to
    fit the centroids. A block holds at most about twice ``cell_rows`` vectors, regardless of cell skew.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"The threshold must lie between 0 and 1, not at {threshold}.")
    rows = embeddings.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_rows = rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    vectors = pin(valid_rows.groupBy("id").agg(F.min("vector").alias("vector")))

    max_distance = float(cosine_to_distance(threshold))
    cells = embeddings.sparkSession.sparkContext.broadcast(
        _fit_cells(vectors, max_distance, cell_rows, max_sample_rows)
    )
    schema = (
        f"id bigint, vector {dict(vectors.dtypes)['vector']}, home int, gap double, "
        "visits array<struct<node: int, gap: double>>"
    )
    assignments = pin(
        map_portions(
            vectors,
            "vector",
            lambda batches: _assign_vectors(cells.value, max_distance, batches),
            schema,
        )
    )

    links = pin(_find_links(assignments, threshold, 2 * cell_rows))
    link_counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(links, "id", "partner").withColumnRenamed(
        "node", "id"
    )
    component_id = F.coalesce("component", "id")
    return lookup_join(
        rows.select("id"), link_counts.join(components, "id"), "id"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize same-dimension vectors into matrix rows, scaling first so squares cannot overflow or underflow."""
    points = from_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    points /= np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    dims = batch["vector"].value_lengths().to_numpy()
    return ((int(dim), batch.filter(dims == dim)) for dim in distinct(dims))


def _fit_cells(
    vectors: DataFrame, max_distance: float, cell_rows: int, max_sample_rows: int
) -> Cells:
    """Fit centroids to the sample's largest cover tree nodes, so each large group of near-duplicates gets a core."""
    total_rows = vectors.count()
    sample_size = min(
        max_sample_rows, _SAMPLES_PER_CELL * math.ceil(total_rows / cell_rows)
    )
    cells, first_cell = {}, 0
    for sample in (
        sample_rows(vectors, "id", sample_size, total_rows)
        .toArrow()
        .combine_chunks()
        .to_batches()
    ):
        for dim, dim_batch in _group_by_dimension(sample):
            points = _normalize_vectors(dim_batch["vector"])
            nodes = CoverTree(points, max_distance).levels[-2].nodes
            node_sums = np.zeros((nodes.max() + 1, dim))
            np.add.at(node_sums, nodes, points)
            num_cells = math.ceil(total_rows * len(dim_batch) / len(sample) / cell_rows)
            top_sums = node_sums[
                np.argsort(-np.bincount(nodes), kind="stable")[:num_cells]
            ]
            cells[dim] = first_cell, top_sums / np.linalg.norm(
                top_sums, axis=1, keepdims=True
            )
            first_cell += len(top_sums)
    return cells


def _assign_vectors(
    cells: Cells, max_distance: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Assign each vector a ``home`` node and replica nodes (``visits``), with the centroid distance (``gap``) for each."""
    for batch in batches:
        for dim, dim_batch in _group_by_dimension(batch):
            # A dimension missing from the sample gets a single cell with a unique index and an arbitrary centroid.
            first_cell, centroids = cells.get(dim) or (-dim, np.eye(1, dim))
            chunk_size = 1 + (1 << 20) // max(len(centroids), dim)
            for start in range(0, len(dim_batch), chunk_size):
                yield _assign_batch(
                    dim_batch[start : start + chunk_size],
                    2 * first_cell,
                    centroids,
                    max_distance,
                )


def _assign_batch(
    batch: pa.RecordBatch, first_node: int, centroids: np.ndarray, max_distance: float
) -> Columns:
    cosines = _normalize_vectors(batch["vector"]) @ centroids.T
    rows = np.arange(len(batch))
    cell = cosines.argmax(axis=1)
    distances = cosine_to_distance(cosines)
    in_core = distances[rows, cell] <= max_distance / 2 - _TOLERANCE
    # The distance to the boundary between two cells is the difference in cosines divided by the centroid distance.
    near_boundary = (
        cosines[rows, cell, None] - cosines
        <= max_distance / 2 * cosine_to_distance(centroids[cell] @ centroids.T)
        + _TOLERANCE
    )
    near_boundary[rows, cell] = ~in_core
    replica_mask = np.stack(
        [near_boundary & (distances <= 1.5 * max_distance + _TOLERANCE), near_boundary],
        axis=2,
    ).reshape(len(batch), -1)
    replica_rows, nodes = np.nonzero(replica_mask)
    replicas = pa.StructArray.from_arrays(
        [first_node + nodes, distances[replica_rows, nodes // 2]], ["node", "gap"]
    )
    return {
        "id": batch["id"],
        "vector": batch["vector"],
        "home": first_node + 2 * cell + ~in_core,
        "gap": distances[rows, cell],
        "visits": to_list_array(replicas, lengths_to_offsets(replica_mask.sum(axis=1))),
    }


def _find_links(assignments: DataFrame, threshold: float, block_rows: int) -> DataFrame:
    """Return rows of ``id``, a partial link count (``links``) and a ``partner`` in the same connected component."""
    hosts = assignments.select(
        "id",
        "vector",
        F.col("home").alias("node"),
        "gap",
        F.col("visits.node").alias("visited"),
    )
    guests = assignments.select("id", "vector", "home", F.inline("visits"))
    host_aggs = [
        F.count("*").alias("hosts"),
        F.max("gap").alias("radius"),
        F.min("id").alias("partner"),
    ]
    guest_counts = guests.groupBy("node").agg(F.count("*").alias("guests"))
    node_stats = pin(
        hosts.groupBy("node").agg(*host_aggs).join(guest_counts, "node", "left")
    )
    size_bytes = node_stats.count() * _NODE_BYTES
    hosts, guests = (
        join_lookup(side, node_stats, "node", "inner", size_bytes)
        for side in (hosts, guests)
    )

    def group_by_block_pair(
        side: DataFrame, count_column: str, other_count_column: str, *columns: str
    ):
        block_keys = {
            count_column: F.pmod(
                F.xxhash64("id"), F.ceil(F.col(count_column) / block_rows)
            ),
            other_count_column: F.explode(
                F.sequence(F.lit(0), F.ceil(F.col(other_count_column) / block_rows) - 1)
            ),
        }
        # Re-alias the columns to avoid ambiguous references, since both sides derive from the same DataFrame.
        names = ["node", "id", "vector", *columns]
        return (
            side.select(*names, *block_keys.values())
            .toDF(*names, *block_keys)
            .groupBy("node", "hosts", "guests")
        )

    within_radius = guests.filter(
        F.col("gap") - F.col("radius")
        <= float(cosine_to_distance(threshold)) + _TOLERANCE
    )
    guest_blocks = group_by_block_pair(within_radius, "guests", "hosts", "home")
    block_pairs = group_by_block_pair(hosts, "hosts", "guests", "visited").cogroup(
        guest_blocks
    )
    block_links = block_pairs.applyInArrow(
        partial(_link_blocks, threshold), "id bigint, links bigint, partner bigint"
    )
    core_members = hosts.filter((F.col("node") % 2 == 0) & (F.col("hosts") > 1))
    return block_links.union(core_members.select("id", F.col("hosts") - 1, "partner"))


def _link_blocks(threshold: float, hosts: pa.Table, guests: pa.Table) -> pa.Table:
    """Find the links between a host block and a guest block.

    If two vectors are replicated to each other's node, their link is counted only where the guest has the smaller id.
    """
    ids = np.concatenate([hosts["id"].to_numpy(), guests["id"].to_numpy()]).astype(
        np.int64
    )
    link_counts = np.zeros(len(ids), np.int64)
    labels = np.arange(len(ids))
    if len(hosts) and len(guests):
        guest_homes, home_indices = np.unique(
            guests["home"].to_numpy(), return_inverse=True
        )
        replica_nodes, offsets = from_list_array(hosts["visited"].combine_chunks())
        is_guest_home = np.isin(replica_nodes, guest_homes)
        is_mutual = np.zeros((len(hosts), len(guest_homes)), bool)
        is_mutual[
            offsets_to_parent_indices(offsets)[is_guest_home],
            np.searchsorted(guest_homes, replica_nodes[is_guest_home]),
        ] = True

        max_distance = float(cosine_to_distance(threshold))
        trees = [
            CoverTree(_normalize_vectors(side["vector"].combine_chunks()), max_distance)
            for side in (hosts, guests)
        ]
        for host_idx, guest_idx in trees[0].pairs_with(trees[1], threshold):
            should_count = (ids[len(hosts) + guest_idx] < ids[host_idx]) | ~is_mutual[
                host_idx, home_indices[guest_idx]
            ]
            endpoints = host_idx[should_count], len(hosts) + guest_idx[should_count]
            link_counts += np.bincount(np.concatenate(endpoints), minlength=len(ids))
            union_components(labels, *endpoints)
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return pa.table(
        {"id": ids, "links": link_counts, "partner": min_ids[labels]}
    ).filter(link_counts > 0)
