"""Near-duplicate text detection using MinHash LSH with sequential Bayesian verification (Satuluri and Parthasarathy, 2012).

Texts whose signatures match on a band share a bucket and become candidates. The signatures of a candidate pair are
compared one batch of hashes at a time, and the pair is pruned as soon as its posterior probability of meeting the
threshold is too low. Texts are fetched only for the remaining pairs, which are verified on their full shingle sets.

The pairs in a bucket are never fully materialized. Exact duplicates are handled first. Each text is then compared with
the representative (``leader``) of each of its buckets, which resolves a group of near-duplicates in linear time.
Finally, the texts outside a bucket's largest component are compared with the rest of the bucket in bounded-size tiles,
so no candidate pair that could merge two components is skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_bytes,
    from_list_array,
    list_sums,
    split_by_weight,
    concat_ranges,
    union_components,
)
from tillhouse.llm.bounded import join_lookup
from tillhouse.llm.shingles import SIGNATURE_TYPE, shingle_sets, compute_signatures
from tillhouse.llm.tasks import (
    Columns,
    map_groups,
    temp_column_name,
    sanitize_text,
    with_arrow_columns,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import pin

_PAIR_BATCH_SIZE = 1 << 16
_MAX_BLOCK_TEXTS = 1_024
_ROW_KEY_BYTES = 80


@dataclass(frozen=True)
class MinHash:
    """Similarity and recall settings for near-duplicate detection.

    A pair at the threshold t shares no band with probability (1 - t ** band_rows) ** bands: 3 in a million by default.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    """Minimum Jaccard similarity for two shingle sets to be linked."""
    bands: int = 32
    band_rows: int = 5
    batch_hashes: int = 32
    miss_probability: float = 1e-5
    """Upper bound, across all batches, on the posterior probability that a pruned pair meets the threshold."""
    block_shingles: int = 1 << 18
    """Approximate total number of shingles in the texts on one side of a tile."""
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    @property
    def length(self) -> int:
        return self.bands * self.band_rows

    def fewest_matches(self) -> dict[int, int]:
        """Map the number of hashes compared after each batch to the minimum matches a pair needs to avoid pruning.

        With a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its mass above the threshold
        t equals the probability of at most m successes in n + 1 trials with success probability t.
        """
        batch_ends = [
            *range(self.batch_hashes, self.length, self.batch_hashes),
            self.length,
        ]
        t = self.threshold
        min_matches = {}
        for n in batch_ends:
            cdf = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            min_matches[n] = sum(
                probability < self.miss_probability / len(batch_ends)
                for probability in cdf
            )
        return min_matches


def group_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    A row is kept if its id equals its ``component_id``. Texts that are null or have no words are never linked. Each row
    is evaluated on its own text, so duplicate rows get the same result. Non-null ids take precedence over null ids.
    """
    return _assign_components(documents, method, id_column, text_column).select(
        F.col("row.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``group_near_duplicates`` group: the one with the smallest id.

    If ids are duplicated or all null, ties are broken by text digest and then by the other columns, and fully identical
    rows are kept once. Texts with no words are never grouped, so they are all kept.
    """
    assignments = _assign_components(documents, method, id_column, text_column)
    ties = (
        assignments.filter("kept")
        .groupBy("component")
        .agg(F.min("row").alias("winner"), F.count("*").alias("rivals"))
    )
    ties = pin(ties.filter("rivals > 1"))
    key_column = temp_column_name(documents, "row")
    keyed = documents.withColumn(key_column, _row_key(id_column, text_column))

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            keyed, keys.toDF(key_column), key_column, how, keys.count() * _ROW_KEY_BYTES
        )

    dropped_or_tied = lookup_join(assignments, ties, "component").filter(
        ~F.col("kept") | F.isnotnull("winner")
    )
    deduplicated = filter_by_keys(
        pin(dropped_or_tied.select("row").distinct()), "left_anti"
    )
    if not ties.isEmpty():
        deduplicated = deduplicated.union(
            _deduplicate_by_key(
                filter_by_keys(ties.select("winner"), "left_semi"), key_column
            )
        )
    return deduplicated.drop(key_column)


def _deduplicate_by_key(rows: DataFrame, key_column: str) -> DataFrame:
    """Keep the first row per key, ordering by the row's JSON so that columns of any type can be compared."""
    packed = rows.select(key_column, F.struct("*").alias("whole"))
    return (
        packed.groupBy(key_column)
        .agg(F.min_by("whole", F.to_json("whole")).alias("whole"))
        .select("whole.*")
    )


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key from the id and text digest, to identify rows even when ids are null or duplicated."""
    return F.struct(
        F.col(id_column).alias("id"),
        F.unhex(F.sha2(sanitize_text(text_column), 256)).alias("digest"),
    )


def _assign_components(
    documents: DataFrame, method: MinHash, id_column: str, text_column: str
) -> DataFrame:
    rows = documents.select(
        _row_key(id_column, text_column).alias("row"),
        sanitize_text(text_column).alias("text"),
    )
    with_sketches = with_arrow_columns(
        rows,
        F.col("text"),
        partial(_compute_sketches, method),
        "size bigint, signature binary",
    )
    # Materialize the generated node ids immediately so that task retries cannot change them.
    sketches = pin(
        with_sketches.drop("text").withColumn("node", F.monotonically_increasing_id())
    )
    non_empty = sketches.filter(F.col("size") > 0)

    duplicate_edges = pin(_exact_duplicate_edges(non_empty))
    unique_sketches = join_lookup(
        non_empty,
        duplicate_edges.select("node"),
        "node",
        "left_anti",
        duplicate_edges.count() * 16,
    )
    bucket_members = pin(_colliding_buckets(unique_sketches, method))
    candidates = _CandidateStore(rows, sketches, bucket_members, method)
    components = connected_components(
        candidates.links(_representative_groups(bucket_members)).union(duplicate_edges),
        "node",
        "partner",
    )
    additional_edges = pin(
        candidates.links(_unresolved_groups(bucket_members, components))
    )
    if not additional_edges.isEmpty():
        components = connected_components(
            additional_edges.union(components), "node", "partner"
        )

    assignments = sketches.select("node", "row", "size").join(
        components, "node", "left"
    )
    assignments = pin(
        assignments.withColumn("component", F.coalesce("component", "node"))
    )
    min_ids = pin(
        assignments.groupBy("component")
        .agg(F.min("row.id").alias("smallest"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    component_id = F.coalesce("smallest", "row.id")
    is_kept = component_id.eqNullSafe(F.col("row.id"))
    return lookup_join(assignments, min_ids, "component").select(
        "row",
        "size",
        "component",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def _compute_sketches(method: MinHash, texts: pa.Array) -> Columns:
    sizes, signatures = compute_signatures(
        texts, method.shingle_words, method.length, method.seed
    )
    return {
        "size": sizes,
        "signature": to_binary_array(
            signatures, np.arange(len(texts) + 1) * signatures.strides[0], pa.binary()
        ),
    }


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Return an edge from each exact duplicate ``node`` to the first node with the same text (``partner``)."""
    digests = sketches.select("node", "row.digest")
    first_nodes = (
        digests.groupBy("digest")
        .agg(F.min("node").alias("partner"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return (
        lookup_join(digests, pin(first_nodes), "digest", "inner")
        .filter("node != partner")
        .select("node", "partner")
    )


def _colliding_buckets(sketches: DataFrame, method: MinHash) -> DataFrame:
    """Return the members of all LSH buckets that contain more than one node.

    The smallest shingle set is the bucket's representative (``leader``), as it has the fewest shingles the others lack.
    """
    band_bytes = method.band_rows * SIGNATURE_TYPE.itemsize
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
        )
        for band in range(method.bands)
    ]
    banded = sketches.select(
        "node", "size", F.posexplode(F.array(*band_hashes)).alias("band", "bucket")
    )
    sort_key = F.shiftleft("size", 32) + F.pmod(F.xxhash64("node"), F.lit(1 << 32))
    buckets = banded.groupBy("bucket").agg(
        F.min_by("node", sort_key).alias("leader"), F.count("*").alias("rows")
    )
    return lookup_join(
        banded, pin(buckets.filter("rows > 1").drop("rows")), "bucket", "inner"
    )


def _representative_groups(bucket_members: DataFrame) -> DataFrame:
    """Group bucket members by their representative, flagging only the representative as ``outside``."""
    groups = bucket_members.select(
        F.col("leader").alias("group"), "node", "size"
    ).distinct()
    return groups.withColumns(
        {
            "band": F.lit(0),
            "component": F.col("node"),
            "outside": F.col("node") == F.col("group"),
        }
    )


def _unresolved_groups(bucket_members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the buckets that still span multiple components, flagging nodes not in the largest one as ``outside``."""
    assignments = bucket_members.join(components, "node", "left").select(
        F.col("bucket").alias("group"),
        "node",
        "size",
        "band",
        F.coalesce("component", "node").alias("component"),
    )
    assignments = pin(assignments)
    component_sizes = assignments.groupBy("group", "component").count()
    group_stats = component_sizes.groupBy("group").agg(
        F.max_by("component", "count").alias("largest"), F.count("*").alias("parts")
    )
    unresolved = lookup_join(
        assignments, pin(group_stats.filter("parts > 1")), "group", "inner"
    )
    return unresolved.select(
        *assignments.columns, (F.col("component") != F.col("largest")).alias("outside")
    )


class _CandidateStore:
    """Materializes the signatures and texts of nodes that share a bucket, so the corpus is scanned for them only once."""

    def __init__(
        self,
        rows: DataFrame,
        sketches: DataFrame,
        bucket_members: DataFrame,
        method: MinHash,
    ):
        nodes = pin(bucket_members.select("node").distinct())
        num_nodes = nodes.count()
        self._method = method
        self._sketches = pin(
            join_lookup(sketches, nodes, "node", "left_semi", num_nodes * 16)
        )
        texts = join_lookup(
            rows,
            self._sketches.select("row", "node"),
            "row",
            "inner",
            num_nodes * _ROW_KEY_BYTES,
        )
        self._texts = pin(texts.select("node", "text").dropDuplicates(["node"]))

    def links(self, groups: DataFrame) -> DataFrame:
        """Return enough edges (``node``, ``partner``) to connect each ``outside`` node to all similar nodes in its group."""
        tiles = lookup_join(
            _build_tiles(pin(groups), self._method),
            self._sketches.select("node", "signature"),
            "node",
            "inner",
        )
        schema = "tile bigint, node bigint, partners array<bigint>"
        candidates = pin(
            map_groups(tiles, "tile", partial(_prefilter_pairs, self._method), schema)
        )
        with_texts = lookup_join(candidates, self._texts, "node", "inner")
        return map_groups(
            with_texts,
            "tile",
            partial(_verify_pairs, self._method),
            "node bigint, partner bigint",
        )


def _build_tiles(groups: DataFrame, method: MinHash) -> DataFrame:
    """Split groups into blocks, ``outside`` blocks first, and pair each ``outside`` block with itself and all later ones.

    Each block pair is a tile. The earlier block is its left side (``asks``) and the later its right side (``answers``).
    """
    is_outside = F.col("outside")
    block_fraction = F.least(
        F.greatest(F.col("size") / method.block_shingles, F.lit(1 / _MAX_BLOCK_TEXTS)),
        F.lit(1.0),
    )
    outer_blocks, inner_blocks = (
        F.ceil(F.sum(F.when(condition, block_fraction)))
        for condition in (is_outside, ~is_outside)
    )
    block_counts = pin(
        groups.groupBy("group").agg(
            outer_blocks.alias("outer"), inner_blocks.alias("inner")
        )
    )
    outer_blocks = F.col("outer")
    inner_blocks = F.col("inner")
    node_hash = F.xxhash64("node")
    own_block = F.when(is_outside, F.pmod(node_hash, outer_blocks)).otherwise(
        outer_blocks + F.pmod(node_hash, inner_blocks)
    )
    paired_block = F.explode(
        F.sequence(
            F.lit(0),
            F.when(is_outside, outer_blocks + inner_blocks).otherwise(outer_blocks) - 1,
        )
    )
    return (
        lookup_join(groups, block_counts, "group", "inner")
        .select(
            "group",
            "node",
            "size",
            "band",
            "component",
            own_block.alias("own"),
            paired_block.alias("met"),
        )
        .withColumn(
            "tile", F.xxhash64("group", F.least("own", "met"), F.greatest("own", "met"))
        )
        .selectExpr(
            "tile",
            "node",
            "size",
            "band",
            "component",
            "own <= met AS asks",
            "own >= met AS answers",
        )
    )


def _prefilter_pairs(method: MinHash, rows: pa.RecordBatch) -> Columns:
    """Return each tile's nodes that are in a pair passing the prefilter. The left node lists the right in ``partners``."""
    columns = "tile", "node", "size", "band", "component", "asks", "answers"
    tile, node, size, band, component, is_left, is_right = (
        rows[name].to_numpy(zero_copy_only=False) for name in columns
    )
    signatures = (
        from_bytes(rows["signature"])[0]
        .view(SIGNATURE_TYPE)
        .reshape(len(rows), method.length)
    )
    threshold = Fraction(str(method.threshold))
    min_matches = method.fewest_matches()

    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    starts, ends = (
        np.searchsorted(tile[right_rows], tile[left_rows], side)
        for side in ("left", "right")
    )
    partner_counts = np.zeros(len(rows), np.int64)
    partners = [node[:0]]
    is_partner = np.zeros(len(rows), bool)
    for chunk in split_by_weight(ends - starts, _PAIR_BATCH_SIZE):
        pair_counts = ends[chunk] - starts[chunk]
        left = np.repeat(left_rows[chunk], pair_counts)
        right = right_rows[concat_ranges(starts[chunk], pair_counts)]
        is_mirrored = is_right[left] & is_left[right] & (node[left] > node[right])
        passes_size_filter = _meets_threshold(
            np.minimum(size[left], size[right]),
            np.maximum(size[left], size[right]),
            threshold,
        )
        keep_mask = (
            (component[left] != component[right]) & ~is_mirrored & passes_size_filter
        )
        left, right = filter_candidate_pairs(
            signatures, left[keep_mask], right[keep_mask], min_matches
        )
        # A pair that collides in several bands is handled only by the bucket of the first matching band.
        shared_bands = (
            (signatures[left] == signatures[right])
            .reshape(-1, method.bands, method.band_rows)
            .all(axis=2)
        )
        keep_mask = shared_bands.argmax(axis=1) >= band[left]
        partner_counts += np.bincount(left[keep_mask], minlength=len(rows))
        is_partner[right[keep_mask]] = True
        partners.append(node[right[keep_mask]])
    is_paired = is_partner | (partner_counts > 0)
    partner_lists = to_list_array(
        np.concatenate(partners), lengths_to_offsets(partner_counts[is_paired])
    )
    return {"tile": tile[is_paired], "node": node[is_paired], "partners": partner_lists}


def filter_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of ``signatures`` rows with enough matching hashes after every batch, pruning the rest early."""
    matches, start = np.zeros(len(left), np.int64), 0
    for stop, required_matches in min_matches.items():
        matches += np.count_nonzero(
            signatures[left, start:stop] == signatures[right, start:stop], axis=1
        )
        keep_mask = matches >= required_matches
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        start = stop
    return left, right


def _verify_pairs(method: MinHash, rows: pa.RecordBatch) -> Columns:
    """Return a spanning forest of the candidate pairs whose exact Jaccard similarity meets the threshold."""
    nodes, first_rows, node_indices = np.unique(
        rows["node"].to_numpy(), return_index=True, return_inverse=True
    )
    shingles, offsets = shingle_sets(
        rows["text"].take(first_rows), method.shingle_words
    )
    partners, partner_offsets = from_list_array(rows["partners"])
    partners = np.searchsorted(nodes, partners)
    sizes = np.diff(offsets)
    threshold = Fraction(str(method.threshold))
    labels = np.arange(len(nodes))
    in_left_set = np.zeros(len(shingles), bool)
    for row in np.flatnonzero(np.diff(partner_offsets)):
        left = node_indices[row]
        candidates = partners[partner_offsets[row] : partner_offsets[row + 1]]
        candidates = candidates[labels[candidates] != labels[left]]
        left_shingles = shingles[offsets[left] : offsets[left + 1]]
        in_left_set[left_shingles] = True
        intersection = list_sums(
            in_left_set[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ],
            lengths_to_offsets(sizes[candidates]),
        )
        in_left_set[left_shingles] = False
        matches = candidates[
            _meets_threshold(
                intersection, sizes[left] + sizes[candidates] - intersection, threshold
            )
        ]
        union_components(labels, np.full(len(matches), left), matches)
    is_linked = labels != np.arange(len(nodes))
    return {"node": nodes[is_linked], "partner": nodes[labels[is_linked]]}


def _meets_threshold(
    numerator: np.ndarray, denominator: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check ``numerator / denominator >= threshold`` using integer arithmetic, so that exact ties pass."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
