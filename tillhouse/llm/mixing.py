"""Mix sources to target weights using Sainte-Laguë apportionment and only built-in Spark functions.

Each source's documents are concatenated in a seeded order and repeated once per allowed epoch. The resulting word
stream is split into fixed-size blocks. The mix has a fixed number of slots (the ``seat`` column), each holding one
block. A source's (k + 1)th slot has the quotient ``target / (2k + 1)``, and slots are allocated to the highest
quotients. Shards are filled in that order, which gives every shard integer quotas and keeps rounding errors from
accumulating across shards. Each source then fills its slots with consecutive blocks from a seeded offset in its stream,
so that its words are repeated as evenly as possible.

A source whose target is too small to be met in whole blocks does not compete for slots. It gets as many reserved slots
as its target needs, the last one partially filled, and its quotients only determine their position in the mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.bounded import join_lookup
from tillhouse.llm.tasks import temp_column_name
from tillhouse.llm.words import word_count
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import running_count, running_sum, scan_groups
from tillhouse.sources.scratch import pin

# The block size shrinks until the smallest target spans _BLOCKS_PER_TARGET blocks, unless the mix would then exceed
# _MAX_DOWNSIZED_SLOTS slots. A target that still spans fewer blocks gets an exact word count reserved instead.
_BLOCKS_PER_TARGET = 256
_MAX_DOWNSIZED_SLOTS = 1 << 18

_SLICES_PER_PARTITION = 8
_ROW_BYTES = 64


@dataclass(frozen=True)
class MixConfig:
    """Size, block and shard settings for a mix."""

    share: float = 1.0
    """Size of the mix as a fraction of the total input word count."""
    max_epochs: int = 3
    """Maximum number of times a word may be sampled."""
    block_words: int = 1_024
    """Words per block. Reduced automatically if the corpus is too small to approximate its targets at this size."""
    shard_blocks: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class MixResult:
    """The sampling plan for a mix: per-document counts, shard quotas and document spans."""

    documents: DataFrame
    """One row per input row: ``id``, ``source``, ``size``, ``source_size``, ``target`` and sampled words (``taken``)."""
    quotas: DataFrame
    """The number of ``blocks`` for each ``shard`` and ``source``."""
    pieces: DataFrame
    """The spans in each ``shard`` and ``seat``, given as a document ``id``, ``first_word`` and length in ``words``."""
    block_words: int


def assign_cyclic_weights(
    documents: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = pin(
        documents.select(F.col(source_column).cast("string").alias("source")).distinct()
    )
    ranked = scan_groups(
        sources.withColumn("last", F.isnull("source")),
        [],
        ["last", "source"],
        rank=running_count(),
    )
    index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), index).alias("weight"),
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixResult:
    """Allocate the mix across sources according to ``weights``, a table of ``source`` and ``weight``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the other sources
    by weight. Null is treated as a regular source. Sources without a positive weight and texts without words contribute
    nothing. Every row is a separate document, even if its id is duplicated. Quotient ties go to the source that sorts
    first, and the result is deterministic.
    """
    doc_sizes = documents.select(
        _row_key(id_column, text_column, source_column).alias("row"),
        _source_key(source_column).alias("origin"),
        word_count(F.col(text_column)).alias("size"),
    )
    doc_sizes = pin(doc_sizes)
    sources = pin(_compute_source_targets(doc_sizes, weights, config))
    total, min_target = (
        sources.filter("target > 0").agg(F.sum("target"), F.min("target")).first()
    )
    total = round(total or 0)
    min_target = round(min_target or 0)
    block_size = min(
        config.block_words,
        max(
            1, min_target // _BLOCKS_PER_TARGET, math.ceil(total / _MAX_DOWNSIZED_SLOTS)
        ),
    )
    sources = sources.withColumn("reserved", _reserved_words(block_size))
    unreserved_words = (
        sources.filter(F.isnull("reserved")).agg(F.sum("target")).first()[0]
    )

    doc_offsets = pin(
        lookup_join(
            _assign_offsets(doc_sizes, config.seed),
            sources,
            "origin",
            "inner",
            probe=doc_sizes,
        )
    )
    slots = pin(
        _allocate_slots(
            doc_offsets,
            round(round(unreserved_words or 0) / block_size),
            block_size,
            config,
        )
    )
    spans = _fill_slots(doc_offsets, slots, block_size, config)
    keys = ["origin", "slice", "place"]
    totals = doc_offsets.join(
        spans.groupBy(keys).agg(F.sum("words").alias("taken")), keys, "left"
    ).fillna(0, "taken")
    return MixResult(
        totals.select(
            "row.id", "origin.source", "size", "source_size", "target", "taken", "row"
        ),
        slots.groupBy("shard", "origin.source").agg(F.count("*").alias("blocks")),
        spans.select("shard", "seat", "origin.source", "row.id", "first_word", "words"),
        block_size,
    )


def resample_documents(
    documents: DataFrame,
    mix: MixResult,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return the mix as whole documents, repeating each row as many times as its words were sampled (possibly zero).

    The repeat count is rounded for duplicate rows and for the documents at either end of a source's sampled range (at
    most two per source).
    """
    key_col = temp_column_name(documents, "row")
    copies_col = temp_column_name(documents, "times")
    num_copies = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    counts = pin(
        mix.documents.groupBy(F.col("row").alias(key_col))
        .agg(num_copies.alias(copies_col))
        .filter(F.col(copies_col) > 0)
    )
    keyed = documents.withColumn(
        key_col, _row_key(id_column, text_column, source_column)
    )
    joined = join_lookup(keyed, counts, key_col, "inner", counts.count() * _ROW_BYTES)
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _row_key(id_column: str, text_column: str, source_column: str) -> Column:
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column, source_column).alias("version"),
    )


def _source_key(source_column: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col(source_column).cast("string").alias("source"))


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target by water-filling: ``target = min(cap, weight * level)``.

    Sources reach their caps in ascending order of ``cap / weight``. Assuming that all sources before a given one are
    capped yields a lower bound on the shared level, and the highest of these bounds is exact.
    """
    max_weights = weights.groupBy(_source_key("source").alias("origin")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = pin(
        sizes.join(
            max_weights.filter(F.col("weight").between(1e-300, 1e300)), "origin", "left"
        )
    )
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    cap = F.col("source_size") * config.max_epochs
    weight = F.col("weight")

    weighted = sources.filter(weight.isNotNull()).withColumn("room", -cap / weight)
    cumulative = scan_groups(
        weighted,
        [],
        ["room", "origin"],
        limits=running_sum(cap),
        weights=running_sum(weight),
    )
    total_cap = weighted.agg(F.sum(cap)).scalar()
    lower_bound = (
        config.share * (total_words or 0) - total_cap + F.col("limits")
    ) / F.col("weights")
    level = (
        cumulative.select(lower_bound.alias("level")).agg(F.max("level")).first()[0]
        if total_weight
        else 0.0
    )
    return sources.select(
        "origin",
        "source_size",
        F.least(cap, F.zeroifnull(weight) * level).alias("target"),
    )


def _reserved_words(block_size: int) -> Column:
    """Return the source's target rounded to whole words if ``block_size`` is too coarse for it, otherwise null."""
    target_words = F.round("target").cast("bigint")
    return F.when(
        F.lit(block_size > 1) & (target_words < _BLOCKS_PER_TARGET * block_size),
        target_words,
    )


def _assign_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Assign each document its ``start`` word offset within its source.

    Documents are ordered by a seeded hash, whose leading bits split even the largest source into evenly sized slices.
    The running sum is computed per slice and offset by the total of the preceding slices, so the result does not depend
    on the number of slices.
    """
    num_slices = _SLICES_PER_PARTITION * int(
        doc_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashed = doc_sizes.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row"), 1)
    )
    sliced = hashed.withColumn(
        "slice", F.shiftright("draw", 63 - num_slices.bit_length())
    )
    source_window = Window.partitionBy("origin").orderBy("slice")
    offsets = sliced.groupBy("origin", "slice").agg(F.sum("size").alias("words"))
    offsets = offsets.select(
        "origin",
        "slice",
        (F.sum("words").over(source_window) - F.col("words")).alias("shift"),
    )
    slice_window = (
        Window.partitionBy("origin", "slice")
        .orderBy("draw", "row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = F.col("shift") + F.sum("size").over(slice_window) - F.col("size")
    position_cols = F.row_number().over(slice_window).alias("place"), start.alias(
        "start"
    )
    return sliced.join(offsets, ["origin", "slice"]).select(
        *doc_sizes.columns, "slice", *position_cols
    )


def _allocate_slots(
    doc_offsets: DataFrame, num_slots: int, block_size: int, config: MixConfig
) -> DataFrame:
    """Return each slot (``seat``) with its ``shard``, word ``length``, source and index within that source (``held``).

    An unreserved source has one candidate per whole block in its word stream, and the ``num_slots`` candidates with the
    highest quotients are selected. A reserved source has one candidate per full or partial block of its reservation,
    and all of them are selected. Candidates are generated per document to avoid skew: otherwise a single task would
    generate all of a large source's candidates.
    """
    reserved = F.col("reserved")
    block_index = F.col("held")
    is_unreserved = F.isnull("reserved")
    start = F.col("start") * config.max_epochs
    end = (F.col("start") + F.col("size")) * config.max_epochs
    rounding = F.when(is_unreserved, 0).otherwise(block_size - 1)
    start_block = _floor_div(start + rounding, block_size)
    end_block = _floor_div(F.least(end, reserved) + rounding, block_size)
    candidates = doc_offsets.filter(
        (F.col("target") > 0) & (start_block < end_block)
    ).select(
        "origin",
        "source_size",
        "target",
        "reserved",
        F.explode(F.sequence(start_block, end_block - 1)).alias("held"),
    )
    candidates = pin(
        candidates.withColumn(
            "quotient", -F.col("target") / (2 * block_index + 1)
        ).drop("target")
    )
    ranked = scan_groups(
        candidates,
        [],
        ["quotient", "origin"],
        rank=running_count(),
        rivals=running_count(is_unreserved),
    )
    num_rejected = F.greatest(F.col("rivals") - num_slots, F.lit(0))
    slot = (F.col("rank") - num_rejected - 1).alias("seat")
    shard = _floor_div(slot, config.shard_blocks).alias("shard")
    length = F.least(F.lit(block_size), reserved - block_index * block_size).alias(
        "length"
    )
    return ranked.filter(~is_unreserved | (num_rejected == 0)).select(
        "origin", "source_size", "held", slot, shard, length
    )


def _fill_slots(
    doc_offsets: DataFrame, slots: DataFrame, block_size: int, config: MixConfig
) -> DataFrame:
    """Return the span of each document that overlaps each selected block."""
    spare_blocks = _floor_div(
        F.max("source_size") * config.max_epochs - F.sum("length"), block_size
    )
    skipped_blocks = F.pmod(F.xxhash64(F.lit(config.seed), "origin"), spare_blocks + 1)
    ranges = pin(
        slots.groupBy("origin").agg(
            skipped_blocks.alias("skipped"), F.sum("length").alias("run_words")
        )
    )

    epochs = doc_offsets.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    )
    # Offsets are relative to the first selected block.
    doc_start = (
        F.col("epoch") * F.col("source_size")
        + F.col("start")
        - F.col("skipped") * block_size
    )
    low = F.greatest(doc_start, F.lit(0))
    high = F.least(doc_start + F.col("size"), F.col("run_words"))
    overlaps = lookup_join(epochs, ranges, "origin", "inner", probe=doc_offsets).filter(
        low < high
    )
    overlaps = overlaps.withColumn(
        "held",
        F.explode(
            F.sequence(_floor_div(low, block_size), _floor_div(high - 1, block_size))
        ),
    )
    start = F.greatest(low, F.col("held") * block_size)
    end = F.least(high, (F.col("held") + 1) * block_size)
    spans = overlaps.select(
        "origin",
        "held",
        "row",
        "slice",
        "place",
        (start - doc_start).alias("first_word"),
        (end - start).alias("words"),
    )
    return spans.join(slots.drop("source_size", "length"), ["origin", "held"])
