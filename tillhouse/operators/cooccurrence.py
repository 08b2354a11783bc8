"""Exact co-occurrence counts for item pairs that appear together in at least two baskets.

Small baskets are exploded directly into pairs. This is quadratic in basket size, and almost all pairs from a very large
basket occur only once. When large baskets are present, three optimizations keep the cost close to the output size:

* Items that appear in only one basket cannot be part of a repeated pair, so they are pruned first.
* The largest ("giant") baskets are never exploded. Each item carries a bitmask of the giant baskets that contain it,
  and a pair found elsewhere adds the number of bits its items share to its count. Only the pairwise intersections of
  giant baskets are exploded, and every resulting pair belongs in the output.
* All other large baskets are exploded in bounded-size tiles distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import pin

TILE_ITEMS = 128
"""Baskets with more items than this count as large and are split into chunks of roughly this size."""

_GIANT_BASKET_BITS = 63


def _item_entry() -> Column:
    return F.struct("item", "giants")


def _expand_tile_pairs(tiles: DataFrame) -> DataFrame:
    """Explode each tile into (``a``, ``b``) pairs: across its two chunks, or within one chunk for a diagonal tile."""
    return (
        tiles.select("is_diagonal", "right", F.explode("left").alias("one"))
        .select("is_diagonal", "one", F.explode("right").alias("other"))
        .filter(~F.col("is_diagonal") | (F.col("one.item") < F.col("other.item")))
        .select(
            F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")
        )
    )


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets that are known to fit in a single tile."""
    baskets = basket_items.groupBy("basket").agg(
        F.collect_list(_item_entry()).alias("left")
    )
    return _expand_tile_pairs(
        baskets.withColumns({"right": F.col("left"), "is_diagonal": F.lit(True)})
    )


def _tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs for baskets of any size by splitting them into tiles."""
    chunk_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("chunks")
    )
    chunks = (
        lookup_join(basket_items, chunk_counts, "basket", "inner")
        .groupBy(
            "basket", "chunks", F.pmod(F.xxhash64("item"), "chunks").alias("chunk")
        )
        .agg(F.collect_list(_item_entry()).alias("items"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .withColumns(
            {
                "row": F.least("chunk", "partner"),
                "column": F.greatest("chunk", "partner"),
            }
        )
    )
    tiles = chunks.groupBy("basket", "row", "column").agg(
        F.first(
            F.when(F.col("chunk") == F.col("row"), F.col("items")), ignorenulls=True
        ).alias("left"),
        F.first(
            F.when(F.col("chunk") == F.col("column"), F.col("items")), ignorenulls=True
        ).alias("right"),
    )
    return _expand_tile_pairs(
        tiles.withColumn("is_diagonal", F.col("row") == F.col("column"))
    )


def _giant_basket_intersections(items: DataFrame) -> DataFrame:
    """Build a synthetic basket for each pair of giant baskets, containing the items they have in common."""
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_GIANT_BASKET_BITS - 1)),
        lambda i: F.getbit("giants", i) == 1,
    )
    return (
        items.filter(F.bit_count("giants") > 1)
        .withColumn("first", F.explode(set_bits))
        .withColumn("second", F.explode(set_bits))
        .filter(F.col("first") < F.col("second"))
        .select(
            (F.col("first") * _GIANT_BASKET_BITS + F.col("second")).alias("basket"),
            "item",
            "giants",
        )
    )


def _pair_counts_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, tile_size: int
) -> DataFrame:
    largest_first = [F.desc("size"), F.col("basket")]
    bit_index = F.row_number().over(Window.orderBy(*largest_first)) - 1
    giant_baskets = pin(
        large_baskets.orderBy(largest_first)
        .limit(_GIANT_BASKET_BITS)
        .select(
            "basket",
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index).alias(
                "bit"
            ),
        )
    )
    with_bits = basket_items.join(F.broadcast(giant_baskets), "basket", "left")
    item_masks = pin(
        with_bits.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.coalesce(F.bit_or("bit"), F.lit(0)).alias("giants"),
        )
        .filter(F.col("baskets") > 1)
        .drop("baskets")
    )
    regular_items = pin(
        lookup_join(
            with_bits.filter(F.col("bit").isNull()).drop("bit"),
            item_masks,
            "item",
            "inner",
            probe=basket_items,
        )
    )
    regular_pairs = _tiled_pairs(regular_items, tile_size).withColumn(
        "baskets", F.lit(1)
    )
    return regular_pairs.union(
        _tiled_pairs(_giant_basket_intersections(item_masks), tile_size).withColumn(
            "baskets", F.lit(0)
        )
    )


def count_repeated_pairs(
    basket_items: DataFrame, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Count the baskets shared by each item pair, keeping pairs that share at least two.

    Expects distinct (``basket``, ``item``) rows. Returns (``item_a``, ``item_b``, ``baskets``), ``item_a < item_b``.
    """
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > tile_size)
    )
    if large_baskets.isEmpty():
        pairs = _small_basket_pairs(
            basket_items.withColumn("giants", F.lit(0))
        ).withColumn("baskets", F.lit(1))
    else:
        pairs = _pair_counts_with_large_baskets(basket_items, large_baskets, tile_size)
    shared_giant_count = F.bit_count(F.col("a.giants").bitwiseAND(F.col("b.giants")))
    return (
        pairs.groupBy(F.col("a.item").alias("item_a"), F.col("b.item").alias("item_b"))
        .agg((F.sum("baskets") + F.max(shared_giant_count)).alias("baskets"))
        .filter(F.col("baskets") > 1)
    )
