"""Top-k product recommendations for each user.

The model assumes that a user chooses a category by personal preference, then a product within it by popularity.
Preferences are the user's interaction counts, smoothed with a global popularity prior to handle cold-start users.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.functions.times import to_calendar_date
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import running_count, scan_groups
from tillhouse.plans.clickstream import events_of_type, with_click_fields
from tillhouse.sources.files import read_tables
from tillhouse.sources.scratch import pin

TOP_K = 10
PRIOR_INTERACTIONS = 3.0

_GLOBAL_SCOPE = "all"


def _explode_product_scopes(products: DataFrame) -> DataFrame:
    """Emit each row once per ranking scope (the ``shelf`` column): its category and the global scope."""
    category = F.concat_ws(":", F.lit("category"), F.trim(F.lower("product_category")))
    return products.withColumn(
        "shelf", F.explode(F.array(category, F.lit(_GLOBAL_SCOPE)))
    ).drop("product_category")


def get_product_interactions(
    events: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return distinct (user, catalog product, category) rows from the views and cart adds before ``cutoff``."""
    history = events_of_type(events, "product_view", "add_to_cart").filter(
        to_calendar_date("event_time") < cutoff
    )
    pairs = with_click_fields(
        history.filter(F.col("user_id").isNotNull()), "product_id"
    ).select("user_id", "product_id")
    return lookup_join(
        pin(pairs.distinct()),
        products.select("product_id", "product_category"),
        "product_id",
        "inner",
    )


def _rank_by_popularity(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``place``) and ``share`` of interactions in both of its scopes."""
    user_counts = interactions.groupBy("product_id").count()
    smoothed_count = (F.coalesce("count", F.lit(0)) + 1).alias("picks")
    scoped_df = pin(
        _explode_product_scopes(
            products.join(user_counts, "product_id", "left").select(
                "product_id", "product_category", smoothed_count
            )
        )
    )
    ranked_df = scan_groups(
        scoped_df.withColumn("rarity", -F.col("picks")),
        ["shelf"],
        ["rarity", "product_id"],
        place=running_count(),
    )
    scope_totals = scoped_df.groupBy("shelf").agg(F.sum("picks").alias("shelf_picks"))
    global_total = (
        scope_totals.filter(F.col("shelf") == _GLOBAL_SCOPE)
        .agg(F.max("shelf_picks"))
        .scalar()
    )
    return lookup_join(ranked_df, scope_totals, "shelf", probe=scoped_df).select(
        "shelf",
        "place",
        "product_id",
        (F.col("picks") / F.col("shelf_picks")).alias("share"),
        (F.col("picks") / global_total).alias("shop_share"),
    )


def recommend(
    events: DataFrame, products: DataFrame, cutoff: date, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` unseen products for each user with interactions before ``cutoff``.

    Within a scope, scores decrease with popularity rank. If a user has interacted with n products in a scope, only its
    top n + ``k`` can be recommended, so the result is exact without scoring every user against the whole catalog.
    """
    interactions = get_product_interactions(events, products, cutoff)
    candidate_ranks = (
        _explode_product_scopes(interactions)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("touched"))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("touched") + k)))
    )
    affinity = F.when(F.col("shelf") == _GLOBAL_SCOPE, 0).otherwise(F.col("touched"))
    candidates = lookup_join(
        candidate_ranks,
        pin(_rank_by_popularity(interactions, products)),
        ["shelf", "place"],
        "inner",
    ).select(
        "user_id",
        "product_id",
        (affinity * F.col("share") + PRIOR_INTERACTIONS * F.col("shop_share")).alias(
            "score"
        ),
    )
    rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (
        candidates.unionByName(
            interactions.select("user_id", "product_id"), allowMissingColumns=True
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_untouched"),
        )
        .filter("is_untouched")
        .select(
            "user_id",
            F.row_number().over(rank_window).alias("list_rank"),
            "product_id",
            "score",
        )
        .filter(F.col("list_rank") <= k)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user, based on views and cart adds before the holdout period."""
    return recommend(
        *read_tables(spark, data_dir, "session_events", "products"),
        defaults.HOLDOUT_START,
    )
