"""Site search reports: result counts and event attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import last_non_null
from tillhouse.operators.substrings import count_containing
from tillhouse.plans.clickstream import (
    EVENT_COLUMNS,
    events_of_type,
    is_type,
    ordered_sessions,
    timed_events,
    with_click_fields,
)
from tillhouse.sources.files import read_table, read_tables
from tillhouse.sources.scratch import pin


def count_search_results(events: DataFrame, products: DataFrame) -> DataFrame:
    """For each search, count the products whose name contains the query as a case-insensitive literal substring."""
    searches = pin(
        with_click_fields(events_of_type(events, "search"), "search_query").select(
            "event_id", "search_query", F.lower("search_query").alias("needle")
        )
    )
    match_counts = count_containing(
        searches.select("needle"),
        products.select(F.lower("product_name").alias("text")),
    )
    return lookup_join(searches, match_counts, "needle").select(
        "event_id",
        "search_query",
        F.coalesce("matches", F.lit(0)).alias("results_count"),
    )


def attribute_events_to_searches(events: DataFrame) -> DataFrame:
    """Count views, cart adds and purchases per search term, attributing each to the session's last preceding search.

    The search term is the lowercased, trimmed query. Searches without a query are grouped under a null term.
    """
    funnel_events = events_of_type(
        timed_events(events), "search", "product_view", "add_to_cart", "purchase"
    )
    is_search = is_type("search")
    search_struct = F.when(
        is_search, F.struct(F.trim(F.lower("search_query")).alias("search_term"))
    )
    parsed_events = with_click_fields(
        funnel_events, "search_query", only_where=is_search
    ).select(*EVENT_COLUMNS, search_struct.alias("search"))
    return (
        ordered_sessions(funnel_events)
        .scan(parsed_events, credited=last_non_null(F.col("search")))
        .filter(F.col("credited").isNotNull())
        .groupBy("credited.search_term")
        .agg(
            F.count_if(is_search).alias("searches"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_if(is_type("product_view")).alias("views"),
            F.count_if(is_type("add_to_cart")).alias("cart_adds"),
            F.count_if(is_type("purchase")).alias("purchases"),
        )
    )


def search_result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of catalog products that match each search."""
    return count_search_results(
        *read_tables(spark, data_dir, "session_events", "products")
    )


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, cart adds and purchases per search term, using last-touch attribution."""
    return attribute_events_to_searches(read_table(spark, data_dir, "session_events"))
