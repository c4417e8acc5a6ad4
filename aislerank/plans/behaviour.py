"""Product and user behaviour analytics that need no trained model: popularity, funnels, retention and graphs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from aislerank.operators import (
    behaviour,
    graphs,
    item_state,
    overlap,
    pagerank,
    popularity,
)
from aislerank.operators.cleaning import standardize_clickstream
from aislerank.operators.combining import PAIR_KEYS, global_aggregate, user_history
from aislerank.operators.splitting import TIME
from aislerank.plans.inputs import ShopExport
from aislerank.session import run_concurrently
from aislerank.sources.schemas import (
    CLICKSTREAM,
    INTERACTIONS,
    ITEM_PROPERTIES,
    SHOP_EVENTS,
)
from aislerank.sources.scratch import checkpoint
from aislerank.sources.tables import read_table


def popular_products(
    spark: SparkSession, data_dir: str, popularity_dir: str | None = None
) -> DataFrame:
    """Return the ten most popular products with cleaned attributes. This list is shown to every visitor."""
    shop = ShopExport(spark, data_dir, popularity_dir=popularity_dir)
    return popularity.popular_products(shop.product_scores, shop.products)


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular products in each category, for category pages."""
    shop = ShopExport(spark, data_dir)
    return popularity.category_popularity(
        popularity.product_scores(shop.interactions), shop.products
    )


def popularity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of each month's events and users are covered by the top 20 products of all prior months."""
    return popularity.popularity_backtest(read_table(spark, data_dir, INTERACTIONS))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users at each stage of the view, cart and purchase funnel, per product."""
    return behaviour.conversion_funnel(read_table(spark, data_dir, INTERACTIONS))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly retention rate of each registration-month cohort."""
    shop = ShopExport(spark, data_dir)
    return behaviour.retention_cohorts(shop.raw_users, shop.interactions)


def inactivity_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive churn labels for an unlabelled clickstream, marking visitors inactive for at least 30 days."""
    events = standardize_clickstream(read_table(spark, data_dir, CLICKSTREAM))
    return behaviour.inactivity_churn(events).withColumnRenamed("user_id", "visitorid")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the full clickstream and score each session's engagement. Backfills the session stream."""
    return behaviour.visitor_sessions(
        behaviour.session_pieces(read_table(spark, data_dir, CLICKSTREAM))
    )


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each cart event in the full export converted within 24 hours. Backfills the cart stream."""
    events = behaviour.timed_user_events(read_table(spark, data_dir, INTERACTIONS))
    max_event_micros = global_aggregate(events, unix_micros(F.max(TIME)))
    return behaviour.cart_outcomes(
        behaviour.cart_events(events),
        behaviour.purchase_events(events),
        max_event_micros,
    )


def user_lapses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all inactivity periods of at least 30 days in the full export. Backfills the alert stream."""
    events = behaviour.timed_user_events(read_table(spark, data_dir, INTERACTIONS))
    return behaviour.find_inactivity_periods(
        behaviour.activity_spans(events),
        global_aggregate(events, unix_micros(F.max(TIME))),
    )


def clicks_with_item_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each click with its item's category and availability as of the click time."""
    clicks = read_table(spark, data_dir, CLICKSTREAM).drop("transactionid")
    return item_state.with_item_state(
        clicks, read_table(spark, data_dir, ITEM_PROPERTIES), ["category", "available"]
    )


def item_property_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse repeated item property records into validity intervals for each value (SCD Type 2)."""
    return item_state.property_history(read_table(spark, data_dir, ITEM_PROPERTIES))


def product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ten nearest neighbours by Jaccard similarity of their users."""
    return overlap.product_neighbours(read_table(spark, data_dir, INTERACTIONS))


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen products per user from neighbours of products in their history. Needs no trained model."""
    history = checkpoint(user_history(read_table(spark, data_dir, INTERACTIONS)))
    return overlap.recommend_by_neighbours(history, overlap.product_neighbours(history))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least two transactions, with their lift."""
    return overlap.bought_together(read_table(spark, data_dir, CLICKSTREAM))


def activity_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs in the 3-core of the user-product graph, flagging those that are also in the 5-core."""
    pairs = (
        read_table(spark, data_dir, SHOP_EVENTS).select(*PAIR_KEYS).dropna().distinct()
    )
    core_3, core_5 = run_concurrently(
        spark, *(partial(graphs.activity_core, pairs, k) for k in (3, 5))
    )
    return core_3.join(
        core_5.withColumn("in_core_5", lit(True)), PAIR_KEYS, "left"
    ).fillna({"in_core_5": False})


def interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the visitor-item graph. Collaborative filtering has no signal across them."""
    return graphs.interaction_components(read_table(spark, data_dir, CLICKSTREAM))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by PageRank over browsing transitions rather than by event count."""
    return pagerank.item_pagerank(read_table(spark, data_dir, CLICKSTREAM))
