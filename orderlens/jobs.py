"""Every analysis as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Each function
reads what it needs with the declared schemas and returns a lazy DataFrame; jobs whose
purpose is to maintain a table also write it, and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.cleaning import canonical_customer
from orderlens.plans import (
    delivery,
    estimates,
    forecasts,
    loyalty,
    models,
    orders,
    patterns,
    payroll,
    pricing,
    quality,
    ratings,
    recipes,
    reconciliation,
    reports,
    retention,
    rostering,
    sales,
    suggestions,
)
from orderlens.sources.catalog import (
    declare_table,
    ensure_namespace,
    publish_table,
    rows_written,
    table_exists,
)
from orderlens.sources.tables import (
    COURIER_RATINGS_SCHEMA,
    DELIVERY_SCHEMAS,
    LOYALTY_SCHEMAS,
    ORDER_LABELS_SCHEMA,
    Tables,
    read_table,
    stream_path,
)
from orderlens.streaming import live

LOYALTY_NAMESPACE = "loyalty"
DELIVERY_NAMESPACE = "delivery"

# ---------------------------------------------------------------------------
# loyalty


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.customer_spend(t.diner_purchases, t.diner_menu)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.visit_days(Tables(spark, data_dir).diner_purchases)


def dated_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.dated_customer_spend(t.diner_purchases, t.menu_prices)


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.price_change_effect(t.diner_purchases, t.menu_prices)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.items_bought_together(t.diner_purchases, t.diner_menu)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.customer_segments(t.diner_purchases, t.diner_menu)


def return_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.return_time(Tables(spark, data_dir).diner_purchases)


def first_item(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_item(t.diner_purchases, t.diner_menu)


def first_order_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return loyalty.first_order_date(Tables(spark, data_dir).diner_purchases)


def item_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.item_purchase_counts(t.diner_purchases, t.diner_menu)


def most_purchased_item(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.most_purchased_item(t.diner_purchases, t.diner_menu)


def favourite_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.favourite_items(t.diner_purchases, t.diner_menu)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.loyalty_points(t.diner_purchases, t.diner_menu)


def top_customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.top_customers_by_spend(t.diner_purchases, t.diner_menu)


def first_item_after_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_item_after_join(t.diner_purchases, t.diner_menu, t.memberships)


def last_item_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.last_item_before_join(t.diner_purchases, t.diner_menu, t.memberships)


def first_item_before_join(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.first_item_before_join(t.diner_purchases, t.diner_menu, t.memberships)


def pre_join_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.pre_join_spend(t.diner_purchases, t.diner_menu, t.memberships)


def promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.promo_points(t.diner_purchases, t.diner_menu, t.memberships)


def member_spend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.member_spend_split(t.diner_purchases, t.diner_menu, t.memberships)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.customer_profile(t.diner_purchases, t.diner_menu, t.memberships)


def member_visit_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return loyalty.member_visit_lift(t.diner_purchases, t.memberships)


# ---------------------------------------------------------------------------
# order and delivery metrics


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.items_ordered(t.delivery_lines)


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.unique_orders(t.delivery_lines)


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.unique_customers(t.delivery_lines)


def delivered_orders_total(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.delivered_orders_total(t.deliveries)


def delivered_orders_per_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.delivered_orders_per_courier(t.deliveries)


def delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.delivered_by_product(t.delivery_lines, t.deliveries)


def product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.product_mix(t.delivery_lines)


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.hourly_volume(t.delivery_lines)


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.weekday_volume(t.delivery_lines)


def day_of_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.day_of_month_volume(t.delivery_lines)


def largest_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.largest_order(t.delivery_lines)


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.largest_delivered_order(t.delivery_lines, t.deliveries)


def changed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.changed_items(t.delivery_lines, t.deliveries)


def items_with_both_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.items_with_both_changes(t.delivery_lines, t.deliveries)


def weekly_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.weekly_signups(t.couriers)


def pickup_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.pickup_delay(t.delivery_lines, t.deliveries)


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.prep_time_by_order_size(t.delivery_lines, t.deliveries)


def customer_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.customer_distance(t.delivery_lines, t.deliveries)


def delivery_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.delivery_time_range(t.deliveries)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.delivery_speed(t.delivery_lines, t.deliveries)


def success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.success_rate(t.deliveries)


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return delivery.cancellation_breakdown(t.deliveries)


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.standard_ingredients(t.recipes, t.products, t.toppings)


def top_extra(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.top_extra(t.delivery_lines, t.toppings)


def top_exclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.top_exclusion(t.delivery_lines, t.toppings)


def top_extras_string(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.top_extras_string(t.delivery_lines)


def top_exclusions_string(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.top_exclusions_string(t.delivery_lines)


def ingredient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.ingredient_list(t.delivery_lines, t.recipes, t.products, t.toppings)


def double_topping_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.double_topping_lines(t.delivery_lines, t.recipes)


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.ingredient_usage(t.delivery_lines, t.deliveries, t.recipes, t.toppings)


def recipe_usage_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.recipe_usage_all_lines(t.delivery_lines, t.recipes)


def weekly_ingredient_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.weekly_ingredient_demand(t.delivery_lines, t.deliveries, t.recipes, t.toppings)


def topping_exclusion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return recipes.topping_exclusion_rate(t.delivery_lines, t.recipes, t.toppings)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.total_revenue(t.delivery_lines, t.deliveries)


def revenue_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.revenue_by_courier(t.delivery_lines, t.deliveries)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.revenue_subtotals(t.delivery_lines, t.deliveries)


def revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.revenue_with_extras(t.delivery_lines, t.deliveries)


def revenue_with_extras_by_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return pricing.revenue_with_extras_by_courier(t.delivery_lines, t.deliveries)


def daily_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.daily_operations(t.delivery_lines, t.deliveries)


def courier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.courier_scorecard(t.couriers, t.delivery_lines, t.deliveries)


def courier_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.courier_daily_load(t.delivery_lines, t.deliveries)


def courier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rostering.courier_shifts(Tables(spark, data_dir).deliveries)


def kitchen_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return rostering.kitchen_backlog(t.delivery_lines, t.deliveries)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.demand_forecast(Tables(spark, data_dir).delivery_lines)


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeat_customer_rate(Tables(spark, data_dir).delivery_lines)


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return reports.customer_order_summary(t.delivery_lines, t.deliveries)


def rating_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ratings.rating_lag(t.rating_feed, t.deliveries)


def rating_rejects_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ratings.rating_rejects_by_day(t.rating_feed, t.deliveries)


def courier_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return ratings.courier_rating_summary(t.rating_feed, t.deliveries)


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return quality.raw_quality_report(t.delivery_lines, t.deliveries)


# ---------------------------------------------------------------------------
# jobs that maintain tables: each publishes its table and returns what it wrote


def order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order-grain table ``delivery.order_deliveries``."""
    t = Tables(spark, data_dir)
    table = orders.order_deliveries(t.delivery_lines, t.deliveries)
    return publish_table(table, DELIVERY_NAMESPACE, "order_deliveries")


def order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``delivery.order_labels``: a readable label per order line."""
    t = Tables(spark, data_dir)
    labels = recipes.order_labels(t.delivery_lines, t.products, t.toppings)
    return publish_table(labels, DELIVERY_NAMESPACE, "order_labels")


def _folder_key(data_dir: str) -> str:
    """A short name for a data folder, the same in every run."""
    return hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]


def ratings_table(data_dir: str) -> str:
    """The ratings table of a data folder; folders have their own, so ratings never mix."""
    return f"courier_ratings_{_folder_key(data_dir)}"


def _merged(spark: SparkSession, table: str, merge) -> DataFrame:
    """Publish ``merge(current)``, where ``current`` is the table as it is, if there is one."""
    known = table_exists(spark, DELIVERY_NAMESPACE, table)
    return publish_table(merge(live.live_table(spark, table) if known else None), DELIVERY_NAMESPACE, table)


def _quarantine(spark: SparkSession, data_dir: str, feed: DataFrame) -> None:
    """Merge invalid submissions into the folder's ``delivery.rating_rejects_<folder>``."""
    deliveries = read_table(spark, data_dir, "deliveries")
    name = f"rating_rejects_{_folder_key(data_dir)}"
    _merged(spark, name, lambda current: ratings.merge_rejects(feed, deliveries, current))


def _publish_ratings(spark: SparkSession, data_dir: str, best: DataFrame) -> DataFrame:
    t = Tables(spark, data_dir)
    table = ratings.current_ratings(best, t.deliveries, t.delivery_lines)
    return publish_table(table, DELIVERY_NAMESPACE, ratings_table(data_dir)).drop(ratings.SUBMITTED_BY)


def courier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rating feed into the folder's submissions and publish its ratings table.

    Earlier ratings stay when the feed holds only new submissions, a replayed feed changes
    nothing, and a rating that arrives before its order's delivery counts once that is
    there. ``live_ratings_upsert`` maintains the same tables from a stream.
    """
    feed = read_table(spark, data_dir, "rating_feed")
    _quarantine(spark, data_dir, feed)
    name = f"rating_submissions_{_folder_key(data_dir)}"
    return _publish_ratings(spark, data_dir, _merged(spark, name, lambda current: ratings.merge_submissions(feed, current)))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the orders that fail each check and return how many there are."""
    t = Tables(spark, data_dir)
    findings = reconciliation.order_findings(t.delivery_lines, t.deliveries, t.couriers, t.rating_feed)
    return reconciliation.failing_orders(publish_table(findings, DELIVERY_NAMESPACE, "reconciliation_findings"))


def courier_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payroll and set aside delivered orders that cannot be paid.

    Both tables are replaced as a whole, so a second run never pays an order twice.
    """
    deliveries = Tables(spark, data_dir).deliveries
    publish_table(payroll.unpayable_orders(deliveries), DELIVERY_NAMESPACE, "payroll_set_aside")
    return publish_table(payroll.courier_payroll(deliveries), DELIVERY_NAMESPACE, "courier_payroll")


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned lines, then quarantine unreadable ones and count them.

    The raw lines are read once: the cleaned table keeps the raw list text, and the
    quarantine and count tables are taken from it.
    """
    t = Tables(spark, data_dir)
    cleaned = publish_table(
        quality.clean_order_lines(t.delivery_lines, t.products, keep_raw=True),
        DELIVERY_NAMESPACE,
        "order_lines_clean",
    )
    publish_table(quality.quarantined_lines(cleaned), DELIVERY_NAMESPACE, "order_lines_quarantine")
    publish_table(quality.line_list_counts(cleaned), DELIVERY_NAMESPACE, "order_lines_unreadable")
    return cleaned.select(*quality.CLEAN_LINE_COLUMNS)


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned delivery records and the counts of unparseable values."""
    t = Tables(spark, data_dir)
    cleaned = publish_table(
        quality.clean_deliveries(t.deliveries, keep_raw=True), DELIVERY_NAMESPACE, "deliveries_clean"
    )
    publish_table(quality.delivery_parse_counts(cleaned), DELIVERY_NAMESPACE, "deliveries_unparsed")
    return cleaned.select(*quality.CLEAN_DELIVERY_COLUMNS)


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned purchases and quarantine rows without a date or menu product."""
    t = Tables(spark, data_dir)
    cleaned = publish_table(
        loyalty.clean_purchases(t.diner_purchases, t.diner_menu), LOYALTY_NAMESPACE, "purchases_clean"
    )
    publish_table(cleaned.where(~cleaned["usable"]), LOYALTY_NAMESPACE, "purchases_quarantine")
    return cleaned


def forget_inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish copies of all tables with customers, ``<table>_anonymised``, without inactive ones."""
    t = Tables(spark, data_dir)
    loyal, ordering = canonical_customer("customer_id"), F.col("customer_id")
    gone_diners = retention.inactive_customers(
        t.diner_purchases.select("customer_id", "order_date"),
        t.memberships.select("customer_id", "join_date"),
        loyal,
        retention.LOYALTY_SINCE,
    )
    gone_orderers = retention.inactive_customers(
        t.delivery_lines.select("customer_id", "order_time"),
        t.rating_feed.select("customer_id", "rated_at"),
        ordering,
        retention.DELIVERY_SINCE,
    )
    marked = {}
    for namespace, names, customer, gone in (
        (LOYALTY_NAMESPACE, ("diner_purchases", "memberships"), loyal, gone_diners),
        (DELIVERY_NAMESPACE, ("delivery_lines", "rating_feed"), ordering, gone_orderers),
    ):
        for name in names:
            marked[name] = retention.marked_customers(getattr(t, name), customer, gone)
            publish_table(retention.without_forgotten(marked[name]), namespace, f"{name}_anonymised")
    return retention.forgotten_counts(marked)


# ---------------------------------------------------------------------------
# loading raw files into the catalog


# Fact tables joined on order_id are bucketed on it when loaded, so analyses over the
# catalog copies aggregate and join per order without shuffling either side.
ORDER_BUCKETED = ("delivery_lines", "deliveries", "rating_feed")


def _load(
    spark: SparkSession, data_dir: str, namespace: str, names, buckets: int | None = None
) -> dict[str, DataFrame]:
    ensure_namespace(spark, namespace)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        name: publish_table(
            read_table(spark, data_dir, name),
            namespace,
            name,
            bucket_by=(n, ["order_id"]) if name in ORDER_BUCKETED else None,
        )
        for name in names
    }


def load_loyalty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three loyalty tables, typed as declared, into namespace ``loyalty``."""
    written = _load(spark, data_dir, LOYALTY_NAMESPACE, LOYALTY_SCHEMAS)
    return rows_written(written)


def load_delivery_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seven delivery tables into namespace ``delivery`` and declare the
    order-label and courier-rating tables the other jobs fill; ratings merged earlier stay.

    Lines, delivery records and ratings are bucketed by ``order_id`` (one bucket per
    shuffle partition of the session).
    """
    written = _load(spark, data_dir, DELIVERY_NAMESPACE, DELIVERY_SCHEMAS)
    declare_table(spark, DELIVERY_NAMESPACE, "order_labels", ORDER_LABELS_SCHEMA)
    if not table_exists(spark, DELIVERY_NAMESPACE, ratings_table(data_dir)):
        declare_table(spark, DELIVERY_NAMESPACE, ratings_table(data_dir), COURIER_RATINGS_SCHEMA)
    return rows_written(written)


# ---------------------------------------------------------------------------
# live reports: each data folder has its own tables, and a call reads only the files that
# arrived since the one before


def _live_table(report: str, data_dir: str) -> str:
    return f"live_{report}_{_folder_key(data_dir)}"


def live_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _live_table("hourly_volume", data_dir)
    live.start_hourly_volume(spark, stream_path(data_dir, "delivery_lines"), table).awaitTermination()
    return live.live_table(spark, table)


def live_courier_status(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _live_table("courier_status", data_dir)
    live.start_courier_status(spark, stream_path(data_dir, "deliveries"), table).awaitTermination()
    return live.live_table(spark, table)


def late_pickups_live(spark: SparkSession, data_dir: str) -> DataFrame:
    table = _live_table("late_pickups", data_dir)
    lines, deliveries = (stream_path(data_dir, name) for name in ("delivery_lines", "deliveries"))
    live.start_late_pickups(spark, lines, deliveries, table).awaitTermination()
    return live.late_pickups(live.live_table(spark, table))


def live_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge submissions that arrived since the last call and publish the folder's ratings table."""
    table = f"rating_submissions_{_folder_key(data_dir)}"

    def quarantine(batch: DataFrame) -> None:
        _quarantine(batch.sparkSession, data_dir, batch)

    live.start_rating_submissions(spark, stream_path(data_dir, "rating_feed"), table, quarantine).awaitTermination()
    return _publish_ratings(spark, data_dir, live.live_table(spark, table))


# ---------------------------------------------------------------------------
# estimates and models


def approx_daily_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_daily_customers(Tables(spark, data_dir).delivery_lines)


def delivery_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.delivery_duration_quantiles(Tables(spark, data_dir).deliveries)


def item_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    visits = patterns.visit_sequences(t.diner_purchases, t.diner_menu)
    return patterns.item_sequences(publish_table(visits, LOYALTY_NAMESPACE, "visit_sequences"))


def toppings_added_together(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    added = publish_table(patterns.added_toppings(t.delivery_lines, t.toppings), DELIVERY_NAMESPACE, "added_toppings")
    return patterns.toppings_added_together(added, t.toppings)


def menu_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish suggestions and, in ``loyalty.suggestion_hits``, how many were later bought."""
    t = Tables(spark, data_dir)
    bought = publish_table(suggestions.bought_items(t.diner_purchases, t.diner_menu), LOYALTY_NAMESPACE, "bought_items")
    suggested = publish_table(suggestions.menu_suggestions(bought, t.diner_menu), LOYALTY_NAMESPACE, "menu_suggestions")
    hits = suggestions.suggestion_hits(suggested, t.diner_purchases, t.diner_menu)
    publish_table(hits, LOYALTY_NAMESPACE, "suggestion_hits")
    return suggested


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecast and, in ``loyalty.spend_forecast_errors``, how far off it was."""
    t = Tables(spark, data_dir)
    expected = forecasts.spend_forecast(t.diner_purchases, t.diner_menu)
    expected = publish_table(expected, LOYALTY_NAMESPACE, "spend_forecast")
    errors = forecasts.spend_errors(expected, t.diner_purchases, t.diner_menu)
    publish_table(errors, LOYALTY_NAMESPACE, "spend_forecast_errors")
    return expected


def eta_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    features = models.order_features(t.delivery_lines, t.deliveries, t.couriers)
    return models.eta_model(publish_table(features, DELIVERY_NAMESPACE, "eta_features"))


def cancellation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    features = models.cancellation_features(t.delivery_lines, t.deliveries)
    return models.cancellation_model(publish_table(features, DELIVERY_NAMESPACE, "cancellation_features"))
