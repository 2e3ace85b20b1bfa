"""Predefined shop queries. Each takes a session and the folder containing the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from apronworks.shop import marts, reports, staging
from apronworks.sources.tables import read_table


def stg_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return staged customer ids and names."""
    return staging.stage_customers(read_table(spark, source, "raw_customers"))


def stg_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return staged orders with their date and amounts in both cents and exact dollars."""
    return staging.stage_orders(read_table(spark, source, "raw_orders"))


def stg_order_items(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per unit sold, with its order and product ids."""
    return staging.stage_order_items(read_table(spark, source, "raw_items"))


def locations(spark: SparkSession, source: str) -> DataFrame:
    """Return the store dimension, shared by the staging and mart layers."""
    return staging.stage_locations(read_table(spark, source, "raw_stores"))


def products(spark: SparkSession, source: str) -> DataFrame:
    """Return the product dimension, shared by the staging and mart layers."""
    return staging.stage_products(read_table(spark, source, "raw_products"))


def supplies(spark: SparkSession, source: str) -> DataFrame:
    """Return the supply dimension, shared by the staging and mart layers."""
    return staging.stage_supplies(read_table(spark, source, "raw_supplies"))


def _load_item_inputs(spark: SparkSession, source: str) -> list[DataFrame]:
    return [
        query(spark, source)
        for query in (stg_order_items, stg_orders, products, supplies)
    ]


def _load_priced_items(spark: SparkSession, source: str) -> DataFrame:
    """Load the item mart without the order date, to avoid joining the two large tables."""
    items = stg_order_items(spark, source)
    return marts.with_product_details(
        items, products(spark, source), supplies(spark, source)
    )


def order_items_mart(spark: SparkSession, source: str) -> DataFrame:
    """Return every item with its order date, product details and supply cost."""
    return marts.order_items_mart(*_load_item_inputs(spark, source))


def order_item_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return item totals per order id, including unknown and null ids."""
    return marts.order_item_summary(_load_priced_items(spark, source))


def orders_mart(spark: SparkSession, source: str) -> DataFrame:
    """Return every order with its cost, item counts and customer order number."""
    return marts.orders_mart(
        stg_orders(spark, source), _load_priced_items(spark, source)
    )


def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return lifetime metrics for every customer referenced by an order, registered or not."""
    return marts.with_customer_type(
        marts.customer_order_summary(stg_orders(spark, source))
    )


def customers_mart(spark: SparkSession, source: str) -> DataFrame:
    """Return every registered customer with their lifetime metrics and type (new or returning)."""
    return marts.customers_mart(stg_customers(spark, source), stg_orders(spark, source))


def product_margins(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly units, revenue, cost and margin per product."""
    return reports.product_margins(*_load_item_inputs(spark, source))


def location_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly order count, buyer count and revenue per store."""
    return reports.location_monthly_revenue(
        orders_mart(spark, source), locations(spark, source)
    )
