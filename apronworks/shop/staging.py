"""Stage raw shop tables: rename columns, parse dates and derive exact dollars. No row is dropped or repaired."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from apronworks.functions import cents_to_dollars, flag, iso_time, surrogate_key

# The product types that count as food and as drink.
FOOD_TYPE = "jaffle"
DRINK_TYPE = "beverage"

_ORDER_AMOUNTS = ("subtotal", "tax_paid", "order_total")


def stage_customers(raw: DataFrame) -> DataFrame:
    """Stage customer ids and names."""
    return raw.select(
        col("id").alias("customer_id"), col("name").alias("customer_name")
    )


def stage_locations(raw_stores: DataFrame) -> DataFrame:
    """Stage stores with their tax rate and opening date."""
    return raw_stores.select(
        col("id").alias("location_id"),
        col("name").alias("location_name"),
        "tax_rate",
        iso_time("opened_at").cast("date").alias("opened_date"),
    )


def stage_orders(raw: DataFrame) -> DataFrame:
    """Stage orders with their date and amounts in both cents and dollars."""
    return raw.select(
        col("id").alias("order_id"),
        col("store_id").alias("location_id"),
        col("customer").alias("customer_id"),
        *[col(name).alias(f"{name}_cents") for name in _ORDER_AMOUNTS],
        *[cents_to_dollars(name).alias(name) for name in _ORDER_AMOUNTS],
        iso_time("ordered_at").cast("date").alias("order_date"),
    )


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Stage order items: one row per unit sold, with its order and product ids."""
    return raw.select(
        col("id").alias("order_item_id"), "order_id", col("sku").alias("product_id")
    )


def stage_products(raw: DataFrame) -> DataFrame:
    """Stage products with a dollar price and non-null food and drink flags."""
    return raw.select(
        col("sku").alias("product_id"),
        *[
            col(name).alias(f"product_{name}")
            for name in ("name", "type", "description")
        ],
        cents_to_dollars("price").alias("product_price"),
        flag("type", FOOD_TYPE).alias("is_food_item"),
        flag("type", DRINK_TYPE).alias("is_drink_item"),
    )


def stage_supplies(raw: DataFrame) -> DataFrame:
    """Stage supplies with dollar costs. Products can share a supply, so the surrogate key combines both ids."""
    return raw.select(
        surrogate_key("id", "sku").alias("supply_uuid"),
        col("id").alias("supply_id"),
        col("sku").alias("product_id"),
        col("name").alias("supply_name"),
        cents_to_dollars("cost").alias("supply_cost"),
        col("perishable").alias("is_perishable_supply"),
    )
