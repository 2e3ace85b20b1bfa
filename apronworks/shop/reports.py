"""Monthly metrics per product and per store. Orders with a null date are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, trunc, when

from apronworks.functions.numeric import MONEY_TOTAL_TYPE
from apronworks.shop.marts import with_order_date, sum_dollars, supply_cost_by_product


def _month() -> Column:
    return trunc("order_date", "month").alias("month")


def product_margins(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Compute monthly units, list-price revenue, supply cost and margin for each known product.

    Units are aggregated before joining prices, so even a best seller joins only one row per month.
    """
    sales = (
        with_order_date(items, orders)
        .filter(col("order_date").isNotNull())
        .groupBy("product_id", _month())
        .agg(count("*").alias("units"), count_distinct("order_id").alias("order_count"))
    )
    revenue, cost = (
        col("units") * col(name) for name in ("product_price", "supply_cost")
    )
    return (
        sales.join(products, "product_id")
        .join(supply_cost_by_product(supplies), "product_id", "left")
        .select(
            *sales.columns,
            revenue.cast(MONEY_TOTAL_TYPE).alias("revenue"),
            cost.cast(MONEY_TOTAL_TYPE).alias("supply_cost"),
            (revenue - cost).cast(MONEY_TOTAL_TYPE).alias("margin"),
        )
    )


def location_monthly_revenue(orders_mart: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute monthly orders, buyers, first-time buyers, revenue, tax and supply cost per store."""
    first_time_buyer = when(col("customer_order_number") == 1, col("customer_id"))
    monthly_totals = (
        orders_mart.filter(col("order_date").isNotNull())
        .groupBy("location_id", _month())
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("buyers"),
            count(first_time_buyer).alias("first_orders"),
            sum_dollars("subtotal").alias("revenue"),
            sum_dollars("tax_paid").alias("tax_paid"),
            sum_dollars("order_cost").alias("order_cost"),
        )
    )
    return monthly_totals.join(locations, "location_id", "left").select(
        "location_id", "month", "location_name", *monthly_totals.columns[2:]
    )
