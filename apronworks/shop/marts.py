"""Item, order and customer marts. Enrichment joins never add or drop rows.

No join uses a broadcast hint: Spark broadcasts the product tables automatically based on their size.
In joins between items and orders, adaptive execution splits partitions skewed by very large orders.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from apronworks.functions.numeric import MONEY_TOTAL_TYPE
from apronworks.operators.segments import Segments


def sum_dollars(column: str) -> Column:
    """Return the exact sum of a dollar column."""
    return F.sum(column).cast(MONEY_TOTAL_TYPE)


def supply_cost_by_product(supplies: DataFrame) -> DataFrame:
    """Return the total supply cost per unit of each product."""
    return supplies.groupBy("product_id").agg(
        sum_dollars("supply_cost").alias("supply_cost")
    )


def with_product_details(
    items: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Add the product's name, price, flags and supply cost. Products and supplies are matched independently."""
    detail_columns = ("product_name", "product_price", "is_food_item", "is_drink_item")
    return (
        items.join(products.select("product_id", *detail_columns), "product_id", "left")
        .join(supply_cost_by_product(supplies), "product_id", "left")
        .select(*items.columns, *detail_columns, "supply_cost")
    )


def with_order_date(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the date of each item's order."""
    joined = items.join(orders.select("order_id", "order_date"), "order_id", "left")
    return joined.select(*items.columns, "order_date")


def order_items_mart(
    items: DataFrame, orders: DataFrame, products: DataFrame, supplies: DataFrame
) -> DataFrame:
    """Return every item with its order date, product details and supply cost."""
    return with_product_details(with_order_date(items, orders), products, supplies)


def order_item_summary(priced_items: DataFrame) -> DataFrame:
    """Aggregate supply cost, list price, and food, drink and total item counts per order."""
    return priced_items.groupBy("order_id").agg(
        sum_dollars("supply_cost").alias("order_cost"),
        sum_dollars("product_price").alias("order_items_subtotal"),
        count_if("is_food_item").alias("count_food_items"),
        count_if("is_drink_item").alias("count_drink_items"),
        count("*").alias("count_order_items"),
    )


def customer_order_number(orders: DataFrame) -> DataFrame:
    """Number each customer's orders by date (nulls last) and id. Handles skewed customer keys."""
    flagged = orders.withColumn("_undated", col("order_date").isNull())
    segments = Segments.plan(
        flagged, ["customer_id"], ["_undated", "order_date", "order_id"]
    )
    numbered = segments.running_totals(
        segments.place(flagged), {"customer_order_number": lit(1)}
    )
    return numbered.select(*orders.columns, "customer_order_number")


def orders_mart(orders: DataFrame, priced_items: DataFrame) -> DataFrame:
    """Return every order with its item summary (null if it has no items) and customer order number."""
    summary = order_item_summary(priced_items).withColumns(
        {
            f"is_{category}_order": col(f"count_{category}_items") > 0
            for category in ("food", "drink")
        }
    )
    joined = customer_order_number(orders).join(summary, "order_id", "left")
    return joined.select(*orders.columns, *summary.columns[1:], "customer_order_number")


def customer_order_summary(orders: DataFrame) -> DataFrame:
    """Aggregate lifetime order count, first and last order dates, and spend per customer.

    ``orders`` must have one row per order and may be a streaming DataFrame.
    """
    return (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            count("*").alias("count_lifetime_orders"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            sum_dollars("subtotal").alias("lifetime_spend_pretax"),
            sum_dollars("tax_paid").alias("lifetime_tax_paid"),
            sum_dollars("order_total").alias("lifetime_spend"),
        )
    )


def with_customer_type(customer_summary: DataFrame) -> DataFrame:
    """Mark customers with more than one order as returning, and all others as new."""
    is_returning = col("count_lifetime_orders") > 1
    return customer_summary.withColumn(
        "customer_type", when(is_returning, "returning").otherwise("new")
    )


def customers_mart(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return every registered customer with their lifetime metrics (null if they have no orders)."""
    return with_customer_type(
        customers.join(customer_order_summary(orders), "customer_id", "left")
    )
