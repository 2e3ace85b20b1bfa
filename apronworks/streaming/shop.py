"""Streaming jobs that maintain shop tables from raw orders."""

from pyspark.sql import DataFrame

from apronworks.shop.marts import customer_order_summary, with_customer_type
from apronworks.shop.staging import stage_orders
from apronworks.streaming.runner import LiveTable, Sink


def customer_lifetime(raw_orders: DataFrame, sink: Sink) -> LiveTable:
    """Upsert the customer mart's metrics into ``customer_lifetime`` for each customer with orders."""
    lifetime_metrics = with_customer_type(
        customer_order_summary(stage_orders(raw_orders))
    )
    return sink.upsert(lifetime_metrics, "customer_lifetime", ["customer_id"])
