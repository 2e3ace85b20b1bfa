"""Tests for the shop business rules, using a dataset small enough to verify by hand."""

import datetime
from decimal import Decimal

import pytest

from apronworks.shop import queries
from tests.support import collect_column, write_source


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    orders = [
        ("lunch", "2024-05-02T09:00:00"),
        ("snack", "2024-05-02T08:00:00"),
        ("blank", "unknown"),
    ]
    items = [
        ("lunch", "toast"),
        ("lunch", "tea"),
        ("snack", "toast"),
        ("snack", "gone"),
        ("lost", "tea"),
    ]
    return write_source(
        tmp_path_factory.mktemp("shop"),
        raw_stores=[{"id": "s", "opened_at": "2031-03-14T23:59:59.9999"}],
        raw_customers=[{"id": "regular"}, {"id": "stranger"}],
        raw_products=[
            {"sku": "toast", "type": "jaffle", "price": 1110},
            {"sku": "tea", "type": "beverage", "price": 220},
            {"sku": "untyped"},
        ],
        raw_supplies=[
            {"id": "bread", "sku": "toast", "cost": 110},
            {"id": "cheese", "sku": "toast", "cost": 220},
            {"id": "bag", "sku": "gone", "cost": 5},
        ],
        raw_orders=[
            {"id": order_id, "customer": "regular", "ordered_at": ts, "subtotal": 10}
            for order_id, ts in orders
        ],
        raw_items=[
            {"id": f"i{n}", "order_id": order_id, "sku": sku}
            for n, (order_id, sku) in enumerate(items)
        ],
    )


def test_timestamp_just_before_midnight_is_not_rounded_to_next_date(spark, source):
    assert collect_column(queries.locations(spark, source), "opened_date") == [
        datetime.date(2031, 3, 14)
    ]


def test_product_with_null_type_is_neither_food_nor_drink(spark, source):
    product = queries.products(spark, source).filter("product_id = 'untyped'").first()
    assert (product.is_food_item, product.is_drink_item) == (False, False)


def test_supply_costs_are_summed_without_join_fan_out(spark, source):
    costs = collect_column(
        queries.order_items_mart(spark, source), "supply_cost", "order_item_id"
    )
    assert costs == [Decimal("3.30"), None, Decimal("3.30"), Decimal("0.05"), None]


def test_order_flags_match_item_counts_and_are_null_without_items(spark, source):
    columns = [
        "count_food_items",
        "count_drink_items",
        "is_food_order",
        "is_drink_order",
    ]
    orders = (
        queries.orders_mart(spark, source).orderBy("order_id").select(columns).collect()
    )
    assert orders == [(None, None, None, None), (1, 1, True, True), (1, 0, True, False)]


def test_customer_order_number_breaks_date_ties_by_id_and_sorts_nulls_last(
    spark, source
):
    order_ids = collect_column(
        queries.orders_mart(spark, source), "order_id", "customer_order_number"
    )
    assert order_ids == ["lunch", "snack", "blank"]


def test_customer_without_orders_is_new_and_has_null_totals(spark, source):
    columns = ["count_lifetime_orders", "lifetime_spend_pretax", "customer_type"]
    customers = (
        queries.customers_mart(spark, source)
        .orderBy("customer_id")
        .select(columns)
        .collect()
    )
    assert customers == [(3, Decimal("0.30"), "returning"), (None, None, "new")]
