"""Model definitions for the fleet and shop warehouses, with their keys, dependencies and checks."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from apronworks.fleet import queries as fleet
from apronworks.fleet.vocabulary import SEVERITY, STATUSES
from apronworks.quality.checks import (
    AcceptedValues,
    Balance,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from apronworks.shop import queries as shop

STAGING = "staging"
INTERMEDIATE = "intermediate"
MARTS = "marts"


@dataclass(frozen=True)
class Model:
    """A relation that the warehouse publishes: marts as tables, the other layers as views.

    ``define`` derives it from the raw tables, reading only what it needs. ``parents`` are its
    upstream models, whose failed checks cause it to be skipped in a gated build. ``key`` is
    checked to be unique and not null. ``pruned`` defines the same view with fewer columns, for
    checks to read when Spark cannot apply column pruning itself.
    """

    name: str
    layer: str
    define: Callable[[SparkSession, str], DataFrame]
    key: str | None = None
    parents: Sequence[str] = ()
    rules: Sequence[Check] = ()
    pruned: Callable[[SparkSession, str], DataFrame] | None = None

    @property
    def is_table(self) -> bool:
        """Whether the model is materialized as a table, rather than computed on each read."""
        return self.layer == MARTS

    @property
    def checks(self) -> list[Check]:
        """The unique and not-null checks on the key, if any, followed by the other rules."""
        return [
            *((Unique(self.key), NotNull(self.key)) if self.key else ()),
            *self.rules,
        ]


FLEET_MODELS = (
    Model(
        "stg_telemetry",
        STAGING,
        fleet.stg_telemetry,
        key="reading_id",
        rules=[NotNull(SEVERITY), AcceptedValues("status", STATUSES)],
        pruned=fleet.reading_severities,
    ),
    Model("stg_aircraft", STAGING, fleet.stg_aircraft, key="aircraft_id"),
    Model(
        "stg_components",
        STAGING,
        fleet.stg_components,
        key="component_id",
        rules=[Relationship("aircraft_id", "stg_aircraft", "aircraft_id")],
    ),
    Model(
        "sensor_trends",
        INTERMEDIATE,
        fleet.sensor_trends,
        key="reading_id",
        parents=["stg_telemetry"],
    ),
    Model(
        "degradation_funnel", MARTS, fleet.degradation_funnel, parents=["sensor_trends"]
    ),
    Model(
        "component_survival",
        MARTS,
        fleet.component_survival,
        parents=["sensor_trends", "stg_components"],
    ),
    Model(
        "maintenance_experiment",
        MARTS,
        fleet.maintenance_experiment,
        parents=["sensor_trends", "stg_components"],
    ),
)

SHOP_MODELS = (
    Model("stg_customers", STAGING, shop.stg_customers, key="customer_id"),
    Model("stg_locations", STAGING, shop.locations, key="location_id"),
    Model("stg_products", STAGING, shop.products, key="product_id"),
    Model("stg_supplies", STAGING, shop.supplies, key="supply_uuid"),
    Model(
        "stg_orders",
        STAGING,
        shop.stg_orders,
        key="order_id",
        rules=[Balance("total_less_tax", "order_total - tax_paid", "subtotal")],
    ),
    Model(
        "stg_order_items",
        STAGING,
        shop.stg_order_items,
        key="order_item_id",
        rules=[NotNull("order_id"), Relationship("order_id", "stg_orders", "order_id")],
    ),
    Model("locations_mart", MARTS, shop.locations, parents=["stg_locations"]),
    Model("products_mart", MARTS, shop.products, parents=["stg_products"]),
    Model("supplies_mart", MARTS, shop.supplies, parents=["stg_supplies"]),
    Model(
        "order_items_mart",
        MARTS,
        shop.order_items_mart,
        key="order_item_id",
        parents=["stg_order_items", "stg_orders", "stg_products", "stg_supplies"],
        rules=[Relationship("order_id", "orders_mart", "order_id")],
    ),
    Model(
        "orders_mart",
        MARTS,
        shop.orders_mart,
        key="order_id",
        parents=["stg_orders", "order_items_mart"],
        rules=[
            Relationship("customer_id", "stg_customers", "customer_id"),
            Balance("items_match_subtotal", "order_items_subtotal", "subtotal"),
            Balance("total_adds_up", "order_total", "subtotal + tax_paid"),
        ],
    ),
    Model(
        "customers_mart",
        MARTS,
        shop.customers_mart,
        key="customer_id",
        parents=["stg_customers", "orders_mart"],
        rules=[
            AcceptedValues("customer_type", ("new", "returning")),
            Balance(
                "lifetime_adds_up",
                "lifetime_spend_pretax + lifetime_tax_paid",
                "lifetime_spend",
            ),
        ],
    ),
)

MODELS = {model.name: model for model in (*FLEET_MODELS, *SHOP_MODELS)}


def get_declared_checks(models: Iterable[Model]) -> list[tuple[str, Check]]:
    """Return the models' checks as ``(relation name, check)`` pairs."""
    return [(model.name, check) for model in models for check in model.checks]


class LazyRelations(dict[str, DataFrame]):
    """The DataFrames that checks read, keyed by model name. Missing entries are created on access."""

    def __init__(self, spark: SparkSession, source: str):
        super().__init__()
        self.spark = spark
        self.source = source

    def __missing__(self, name: str) -> DataFrame:
        build_df = MODELS[name].pruned or MODELS[name].define
        self[name] = build_df(self.spark, self.source)
        return self[name]
