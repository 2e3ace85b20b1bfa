"""Identify raw rows that would fail the warehouses' declared checks and assign a rejection reason."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from apronworks.fleet.vocabulary import SEVERITY, STATUSES, has_status
from apronworks.functions import parse_object, surrogate_key
from apronworks.operators.screening import find_candidate_hashes

COPIES, REASON = "copies", "reason"

# Duplicates of a row are exploded in chunks of this size, and the chunks are distributed across tasks.
_DUPLICATES_PER_CHUNK = 10_000


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Deduplicate rows, adding the occurrence count as ``copies`` and a null ``reason``."""
    counted = raw.groupBy(raw.columns).agg(count("*").alias(COPIES))
    return counted.withColumn(REASON, lit(None).cast("string"))


def _with_rejection_reason(
    df: DataFrame, enriched: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    """Set ``reason`` to the first rejection rule matched in ``enriched`` and select the columns of ``df``."""
    reason = coalesce(*(when(condition, name) for name, condition in rules.items()))
    return enriched.withColumn(REASON, reason).select(df.columns)


def _build_key_lookup(parent: DataFrame, key: str, name: str) -> DataFrame:
    return parent.select(col(key).alias(name), lit(True).alias("known")).distinct()


def validate_telemetry(readings: DataFrame) -> DataFrame:
    """Flag readings with an invalid status or a missing severity. A null status is allowed."""
    severity = parse_object("properties", f"{SEVERITY} int")[SEVERITY]
    return _with_rejection_reason(
        readings,
        readings,
        {"bad_status": ~has_status(*STATUSES), "no_severity": severity.isNull()},
    )


def find_suspect_reading_hashes(raw: DataFrame) -> DataFrame:
    """Return the hashed ids of invalid or possibly duplicated raw readings. All others can pass through unchanged."""
    validated = validate_telemetry(raw.withColumn(REASON, lit(None)))
    return find_candidate_hashes(validated, ["reading_id"], col(REASON).isNotNull())


def validate_components(components: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Flag components that reference an unknown aircraft. A null ``aircraft_id`` is allowed."""
    joined = components.join(
        _build_key_lookup(aircraft, "aircraft_id", "aircraft_id"), "aircraft_id", "left"
    )
    return _with_rejection_reason(
        components,
        joined,
        {"unknown_aircraft": expr("aircraft_id IS NOT NULL AND known IS NULL")},
    )


def validate_supplies(supplies: DataFrame) -> DataFrame:
    """Flag all distinct rows that share a key as conflicts, since the correct one cannot be determined."""
    keyed = supplies.withColumn("key", surrogate_key("id", "sku"))
    return _with_rejection_reason(
        supplies,
        keyed.join(keyed.groupBy("key").count(), "key"),
        {"conflict": col("count") > 1},
    )


def validate_orders(
    orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Flag orders with an unknown non-null customer, or amounts that do not add up or match their distinct items."""
    priced_items = items.join(products.select("sku", "price"), "sku")
    item_totals = priced_items.groupBy(col("order_id").alias("id")).agg(
        F.sum("price").alias("items_price")
    )
    joined = orders.join(item_totals, "id", "left").join(
        _build_key_lookup(customers, "id", "customer"), "customer", "left"
    )
    rules = {
        "unknown_customer": expr("customer IS NOT NULL AND known IS NULL"),
        "bad_total": expr("(order_total = subtotal + tax_paid) IS NOT TRUE"),
        "items_differ": expr("items_price != subtotal"),
    }
    return _with_rejection_reason(orders, joined, rules)


def validate_items(items: DataFrame, validated_orders: DataFrame) -> DataFrame:
    """Flag items whose order is missing or quarantined."""
    orders = validated_orders.groupBy(col("id").alias("order_id")).agg(
        F.max(col(REASON).isNull()).alias("kept")
    )
    rules = {"no_order": col("kept").isNull(), "order_set_aside": ~col("kept")}
    return _with_rejection_reason(
        items, items.join(orders.hint("rebalance"), "order_id", "left"), rules
    )


def kept(validated: DataFrame) -> DataFrame:
    """Return the valid, deduplicated rows with only their raw columns."""
    return validated.filter(col(REASON).isNull()).drop(COPIES, REASON)


def get_quarantined_rows(validated: DataFrame) -> DataFrame:
    """Return rejected rows with their ``reason``. Every occurrence of a row after the first is marked 'copy'."""
    duplicate_count = col(COPIES) - 1
    chunks = validated.filter(duplicate_count > 0).withColumn(
        "left", explode(sequence(duplicate_count, lit(1), lit(-_DUPLICATES_PER_CHUNK)))
    )
    reasons = array_repeat(
        lit("copy"), least("left", lit(_DUPLICATES_PER_CHUNK)).cast("int")
    )
    num_partitions = validated.sparkSession.sparkContext.defaultParallelism
    duplicates = (
        chunks.repartition(num_partitions)
        .withColumn(REASON, explode(reasons))
        .drop("left")
    )
    return (
        validated.filter(col(REASON).isNotNull()).unionByName(duplicates).drop(COPIES)
    )
