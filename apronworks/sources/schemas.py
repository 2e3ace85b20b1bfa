"""Explicit schemas for all raw tables, which avoid the extra scan needed for schema inference.

Dates and timestamps arrive as ISO strings and money as integer cents; staging converts their types.
"""

RAW_SCHEMAS = {
    "raw_telemetry": (
        "reading_id string, component_id string, aircraft_id string, timestamp string, "
        "component_type string, status string, flight_hours_at_reading int, properties string"
    ),
    "telemetry_inbox": "line_id bigint, file_name string, delivered_at timestamp_ntz, line string",
    "raw_aircraft": (
        "aircraft_id string, model string, operator string, install_date string, "
        "total_flight_hours int, maintenance_protocol string, base_location string"
    ),
    "raw_components": (
        "component_id string, aircraft_id string, component_type string, install_date string, "
        "expected_life_hours int, maintenance_protocol string"
    ),
    "raw_customers": "id string, name string",
    "raw_stores": "id string, name string, opened_at string, tax_rate double",
    "raw_products": "sku string, name string, type string, price bigint, description string",
    "raw_supplies": "id string, name string, cost bigint, perishable boolean, sku string",
    "raw_orders": (
        "id string, store_id string, customer string, subtotal bigint, tax_paid bigint, "
        "order_total bigint, ordered_at string"
    ),
    "raw_items": "id string, order_id string, sku string",
}

# Telemetry with top-level properties flattened into columns and sensor readings as a JSON string.
FLAT_TELEMETRY = "telemetry_flat"
FLAT_TELEMETRY_SCHEMA = RAW_SCHEMAS["raw_telemetry"].replace(
    "properties string",
    "sensor_readings string, alert_severity_score int, maintenance_protocol string, model string, "
    "operator string, base_location string",
)

FLEET_TABLES = ("raw_aircraft", "raw_components", "raw_telemetry")
SHOP_TABLES = (
    "raw_customers",
    "raw_stores",
    "raw_products",
    "raw_supplies",
    "raw_orders",
    "raw_items",
)
