"""Small raw tables of dirty and edge-case rows. All data, including the corrupted text, is synthetic."""

import datetime
import json
import random

from apronworks.fleet.vocabulary import SENSORS, STATUSES

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash",
    "two\nlines",
    "Zürich 霧 😀",
    None,
]
BAD_TIMES = [
    None,
    "",
    "no clock",
    "2024-02-30T08:15:00",
    "2024-01-05",
    "2024-01-05T10:00:00Z",
]
BAD_DATES = [None, "", "2022-13-01", "2022-1-1", "2022-01-01T00:00:00"]
TYPES = ["hydraulic_pump", "fuel_sensor", "vibration_sensor"]
PROTOCOLS = ["standard", "predictive_v2"]


class _MessyRandom(random.Random):
    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def time(self) -> str | None:
        """Sample a timestamp from a coarse grid around a year boundary, so ties and exact-week gaps are common."""
        timestamp = datetime.datetime(2023, 12, 10) + datetime.timedelta(
            hours=12 * self.randrange(120),
            microseconds=self.choice([0, 0, 0, -1, 59_000_000]),
        )
        return self.mostly(timestamp.isoformat(self.choice("T ")), BAD_TIMES)

    def date(self) -> str | None:
        day = datetime.date(2023, 9, 1) + datetime.timedelta(days=self.randrange(125))
        return self.mostly(day.isoformat(), BAD_DATES, 0.15)


def _generate_reading(rng: _MessyRandom, index: int) -> dict:
    component = 0 if rng.random() < 1 / 3 else rng.randrange(1, 46)
    # A fifth of the components never turn critical and most others do, so both labels occur.
    severity_level = min(3, int(rng.random() * (2.8 + component % 5)))
    sensors = {
        name: rng.mostly(
            round(rng.uniform(0, 9) + severity_level, 1),
            [None, "84.2", "ERR", "1e3", True, [1], 7, -2.5e-7],
            0.2,
        )
        for name in SENSORS[component % 3 * 2 :][:2]
    }
    properties = {
        "diagnostics": {"alert_severity_score": 99, "model": "nested"},
        "sensor_readings": rng.mostly(sensors, [None, {}, {"PRESSURE_PSI": 1.0}]),
        "alert_severity_score": rng.mostly(
            severity_level * 25 + rng.randrange(26), [None, -5, 999]
        ),
        "maintenance_protocol": rng.mostly(
            PROTOCOLS[component % 2], [None, "", "Standard"]
        ),
        "model": rng.mostly("M1", EDGE_CASE_STRINGS),
        "operator": rng.mostly(f"Opérateur {component % 2}", [None, ""]),
    }
    payload = json.dumps(properties, ensure_ascii=rng.random() < 0.5)
    return {
        "reading_id": f"R{index:04d}",
        "component_id": rng.mostly(f"C{component}", [None, "", "c1"], 0.04),
        "aircraft_id": rng.mostly(f"A{component % 12}", [None, "", f"B{index % 9}"]),
        "timestamp": rng.time(),
        "component_type": rng.mostly(TYPES[component % 3], [None, "FUEL_SENSOR"], 0.04),
        "status": rng.mostly(
            STATUSES[severity_level], [None, "", "critical", "WARNING "]
        ),
        "flight_hours_at_reading": rng.mostly(rng.randrange(5000), [None, -1]),
        "properties": rng.mostly(
            payload,
            [None, "", payload[:-1], payload[:70], payload + "}", f"[{payload}]"],
        ),
    }


def _generate_inbox(rng: _MessyRandom) -> list[dict]:
    lines = []
    for line_id in rng.sample(range(200), 200):
        record = _generate_reading(rng, rng.randrange(1150, 1260)) | {
            "relay": {"status": "queued"}
        }
        record.pop(
            rng.mostly("relay", ["reading_id", "status", "timestamp", None], 0.3), None
        )
        payload = json.dumps(record)
        file_index = rng.randrange(6)
        lines.append(
            {
                "line_id": line_id,
                "file_name": f"file-{file_index}.jsonl",
                "delivered_at": datetime.datetime(2025, 4, 1 + file_index // 2),
                "line": rng.mostly(
                    payload,
                    [None, " \t", "[]", "reset", payload[:-9], payload + " x"],
                    0.15,
                ),
            }
        )
    return lines


def _generate_fleet_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    readings = [_generate_reading(rng, index) for index in range(1200)]
    aircraft = [
        {
            "aircraft_id": f"A{index}",
            "model": rng.mostly("M1", EDGE_CASE_STRINGS, 0.5),
            "operator": [None, "", "One", "One", "One, Ltd "][index % 5],
            "install_date": rng.date(),
            "total_flight_hours": rng.mostly(index, [None]),
            "maintenance_protocol": PROTOCOLS[index % 2],
            "base_location": rng.choice(EDGE_CASE_STRINGS),
        }
        for index in range(11)
    ]
    components = [
        {
            "component_id": f"C{index}",
            "aircraft_id": rng.mostly(f"A{index % 12}", [None, ""]),
            "component_type": rng.mostly(
                TYPES[index % 3], [None, "", "Fuel_Sensor"], 0.15
            ),
            "install_date": rng.date(),
            "expected_life_hours": 8000,
            "maintenance_protocol": rng.mostly(
                PROTOCOLS[index % 2], [None, "trial"], 0.15
            ),
        }
        for index in [*range(43), *range(50, 54)]
    ]
    return {
        "raw_telemetry": readings + rng.choices(readings, k=60),
        "telemetry_inbox": _generate_inbox(rng),
        "raw_aircraft": aircraft,
        "raw_components": components,
    }


def _generate_order(rng: _MessyRandom, index: int) -> dict:
    subtotal = rng.mostly(rng.randrange(100, 3000), [-250, 999_999_999_000])
    return {
        "id": f"o{index}",
        "store_id": rng.mostly(f"s{rng.randrange(4)}", [None]),
        "customer": (
            "u0"
            if index % 3 == 0
            else rng.mostly(f"u{rng.randrange(70)}", [None, "U1"])
        ),
        "subtotal": rng.mostly(subtotal, [None]),
        "tax_paid": rng.mostly(7, [None]),
        "order_total": rng.mostly(subtotal + 7, [None, subtotal + 8]),
        "ordered_at": rng.time(),
    }


def _generate_shop_tables(rng: _MessyRandom) -> dict[str, list[dict]]:
    items = [
        {
            "id": f"i{index}",
            "order_id": rng.mostly(f"o{rng.randrange(160)}", [None, "", "o1"], 0.2),
            "sku": rng.mostly(f"p{rng.randrange(9)}", [None]),
        }
        for index in range(300)
    ]
    product_types = [
        "jaffle",
        "beverage",
        "jaffle",
        None,
        "Beverage",
        "jaffle ",
        "other",
    ]
    return {
        "raw_customers": [
            {"id": f"u{n}", "name": rng.choice(EDGE_CASE_STRINGS)} for n in range(60)
        ],
        "raw_stores": [
            {
                "id": "s0",
                "name": "Quay ",
                "opened_at": "2017-09-23T23:59:59.9999",
                "tax_rate": 0.05,
            },
            {"id": "s1", "name": None, "opened_at": "soon", "tax_rate": None},
            {
                "id": "s2",
                "name": "",
                "opened_at": "2016-09-01 00:00:00",
                "tax_rate": 0.0325,
            },
        ],
        "raw_products": [
            {
                "sku": f"p{n}",
                "name": text,
                "type": product_type,
                "price": 405 * n or None,
                "description": text,
            }
            for n, (product_type, text) in enumerate(
                zip(product_types, EDGE_CASE_STRINGS)
            )
        ],
        "raw_supplies": [
            {
                "id": f"x{rng.randrange(4)}",
                "name": rng.choice(EDGE_CASE_STRINGS),
                "cost": rng.mostly(rng.randrange(90), [None], 0.2),
                "perishable": rng.choice([True, False, None]),
                "sku": rng.choice(["p0", "p1", "p2", "p3", "p7", None]),
            }
            for _ in range(24)
        ],
        "raw_orders": [_generate_order(rng, index) for index in range(150)],
        "raw_items": items + rng.choices(items, k=12),
    }


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all raw tables with skewed keys.

    One component has a third of the readings, and one customer has a third of the orders.
    """
    rng = _MessyRandom(seed)
    return _generate_fleet_tables(rng) | _generate_shop_tables(rng)
