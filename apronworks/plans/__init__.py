"""Warehouse models: definitions, publishing and ad hoc SQL queries."""
