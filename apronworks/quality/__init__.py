"""Data quality: checks that list failing rows, reports that count them, and table profiles."""
