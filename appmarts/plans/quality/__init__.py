"""Data quality checks for invalid rows that would otherwise enter the marts undetected."""
