"""Data quality checks: coverage, sensor faults, drift and sampling for review."""
