"""Column functions: storage names, wall-clock time and small numeric helpers."""
