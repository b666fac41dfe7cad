"""Air-quality reports on cleaned readings: summaries, limit exceedances and weather effects."""
