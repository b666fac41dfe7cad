"""Extract planning for the monthly backfill and manual requests."""
