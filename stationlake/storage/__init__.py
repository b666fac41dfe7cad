"""Writers for Parquet tables and plain files that make interrupted jobs safe to rerun."""
