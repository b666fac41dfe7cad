"""Ingestion audits covering task runs, late-arriving data, misfiled downloads and value changes."""
