"""Readers for the input tables, text exports and downloaded workbooks."""
