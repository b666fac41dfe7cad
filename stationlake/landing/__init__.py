"""Jobs that ingest extracts, downloads and workbooks, and maintain the landing zone."""
