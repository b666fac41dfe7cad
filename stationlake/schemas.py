"""Explicit schemas for the input tables. All timestamps are timezone-naive wall-clock times."""

from stationlake.parameters import value_columns

_VALUE_FIELDS = ", ".join(f"{name} double" for name in value_columns())

READINGS = f"reading_id bigint, station string, ts timestamp_ntz, {_VALUE_FIELDS}, received_at timestamp_ntz"
# Spark cannot skip Parquet row groups using timestamp_ntz predicates. Partition large readings
# tables by this date column (``ts`` truncated to the month) so that extracts can prune partitions.
MONTH_PARTITION_COLUMN = "month_start"

STATIONS = "station_id bigint, station string"
PARAMETER_LIMITS = "code string, unit string, low double, high double, hourly_limit double, daily_limit double"
CORRECTIONS = (
    "correction_id bigint, reading_id bigint, code string, new_value double, "
    "issued_at timestamp_ntz"
)
REQUESTS = (
    "request_id bigint, station string, family string, date_from string, date_to string, "
    "time_from string, time_to string"
)
TASK_RUNS = (
    "attempt_id bigint, station string, family string, date_from date, run_state string, "
    "started_at timestamp_ntz, ended_at timestamp_ntz, error_text string"
)
RAW_FILES = "seq bigint, station string, family string, date_from date, date_to date, content binary"
EXPORT_LINES = "line_id bigint, file_name string, line_text string"

TABLES = {
    "readings": READINGS,
    "stations": STATIONS,
    "parameter_limits": PARAMETER_LIMITS,
    "corrections": CORRECTIONS,
    "requests": REQUESTS,
    "task_runs": TASK_RUNS,
    "raw_files": RAW_FILES,
    "export_lines": EXPORT_LINES,
}
