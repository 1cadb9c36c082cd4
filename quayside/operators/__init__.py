"""Generic DataFrame operators: dedup, statistics, ordered lookups, hourly series."""
