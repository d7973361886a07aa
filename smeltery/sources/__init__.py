"""Data sources and sinks: raw tables, incoming CSV files, stored tables and the catalog."""
