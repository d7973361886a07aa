"""Replication of source tables from change data capture (CDC) feeds, and replication monitoring."""
