"""Readers for tables and key files, and writers for snapshots, versions and database batches."""
