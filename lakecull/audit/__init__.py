"""Audit reports for purge requests and the registry. Reports never modify source tables."""
