"""Declarative purge plans that define which keys to collect and which rows to delete by those keys."""
