"""Models that flag records a purge request may have missed, for manual review."""
