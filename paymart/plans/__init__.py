"""Multi-step jobs over the staging store: daily loads, mart refreshes, backfills."""
