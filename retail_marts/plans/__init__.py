"""Multi-step jobs that modify stored data: imports, updates, mart refreshes and snapshots."""
