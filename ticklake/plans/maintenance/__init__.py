"""Repairing, migrating and backfilling stored tables."""
