"""Readers: stored tables, the tick store, the bar store and the raw archive."""
