"""Reusable relational building blocks: calendar spine, data tests, bounded
broadcast, delete-and-insert loads, hierarchy resolution and skew-safe ordered
windows."""
