"""Persistent tables that batch jobs update incrementally and idempotently."""
