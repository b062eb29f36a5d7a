"""Sinks that write output atomically and idempotently."""
