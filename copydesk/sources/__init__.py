"""Readers for the input tables, raw search pages and the message topic."""
