"""Copydesk classifies news articles by section and tracks trends, in batch and streaming modes."""

__version__ = "0.1.0"
