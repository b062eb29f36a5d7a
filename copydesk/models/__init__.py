"""Classifier training, tuning, scoring and persistence."""
