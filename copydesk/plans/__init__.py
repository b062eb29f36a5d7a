"""End-to-end batch jobs, from reading sources to writing outputs."""
