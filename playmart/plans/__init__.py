"""Batch warehouse jobs: staging loads, star schema builds, joins and reports."""
