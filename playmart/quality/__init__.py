"""Checks for missing, duplicate or invalid data in raw files, staging and the star schema."""
