"""Readers and writers for raw JSON, CSV exports, warehouse tables and scratch space."""
