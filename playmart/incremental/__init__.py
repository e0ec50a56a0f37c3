"""Incremental loads that update warehouse tables from a new batch without a full rebuild.

Every job is idempotent and can be rerun with the same batch, including after a failure.
Late-arriving rows are always accepted.
"""
