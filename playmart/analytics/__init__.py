"""Listening analytics. ``plays`` refers to fact table rows and ``events`` to staged log rows."""
