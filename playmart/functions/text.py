"""Helpers for comparing and parsing strings sent by player clients."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column | str) -> Column:
    """Trim spaces and lowercase text for comparison. No Unicode normalization is applied."""
    return F.lower(F.trim(text))


def is_not_blank(text: Column) -> Column:
    """Return whether text contains a non-whitespace character; false for null."""
    return text.isNotNull() & text.rlike(r"\S")


def device_of(user_agent: Column | str) -> Column:
    """Extract the device from ``App/1.2 (Device; System) ...``, defaulting to ``unknown``."""
    device = F.trim(F.regexp_extract(user_agent, r"\A[^(]*+\(([^;)]*+)[;)]", 1))
    return F.when(device != "", device).otherwise("unknown")
