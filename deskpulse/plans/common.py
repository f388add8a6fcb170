"""Defaults shared by the jobs."""

from __future__ import annotations

AS_OF = "2024-04-01 00:00:00"
RANGE_START = "2024-01-01 00:00:00"
RANGE_END = "2024-04-01 00:00:00"
