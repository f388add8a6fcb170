"""Runnable jobs: each reads a table folder and returns (and where needed writes) results.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose defaults
are the desk's standard reporting set-up: the snapshot moment 2024-04-01
00:00 UTC as ``as_of`` and the first quarter of 2024 as the report range.
"""
